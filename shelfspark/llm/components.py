"""Connected components of an edge list, by iterative graph contraction.

In each round, every node hooks onto its smallest neighbour with a lower id, and each resulting
tree is contracted to its root. Two rounds at least halve the node count, and stars and cliques
collapse in one. High-degree nodes only pass through partial aggregations and salted joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import lookup
from shelfspark.sizing import MemoryLimits
from shelfspark.sources.folders import materialise

EDGES_SCHEMA = "a long, b long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `root`, the smallest node in its component, for edges (`a`, `b`).

    Nodes that are their own root are omitted; `with_root` fills them in. Edges with a null endpoint
    are ignored. Contraction repeats until the remaining edges fit the session's block size.
    """
    block_rows = MemoryLimits.of(edges.sparkSession).block_rows
    remaining = materialise(edges.select("a", "b").filter("a != b"))
    forests = []
    while remaining.count() > block_rows:
        forests.append(_hook_and_compress(remaining))
        relabelled = with_root(
            with_root(remaining, forests[-1], "a", "a"), forests[-1], "b", "b"
        )
        remaining = materialise(relabelled.filter("a != b").distinct())
    last_block = remaining.repartition(1)
    roots = materialise(last_block.mapInArrow(_contract_block, "node long, root long"))
    for forest in reversed(forests):
        roots = materialise(roots.unionByName(with_root(forest, roots, "root", "root")))
    return roots


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add or replace `output_col` with the root of `node_col`, defaulting to the node itself."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = lookup(df, root_lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def contract_to_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one from each non-root node to its component's smallest node."""
    nodes, indices = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    edges_by_node = edges.groupBy(F.greatest("a", "b").alias("node"))
    forest = materialise(edges_by_node.agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        compressed = materialise(with_root(forest, forest, "root", "higher"))
        if compressed.filter("higher != root").isEmpty():
            return forest
        forest = compressed.select("node", F.col("higher").alias("root"))


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := list(batches):
        edges = pa.Table.from_batches(block)
        stars = contract_to_stars(np.asarray(edges["a"]), np.asarray(edges["b"]))
        yield pa.record_batch(list(stars), names=["node", "root"])
