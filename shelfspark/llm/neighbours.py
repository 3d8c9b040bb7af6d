"""Approximate nearest neighbours by inner product, over an inverted multi-index.

Cells are concatenated and split into shards of bounded size, so a large cell spans several. Each
query probes its nearest cells and is routed only to their shards. A task reranks the entries of
one shard for one bounded block of queries, and the per-shard top-k results are merged.

Identical vectors tie for every query, and ties go to the smaller id. Only the k + 1 smallest ids
of each such group are therefore indexed, which gives the same results as scoring all its members.

The search depth is calibrated on a sample of queries: their true neighbours are computed by brute
force, and the depth is set high enough to reach the target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import (
    flatten_lists,
    list_sizes,
    positions_in_runs,
    to_ragged_lists,
    ragged_range,
    row_sums,
    mark_run_starts,
    to_matrix,
)
from shelfspark.llm.embeddings import (
    ValidVectors,
    iter_matrix_batches,
    sample_matrix,
    filter_valid_vectors,
)
from shelfspark.llm.multi_index import MultiIndex
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import top_per_group
from shelfspark.sizing import repartition_if_small
from shelfspark.sources.folders import materialise, materialise_result
from shelfspark.sources.tables import create_small_df

log = logging.getLogger(__name__)

CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell long"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
QUERY_BATCH_SIZE = 256
ENTRY_BATCH_SIZE = 8192
# Matrix product rounding varies by position, so scores this close are recomputed exactly.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Index sizing and search parameters.

    Attributes:
        recall: Target fraction of the trial queries' true neighbours that the search must find.
        trial_queries: Maximum number of queries answered by brute force to measure recall.
        training_vectors: Maximum number of vectors used to fit the codebooks; all are indexed.
        cell_entries: Mean entries per cell, which sets the number of centroids.
        max_centroids: Maximum centroids per vector half, which bounds the table of cell sizes.
        shard_entries: Index entries per task.
        block_queries: Queries per task.
        seed: Seed for sampling the training vectors and the trial queries.
    """

    recall: float = 0.95
    trial_queries: int = 256
    training_vectors: int = 32_768
    cell_entries: int = 32
    max_centroids: int = 2048
    shard_entries: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


class Index(NamedTuple):
    """The codebooks, the indexed vectors with their `cell`, and the entry count of each cell."""

    codebooks: MultiIndex
    entries: DataFrame
    cell_sizes: np.ndarray


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's approximate top `k` rows.

    Both tables have `vec_id` and `embedding`; other columns are ignored. The score is the exact
    inner product in double precision, and ties go to the smaller id. A query never matches its own
    id. Rows rejected by `filter_valid_vectors` are excluded, and an empty table gives no rows.
    Rows that share an id are deduplicated by keeping the smallest vector.
    """

    def search() -> DataFrame:
        vectors = filter_valid_vectors(embeddings)
        valid_queries = filter_valid_vectors(queries, width=vectors.width)
        if not vectors.count or not valid_queries.count:
            return create_small_df(embeddings.sparkSession, [], RESULT_SCHEMA)
        index = _build_index(vectors, k, settings)
        unique_queries = materialise(_deduplicate_by_id(valid_queries.rows))
        search_depth = _calibrate_search_depth(index, unique_queries, k, settings)
        return _select_top_k(
            _search_shards(index, unique_queries, search_depth, k, settings), k
        ).drop("cell")

    return materialise_result(embeddings.sparkSession, search)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _build_index(vectors: ValidVectors, k: int, settings: SearchSettings) -> Index:
    n_centroids = math.isqrt(vectors.count // settings.cell_entries) + 1
    sample = sample_matrix(vectors.rows, settings.training_vectors, settings.seed)
    codebooks = MultiIndex.fit(sample, min(n_centroids, settings.max_centroids))

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(to_matrix(embeddings)))

    candidates = top_per_group(
        _deduplicate_by_id(vectors.rows), "embedding", ["vec_id"], k + 1
    )
    entries = materialise(
        candidates.drop("rank").withColumn("cell", assign_cell("embedding"))
    )
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, dtype=np.int64)
    cell_sizes[np.asarray(counts["cell"])] = np.asarray(counts["count"])
    return Index(codebooks, entries, cell_sizes)


def _calibrate_search_depth(
    index: Index, queries: DataFrame, k: int, settings: SearchSettings
) -> int:
    """Return how many entries each trial query must scan to reach the target recall."""
    sample_key = F.xxhash64(F.lit(settings.seed), "vec_id")
    trials = queries.orderBy(sample_key).limit(settings.trial_queries).toArrow()
    ids = np.asarray(trials["vec_id"])
    vectors = to_matrix(trials["embedding"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, entry_vectors in iter_matrix_batches(batches, ENTRY_BATCH_SIZE):
            yield _rerank(
                vectors @ entry_vectors.T, ids, vectors, batch, entry_vectors, k
            )

    ground_truth = _select_top_k(
        index.entries.mapInArrow(brute_force_search, CANDIDATES_SCHEMA), k
    ).toArrow()
    query_ids = np.asarray(ground_truth["query_id"])
    cells = np.asarray(ground_truth["cell"])
    sizes, depths = index.cell_sizes.tolist(), []
    for query_id, query in zip(ids, vectors, strict=True):
        depths += index.codebooks.entries_before(
            query, sizes, cells[query_ids == query_id].tolist()
        )
    search_depth = (
        max(int(np.quantile(depths or [0], settings.recall, method="higher")), k) + 1
    )
    log.info(
        "A recall of %.2f takes %d of %d entries",
        settings.recall,
        search_depth,
        sum(sizes),
    )
    return search_depth


def _search_shards(
    index: Index,
    queries: DataFrame,
    search_depth: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top `k` entries in every shard that it probes."""
    codebooks = index.codebooks
    shard_entries = settings.shard_entries
    cell_offsets = queries.sparkSession.sparkContext.broadcast(
        np.append(0, np.cumsum(index.cell_sizes))
    )

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        starts = cell_offsets.value[:-1][cells]
        ends = cell_offsets.value[1:][cells]
        return pa.array(
            (starts + np.asarray(hashes) % (ends - starts)) // shard_entries
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(cell_offsets.value).tolist()
        for batch, vectors in iter_matrix_batches(batches, QUERY_BATCH_SIZE):
            probe_lists = [
                codebooks.visit(query, sizes, search_depth) for query in vectors
            ]
            yield _group_probes_by_shard(
                batch, probe_lists, cell_offsets.value, shard_entries
            )

    def search_tile(probes: pa.Table, entries: pa.Table) -> pa.Table:
        results = (
            list(_search_tile(probes, entries.sort_by("cell"), k))
            if len(entries)
            else []
        )
        return pa.Table.from_batches(results) if results else pa.table({})

    routes_schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
    routes = materialise(
        repartition_if_small(queries, "vec_id").mapInArrow(route_queries, routes_schema)
    )
    n_blocks = F.ceil(F.count("*") / settings.block_queries).alias("n_blocks")
    block_counts = materialise(routes.groupBy("shard").agg(n_blocks))
    id_hash = F.xxhash64("vec_id")
    probes = lookup(routes, block_counts, "shard").withColumn(
        "block", F.pmod(id_hash, "n_blocks")
    )
    entries = (
        index.entries.withColumn("shard", assign_shard("cell", id_hash))
        .join(block_counts, "shard")
        .withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    )
    grouped = [
        df.drop("n_blocks").groupBy("shard", "block") for df in (probes, entries)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(search_tile, CANDIDATES_SCHEMA)


def _group_probes_by_shard(
    queries: pa.RecordBatch,
    probe_lists: list[list[int]],
    cell_offsets: np.ndarray,
    shard_entries: int,
) -> pa.RecordBatch:
    """Return a row for each query and shard, with the query's `cells` that lie in the shard."""
    cells = np.concatenate([sorted(probes) for probes in probe_lists])
    query_idx = np.repeat(
        np.arange(len(probe_lists)), [len(probes) for probes in probe_lists]
    )
    first_shard = cell_offsets[cells] // shard_entries
    last_shard = (cell_offsets[cells + 1] - 1) // shard_entries
    probe_idx, shard_offsets = ragged_range(last_shard - first_shard + 1)
    shards = first_shard[probe_idx] + shard_offsets
    starts = np.flatnonzero(mark_run_starts(query_idx[probe_idx], shards))
    cell_lists = to_ragged_lists(
        cells[probe_idx].astype(np.int32), np.diff(starts, append=len(probe_idx))
    )
    batch = queries.take(query_idx[probe_idx][starts])
    return batch.append_column("shard", pa.array(shards[starts])).append_column(
        "cells", cell_lists
    )


def _search_tile(
    probes: pa.Table, entries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Score each cell against the queries that probe it; `entries` must be sorted by cell."""
    vectors = to_matrix(entries["embedding"])
    entry_cells = np.asarray(entries["cell"])
    for batch, queries in iter_matrix_batches(probes.to_batches(), QUERY_BATCH_SIZE):
        cells = flatten_lists(batch["cells"])
        order = np.argsort(cells, kind="stable")
        probed_cells, probe_starts = np.unique(cells[order], return_index=True)
        queries_by_cell = np.split(
            ragged_range(list_sizes(batch["cells"]))[0][order], probe_starts[1:]
        )
        starts, ends = np.searchsorted(entry_cells, [probed_cells, probed_cells + 1])
        scores = np.full((len(queries), len(vectors)), -np.inf)
        for query_idx, start, end in zip(queries_by_cell, starts, ends, strict=True):
            scores[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
        yield _rerank(scores, np.asarray(batch["vec_id"]), queries, entries, vectors, k)


def _rerank(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` entries with exact scores; -inf marks an unprobed entry."""
    ids = np.asarray(entries["vec_id"])
    scores[query_ids[:, None] == ids] = -np.inf
    kth = max(len(ids) - k, 0)
    tolerance = ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    thresholds = np.fmax(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    chunks = np.array_split(np.arange(len(rows)), len(rows) // ENTRY_BATCH_SIZE + 1)
    exact_scores = np.concatenate(
        [row_sums(queries[rows[c]] * vectors[columns[c]]) for c in chunks]
    )
    order = np.lexsort((ids[columns], -exact_scores, rows))
    top_k = order[positions_in_runs(rows) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": ids[columns[top_k]],
            "score": exact_scores[top_k],
            "cell": np.asarray(entries["cell"])[columns[top_k]],
        }
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    )
    return ranked.filter(F.col("rank") <= k)
