"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008).

A vector's descriptor is the ordered list of its nearest pivots. The vector is added to the inverted
lists of the first few. Two members of a list are candidates if their descriptors share enough
pivots, and candidates are verified by exact cosine similarity. A pair is processed only in its
lowest-numbered shared list, so every edge is counted once and pairs are never materialised.

The more pivots there are, the fewer of them a matching pair shares. The number of lists per vector
and the descriptor length are therefore calibrated on trial pairs at the threshold.

Identical vectors are deduplicated first, and a large cluster of near duplicates gets a pivot at its
centre. The vectors within half the threshold angle of their nearest pivot are its *core*. By the
triangle inequality they all match, so their edges are counted without comparisons. A core is
excluded from the lists and verified against its *visitors*, the other vectors within 1.5 times the
threshold angle of the pivot.

An oversized list or core is split into blocks, and a task processes one pair of blocks (a tile).
Tasks return edge counts and spanning edges: at most one row per input vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import flatten_lists, to_lists, to_matrix, normalize_rows
from shelfspark.llm.components import connected_components, contract_to_stars, with_root
from shelfspark.llm.embeddings import sample_matrix, filter_valid_vectors
from shelfspark.operators.joins import lookup
from shelfspark.sources.folders import materialise, materialise_result, rolling_scratch

ROWS_AT_ONCE = 256
# Shrinks the core radius and widens the visitor radius by far more than a cosine's rounding error.
MARGIN = 1e-9


@dataclass(frozen=True)
class PivotSettings:
    """Index sizing and candidate filtering parameters.

    Attributes:
        pivots_per_root: Number of sampled pivots, as a multiple of sqrt(vector count).
        max_pivots: Maximum number of pivots, which bounds the broadcast size.
        described: Number of nearest pivots in a descriptor; calibration may raise it.
        listed: Number of inverted lists that a vector is added to; calibration may raise it.
        min_shared: Pivots that two descriptors must share to form a candidate pair.
        block_vectors: Size above which a list or a core is split into blocks.
        seed: Seed for sampling the pivots and the trial pairs.
        recall: Target recall for pairs exactly at the threshold, which are the hardest to find.
        trial_pairs: Number of pairs used to measure recall.
    """

    pivots_per_root: float = 1.0
    max_pivots: int = 16_384
    described: int = 12
    listed: int = 4
    min_shared: int = 4
    block_vectors: int = 2048
    seed: int = 0
    recall: float = 0.998
    trial_pairs: int = 5000


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine of at least `min_cosine`.

    Returns, for every input row, `vec_id`, `n_links` (other vectors linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).
    Pairs below the threshold are never linked, and identical vectors always are. Rows with a null
    label or rejected by `filter_valid_vectors` have no links; a row without an id has a null
    component and is kept. Rows that share an id are all represented by their smallest
    (label, vector) pair. An empty table gives no rows, and other columns are ignored.
    """

    def deduplicate() -> DataFrame:
        vectors = filter_valid_vectors(
            embeddings.filter(F.col("label").isNotNull()), "label"
        )
        unique_by_id = vectors.rows.groupBy("vec_id").agg(
            F.min(F.struct("label", "embedding")).alias("v")
        )
        fingerprint = F.struct(F.xxhash64("v"), F.xxhash64(F.lit(1), "v")).alias(
            "fingerprint"
        )
        # Each checkpoint replaces the previous one; only ids and fingerprints are kept to the end.
        with rolling_scratch(embeddings.sparkSession) as checkpoint:
            df = checkpoint(unique_by_id.select("vec_id", "v.*", fingerprint))
            fingerprints = materialise(df.select("vec_id", "fingerprint"))
            df = checkpoint(
                df.groupBy("fingerprint", "label", "embedding").agg(
                    F.min("vec_id").alias("original"), F.count("*").alias("copies")
                )
            )
            canonical = materialise(df.select("fingerprint", "original", "copies"))
            pivots, anchors = _sample_pivots_and_anchors(df, vectors.count, settings)
            calibrated = _calibrate_settings(settings, pivots, anchors, min_cosine)
            df = checkpoint(_with_pivot_descriptors(df, pivots, min_cosine, calibrated))
            edges = _find_verified_edges(df, min_cosine, calibrated).union(
                _find_core_edges(df)
            )
            stored_edges = materialise(edges)
        return _summarize_duplicates(
            embeddings.select(F.col("vec_id").cast("long")),
            fingerprints,
            canonical,
            stored_edges,
        )

    return materialise_result(embeddings.sparkSession, deduplicate)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows, first dividing by their largest absolute value to avoid overflow."""
    return normalize_rows(
        vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    )


def _sample_pivots_and_anchors(
    df: DataFrame, n_vectors: int, settings: PivotSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pivots and calibration anchors, reusing the pivot sample if no vectors remain."""
    n_requested = settings.described + math.ceil(
        settings.pivots_per_root * math.sqrt(n_vectors)
    )
    n_pivots = min(n_requested, settings.max_pivots)
    sample = _normalize_vectors(
        sample_matrix(df, n_pivots + settings.trial_pairs, settings.seed)
    )
    anchors = sample[n_pivots:] if len(sample) > n_pivots else sample
    return _merge_close_pivots(sample[:n_pivots]), anchors


def _calibrate_settings(
    settings: PivotSettings, pivots: np.ndarray, anchors: np.ndarray, min_cosine: float
) -> PivotSettings:
    """Increase `listed` and `described` until the trial pairs reach the target `recall`.

    A trial pair is an anchor and a copy of it rotated by the threshold angle in a random direction.
    Each of the two settings gets half of the false-negative budget.
    """
    if len(pivots) <= min(settings.listed, settings.described):
        return settings
    trial_anchors = anchors[np.arange(settings.trial_pairs) % len(anchors)]
    noise = np.random.default_rng(abs(settings.seed)).normal(size=trial_anchors.shape)
    orthogonal = normalize_rows(
        noise - (noise * trial_anchors).sum(axis=1, keepdims=True) * trial_anchors
    )
    angle = math.acos(np.clip(min_cosine, -1, 1))
    pairs = np.stack(
        [trial_anchors, math.cos(angle) * trial_anchors + math.sin(angle) * orthogonal]
    )
    n_shared = np.clip(settings.min_shared, 1, len(pivots))

    def compute_prefix_lengths(chunk: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.argsort(-chunk @ pivots.T)) + 1
        return np.sort(ranks.max(axis=0))[:, [0, n_shared - 1]]

    chunks = np.array_split(pairs, 2 * len(trial_anchors) // ROWS_AT_ONCE + 1, axis=1)
    lengths = np.vstack([compute_prefix_lengths(chunk) for chunk in chunks])
    listed, described = np.quantile(
        lengths, (1 + settings.recall) / 2, axis=0, method="higher"
    )
    listed = max(settings.listed, int(listed))
    described = max(settings.described, int(described), listed)
    return replace(settings, listed=listed, described=described)


def _with_pivot_descriptors(
    df: DataFrame, pivots: np.ndarray, min_cosine: float, settings: PivotSettings
) -> DataFrame:
    """Add each vector's nearest `pivots` in order, its `core` or -1, and the cores it `visits`.

    Between two cores, only members of the higher-numbered one visit the other.
    """
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)
    angle = math.acos(np.clip(min_cosine, -1, 1))
    core_cosine = math.cos(angle / 2) + MARGIN
    visitor_cosine = math.cos(min(1.5 * angle, math.pi)) - MARGIN

    def compute_descriptors(unit_vectors: np.ndarray) -> pa.Array:
        cosines = unit_vectors @ pivots_bc.value.T
        nearest = _argsort_smallest(-cosines, settings.described).astype(np.int32)
        cosines = np.take_along_axis(cosines, nearest, axis=1)
        cores = np.where(cosines[:, 0] >= core_cosine, nearest[:, 0], -1)
        fields = [to_lists(nearest), cores, (cosines >= visitor_cosine).sum(axis=1)]
        return pa.StructArray.from_arrays(fields, ["pivots", "core", "n_in_reach"])

    @F.arrow_udf("pivots array<int>, core int, n_in_reach long")
    def descriptor_udf(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(to_matrix(embeddings))
        chunks = np.array_split(unit_vectors, len(unit_vectors) // ROWS_AT_ONCE + 1)
        return pa.concat_arrays([compute_descriptors(chunk) for chunk in chunks])

    nearby_pivots = F.slice("pivots", 1, F.col("n_in_reach").cast("int"))
    visits = F.filter(
        nearby_pivots, lambda pivot: (F.col("core") < 0) | (pivot < F.col("core"))
    )
    return (
        df.withColumn("description", descriptor_udf("embedding"))
        .select("original", "copies", "label", "embedding", "description.*")
        .withColumn("visits", visits)
        .drop("n_in_reach")
    )


def _merge_close_pivots(pivots: np.ndarray, max_cosine: float = 0.9) -> np.ndarray:
    """Merge near-duplicate pivots into their mean, so a tight cluster has one at its centre."""
    is_kept = np.zeros(len(pivots), dtype=bool)
    sums = np.zeros_like(pivots)
    for i, pivot in enumerate(pivots):
        matches = np.flatnonzero(is_kept[:i] & (pivots[:i] @ pivot > max_cosine))
        cluster = matches[0] if len(matches) else i
        is_kept[cluster] = True
        sums[cluster] += pivot
    return normalize_rows(sums[is_kept])


def _argsort_smallest(distances: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` smallest values, in ascending value order."""
    count = min(count, distances.shape[1])
    columns = np.argpartition(distances, count - 1, axis=1)[:, :count]
    order = np.argsort(np.take_along_axis(distances, columns, axis=1), axis=1)
    return np.take_along_axis(columns, order, axis=1)


def _find_core_edges(described: DataFrame) -> DataFrame:
    """Return each `original` in a core, its `n_links` there and the core's min id as `reaches`."""
    members = described.filter("core >= 0").select(
        "label", "core", "original", "copies"
    )
    cores = members.groupBy("label", "core").agg(
        F.sum("copies").alias("size"), F.min("original").alias("reaches")
    )
    linked = lookup(members, cores, ["label", "core"]).filter("size > copies")
    return linked.selectExpr("original", "size - copies AS n_links", "reaches")


def _find_verified_edges(
    described: DataFrame, min_cosine: float, settings: PivotSettings
) -> DataFrame:
    """Return, per tile, each linked `original`, its `n_links` and the smallest id it `reaches`."""

    def search_tile(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        _, pivot, left, right = (part.as_py() for part in key)
        return _search_tile(members, pivot, left, right, min_cosine, settings)

    assignments = _assign_list_blocks(described, settings).unionByName(
        _assign_core_blocks(described, settings)
    )
    return (
        assignments.drop("core", "visits")
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .groupBy("label", "pivot", "left", "right")
        .applyInArrow(search_tile, "original long, n_links long, reaches long")
    )


def _assign_list_blocks(described: DataFrame, settings: PivotSettings) -> DataFrame:
    """Assign non-core vectors a `block` in each inverted list, replicated per `partner` block."""
    list_pivots = F.slice("pivots", 1, settings.listed)
    entries = described.filter("core < 0").withColumn("pivot", F.explode(list_pivots))
    n_blocks = F.ceil(F.count("*") / settings.block_vectors).alias("n_blocks")
    oversized = materialise(
        entries.groupBy("label", "pivot").agg(n_blocks).filter("n_blocks > 1")
    )
    return (
        lookup(entries, oversized, ["label", "pivot"], "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", _hash_to_block("n_blocks"))
        .withColumn("partner", F.expr("explode(sequence(0L, n_blocks - 1))"))
        .drop("n_blocks")
    )


def _assign_core_blocks(described: DataFrame, settings: PivotSettings) -> DataFrame:
    """Pair each `block` of a core, numbered down from -1, with each block of its visitors."""
    in_core = F.col("pivot") == F.col("core")
    core_pivots = F.array_remove(F.array_append("visits", F.col("core")), -1)
    entries = described.withColumn("pivot", F.explode(core_pivots))
    block_counts = entries.groupBy("label", "pivot").agg(
        F.ceil(F.count_if(in_core) / settings.block_vectors).alias("n_hosting"),
        F.ceil(F.count_if(~in_core) / settings.block_vectors).alias("n_visiting"),
    )
    cores_to_verify = materialise(
        block_counts.filter("n_hosting > 0 AND n_visiting > 0")
    )
    block = F.when(in_core, -1 - _hash_to_block("n_hosting")).otherwise(
        _hash_to_block("n_visiting")
    )
    partners = F.expr(
        "IF(block < 0, sequence(0L, n_visiting - 1), sequence(-n_hosting, -1L))"
    )
    return (
        lookup(entries, cores_to_verify, ["label", "pivot"])
        .withColumn("block", block)
        .withColumn("partner", F.explode(partners))
        .drop("n_hosting", "n_visiting")
    )


def _hash_to_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("original"), n_blocks)


def _search_tile(
    members: pa.Table,
    pivot: int,
    left: int,
    right: int,
    min_cosine: float,
    settings: PivotSettings,
) -> pa.Table:
    ids, copies, blocks = (
        np.asarray(members[name]) for name in ("original", "copies", "block")
    )
    unit_vectors = _normalize_vectors(to_matrix(members["embedding"]))
    pivots = flatten_lists(members["pivots"]).reshape(len(ids), -1)
    probes = np.flatnonzero(blocks == left)
    targets = np.flatnonzero(blocks == right)
    n_links = np.zeros(len(ids), dtype=np.int64)
    stars = (np.empty(0, np.int64),) * 2
    for rows in np.array_split(probes, len(probes) // ROWS_AT_ONCE + 1):
        if left < 0:
            is_candidate = np.ones((len(rows), len(targets)), dtype=bool)
        else:
            is_candidate = _mark_candidate_pairs(
                pivots[rows], pivots[targets], pivot, settings
            )
        if left == right:
            is_candidate &= rows[:, None] < targets
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = targets[column_mask]
        is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
        is_edge = is_candidate[row_mask][:, column_mask] & is_similar
        if is_edge.any():
            n_links[rows] += is_edge @ copies[columns]
            n_links[columns] += copies[rows] @ is_edge
            a, b = np.nonzero(is_edge)
            stars = contract_to_stars(
                *np.hstack([stars, [ids[rows[a]], ids[columns[b]]]])
            )
    linked = np.flatnonzero(n_links)[np.argsort(ids[n_links > 0])]
    roots = ids[linked]
    roots[np.searchsorted(roots, stars[0])] = stars[1]
    return pa.table(
        {"original": ids[linked], "n_links": n_links[linked], "reaches": roots}
    )


def _mark_candidate_pairs(
    probes: np.ndarray, targets: np.ndarray, pivot: int, settings: PivotSettings
) -> np.ndarray:
    """Mark the descriptor pairs that share enough pivots and no lower-numbered inverted list."""
    pivot_ids, codes = np.unique(np.concatenate([probes, targets]), return_inverse=True)
    probe_codes, target_codes = np.split(
        codes.reshape(-1, probes.shape[1]), [len(probes)]
    )

    def count_shared(length: int, pivot_mask: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(pivot_ids), len(targets)), dtype=np.uint8)
        incidence[target_codes[:, :length], np.arange(len(targets))[:, None]] = 1
        incidence[~pivot_mask] = 0
        return incidence[probe_codes[:, :length]].sum(
            axis=1, dtype=np.min_scalar_type(length)
        )

    has_min_shared = count_shared(settings.described, pivot_ids >= 0) >= min(
        settings.min_shared, probes.shape[1]
    )
    return has_min_shared & (count_shared(settings.listed, pivot_ids < pivot) == 0)


def _summarize_duplicates(
    ids: DataFrame, fingerprints: DataFrame, canonical: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign every id the link count and connected component of its canonical vector."""
    roots = connected_components(edges.selectExpr("original AS a", "reaches AS b"))
    link_counts = edges.groupBy("original").agg(F.sum("n_links").alias("n_links"))
    linked = canonical.join(link_counts, "original", "left")
    linked = materialise(linked.fillna({"n_links": 0}).filter("n_links + copies > 1"))
    by_fingerprint = with_root(linked, roots, "original", "root").selectExpr(
        "fingerprint", "n_links + copies - 1 AS n_links", "root"
    )
    by_id = lookup(
        fingerprints.select("vec_id", "fingerprint"), by_fingerprint, "fingerprint"
    )
    return lookup(
        ids, materialise(by_id.drop("fingerprint")), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) <=> vec_id AS kept",
    )
