"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each stage prunes candidates without false negatives (see `parity_sketch` for the bounds):

1. Deduplicate identical shingle sets by fingerprint, keeping the smallest `doc_id` of each.
2. Count the sketch blocks unique to each set in one aggregation. A set with more unique blocks than
   the maximum allowed difference cannot match and is pruned. This removes most of a corpus.
3. Index the remaining sets by their rarest blocks, so boilerplate does not become a join key.
4. Partition the indexed sets into cells (size-bounded hash buckets). Each task verifies a bounded
   batch of cells against one other cell. A first, linear pass connects most of each near-duplicate
   cluster. The second pairs only the cells of sets still outside the largest component for one of
   their keys.

Tasks return spanning edges for each component rather than all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import to_ragged_lists
from shelfspark.llm.components import EDGES_SCHEMA, connected_components, with_root
from shelfspark.llm.parity_sketch import BAND_MASK, Similarity
from shelfspark.llm.texts import text_or_empty, iter_text_slices
from shelfspark.operators.joins import lookup, filter_by_keys
from shelfspark.sizing import MemoryLimits
from shelfspark.sources.folders import materialise, materialise_result

PROFILE_SCHEMA = "doc_id long, n_shingles long, set_hash long, set_check long, n_bands long, max_difference long"
SETS_SCHEMA = f"{PROFILE_SCHEMA}, shingles binary"
KEYS_SCHEMA = f"{PROFILE_SCHEMA}, keys array<long>"
# Fixed cost added to each set's shingle count, which bounds the number of small sets per cell.
SET_OVERHEAD = 128


def find_similar_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    The full `text` is tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than the
    shingle size yields one shingle; a null or blank text yields none and matches nothing. The
    threshold is inclusive. Results are exact except for 64-bit hash collisions.

    Returns one row per input row. Rows that share a `doc_id` are treated as one document with
    several texts. A row with a null id matches nothing and has a null component. Empty input
    returns no rows, and other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return materialise_result(
        documents.sparkSession, lambda: _compute_components(texts, similarity)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component from `find_similar_components`.

    If several rows share that id, the one whose JSON representation sorts first is kept. All
    columns are preserved, and rows with a null id are always kept.
    """
    row_counts = (
        find_similar_components(documents, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialise(row_counts.filter("doc_id != component_id OR count > 1"))
    repeated_root_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    keyed_rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    deduplicated = lookup(keyed_rows, duplicates.select("doc_id"), "doc_id", "anti")
    if not repeated_root_ids.isEmpty():
        rows_by_root = lookup(keyed_rows, repeated_root_ids, "doc_id", "semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            rows_by_root.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _compute_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    profiles = materialise(
        _map_shingle_sets(texts, similarity, _drop_shingles, PROFILE_SCHEMA)
    )
    valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    dedup_keys = ["set_hash", "set_check", "n_bands", "max_difference"]
    representatives = materialise(
        valid_profiles.groupBy(*dedup_keys).agg(F.min("doc_id").alias("original"))
    )
    exact_edges = lookup(valid_profiles, representatives, dedup_keys).selectExpr(
        "doc_id AS a", "original AS b"
    )

    candidates = filter_by_keys(
        texts,
        materialise(_find_candidates(texts, representatives, similarity)),
        "doc_id",
    )
    sets = materialise(
        _map_shingle_sets(
            candidates, similarity, lambda batch: batch, SETS_SCHEMA
        ).distinct()
    )
    similar_edges = _find_similar_edges(
        sets, materialise(_build_postings(sets, similarity)), similarity
    )

    roots = connected_components(exact_edges.unionByName(similar_edges))
    shingle_counts = profiles.select("doc_id", "n_shingles")
    return with_root(shingle_counts, roots, "doc_id", "component_id")


def _map_shingle_sets(
    texts: DataFrame,
    similarity: Similarity,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shingle the texts in slices and apply `transform` to each batch of profiles and `shingles`."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield transform(_build_shingle_sets(batch[row_slice], similarity))

    return texts.mapInArrow(shingle_batches, schema)


def _build_shingle_sets(
    texts: pa.RecordBatch, similarity: Similarity
) -> pa.RecordBatch:
    sets = list(similarity.shingle_sets(texts["text"]))
    sizes = [len(shingles) for shingles in sets]
    fingerprints = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_shingles": sizes,
            "set_hash": fingerprints[::2],
            "set_check": fingerprints[1::2],
            "n_bands": [len(similarity.bands(size)) for size in sizes],
            "max_difference": [similarity.max_difference(size) for size in sizes],
            "shingles": [shingles.tobytes() for shingles in sets],
        }
    )


def _drop_shingles(sets: pa.RecordBatch) -> pa.RecordBatch:
    return sets.drop_columns("shingles")


def _unpack_shingles(sets: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in sets["shingles"].to_pylist()]


def _build_band_keys(
    sets: pa.RecordBatch,
    similarity: Similarity,
    key_fn: Callable[[np.ndarray, int], np.ndarray],
) -> pa.RecordBatch:
    """Return one row per set and band, with the set's profile and its `keys` for that band."""
    row_indices, keys = [], []
    for row_idx, shingles in enumerate(_unpack_shingles(sets)):
        for band in similarity.bands(len(shingles)):
            row_indices.append(row_idx)
            keys.append(key_fn(shingles, band))
    flat_keys = np.concatenate([np.empty(0, np.int64), *keys])
    key_lists = to_ragged_lists(flat_keys, np.fromiter(map(len, keys), np.int64))
    return (
        _drop_shingles(sets)
        .take(pa.array(row_indices, pa.int64()))
        .append_column("keys", key_lists)
    )


def _find_candidates(
    texts: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return representative ids of sets with at most `max_difference` unshared keys in some band."""

    def build_leading_keys(sets: pa.RecordBatch) -> pa.RecordBatch:
        return _build_band_keys(sets, similarity, similarity.leading_keys)

    unshared_key_counts = (
        _map_shingle_sets(texts, similarity, build_leading_keys, KEYS_SCHEMA)
        .select("set_hash", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last_hash"))
        .filter("set_hash = last_hash")
        .groupBy("set_hash", F.col("key").bitwiseAND(BAND_MASK))
        .count()
        .groupBy("set_hash")
        .agg(F.min("count").alias("least_private"), F.count("*").alias("n_counted"))
    )
    can_prune = F.expr("n_counted <=> n_bands AND least_private > max_difference")
    set_stats = representatives.join(unshared_key_counts, "set_hash", "left")
    return set_stats.filter(~can_prune).selectExpr("original AS doc_id")


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Index each set by the shared keys among its `max_difference + 1` rarest keys per band.

    This is prefix filtering: two similar sets are both indexed under the rarest key they share.
    """

    def build_posting_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["shingles"]):
                yield _build_band_keys(
                    batch[row_slice], similarity, similarity.posting_keys
                )

    keys = (
        sets.mapInArrow(build_posting_keys, KEYS_SCHEMA)
        .withColumn("n_spare", F.size("keys") - F.col("max_difference") - 1)
        .select(
            "doc_id",
            "set_hash",
            "n_shingles",
            "n_spare",
            F.explode("keys").alias("key"),
        )
    )
    key_frequencies = keys.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("first")
    )
    band_window = Window.partitionBy(
        "doc_id", "set_hash", F.col("key").bitwiseAND(BAND_MASK)
    )
    return (
        lookup(keys, materialise(key_frequencies.filter("n_holders > 1")), "key")
        .withColumn(
            "place",
            F.row_number().over(band_window.orderBy(F.desc("n_holders"), "key")),
        )
        .filter("place > n_spare")
        .select("key", "doc_id", "n_shingles", "first")
    )


def _find_similar_edges(
    sets: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges that transitively connect every pair of similar sets sharing a posting key."""
    assignments = materialise(
        postings.groupBy("doc_id").agg(
            F.min("first").alias("home"),
            (F.max("n_shingles") + SET_OVERHEAD).alias("load"),
        )
    )
    cells = _assign_cells(assignments.withColumn("group", F.col("doc_id")))
    cell_pairs = cells.selectExpr(
        "cell AS guest", "explode(array(cell, first_cell)) AS host"
    )
    first_pass_edges = materialise(
        _verify_cell_pairs(cell_pairs.distinct(), cells, sets, similarity)
    )

    assignments = materialise(
        with_root(
            assignments, connected_components(first_pass_edges), "doc_id", "group"
        )
    )
    minority_postings = materialise(
        _filter_minority_postings(postings.join(assignments, "doc_id"))
    )
    minority_flags = minority_postings.selectExpr(
        "doc_id", "true AS is_stray"
    ).distinct()
    flagged_assignments = assignments.join(minority_flags, "doc_id", "left")
    cells = _assign_cells(
        flagged_assignments.withColumn("home", F.xxhash64("home", "is_stray"))
    )
    cell_pairs = _build_cell_pairs(minority_postings, postings, cells)
    return first_pass_edges.unionByName(
        _verify_cell_pairs(cell_pairs, cells, sets, similarity)
    )


def _assign_cells(assignments: DataFrame) -> DataFrame:
    """Hash-partition the documents of each `home` into cells of roughly the block size.

    A cell id is a struct of its `load` and a hash, so cells sort by load.
    """
    n_cells = F.ceil(
        F.sum("load") / MemoryLimits.of(assignments.sparkSession).block_rows
    )
    cell_sizes = assignments.groupBy("home").agg(
        n_cells.alias("parts"), F.ceil(F.sum("load") / n_cells).alias("load")
    )

    def build_cell_id(salt: Column) -> Column:
        return F.struct("load", F.xxhash64("home", F.pmod(salt, "parts")).alias("name"))

    sized_assignments = lookup(
        assignments.drop("load"), materialise(cell_sizes), "home"
    )
    cell_col = build_cell_id(F.xxhash64("doc_id")).alias("cell")
    first_cell_col = build_cell_id(F.lit(0)).alias("first_cell")
    return materialise(
        sized_assignments.select("doc_id", "group", cell_col, first_cell_col)
    )


def _filter_minority_postings(postings: DataFrame) -> DataFrame:
    """Return the postings whose `group` is not the largest one for their key."""
    postings = materialise(postings.select("key", "doc_id", "group"))
    largest_groups = (
        postings.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
    )
    multi_group_keys = materialise(largest_groups.filter("n > 1"))
    return (
        lookup(postings, multi_group_keys, "key")
        .filter("group != largest")
        .select("key", "doc_id")
    )


def _build_cell_pairs(
    minority_postings: DataFrame, postings: DataFrame, cells: DataFrame
) -> DataFrame:
    """Pair each cell that has a minority posting for a key with every cell indexed by that key."""

    def get_cells_by_key(key_postings: DataFrame, alias: str) -> DataFrame:
        return (
            key_postings.join(cells, "doc_id")
            .select("key", F.col("cell").alias(alias))
            .distinct()
        )

    pairs = lookup(
        materialise(get_cells_by_key(postings, "other")),
        get_cells_by_key(minority_postings, "cell"),
        "key",
    )
    return pairs.selectExpr(
        "least(cell, other) AS guest", "greatest(cell, other) AS host"
    ).distinct()


def _verify_cell_pairs(
    cell_pairs: DataFrame, cells: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between similar sets in each `guest` and `host` cell (possibly the same cell).

    Each host's guest cells are grouped into batches (`party`) of roughly the block size, so a large
    cell is not shuffled once for every small cell it is paired with.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("is_host")
        host_offset = np.count_nonzero(~np.asarray(batch["is_host"]))
        groups = np.asarray(batch["group"]).copy()
        n_probes = host_offset or len(batch)
        pairs = list(
            similarity.spanning_links(
                _unpack_shingles(batch), groups, n_probes, host_offset
            )
        )
        a, b = np.asarray(batch["doc_id"])[np.array(pairs, dtype=int).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    cumulative_load = F.sum("guest.load").over(
        Window.partitionBy("host").orderBy("guest")
    )
    batch_id = F.floor(cumulative_load / MemoryLimits.of(cells.sparkSession).block_rows)
    batch_cells = (
        cell_pairs.withColumn(
            "party", F.when(F.col("guest") != F.col("host"), batch_id)
        )
        .selectExpr("host", "party", "explode(array(host, guest)) AS cell")
        .distinct()
    )
    batch_docs = batch_cells.join(cells, "cell").selectExpr(
        "xxhash64(host, party) AS party", "cell = host AS is_host", "doc_id", "group"
    )
    batch_sets = sets.select("doc_id", "shingles").join(
        materialise(batch_docs).hint("merge"), "doc_id"
    )
    return batch_sets.groupBy("party").applyInArrow(verify_batch, EDGES_SCHEMA)
