"""Mix sources to target weights with Efraimidis-Spirakis sampling in native Spark expressions.

A source whose target is 2.3 times its size contributes two full epochs plus a weighted sample for
the remaining 0.3. Each document's sampling key is an exponential variate divided by its quality
weight (Efraimidis and Spirakis, 2006). Documents are selected in key order until the budget is met.

To avoid sorting a whole source, keys are bucketed into narrow ranges (slices). A prefix sum over
the slice totals finds the cutoff slice, where the budget runs out. Only the documents in that
slice are shuffled and sorted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import MAX_HOT_KEYS, fits_broadcast
from shelfspark.sizing import MemoryLimits, get_max_tasks
from shelfspark.sources.folders import materialise

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[!#-&*+/<->@\[-`{-~]"
# Limits each slice to at most 0.025% of a source, regardless of the scale of the quality weights.
SLICES_PER_DOUBLING = 1024
LEAST_QUALITY = 1e-30


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text_col: str) -> Column:
    """Return a quality weight that is 1 for plain prose and decays as the symbol ratio grows."""
    symbol_ratio = F.try_divide(
        F.regexp_count(text_col, F.lit(SYMBOL)), F.octet_length(text_col)
    )
    return F.exp(-8 * F.coalesce(symbol_ratio, F.lit(0.0)))


def named_weights(weights: Mapping[str | None, float]) -> Callable[[Column], Column]:
    """Return a function that looks up a source's weight by name, defaulting to 0."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def cyclic_weights(weight_cycle: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that assigns source weights round-robin in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weight_cycle])[
            index % len(weight_cycle)
        ]

    return get_weight


def mix_sources(
    documents: DataFrame,
    weight_fn: Callable[[Column], Column],
    size: Column,
    quality: Column,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `documents` must have `doc_id` and `source` columns. The budget, `total_share` times the total
    size, is allocated to sources by weight. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed. A source's selected size is within half a document of
    its target. The result is deterministic for a given input and seed, regardless of partitioning.

    Returns every row with `source_size`, `target` and `copies` added or replaced; other columns
    pass through. Null is treated as a separate source. Null or negative sizes count as 0, and
    null, NaN or non-positive qualities as `LEAST_QUALITY`. Rows with the same `doc_id`, including
    null, share a random draw but are counted and selected individually, with ties broken by
    ascending size. Empty input returns an empty DataFrame.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    sampling_key = exponential_key(quality, seed)
    slice_id = F.floor(F.log2(sampling_key) * SLICES_PER_DOUBLING)
    by_slice = documents.groupBy("source", slice_id.alias("slice"))
    slice_stats = materialise(
        by_slice.agg(F.sum(size).alias("size"), F.count("*").alias("n_rows"))
    )
    targets = _compute_source_targets(slice_stats, weight_fn, total_share, max_epochs)
    plan_col = f"plan_{uuid.uuid4().hex}"
    plans = materialise(_find_cutoff_slices(slice_stats, targets)).select(
        F.struct("*").alias(plan_col)
    )
    plan = F.col(plan_col)
    joined_df = _join_source_plans(documents, plans, slice_stats)

    def add_mix_columns(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = plan["epochs"] + is_sampled.cast("int")
        columns = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }
        return df.withColumns(columns).drop(plan_col)

    sampling_window = Window.partitionBy("source").orderBy(sampling_key, "doc_id", size)
    cumulative_size = F.sum(size).over(
        sampling_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_cutoff = slice_id == plan["last_slice"]
    non_cutoff_df = add_mix_columns(
        joined_df.filter(~is_cutoff), slice_id < plan["last_slice"]
    )
    cutoff_df = add_mix_columns(
        joined_df.filter(is_cutoff), cumulative_size - size / 2 < plan["last_budget"]
    )
    return non_cutoff_df.union(cutoff_df)


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `epoch` column."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed_df.filter(F.col("copies") > 0).withColumn("epoch", F.explode(epochs))


def exponential_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate determined by `doc_id` and `seed`, divided by `quality`."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(LEAST_QUALITY)
    )
    return -F.log(uniform) / F.least(weight, F.lit(1 / LEAST_QUALITY))


def _join_source_plans(
    documents: DataFrame, plans: DataFrame, slice_stats: DataFrame
) -> DataFrame:
    """Join each document to its source's sampling plan, the single struct column of `plans`.

    If `plans` is too large to broadcast, use a sort-merge join and salt the hot sources. The salt
    lookup table is keyed by source hash, so its size is bounded regardless of source name length.
    """
    (plan_col,) = plans.columns
    source = F.col("source")
    plan_source = F.col(plan_col)["source"]
    if fits_broadcast(plans):
        return documents.join(F.broadcast(plans), source.eqNullSafe(plan_source))

    spark = documents.sparkSession
    hot_key_col, salt_col, plan_salt_col = (
        f"{plan_col}_{suffix}" for suffix in ("hot", "salt", "planned_salt")
    )
    n_salts = F.ceil(F.sum("n_rows") / MemoryLimits.of(spark).key_rows).alias("n_salts")
    hot_keys = (
        slice_stats.groupBy(F.xxhash64(source).alias("hash"))
        .agg(n_salts)
        .filter("n_salts > 1")
    )
    top_hot_keys = hot_keys.orderBy(F.desc("n_salts"), "hash").limit(MAX_HOT_KEYS)
    salt_lookup = F.broadcast(
        materialise(top_hot_keys).select(F.struct("*").alias(hot_key_col))
    )
    n_buckets = F.least(
        F.coalesce(F.col(hot_key_col)["n_salts"], F.lit(1)),
        F.lit(4 * get_max_tasks(spark)),
    )

    def add_salt(
        df: DataFrame, join_key: Column, output_col: str, salt: Column
    ) -> DataFrame:
        joined_df = df.join(
            salt_lookup, F.xxhash64(join_key) == F.col(hot_key_col)["hash"], "left"
        )
        return joined_df.withColumn(output_col, salt).drop(hot_key_col)

    row_hash = F.xxhash64(F.spark_partition_id(), "doc_id")
    salted_documents = add_salt(
        documents, source, salt_col, F.pmod(row_hash, n_buckets)
    )
    salted_plans = add_salt(
        plans,
        plan_source,
        plan_salt_col,
        F.explode(F.sequence(F.lit(0), n_buckets - 1)),
    )
    join_condition = source.eqNullSafe(plan_source) & (
        F.col(salt_col) == F.col(plan_salt_col)
    )
    return salted_documents.join(salted_plans.hint("merge"), join_condition).drop(
        salt_col, plan_salt_col
    )


def _compute_source_targets(
    slice_stats: DataFrame,
    weight_fn: Callable[[Column], Column],
    total_share: float,
    max_epochs: int,
) -> DataFrame:
    """Return one row per source with its size and target, allocated by weighted water-filling.

    Sources reach their caps in ascending order of cap / weight. Each source gives a candidate
    level (allocation per unit of weight), assuming all preceding sources are capped. The final
    level is the maximum of these candidates.
    """
    sources = slice_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    saturation_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    preceding_frame = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(full_frame) - F.coalesce(
            F.sum(used).over(preceding_frame), F.lit(0)
        )

    level = F.try_divide(
        get_remaining(F.col("source_size") * float(total_share), cap),
        get_remaining(F.col("weight"), F.col("weight")),
    )
    levels = sources.withColumn("weight", weight).withColumn("level", level)
    uncapped_target = F.coalesce(F.max("level").over(full_frame), F.lit(0.0)) * F.col(
        "weight"
    )
    return levels.select(
        "source", "source_size", F.least(cap, uncapped_target).alias("target")
    )


def _find_cutoff_slices(slice_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full epoch count, cutoff slice and remaining budget for that slice."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("size")
    slice_offsets = slice_stats.select(
        F.col("source").alias("owner"), "slice", preceding_size.alias("before")
    )
    remaining_budget = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    cutoff_slice = F.coalesce(
        F.max(F.when(remaining_budget > 0, F.col("slice"))), F.min("slice")
    )
    return (
        targets.withColumn("epochs", epochs)
        .join(slice_offsets, F.col("source").eqNullSafe(F.col("owner")))
        .filter((remaining_budget > 0) | (F.col("before") == 0))
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            cutoff_slice.alias("last_slice"),
            F.min(remaining_budget).alias("last_budget"),
        )
    )
