"""Skew-aware joins from a large table to lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfspark.sizing import (
    MemoryLimits,
    estimate_size_bytes,
    get_broadcast_join_threshold,
    get_max_tasks,
)
from shelfspark.sources.folders import materialise

# Caps the broadcast list of hot keys. Any other key holds under 1/10,000 of the rows and is
# joined unsalted.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 100

# Limit on keys pushed down to the scan as an IN filter, enabling data skipping on sorted Parquet.
MAX_IN_LIST_KEYS = 2000

# The broadcast threshold is in compressed bytes, so a measured size may exceed it by this factor.
DECOMPRESSION_FACTOR = 8

# Skip measuring a table whose estimated size exceeds the threshold by this factor.
OVERSIZE_FACTOR = 1000

NESTED_TYPES = (ArrayType, MapType, StructType)

Keys = str | Sequence[str]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, avoiding skew from hot keys.

    The lookup table is broadcast if it passes `fits_broadcast`. Otherwise each hot key, including
    null, is salted across several tasks and the matching lookup rows are replicated.

    Args:
        how: 'inner', 'left', 'semi' or 'anti'.
        costly_rows: Materialise `df` before detecting hot keys, so it is not computed twice.
    """
    return lookup_all(df, [(lookup_df, on)], how, costly_rows=costly_rows)


def lookup_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Keys]],
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Join several lookup tables, running shuffle joins first to keep the shuffled rows narrow."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    broadcast_joins, shuffle_joins = [], []
    for lookup_df, on in lookups:
        keys = [on] if isinstance(on, str) else list(on)
        (broadcast_joins if fits_broadcast(lookup_df) else shuffle_joins).append(
            (lookup_df, keys)
        )
    if shuffle_joins and costly_rows:
        df = materialise(df)

    joined = df
    for lookup_df, keys in shuffle_joins:
        joined = _salted_join(joined, lookup_df, keys, how, find_hot_keys(df, keys))
    for lookup_df, keys in broadcast_joins:
        joined = joined.join(F.broadcast(lookup_df), keys, how)
    return joined


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` to `keys_df`, keeping matching rows without duplicating them."""
    return lookup(df, keys_df.select(key).distinct(), key, "semi").select(*df.columns)


def point_read(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match the distinct keys in `keys_df`.

    Small key sets are pushed down as a filter on the first key column, which prunes the scan
    if the table is sorted by that column.
    """
    leading_key = keys_df.columns[0]
    leading_df = keys_df.select(leading_key).distinct().limit(MAX_IN_LIST_KEYS + 1)
    values = [value for (value,) in leading_df.collect() if value is not None]
    if len(values) < MAX_IN_LIST_KEYS:
        df = df.filter(F.col(leading_key).isin(values))
    return lookup(df, keys_df, keys_df.columns, "semi").select(*df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Check the measured size of `df` against the session's broadcast threshold.

    Spark's own estimate uses on-disk size, where strings, arrays and vectors may be heavily
    compressed, so it is only used to rule out tables that are far too large.
    """
    threshold = get_broadcast_join_threshold(df.sparkSession)
    if estimate_size_bytes(df) > OVERSIZE_FACTOR * threshold:
        return False
    row_bytes = sum(
        (_estimate_bytes(df[f.name], f.dataType) for f in df.schema), F.lit(16)
    )
    return (
        df.select(F.sum(row_bytes)).first()[0] or 0
    ) <= DECOMPRESSION_FACTOR * threshold


def _estimate_bytes(value: Column, dtype: DataType) -> Column | int:
    """Estimate a value's size in bytes: an int for fixed-width types, otherwise a Column."""
    if isinstance(dtype, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(dtype, StructType):
        return 8 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    if not isinstance(dtype, ArrayType):
        return 8
    if isinstance(element_bytes := _estimate_bytes(value[0], dtype.elementType), int):
        payload_bytes = element_bytes * F.array_size(value).cast("long")
    else:
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    return 8 + F.coalesce(payload_bytes, F.lit(0))


def find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return hot keys as `_hot_<key>` columns with a salt count, `_salts`, or None if not skewed.

    Counts come from a sample, since a full count of a nearly unique key would shuffle every row.
    The result is collected to the driver so that both sides of a join see the same hot keys.
    """
    spark = df.sparkSession
    max_rows_per_key = MemoryLimits.of(spark).key_rows
    fraction = min(SAMPLES_PER_HOT_KEY / max_rows_per_key, 1.0)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * max_rows_per_key)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *(f"{key} AS _hot_{key}" for key in keys),
            f"least(_salts, {4 * get_max_tasks(spark)}) AS _salts",
        )
    )
    collected = hot_keys.toArrow()
    return spark.createDataFrame(collected, hot_keys.schema) if len(collected) else None


def with_salt(df: DataFrame, keys: list[str], hot_keys: DataFrame | None) -> DataFrame:
    """Add `_salt`, which spreads each hot key's rows across buckets and is 0 for other keys."""
    if hot_keys is None:
        return df.withColumn("_salt", F.lit(0))
    # Nested values are expensive to hash, and Spark rejects those that contain a map.
    scalar_columns = [
        f.name for f in df.schema if not isinstance(f.dataType, NESTED_TYPES)
    ]
    # The partition id spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *scalar_columns), F.col("_salts"))
    joined = _join_hot_keys(df, keys, hot_keys)
    return joined.select(*df.columns, F.coalesce(salt, F.lit(0)).alias("_salt"))


def replicate_per_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Replicate each row once per `_salt` value that `with_salt` can assign to its key."""
    if hot_keys is None:
        return df.withColumn("_salt", F.lit(0))
    exploded_salt = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt")
    return _join_hot_keys(df, keys, hot_keys).select(*df.columns, exploded_salt)


def _join_hot_keys(df: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    join_condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    return df.join(F.broadcast(hot_keys), join_condition, "left")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    if hot_keys is not None:
        lookup_df = replicate_per_salt(lookup_df, keys, hot_keys)
        df = with_salt(df, keys, hot_keys)
        keys = [*keys, "_salt"]
    if estimate_size_bytes(lookup_df) <= get_broadcast_join_threshold(
        lookup_df.sparkSession
    ):
        # Force a sort-merge join: Spark underestimates this table and would auto-broadcast it.
        lookup_df = lookup_df.hint("merge")
    return df.join(lookup_df, keys, how).drop("_salt")
