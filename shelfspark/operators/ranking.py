"""Rank rows within groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.defaults import TOP_K
from shelfspark.sources.folders import materialise

Order = Sequence[Column | str]


def top_per_group(df: DataFrame, group: str, order: Order, k: int = TOP_K) -> DataFrame:
    """Return the top k rows of each non-null group, with a 1-based `rank`.

    Spark applies the limit both before and after the shuffle, so each task emits at most k rows
    of a skewed group. That optimisation is off for very large k, which falls back to `rank_within`.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = rank_within(df.drop("rank"), group, order).filter(f"rank <= {k:d}")
        return top_rows.withColumn("rank", F.col("rank").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", row_number).filter(f"rank <= {k:d}")


def rank_within(
    df: DataFrame, group: str, order: Order, *, size_column: str | None = None
) -> DataFrame:
    """Add a 1-based `rank` within each non-null group, avoiding a single-task sort per group.

    The table is range-partitioned into similarly sized partitions. A row's rank is its row number
    within its group and partition, plus the group's row count in preceding partitions.

    Args:
        size_column: If set, also add the group's row count in a column with this name.
    """
    partitioned = materialise(
        df.repartitionByRange(group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # At most two rows per partition, as only its first and last groups can cross a boundary.
    group_offsets = (
        partitioned.groupBy(group, "_range")
        .agg(F.expr("count(*) AS _here"))
        .selectExpr(
            "*",
            f"sum(_here) OVER (PARTITION BY {group} ORDER BY _range) - _here AS _earlier",
            f"sum(_here) OVER (PARTITION BY {group}) AS _size",
        )
        .filter("_size > _here")
    )
    range_window = Window.partitionBy(group, "_range")
    row_number = F.row_number().over(range_window.orderBy(*order))
    new_columns = [(row_number + F.expr("coalesce(_earlier, 0)")).alias("rank")]
    if size_column:
        new_columns.append(
            F.coalesce("_size", F.count("*").over(range_window)).alias(size_column)
        )
    joined = partitioned.join(F.broadcast(group_offsets), [group, "_range"], "left")
    return joined.select(*df.columns, *new_columns)
