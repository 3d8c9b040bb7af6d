"""Size limits that control broadcasting and partitioning."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CONFIG_KEYS = {
    "broadcast_bytes": "spark.shelfspark.broadcastBytes",
    "block_rows": "spark.shelfspark.blockRows",
    "key_rows": "spark.shelfspark.keyRows",
    "tile_vectors": "spark.shelfspark.tileVectors",
}


@dataclass(frozen=True)
class MemoryLimits:
    """Memory limits that can be overridden in the session config (see `CONFIG_KEYS`).

    Attributes:
        broadcast_bytes: Maximum size of a vector table to broadcast.
        block_rows: Number of rated pairs or training examples a task holds in memory at once.
        key_rows: Row count above which a skewed key is split across multiple tasks.
        tile_vectors: Number of vectors on each side of a similarity search tile.
    """

    broadcast_bytes: int = 128 * 1024 * 1024
    block_rows: int = 500_000
    key_rows: int = 50_000
    tile_vectors: int = 100_000

    @classmethod
    def of(cls, spark: SparkSession) -> MemoryLimits:
        """Read the limits from the session config, using defaults for unset keys."""
        values = {name: spark.conf.get(key, None) for name, key in CONFIG_KEYS.items()}
        return cls(
            **{name: int(value) for name, value in values.items() if value is not None}
        )

    def can_broadcast(self, n_vectors: int, width: int) -> bool:
        """Return whether `n_vectors` vectors and their IDs fit within the broadcast limit."""
        return n_vectors * (width + 1) * 8 <= self.broadcast_bytes


class BlockLayout(NamedTuple):
    """The number of size-limited blocks and of tasks they are evenly distributed across."""

    blocks: int
    tasks: int


def get_max_tasks(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def plan_layout(
    spark: SparkSession, n_rows: int, min_rows_per_task: int
) -> BlockLayout:
    """Choose block and task counts so blocks fit in memory and parallelism suits the row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // min_rows_per_task
    )
    n_blocks = max(
        math.ceil(n_rows / MemoryLimits.of(spark).block_rows), parallelism, 1
    )
    n_tasks = min(n_blocks, get_max_tasks(spark))
    return BlockLayout(math.ceil(n_blocks / n_tasks) * n_tasks, n_tasks)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_join_threshold(spark: SparkSession) -> int:
    """Return `spark.sql.autoBroadcastJoinThreshold`, which is negative if broadcasts are off."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size config value such as `10485760b`, `10m` or `10MB` into bytes."""
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small to use every core."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    max_partition_bytes = _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if estimate_size_bytes(df) >= parallelism * max_partition_bytes:
        return df
    return df.repartition(parallelism, *partition_cols)
