"""Tests for disk usage during training when the vector tables are too large to broadcast."""

import tempfile
import time

import numpy as np
import pyarrow as pa
import pytest
from shelfspark.operators.least_squares import RatingBlocks, aggregate_rating_pairs
from shelfspark.sources.folders import (
    join_path,
    list_names,
    get_shared_root,
    get_path_size,
)
from tests import helpers

RATINGS = [(u, b, 1.0 + u * b % 5) for u in range(150) for b in range(u % 2, 120, 2)]
NO_BROADCAST_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class DiskUsageTracker:
    """Track scratch tables and shuffle files created since initialisation and still on disk."""

    def __init__(self, spark):
        self._spark = spark
        self._root = join_path(get_shared_root(spark), "shelfspark")
        self._old = {
            *list_names(spark, self._root),
            *helpers.get_shuffle_file_sizes(spark),
        }

    def scratch_columns(self):
        names = set(list_names(self._spark, self._root)) - self._old
        paths = [
            join_path(self._root, name) for name in names if name.startswith("scratch")
        ]
        return [
            column
            for path in paths
            for column in self._spark.read.parquet(path).columns
        ]

    def shuffled_bytes(self):
        # Spark removes shuffle files in the background.
        time.sleep(0.5)
        file_sizes = helpers.get_shuffle_file_sizes(self._spark)
        return sum(size for path, size in file_sizes.items() if path not in self._old)


@pytest.fixture
def disk_before(spark, monkeypatch):
    """Disable vector broadcasts and snapshot disk usage before each call to a given function."""
    tracker = DiskUsageTracker(spark)

    def spy_on(target, name):
        original, snapshots = getattr(target, name), []

        def wrapper(*args, **kwargs):
            snapshots.append((tracker.scratch_columns(), tracker.shuffled_bytes()))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return snapshots

    with helpers.settings(spark, {"spark.shelfspark.broadcastBytes": 0}):
        yield spy_on


def test_rating_blocks_are_stored_compactly(spark):
    columns = "id % 500 AS user_id", "pmod(xxhash64(id), 4000) AS book_id"
    ratings = spark.range(100_000).selectExpr(
        *columns, "1D + pmod(hash(id), 5) AS rating"
    )
    with RatingBlocks(aggregate_rating_pairs(ratings), "user_id") as blocks:
        blocks.store()
        assert (
            sum(get_path_size(spark, file) for file in blocks.packed.inputFiles())
            < 350_000
        )
