"""Idempotent Parquet sinks that write once per micro-batch and skip replayed batches.

Once enough versions accumulate, a write also compacts the latest ones, starting from the oldest
that is no larger than all later versions combined. A row is thus rewritten about once each time
the table doubles in size, and a read opens few folders regardless of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import point_read
from shelfspark.sources.folders import get_path_size
from shelfspark.sources.outputs import Version, VersionedFolder
from shelfspark.sources.tables import create_small_df

# Label prefix for a compacted version, followed by the first batch id that it covers.
SINCE = "since"
VERSIONS_BEFORE_MERGING = 16


class BatchLog:
    """The commit log of a streaming table, with versions numbered by batch id.

    The table snapshot for a committed batch is immutable. The writer caches its last two
    snapshots, so it only lists the folder's commits at startup and not for consecutive batches.
    """

    def __init__(self, store: VersionedFolder, schema: str):
        self._store = store
        self._schema = schema
        self._recent: dict[int, list[Version]] = {}

    def has(self, batch_id: int) -> bool:
        """Return whether this batch is already committed; raise if the table is ahead of it."""
        if batch_id - 1 == max(self._recent, default=None):
            return False
        latest = self._store.latest()
        if latest and latest.number > batch_id:
            path = self._store.path
            raise RuntimeError(
                f"{path} is ahead of its stream, whose checkpoint may be lost"
            )
        return latest is not None and latest.number == batch_id

    def live(self, as_of: int | None = None) -> list[Version]:
        """List the versions not superseded by compaction as of a batch, oldest first."""
        if as_of in self._recent:
            return self._recent[as_of]
        live_versions: list[Version] = []
        for version in reversed(self._store.versions()):
            if as_of is None or version.number <= as_of:
                live_versions.insert(0, version)
                as_of = _get_first_batch_id(version) - 1
        return live_versions

    def worth_merging(self, batch_id: int) -> list[Version]:
        """Return the latest live versions that should be compacted into this batch."""
        live_versions = self.live(batch_id - 1)
        if len(live_versions) < VERSIONS_BEFORE_MERGING:
            return []
        sizes = [
            get_path_size(self._store.spark, version.path) for version in live_versions
        ]
        candidate_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        return live_versions[min(candidate_indices, default=len(live_versions)) :]

    def write(self, batch_id: int, df: DataFrame, compacted: Sequence[Version]) -> None:
        """Commit a batch's rows, superseding the latest live versions given in `compacted`."""
        previous = self.live(batch_id - 1)
        label = f"{SINCE}{_get_first_batch_id(compacted[0])}" if compacted else ""
        with self._store.new_version(batch_id, label) as folder:
            df.write.parquet(folder)
        retained = previous[: len(previous) - len(compacted)]
        self._recent = {
            batch_id - 1: previous,
            batch_id: [*retained, Version(batch_id, folder, label)],
        }

    def read(self, versions: Sequence[Version]) -> DataFrame:
        """Return all rows in the given versions."""
        spark = self._store.spark
        if not versions:
            return create_small_df(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )


class AppendTable:
    """An append-only table containing the rows of every batch."""

    def __init__(self, store: VersionedFolder, schema: str):
        self._log = BatchLog(store, schema)

    def append(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if self._log.has(batch_id):
            return
        df = build_df()
        if to_compact := self._log.worth_merging(batch_id):
            df = self._log.read(to_compact).unionByName(df).hint("rebalance")
        self._log.write(batch_id, df, to_compact)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._log.read(self._log.live())


class UpsertTable:
    """A table with one row per key, whose upsert cost scales with batch size, not table size.

    Each batch is written sorted by key, so a lookup of a few keys skips most files and pages.

    Args:
        newest: Ordering columns that select the latest row per key; defaults to batch order.
    """

    def __init__(
        self,
        store: VersionedFolder,
        schema: str,
        key: Sequence[str],
        newest: Sequence[str] = (),
    ):
        self._log = BatchLog(store, f"{schema}, _batch bigint")
        self._key = list(key)
        self._newest = [*newest, "_batch"]

    def upsert(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Upsert a batch's rows, which must be unique by key, unless it is already committed."""
        if self._log.has(batch_id):
            return
        df = build_df().withColumn("_batch", F.lit(batch_id).cast("bigint"))
        if to_compact := self._log.worth_merging(batch_id):
            df = self._winners(self._log.read(to_compact).unionByName(df))
        self._log.write(batch_id, df.orderBy(*self._key), to_compact)

    def read(
        self, *, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the table snapshot after batch `as_of`, or the latest snapshot by default.

        Args:
            keys: Distinct values of the leading key columns, used to filter rows before merging.
        """
        live_versions = self._log.live(as_of)
        df = self._log.read(live_versions)
        if keys is not None:
            df = point_read(df, keys)
        return (self._winners(df) if len(live_versions) > 1 else df).drop("_batch")

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [column for column in df.columns if column not in self._key]
        latest_row = F.max_by(F.struct(*value_columns), F.struct(*self._newest)).alias(
            "_winner"
        )
        deduplicated = (
            df.groupBy(*self._key).agg(latest_row).select(*self._key, "_winner.*")
        )
        return deduplicated.select(*df.columns)


def _get_first_batch_id(version: Version) -> int:
    is_compacted = version.label.startswith(SINCE)
    return int(version.label.removeprefix(SINCE)) if is_compacted else version.number
