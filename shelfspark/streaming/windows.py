"""Buffer streaming events until their event-time window closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.outputs import Version, VersionedFolder

WINDOW_ORIGIN = "timestamp_ntz'0001-01-01'"


class EventWindows:
    """Buffers the latest tumbling window until an event from a later window closes it.

    Late events are assigned to the open window, so none are dropped. Each batch writes only
    its own buffered events, as a version labelled with their window id.
    """

    def __init__(self, store: VersionedFolder, window_hours: int):
        self._store = store
        self._window = F.expr(
            f"timestampdiff(HOUR, {WINDOW_ORIGIN}, rated_at) DIV {window_hours:d}"
        )

    def closed_by(self, events: DataFrame, batch_id: int) -> list[DataFrame]:
        """Return the events of each window that a batch closes, in order, even on a replay."""
        buffered_versions = self._open_versions(batch_id)
        open_id = int(buffered_versions[0].label) if buffered_versions else 0
        events = events.withColumn("window", F.greatest(self._window, F.lit(open_id)))
        window_ids = {
            window_id for (window_id,) in events.select("window").distinct().collect()
        }
        *closed_ids, latest_id = sorted(
            window_ids | {open_id} if buffered_versions else window_ids
        ) or [open_id]
        if all(version.number != batch_id for version in self._store.versions()):
            with self._store.new_version(batch_id, str(latest_id)) as folder:
                events.filter(F.col("window") == latest_id).write.parquet(folder)
        if closed_ids and buffered_versions:
            events = events.unionByName(self._read(buffered_versions))
        return [events.filter(F.col("window") == window_id) for window_id in closed_ids]

    def held(self) -> list[DataFrame]:
        """Return the buffered events of the open window, if there is one."""
        versions = self._open_versions(float("inf"))
        return [self._read(versions)] if versions else []

    def _open_versions(self, before_batch: float) -> list[Version]:
        versions = [
            version
            for version in self._store.versions()
            if version.number < before_batch
        ]
        return [version for version in versions if version.label == versions[-1].label]

    def _read(self, versions: list[Version]) -> DataFrame:
        return self._store.spark.read.parquet(*(version.path for version in versions))
