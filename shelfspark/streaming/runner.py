"""Run streaming queries over the available data or on a recurring trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfspark.settings import preferring
from shelfspark.sources.folders import join_path, materialise, scratch_scope
from shelfspark.sources.outputs import OutputFolder

# Keep state on disk rather than on the heap, unless the session config overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
POLL_SECONDS = 5

_start_lock = threading.Lock()


class StreamRunner:
    """Runs streaming queries, checkpointing under an output folder so that a rerun resumes.

    Args:
        every: A trigger interval such as '1 minute'; the query then runs until it is stopped.
            If omitted, the query processes all available data and terminates.
    """

    def __init__(self, out: OutputFolder, every: str | None = None):
        self.out = out
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `handler` with each micro-batch and its id; the last is replayed after a crash.

        The batch is materialised first, so it can be reused and joined with adaptive execution.
        """
        spark = self.out.spark

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                handler(materialise(batch, spark), batch_id)

        _await_all([self._start(name, stream.writeStream.foreachBatch(process_batch))])

    def append(self, **streams: DataFrame) -> None:
        """Append each stream to the Parquet table of the same name, using Spark's file sink."""
        queries = []
        for name, stream in streams.items():
            writer = stream.writeStream.format("parquet").option(
                "path", join_path(self.out.path, name)
            )
            queries.append(self._start(name, writer))
        _await_all(queries)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_path = join_path(self.out.path, "_checkpoints", name)
        # A query copies the session config when it starts.
        with _start_lock, preferring(self.out.spark, STATE_STORE_DEFAULTS):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**self._trigger)
                .start()
            )


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; if one fails or the wait is interrupted, stop the others."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
