"""Tables that monitor a saved model on the live rating feed.

Each `update` processes one micro-batch and is idempotent, so batches can be replayed safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.ratings import is_valid_rating, squared_error
from shelfspark.operators.evaluation import score
from shelfspark.operators.factor_model import FactorModel
from shelfspark.sources.outputs import VersionedFolder
from shelfspark.streaming.sinks import AppendTable, UpsertTable

HOUR_COLUMNS = ("rated_on", "rated_hour")


def distinct_rating_events(feed: DataFrame) -> DataFrame:
    """Filter a stream to valid rating events and deduplicate them by event id.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store keeps
    one small entry per event id, evenly partitioned and stored on disk.
    """
    events = feed.filter(is_valid_rating()).select(
        "event_id", "user_id", "book_id", "rating", "rated_at"
    )
    return events.dropDuplicates(["event_id"])


class ScoredEvents:
    """Predictions and errors for the `distinct_rating_events` that the model can score."""

    def __init__(self, store: VersionedFolder, model: FactorModel):
        self._model = model
        self._table = AppendTable(
            store,
            "event_id bigint, user_id bigint, book_id bigint, rating double,"
            " prediction double, squared_error double",
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Append the batch's scored events."""
        self._table.append(
            batch_id, lambda: score(events.drop("rated_at"), self._model)
        )

    def read(self) -> DataFrame:
        """Return all scored events."""
        return self._table.read()


class HourlyError:
    """Model coverage and error on `distinct_rating_events`, aggregated by event-time hour."""

    def __init__(self, store: VersionedFolder, model: FactorModel):
        self._model = model
        self._table = UpsertTable(
            store,
            "rated_on date, rated_hour int, n_events bigint, n_scored bigint,"
            " squared_error double, rmse double",
            key=HOUR_COLUMNS,
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Merge the batch into the hourly aggregates, including arbitrarily late events."""
        events_with_hour = events.selectExpr(
            "date(rated_at) AS rated_on",
            "hour(rated_at) AS rated_hour",
            "user_id",
            "book_id",
            "rating",
        )

        def build_hourly_metrics() -> DataFrame:
            increments = self._model.predict(
                events_with_hour, keep_unknown=True
            ).select(
                *HOUR_COLUMNS,
                F.expr("1L AS n_events"),
                F.expr("IF(prediction IS NULL, 0L, 1L) AS n_scored"),
                squared_error().alias("squared_error"),
            )
            existing = self._table.read(
                as_of=batch_id - 1,
                keys=events_with_hour.select(*HOUR_COLUMNS).distinct(),
            )
            sums = [
                F.sum(name).alias(name)
                for name in increments.columns
                if name not in HOUR_COLUMNS
            ]
            merged = (
                existing.drop("rmse")
                .unionByName(increments)
                .groupBy(*HOUR_COLUMNS)
                .agg(*sums)
            )
            return merged.selectExpr(
                "*", "sqrt(try_divide(squared_error, n_scored)) AS rmse"
            )

        self._table.upsert(batch_id, build_hourly_metrics)

    def read(self) -> DataFrame:
        """Return one row per hour that has events."""
        return self._table.read().drop("squared_error")
