"""Tables of current ratings and derived values, maintained from rating inserts, updates and deletes.

The latest event per user-book pair, including tombstones, is kept in the sink table rather than
the state store. No watermark is needed: late events are always processed and never overwrite
newer ones. Every `update` takes one micro-batch of feed events and is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.defaults import STRONG_REG
from shelfspark.functions.ratings import has_both_ids, is_finite
from shelfspark.operators.catalogue import with_titles
from shelfspark.operators.joins import point_read
from shelfspark.operators.least_squares import fit_side
from shelfspark.operators.ratings import PAIR, get_latest_events
from shelfspark.sources.folders import materialise
from shelfspark.sources.outputs import OutputFolder, VersionedFolder
from shelfspark.sources.schemas import get_table_schema
from shelfspark.streaming.sinks import UpsertTable


def _get_affected_keys(events: DataFrame, *key_cols: str) -> DataFrame:
    return events.filter(has_both_ids()).select(*key_cols).distinct()


class CurrentRatings:
    """The current rating for each user-book pair, based on its latest event."""

    def __init__(self, store: VersionedFolder):
        self._latest = UpsertTable(
            store,
            f"{get_table_schema('ratings')}, event_id bigint, rated_at timestamp_ntz",
            key=PAIR,
            newest=("rated_at", "event_id"),
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the latest event for each user-book pair in the batch."""
        self._latest.upsert(batch_id, lambda: get_latest_events(events))

    def changes(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's rating changelog: `n` is -1 for retractions and 1 for additions."""
        before = materialise(
            self._latest.read(
                as_of=batch_id - 1, keys=_get_affected_keys(events, *PAIR)
            )
        )
        after = get_latest_events(before.unionByName(events.select(*before.columns)))
        retractions = before.selectExpr("book_id", "rating", "-1L AS n")
        additions = after.selectExpr("book_id", "rating", "1L AS n")
        return retractions.unionByName(additions).filter(is_finite())

    def read(
        self, *, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current ratings and their source `event_id`, excluding tombstones."""
        return (
            self._latest.read(as_of=as_of, keys=keys)
            .filter(is_finite())
            .drop("rated_at")
        )


class BookRatingStats:
    """The count and mean of current ratings for each book.

    Each batch retracts the affected pairs' old ratings and adds their new ones. Deltas are applied
    to integer counts per rating value, so updates do not accumulate floating-point error.
    """

    def __init__(self, out: OutputFolder, books: DataFrame):
        self._books = books
        self._ratings = CurrentRatings(out["book_totals_ratings"])
        self._counts = UpsertTable(
            out["book_totals_counts"],
            "book_id bigint, rating double, n bigint",
            key=("book_id", "rating"),
        )
        self._totals = UpsertTable(
            out["book_totals"],
            "book_id bigint, n_ratings bigint, average_rating double",
            key=("book_id",),
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Update the totals for the books affected by the batch."""
        affected_books = _get_affected_keys(events, "book_id")

        def compute_counts() -> DataFrame:
            return (
                self._counts.read(as_of=batch_id - 1, keys=affected_books)
                .unionByName(self._ratings.changes(events, batch_id))
                .groupBy("book_id", "rating")
                .agg(F.expr("sum(n) AS n"))
            )

        def compute_totals() -> DataFrame:
            by_book = self._counts.read(as_of=batch_id, keys=affected_books).groupBy(
                "book_id"
            )
            return by_book.agg(
                F.expr("sum(n) AS n_ratings"),
                F.expr("try_divide(sum(n * rating), sum(n)) AS average_rating"),
            )

        self._ratings.update(events, batch_id)
        self._counts.upsert(batch_id, compute_counts)
        self._totals.upsert(batch_id, compute_totals)

    def read(self) -> DataFrame:
        """Return the totals and titles of books with at least one current rating."""
        return with_titles(self._totals.read().filter("n_ratings > 0"), self._books)


class IncrementalUserVectors:
    """Each user's vector, fitted to their current ratings while the book vectors stay fixed."""

    def __init__(
        self, out: OutputFolder, book_vectors: DataFrame, reg: float = STRONG_REG
    ):
        self._book_vectors = book_vectors
        self._reg = reg
        self._ratings = CurrentRatings(out["fresh_user_ratings"])
        self._vectors = UpsertTable(
            out["fresh_user_vectors"],
            "user_id bigint, n_ratings bigint, features array<double>",
            key=("user_id",),
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Refit the affected users' vectors; users with no remaining ratings get a null vector."""
        affected_users = _get_affected_keys(events, "user_id")

        def refit_user_vectors() -> DataFrame:
            ratings = materialise(
                self._ratings.read(as_of=batch_id, keys=affected_users)
            )
            book_vectors = materialise(
                point_read(self._book_vectors, _get_affected_keys(ratings, "book_id"))
            )
            user_vectors = fit_side(ratings, "user_id", book_vectors, self._reg)
            return affected_users.join(user_vectors, "user_id", "left")

        self._ratings.update(events, batch_id)
        self._vectors.upsert(batch_id, refit_user_vectors)

    def read(self) -> DataFrame:
        """Return `user_id`, `n_ratings` and `features` for users with a fitted vector."""
        return self._vectors.read().filter("n_ratings > 0")
