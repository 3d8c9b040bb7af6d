"""Incrementally update user and book vectors from the rating feed between full retrainings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.vectors import dot
from shelfspark.operators.factor_model import FactorModel, join_vectors
from shelfspark.operators.joins import lookup, point_read
from shelfspark.operators.least_squares import OTHER_SIDE, fit_side
from shelfspark.operators.ratings import PAIR
from shelfspark.operators.vector_stats import compute_dimension_stats
from shelfspark.sources.folders import materialise
from shelfspark.sources.outputs import OutputFolder, VersionedFolder
from shelfspark.sources.tables import collect_parameter_rows
from shelfspark.streaming.sinks import UpsertTable
from shelfspark.streaming.windows import EventWindows

# Weight of the L2 penalty on a vector's update, relative to the step's squared errors.
# On the sample feed, values from 10 to 15 predict the later events best.
INERTIA = 12.0
WINDOW_HOURS = 7 * 24


class _FactorStore:
    """User or book vectors, with online updates taking precedence over the saved model."""

    def __init__(self, store: VersionedFolder, saved_vectors: DataFrame, key: str):
        self.key = key
        self._saved = saved_vectors.selectExpr(key, "features AS saved")
        means = sorted(
            collect_parameter_rows(
                compute_dimension_stats(saved_vectors).select("dim", "mean")
            )
        )
        if not means:
            raise ValueError("online training needs a saved model with users and books")
        self.typical = F.expr(f"array({', '.join(f'{row.mean!r}D' for row in means)})")
        self.learned = UpsertTable(
            store, f"{key} bigint, n_events bigint, features array<double>", key=(key,)
        )

    def vectors_for(self, events: DataFrame, as_of: int | None) -> DataFrame:
        """Return vectors for the events' ids as of a batch; new ids get the mean vector."""
        ids = events.select(self.key).distinct()
        saved = point_read(self._saved, ids)
        learned = self.learned.read(as_of=as_of, keys=ids)
        joined = ids.join(saved, self.key, "left").join(learned, self.key, "left")
        return materialise(self._overlaid(joined))

    def all_vectors(self) -> DataFrame:
        """Return the current vector for every saved or learned id."""
        return self._overlaid(self._saved.join(self.learned.read(), self.key, "full"))

    def _overlaid(self, joined: DataFrame) -> DataFrame:
        features = F.coalesce("features", "saved", self.typical).alias("features")
        return joined.select(
            self.key, F.expr("coalesce(n_events, 0) AS n_events"), features
        )


class OnlineFactorModel:
    """A factor model that takes one proximal least-squares step per event-time window.

    Each step updates the window's user vectors, then its book vectors, to reduce its error.
    `inertia` penalises large updates, so one rating has little effect while many can change a
    vector substantially. Saved vectors may be stale: on its first event, each is shrunk towards
    the mean user or book vector by a factor fitted on the whole window. That factor is zero if
    the saved model is still accurate.

    Steps follow event time rather than batches, so an ordered feed produces the same model
    however it is split into files. Only the ids in a window are fitted and written. A retracted
    rating keeps its effect until the next full retraining.
    """

    def __init__(
        self,
        out: OutputFolder,
        saved_model: FactorModel,
        inertia: float = INERTIA,
        window_hours: int = WINDOW_HOURS,
    ):
        self._users = _FactorStore(
            out["online_user_vectors"], saved_model.users, "user_id"
        )
        self._books = _FactorStore(
            out["online_book_vectors"], saved_model.books, "book_id"
        )
        self._windows = EventWindows(out["online_held_events"], window_hours)
        self._inertia = inertia

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process one batch of valid, deduplicated events; replaying a batch has no effect."""
        if closed_windows := self._windows.closed_by(events, batch_id):
            users, books = self._learn(closed_windows, batch_id - 1)
            self._users.learned.upsert(batch_id, lambda: users)
            self._books.learned.upsert(batch_id, lambda: books)

    def read(self) -> FactorModel:
        """Return the full model, with the number of events each id has been trained on.

        Events in the open window are included, but its update is only committed once it closes.
        """
        users = self._users.all_vectors()
        books = self._books.all_vectors()
        if open_windows := self._windows.held():
            updated_users, updated_books = self._learn(open_windows, None)
            users = _upsert_vectors(users, updated_users)
            books = _upsert_vectors(books, updated_books)
        return FactorModel(users, books)

    def _learn(
        self, windows: list[DataFrame], as_of: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Run one training step per window and return the updated user and book vectors."""
        events = reduce(DataFrame.unionByName, windows)
        users, books = (
            side.vectors_for(events, as_of) for side in (self._users, self._books)
        )
        for window in windows:
            users = materialise(
                _upsert_vectors(users, self._step(window, self._users, users, books))
            )
            books = materialise(
                _upsert_vectors(books, self._step(window, self._books, books, users))
            )
        return users, books

    def _step(
        self,
        events: DataFrame,
        side: _FactorStore,
        vectors: DataFrame,
        fixed_vectors: DataFrame,
    ) -> DataFrame:
        """Return one side's `vectors` updated from the events, holding `fixed_vectors` constant."""
        other_key = OTHER_SIDE[side.key]
        vectors_by_key = {
            side.key: vectors.selectExpr(
                side.key, "n_events = 0 AS is_untried", "features"
            ),
            other_key: fixed_vectors.select(other_key, "features"),
        }
        joined = join_vectors(
            events.select(*PAIR, "rating"), *(vectors_by_key[key] for key in PAIR)
        )
        features_col, fixed_col = (
            key.replace("_id", "_features") for key in (side.key, other_key)
        )
        predictions = joined.withColumn("typical", side.typical).withColumns(
            {
                "prediction": dot(features_col, fixed_col),
                "for_typical": dot("typical", fixed_col),
            }
        )
        # For a vector with no online updates yet, `claim` is its prediction minus the mean vector's.
        deviation_sql = "IF(is_untried, prediction - for_typical, 0D) AS claim"
        errors = materialise(
            predictions.selectExpr(*PAIR, "rating - prediction AS error", deviation_sql)
        )
        shrinkage_sql = f"-sum(claim * error) / (sum(claim * claim) + {self._inertia}D)"
        shrinkage = errors.selectExpr(
            f"least(greatest({shrinkage_sql}, 0D), 1D)"
        ).first()[0]

        residuals = errors.selectExpr(*PAIR, f"error + {shrinkage}D * claim AS rating")
        deltas = fit_side(
            residuals, side.key, fixed_vectors, reg=0.0, prior=self._inertia
        )
        shrunk_features_sql = f"zip_with(features, typical, (own, mean) -> own + {shrinkage}D * (mean - own))"
        base_features_sql = f"IF(n_events = 0, {shrunk_features_sql}, features)"
        return (
            vectors.join(deltas.withColumnRenamed("features", "shift"), side.key)
            .withColumn("typical", side.typical)
            .selectExpr(
                side.key,
                "n_events + n_ratings AS n_events",
                f"zip_with({base_features_sql}, shift, (value, change) -> value + change) AS features",
            )
        )


def _upsert_vectors(vectors: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `vectors`, using the first column as the key."""
    key = vectors.columns[0]
    return lookup(vectors, materialise(updates.select(key)), key, "anti").unionByName(
        updates
    )
