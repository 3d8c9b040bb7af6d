"""Serve recommendations from a saved model for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.defaults import TOP_K
from shelfspark.operators.catalogue import with_titles
from shelfspark.operators.factor_model import FactorModel
from shelfspark.operators.joins import lookup
from shelfspark.operators.recommend import Recommender
from shelfspark.sources.folders import materialise
from shelfspark.sources.outputs import VersionedFolder
from shelfspark.streaming.sinks import AppendTable


class RequestRecommendations:
    """Top-k book recommendations for each request's user; the books are indexed only once."""

    def __init__(
        self,
        store: VersionedFolder,
        model: FactorModel,
        books: DataFrame,
        k: int = TOP_K,
    ):
        self._recommender = Recommender(model)
        self._books = books
        self._k = k
        self._table = AppendTable(
            store,
            "request_id bigint, rank int, user_id bigint, book_id bigint,"
            " title string, score double",
        )

    def update(self, requests: DataFrame, batch_id: int) -> None:
        """Append the batch's recommendations, ranking once per distinct user."""

        def build_recommendations() -> DataFrame:
            user_recs = materialise(
                self._recommender.recommend(self._k, users=requests)
            )
            request_recs = lookup(
                requests.select("request_id", "user_id"), user_recs, "user_id"
            )
            return with_titles(request_recs, self._books)

        self._table.append(batch_id, build_recommendations)

    def read(self) -> DataFrame:
        """Return the recommendations for all requests."""
        return self._table.read()
