"""Generate and evaluate ranked recommendations from a saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import TOP_K
from shelfspark.operators import evaluation, recommend, reports
from shelfspark.operators.catalogue import with_titles
from shelfspark.operators.factor_model import (
    load_book_vectors,
    load_serving_model,
    load_user_vectors,
)
from shelfspark.operators.ratings import count_ratings_by_key
from shelfspark.operators.recommend import Recommender, as_items, as_queries
from shelfspark.operators.search import Effort, approximate_top
from shelfspark.sources.folders import materialise
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table, read_tables


def _join_titles(df: DataFrame, data_dir: str) -> DataFrame:
    return with_titles(
        df, read_table(df.sparkSession, data_dir, "books"), costly_rows=True
    )


def _find_approx_neighbours(
    vectors: DataFrame, id_col: str, k: int, config: Effort
) -> DataFrame:
    queries = as_queries(vectors, id_col)
    items = as_items(vectors, id_col)
    return approximate_top(
        queries, items, k, cosine=True, exclude_self=True, effort=config
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each user's top `k` books by predicted rating, including already rated books.

    Writes `recommendations`.
    """
    recs = Recommender(load_serving_model(spark, data_dir, model_dir)).recommend(k)
    return OutputFolder(spark, out_dir)["recommendations"].publish(
        _join_titles(recs, data_dir)
    )


def recommend_unread(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, model_dir: str | None = None
) -> DataFrame:
    """Return each user's top `k` books by predicted rating, excluding already rated books."""
    recommender = Recommender(load_serving_model(spark, data_dir, model_dir))
    recs = recommender.recommend(k, unread_in=read_table(spark, data_dir, "ratings"))
    return _join_titles(recs, data_dir)


def similar_books(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    exclude_self: bool = False,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each book's `k` nearest neighbours by cosine similarity.

    Writes `similar_books`.
    """
    vectors = load_book_vectors(spark, data_dir, model_dir)
    neighbours = recommend.similar_books(vectors, k, exclude_self=exclude_self)
    return OutputFolder(spark, out_dir)["similar_books"].publish(
        _join_titles(neighbours, data_dir)
    )


def recommendation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build report lines for each request: title, rating count, prediction and both top-k lists.

    Writes `recommendation_report`.
    """
    requests, ratings, books = read_tables(
        spark, data_dir, "score_requests", "ratings", "books"
    )
    model = load_serving_model(spark, data_dir, model_dir)
    lines = reports.report_lines(
        reports.request_report(requests, ratings, books, model, k)
    )
    return OutputFolder(spark, out_dir)["recommendation_report"].publish(lines)


def rank_to_read(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the unrated books on each user's to-read list by predicted rating."""
    model = load_serving_model(spark, data_dir, model_dir)
    candidates = recommend.open_wishes(
        *read_tables(spark, data_dir, "to_read", "ratings"), model
    )
    return _join_titles(recommend.rank_pairs(candidates, model), data_dir).select(
        "user_id", "book_id", F.col("rank").cast("int"), "title", "prediction"
    )


def because_you_liked(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, model_dir: str | None = None
) -> DataFrame:
    """Recommend unrated books most similar to each user's top-rated book; needs no user vector."""
    vectors = load_book_vectors(spark, data_dir, model_dir)
    recs = recommend.like_favourites(read_table(spark, data_dir, "ratings"), vectors, k)
    return _join_titles(recs, data_dir)


def ranking_quality(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, model_dir: str | None = None
) -> DataFrame:
    """Compute ranking metrics for recommended unrated books, with to-read lists as ground truth."""
    to_read, ratings = read_tables(spark, data_dir, "to_read", "ratings")
    model = load_serving_model(spark, data_dir, model_dir)
    ground_truth = materialise(recommend.open_wishes(to_read, ratings, model))
    recs = Recommender(model).recommend(k, users=ground_truth, unread_in=ratings)
    return evaluation.ranking_metrics(recs, ground_truth, k)


def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, model_dir: str | None = None
) -> DataFrame:
    """Compare each book's recommendation and rating counts to reveal popularity bias."""
    model = load_serving_model(spark, data_dir, model_dir)
    return (
        model.books.select("book_id")
        .join(evaluation.exposure(Recommender(model).recommend(k)), "book_id", "left")
        .join(
            count_ratings_by_key(read_table(spark, data_dir, "ratings"), "book_id"),
            "book_id",
            "left",
        )
        .fillna(0, ["n_lists", "n_first", "n_ratings"])
    )


def recommend_all_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    recall: float = Effort.recall,
    trial_queries: int = Effort.trial_queries,
    training_rounds: int = Effort.training_rounds,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's approximate top `k` books, scoring only a small part of the catalogue."""
    model = load_serving_model(spark, data_dir, model_dir)
    users = as_queries(model.users, "user_id")
    books = as_items(model.books, "book_id")
    recs = approximate_top(
        users, books, k, effort=Effort(recall, trial_queries, training_rounds)
    )
    return recs.toDF("user_id", "rank", "book_id", "score")


def similar_books_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    recall: float = Effort.recall,
    trial_queries: int = Effort.trial_queries,
    training_rounds: int = Effort.training_rounds,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each book's `k` approximate nearest neighbours, avoiding an all-pairs comparison."""
    config = Effort(recall, trial_queries, training_rounds)
    neighbours = _find_approx_neighbours(
        load_book_vectors(spark, data_dir, model_dir), "book_id", k, config
    )
    return neighbours.toDF("query_id", "rank", "book_id", "similarity")


def similar_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    recall: float = Effort.recall,
    trial_queries: int = Effort.trial_queries,
    training_rounds: int = Effort.training_rounds,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each user's `k` approximate nearest neighbours by cosine similarity."""
    config = Effort(recall, trial_queries, training_rounds)
    neighbours = _find_approx_neighbours(
        load_user_vectors(spark, data_dir, model_dir), "user_id", k, config
    )
    return neighbours.toDF("user_id", "rank", "neighbour_id", "similarity")
