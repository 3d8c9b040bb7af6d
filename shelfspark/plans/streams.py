"""Streaming queries that read tables in the data directory as file streams.

Each query processes the available files and returns its stored result. Rerunning with the same
`out_dir` resumes from the checkpoint. Set `every` to a trigger interval such as '1 minute' to
keep the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.defaults import TOP_K
from shelfspark.ingest.csv_lines import RATINGS, bad_lines, good_rows, lines_of_kind
from shelfspark.operators.factor_model import load_book_vectors, load_serving_model
from shelfspark.sources.folders import join_path
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import FILES_PER_BATCH, read_table, stream_table
from shelfspark.streaming.current_ratings import (
    BookRatingStats,
    CurrentRatings,
    IncrementalUserVectors,
)
from shelfspark.streaming.monitoring import (
    HourlyError,
    ScoredEvents,
    distinct_rating_events,
)
from shelfspark.streaming.online_training import (
    INERTIA,
    WINDOW_HOURS,
    OnlineFactorModel,
)
from shelfspark.streaming.runner import StreamRunner
from shelfspark.streaming.serving import RequestRecommendations


def _read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed", files_per_batch).drop(
        "received_at"
    )


def stream_load_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest ratings CSV lines, quarantining invalid ones without failing the stream.

    Appends to the plain Parquet tables `streamed_ratings` and `streamed_quarantine`.
    """
    out = OutputFolder(spark, out_dir)
    lines = lines_of_kind(
        stream_table(spark, data_dir, "csv_lines", files_per_batch), RATINGS.kind
    )
    valid_df = good_rows(lines, RATINGS)
    invalid_df = bad_lines(lines, RATINGS)
    StreamRunner(out, every).append(
        streamed_ratings=valid_df, streamed_quarantine=invalid_df
    )
    return spark.read.schema(valid_df.schema).parquet(
        join_path(out.path, "streamed_ratings")
    )


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current rating for each user-book pair, handling out-of-order events.

    Upserts into `current_ratings`.
    """
    out = OutputFolder(spark, out_dir)
    table = CurrentRatings(out["current_ratings"])
    events = _read_feed_stream(spark, data_dir, files_per_batch)
    StreamRunner(out, every).for_each_batch("current_ratings", events, table.update)
    return table.read()


def stream_book_rating_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count and mean of current ratings for each book.

    Upserts into `book_totals`.
    """
    out = OutputFolder(spark, out_dir)
    table = BookRatingStats(out, read_table(spark, data_dir, "books"))
    events = _read_feed_stream(spark, data_dir, files_per_batch)
    StreamRunner(out, every).for_each_batch("book_totals", events, table.update)
    return table.read()


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate rating events and score them with the saved model.

    Appends to `scored_events`.
    """
    out = OutputFolder(spark, out_dir)
    table = ScoredEvents(
        out["scored_events"], load_serving_model(spark, data_dir, model_dir)
    )
    events = distinct_rating_events(_read_feed_stream(spark, data_dir, files_per_batch))
    StreamRunner(out, every).for_each_batch("scored_events", events, table.update)
    return table.read()


def stream_hourly_model_error(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the saved model's hourly coverage and error to help decide when to retrain.

    Upserts into `hourly_error`.
    """
    out = OutputFolder(spark, out_dir)
    table = HourlyError(
        out["hourly_error"], load_serving_model(spark, data_dir, model_dir)
    )
    events = distinct_rating_events(_read_feed_stream(spark, data_dir, files_per_batch))
    StreamRunner(out, every).for_each_batch("hourly_error", events, table.update)
    return table.read()


def stream_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Recommend the top `k` books by predicted rating for the user in each incoming request.

    Appends to `answers`.
    """
    out = OutputFolder(spark, out_dir)
    model = load_serving_model(spark, data_dir, model_dir)
    books = read_table(spark, data_dir, "books")
    table = RequestRecommendations(out["answers"], model, books, k)
    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    StreamRunner(out, every).for_each_batch("answers", requests, table.update)
    return table.read()


def stream_fold_in_users(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refit each active user's vector to their ratings in the feed, keeping book vectors fixed.

    Upserts into `fresh_user_vectors`.
    """
    out = OutputFolder(spark, out_dir)
    table = IncrementalUserVectors(out, load_book_vectors(spark, data_dir, model_dir))
    events = _read_feed_stream(spark, data_dir, files_per_batch)
    StreamRunner(out, every).for_each_batch("fresh_users", events, table.update)
    return table.read()


def stream_online_factor_training(
    spark: SparkSession,
    data_dir: str,
    *,
    inertia: float = INERTIA,
    window_hours: int = WINDOW_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally train the saved user and book vectors on the feed, including unseen IDs.

    Upserts into `online_user_vectors` and `online_book_vectors`. Returns the full model with
    columns `side`, `id`, `n_events` and `features`.
    """
    out = OutputFolder(spark, out_dir)
    model = OnlineFactorModel(
        out, load_serving_model(spark, data_dir, model_dir), inertia, window_hours
    )
    events = distinct_rating_events(_read_feed_stream(spark, data_dir, files_per_batch))
    StreamRunner(out, every).for_each_batch("online_factors", events, model.update)
    return model.read().stacked()
