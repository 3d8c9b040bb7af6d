"""Queries on the ratings table. A valid rating has non-null ids and a finite value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.defaults import SPLIT_SEED, TOP_K
from shelfspark.operators.catalogue import with_titles
from shelfspark.operators.joins import filter_by_keys
from shelfspark.operators.ratings import (
    PAIR,
    apply_events,
    get_latest_events,
    profile_rating_matrix,
    preview,
    count_ratings_by_key,
    find_duplicate_pairs,
    compute_split_sizes,
    get_top_rated_books,
    filter_valid_ratings,
    add_split_column,
)
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table, read_tables


def preview_ratings(
    spark: SparkSession, data_dir: str, *, n_rows: int = TOP_K
) -> DataFrame:
    """Return the first `n_rows` valid ratings in id order, to spot-check a load."""
    return preview(read_table(spark, data_dir, "ratings"), n_rows)


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-book pair of each valid rating, as input for a scoring system."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings")).select(*PAIR)


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid ratings for each user in `ratings` or `score_requests`."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "score_requests")
    combined = ratings.unionByName(requests.select("user_id"), allowMissingColumns=True)
    return count_ratings_by_key(combined, "user_id")


def requested_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings for the requested users."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "score_requests")
    return filter_by_keys(filter_valid_ratings(ratings), requests, "user_id")


def user_top_rated(spark: SparkSession, data_dir: str, *, k: int = TOP_K) -> DataFrame:
    """List each user's `k` highest ratings with book titles."""
    ratings, books = read_tables(spark, data_dir, "ratings", "books")
    return with_titles(get_top_rated_books(ratings, k), books, costly_rows=True)


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-book pairs, which carry extra weight in training."""
    return find_duplicate_pairs(read_table(spark, data_dir, "ratings"))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size, density and skew of the user-by-book matrix."""
    return profile_rating_matrix(read_table(spark, data_dir, "ratings"))


def ratings_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SPLIT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Split valid ratings deterministically into train and test sets, roughly 80/20.

    Writes `ratings_split`, with the partitions `split=train` and `split=test`.
    """
    ratings = add_split_column(
        filter_valid_ratings(read_table(spark, data_dir, "ratings")), seed
    )
    return OutputFolder(spark, out_dir)["ratings_split"].publish(
        ratings, partition_by=["split"]
    )


def split_counts(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return the sizes and cold-start row counts of the full, train and test sets."""
    return compute_split_sizes(read_table(spark, data_dir, "ratings"), seed)


def merge_feed_into_ratings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the ratings.

    Writes `merged_ratings`: the current `ratings` with the events from all runs applied.
    `applied_events` stores each pair's latest event, so that a late-arriving older event cannot
    overwrite it.
    """
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    out = OutputFolder(spark, out_dir)
    events_table = out["applied_events"]
    if events_table.latest():
        feed = feed.unionByName(events_table.read(), allowMissingColumns=True)
    latest_events = events_table.publish(get_latest_events(feed))
    return out["merged_ratings"].publish(apply_events(ratings, latest_events))
