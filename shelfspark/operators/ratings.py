"""Filter, count, split and update ratings.

A valid rating has non-null user and book ids and a finite value. Duplicate rows count separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfspark.defaults import SPLIT_SEED, TOP_K
from shelfspark.functions.ratings import (
    STARS,
    has_both_ids,
    is_finite,
    is_valid_rating,
    assign_split,
)
from shelfspark.operators.joins import find_hot_keys, lookup, lookup_all, with_salt
from shelfspark.operators.ranking import top_per_group
from shelfspark.sizing import plan_layout
from shelfspark.sources.folders import materialise

PAIR = ("user_id", "book_id")
MIN_RATINGS_PER_TASK = 50_000


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return only the valid ratings."""
    return ratings.filter(is_valid_rating())


def preview(ratings: DataFrame, n_rows: int = 1) -> DataFrame:
    """Return the first valid ratings sorted by user, book and value, regardless of partitioning."""
    return filter_valid_ratings(ratings).orderBy(*PAIR, "rating").limit(n_rows)


def add_split_column(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a `split` column ('train' or 'test') that is the same for all rows of a pair."""
    return ratings.withColumn("split", assign_split(*PAIR, seed=seed))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets according to the `split` column."""
    return df.filter("split = 'train'"), df.filter("split = 'test'")


def count_ratings_by_key(ratings: DataFrame, key: str) -> DataFrame:
    """Count valid ratings per non-null key as `n_ratings`, which may be 0."""
    keyed_ratings = ratings.filter(f"{key} IS NOT NULL")
    return keyed_ratings.groupBy(key).agg(
        F.count_if(is_valid_rating()).alias("n_ratings")
    )


def get_top_rated_books(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank each user's k highest valid ratings, breaking ties by lowest book id."""
    top_rated = top_per_group(
        filter_valid_ratings(ratings), "user_id", [F.desc("rating"), "book_id"], k
    )
    return top_rated.select("user_id", "rank", "book_id", "rating")


def get_favourite_books(ratings: DataFrame, eligible_books: DataFrame) -> DataFrame:
    """Return each user's highest-rated eligible book as `favourite_id`."""
    eligible = lookup(
        filter_valid_ratings(ratings),
        eligible_books.select("book_id"),
        "book_id",
        "semi",
    )
    return get_top_rated_books(eligible, 1).selectExpr(
        "user_id", "book_id AS favourite_id"
    )


def count_ratings_by_star(ratings: DataFrame) -> DataFrame:
    """Return each book's counts `ratings_1` to `ratings_5`, total count and average rating.

    Values other than whole stars from 1 to 5 are ignored.
    """
    return (
        ratings.filter(has_both_ids())
        .filter(f"rating IN {STARS}")
        .groupBy("book_id")
        .agg(
            *(
                F.expr(f"count_if(rating = {stars}) AS ratings_{stars}")
                for stars in STARS
            ),
            F.expr("count(*) AS ratings_count"),
            F.expr("avg(rating) AS average_rating"),
        )
    )


def _repartition_by_pair(ratings: DataFrame) -> DataFrame:
    """Repartition valid ratings by pair into partitions of bounded size.

    Each output row represents `n` identical ratings. Pairs are nearly unique, so map-side
    aggregation would hold a task's entire input in memory. Duplicates are pre-aggregated, with
    salting to spread them across tasks, only if there is a hot pair.
    """
    valid_ratings = filter_valid_ratings(ratings).select(*PAIR, "rating")
    n_tasks = plan_layout(
        ratings.sparkSession, ratings.count(), MIN_RATINGS_PER_TASK
    ).blocks
    hot_keys = find_hot_keys(valid_ratings, list(PAIR))
    if hot_keys is None:
        return valid_ratings.repartition(n_tasks, *PAIR).selectExpr("*", "1L AS n")
    salted = with_salt(valid_ratings, list(PAIR), hot_keys).repartition(
        n_tasks, *PAIR, "_salt"
    )
    partial_counts = (
        salted.groupBy(*salted.columns).agg(F.expr("count(*) AS n")).drop("_salt")
    )
    return partial_counts.repartition(n_tasks, *PAIR)


def get_distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-book pairs that have a valid rating."""
    return _repartition_by_pair(ratings).select(*PAIR).distinct()


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return summary statistics for pairs that have more than one valid rating."""
    return (
        _repartition_by_pair(ratings)
        .groupBy(*PAIR)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("count(DISTINCT rating) AS n_values"),
            F.expr("min(rating) AS min_rating"),
            F.expr("max(rating) AS max_rating"),
        )
        .filter("n_rows > 1")
    )


def _group_by_side_and_id(pairs: DataFrame) -> GroupedData:
    """Unpivot user and book ids and group by `side` and `id`, so both sides share one shuffle."""
    unpivot_expr = "stack(2, 'user', user_id, 'book', book_id) AS (side, id)"
    return pairs.selectExpr("*", unpivot_expr).groupBy("side", "id")


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return a single-row summary of the size, density and skew of the user-book matrix."""
    rating_stats = ratings.select(
        F.when(is_valid_rating(), F.col("rating")).alias("rating")
    ).selectExpr(
        "count(*) AS n_rows",
        "count(rating) AS n_usable",
        "avg(rating) AS mean_rating",
        "IF(count(rating) = 1, 0D, var_samp(rating)) AS rating_variance",
    )
    pairs = _repartition_by_pair(ratings).groupBy(*PAIR).agg(F.expr("sum(n) AS n"))
    id_counts = _group_by_side_and_id(pairs).agg(
        F.expr("sum(n) AS n"), F.expr("count(*) AS n_pairs")
    )
    shape_stats = id_counts.selectExpr(
        "count_if(side = 'user') AS n_users",
        "count_if(side = 'book') AS n_books",
        "coalesce(sum(n_pairs) FILTER (WHERE side = 'user'), 0) AS n_pairs",
        "max(n) FILTER (WHERE side = 'user') AS max_user_rows",
        "max(n) FILTER (WHERE side = 'book') AS max_book_rows",
    )
    stats = rating_stats.unionByName(shape_stats, allowMissingColumns=True)
    return stats.selectExpr(
        *(f"max({name}) AS {name}" for name in stats.columns)
    ).selectExpr(
        "n_rows",
        "n_usable",
        "n_users",
        "n_books",
        "n_pairs",
        "try_divide(n_pairs, double(n_users) * n_books) AS density",
        "mean_rating",
        "rating_variance",
        "max_user_rows",
        "max_book_rows",
    )


def compute_split_sizes(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Count rows, users and books in 'all', 'train' and 'test'.

    `n_cold` counts cold-start rows, which cannot be scored because their user or book is missing
    from the training set.
    """
    pair_counts = (
        filter_valid_ratings(ratings).groupBy(*PAIR).agg(F.expr("count(*) AS n"))
    )
    pairs = materialise(add_split_column(pair_counts, seed))
    id_counts = materialise(
        _group_by_side_and_id(pairs).agg(
            F.expr("sum(IF(split = 'train', n, 0)) AS n_train"),
            F.expr("sum(IF(split = 'test', n, 0)) AS n_test"),
        )
    )
    cold_ids = id_counts.filter("n_train = 0")
    cold_users = cold_ids.filter("side = 'user'").selectExpr(
        "id AS user_id", "true AS cold_user"
    )
    cold_books = cold_ids.filter("side = 'book'").selectExpr(
        "id AS book_id", "true AS cold_book"
    )
    _, test = split_train_test(pairs)
    flagged = lookup_all(
        test, [(cold_users, "user_id"), (cold_books, "book_id")], "left"
    )
    cold_counts = flagged.filter("cold_user OR cold_book").selectExpr("n AS n_cold")

    def build_split_expr(split: str, n_rows: str, n_cold: str) -> str:
        return f"""struct(
            '{split}' AS split,
            coalesce(sum(IF(side = 'user', {n_rows}, 0)), 0) AS n_rows,
            count_if(side = 'user' AND {n_rows} > 0) AS n_users,
            count_if(side = 'book' AND {n_rows} > 0) AS n_books,
            coalesce(sum({n_cold}), 0) AS n_cold)"""

    split_exprs = [
        build_split_expr("all", "n_train + n_test", "n_cold"),
        build_split_expr("train", "n_train", "0"),
        build_split_expr("test", "n_test", "n_cold"),
    ]
    counts = id_counts.unionByName(cold_counts, allowMissingColumns=True)
    return counts.selectExpr(f"array({', '.join(split_exprs)}) AS sets").selectExpr(
        "inline(sets)"
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each pair's latest event by `rated_at`, breaking ties by highest `event_id`."""
    return (
        events.filter(has_both_ids())
        .groupBy(*PAIR)
        .agg(F.expr("max(struct(rated_at, event_id, rating)) AS latest"))
        .select(*PAIR, "latest.rating", "latest.event_id", "latest.rated_at")
    )


def apply_events(ratings: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_events` into the valid ratings, keyed by user-book pair.

    An event without a finite rating deletes the pair. The result includes `event_id`, which is
    null for rows with no matching event. The operation is idempotent.
    """
    unchanged = lookup(
        filter_valid_ratings(ratings), latest_events.select(*PAIR), PAIR, "anti"
    )
    upserts = latest_events.filter(is_finite()).select(*PAIR, "rating", "event_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)
