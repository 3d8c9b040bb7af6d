"""Book title and tag lookups.

A book has two ids: `book_id` for ratings and vectors, and `ext_id` for tags. Lookup tables are
deduplicated by taking the maximum value per key, so joining to them never duplicates rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import lookup, filter_by_keys
from shelfspark.settings import preferring
from shelfspark.sizing import get_max_tasks
from shelfspark.sources.folders import materialise, materialise_result

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# This many full sketches take 64 MB. By default, Spark falls back to sort-based aggregation
# after 128 keys.
TAGS_PER_TASK = 4096
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2 * TAGS_PER_TASK)
}


def select_books_with_id(
    books: DataFrame, title_column: str = "original_title"
) -> DataFrame:
    """Return `book_id`, `ext_id` and the display `title` for rows with a non-null `book_id`."""
    return books.filter("book_id IS NOT NULL").selectExpr(
        "book_id", "ext_id", f"{title_column} AS title"
    )


def select_books_with_title(books: DataFrame) -> DataFrame:
    """Return the rows from `select_books_with_id` that have a non-null title."""
    return select_books_with_id(books).filter("title IS NOT NULL")


def entries(books: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by `book_id`, returning `ext_id`, `title` and the row count."""
    return (
        select_books_with_id(books)
        .groupBy("book_id")
        .agg(
            F.expr("max(ext_id) AS ext_id"),
            F.expr("max(title) AS title"),
            F.expr("count(*) AS n_rows"),
        )
    )


def build_title_lookup(books: DataFrame) -> DataFrame:
    """Return a lookup table from `book_id` to `title`, which is null for untitled books."""
    return entries(books).select("book_id", "title")


def with_titles(
    df: DataFrame, books: DataFrame, *, costly_rows: bool = False
) -> DataFrame:
    """Add `title` right after `book_id`; unknown and untitled books get null."""
    insert_at = df.columns.index("book_id") + 1
    joined = lookup(
        df, build_title_lookup(books), "book_id", "left", costly_rows=costly_rows
    )
    return joined.select(*df.columns[:insert_at], "title", *df.columns[insert_at:])


def upsert_titles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert titles and report each book's `outcome`. Incoming nulls overwrite existing titles."""
    old = existing.selectExpr("book_id", "title AS old", "true AS is_stored")
    new = incoming.selectExpr("book_id", "title AS new", "true AS is_delivered")
    outcome = """CASE
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN is_delivered AND NOT new <=> old THEN 'updated'
        ELSE 'unchanged' END"""
    return old.join(new, "book_id", "full").selectExpr(
        "book_id", "IF(is_delivered, new, old) AS title", f"{outcome} AS outcome"
    )


def build_tag_lookup(tag_names: DataFrame) -> DataFrame:
    """Return one `tag_name` for each `tag_id` that has a name."""
    named_tags = tag_names.filter("tag_id IS NOT NULL AND tag_name IS NOT NULL")
    return named_tags.groupBy("tag_id").agg(F.expr("max(tag_name) AS tag_name"))


def with_tag_names(df: DataFrame, tag_names: DataFrame, how: str = "left") -> DataFrame:
    """Add `tag_name` right after `tag_id`; `how='inner'` drops tags without a name."""
    insert_at = df.columns.index("tag_id") + 1
    joined = lookup(df, build_tag_lookup(tag_names), "tag_id", how)
    return joined.select(*df.columns[:insert_at], "tag_name", *df.columns[insert_at:])


def count_tag_links(book_tags: DataFrame) -> DataFrame:
    """Count the rows for each non-null (`ext_id`, `tag_id`) pair as `repeats`."""
    valid_links = book_tags.filter("ext_id IS NOT NULL AND tag_id IS NOT NULL")
    return valid_links.groupBy("ext_id", "tag_id").agg(F.expr("count(*) AS repeats"))


def _collect_in_tag_order(
    links: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Collect values per `ext_id` by tag id, expanding duplicate counts only after the shuffle."""
    ordered = (
        f"sort_array(collect_list(struct(tag_id, repeats, {value_column} AS value)))"
    )
    expanded = (
        f"flatten(transform({ordered}, t -> array_repeat(t.value, int(t.repeats))))"
    )
    return links.groupBy("ext_id").agg(F.expr(f"{expanded} AS {output_column}"))


def collect_tag_ids(book_tags: DataFrame) -> DataFrame:
    """Return the `tag_ids` of each `ext_id` in ascending order, including duplicates."""
    return _collect_in_tag_order(count_tag_links(book_tags), "tag_id", "tag_ids")


def with_tags(df: DataFrame, book_tags: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Replace `ext_id` with `tags`: non-null tag names in tag id order, including duplicates."""
    named_links = with_tag_names(
        count_tag_links(filter_by_keys(book_tags, df, "ext_id")), tag_names, "inner"
    )
    tag_lists = materialise(_collect_in_tag_order(named_links, "tag_name", "tags"))
    joined = lookup(df, tag_lists, "ext_id", "left")
    passthrough_columns = [column for column in df.columns if column != "ext_id"]
    return joined.selectExpr(*passthrough_columns, "coalesce(tags, array()) AS tags")


def tagged_books(
    books: DataFrame, book_tags: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Return `book_id`, `title` and `tags` for every book that has a title."""
    titled_books = (
        entries(books).filter("title IS NOT NULL").select("book_id", "title", "ext_id")
    )
    return with_tags(titled_books, book_tags, tag_names)


def compute_tag_reach(
    ratings: DataFrame, books: DataFrame, book_tags: DataFrame
) -> DataFrame:
    """Count each tag's rated books (`n_books`) and estimate their distinct raters (`n_readers`).

    Raters are aggregated into one HyperLogLog sketch per book before tags are joined, so the cost
    scales with ratings plus tag links rather than their product. Each sketch is shuffled with an
    array of tags and merged per tag in memory, which avoids shuffling or sorting it once per link.
    """
    spark = ratings.sparkSession

    def compute_reach() -> DataFrame:
        grouped_tags, n_groups = _collect_tags_by_group(book_tags)
        n_buckets = math.ceil(get_max_tasks(spark) / n_groups)
        partition_id = F.expr(
            f"int(tag_group * {n_buckets} + pmod(xxhash64(ext_id), {n_buckets}))"
        )
        by_tag = (
            grouped_tags.join(
                materialise(_build_reader_sketches(ratings, books)).hint("merge"),
                "ext_id",
            )
            .repartitionById(n_groups * n_buckets, partition_id)
            .selectExpr("explode(tag_ids) AS tag_id", "n_books", "readers")
            .groupBy("tag_id")
            .agg(
                F.expr("sum(n_books) AS n_books"),
                F.expr("hll_sketch_estimate(hll_union_agg(readers)) AS n_readers"),
            )
        )
        with preferring(spark, SKETCH_AGGREGATION_CONF):
            return materialise(by_tag)

    return materialise_result(spark, compute_reach)


def _build_reader_sketches(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Return the rated book count and a HyperLogLog sketch of `readers` for each `ext_id`."""
    by_book = ratings.groupBy("book_id").agg(
        F.expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS readers")
    )
    return (
        by_book.join(entries(books).select("book_id", "ext_id"), "book_id")
        .groupBy("ext_id")
        .agg(F.expr("count(*) AS n_books"), F.expr("hll_union_agg(readers) AS readers"))
    )


def _collect_tags_by_group(book_tags: DataFrame) -> tuple[DataFrame, int]:
    """Hash tags into groups that fit in task memory, and collect them per `ext_id` and group."""
    links = book_tags.filter("ext_id IS NOT NULL AND tag_id IS NOT NULL")
    (n_tags,) = links.select(F.approx_count_distinct("tag_id")).first()
    n_groups = max(math.ceil(n_tags / TAGS_PER_TASK), 1)
    group = F.expr(f"pmod(xxhash64(tag_id), {n_groups}) AS tag_group")
    return (
        links.groupBy("ext_id", group).agg(F.expr("collect_set(tag_id) AS tag_ids")),
        n_groups,
    )


def find_lookup_problems(
    ratings: DataFrame, books: DataFrame, book_tags: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Report missing and duplicate lookup keys as `problem`, `id` and the affected row count."""

    def count_by_key(df: DataFrame, key: str) -> DataFrame:
        return (
            df.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(F.expr("count(*) AS n_rows"))
        )

    def count_unmatched(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return count_by_key(df, key).join(lookup_df.select(key).distinct(), key, "anti")

    tagged = book_tags.select("ext_id").distinct()
    untagged = lookup(entries(books).drop("title"), tagged, "ext_id", "anti")
    problems = {
        "rated_book_unknown": count_unmatched(ratings, books, "book_id"),
        "tagged_book_unknown": count_unmatched(book_tags, books, "ext_id"),
        "tag_without_name": count_unmatched(
            book_tags, tag_names.filter("tag_name IS NOT NULL"), "tag_id"
        ),
        "book_without_tags": untagged.select("book_id", "n_rows"),
        "repeated_book_id": count_by_key(books, "book_id").filter("n_rows > 1"),
        "repeated_tag_id": count_by_key(tag_names, "tag_id").filter("n_rows > 1"),
    }
    labelled = [
        problem_df.toDF("id", "n_rows").selectExpr(f"'{problem}' AS problem", "*")
        for problem, problem_df in problems.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
