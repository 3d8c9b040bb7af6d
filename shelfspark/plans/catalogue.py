"""Queries on book titles and tags. Titles come from the `original_title` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.ratings import STARS
from shelfspark.functions.vectors import cosine_similarity, norm
from shelfspark.operators import catalogue
from shelfspark.operators.joins import filter_by_keys
from shelfspark.operators.ratings import count_ratings_by_star, filter_valid_ratings
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table, read_tables


def identified_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue rows with a non-null id, which a factor model can recommend."""
    return catalogue.select_books_with_id(read_table(spark, data_dir, "books"))


def titled_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue rows with a non-null id and title, which can be displayed in a cluster."""
    return catalogue.select_books_with_title(read_table(spark, data_dir, "books"))


def book_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from book id to title."""
    return catalogue.build_title_lookup(read_table(spark, data_dir, "books"))


def requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title of each requested book that exists in the catalogue."""
    books, requests = read_tables(spark, data_dir, "books", "score_requests")
    return catalogue.build_title_lookup(filter_by_keys(books, requests, "book_id"))


def book_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tag name to each book-tag row, or null if there is no match."""
    book_tags, tag_names = read_tables(spark, data_dir, "book_tags", "tag_names")
    return catalogue.with_tag_names(book_tags.select("ext_id", "tag_id"), tag_names)


def book_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the tag ids for each external book id into a sorted array."""
    tag_lists = catalogue.collect_tag_ids(read_table(spark, data_dir, "book_tags"))
    return tag_lists.selectExpr("*", "bigint(size(tag_ids)) AS n_tags")


def tagged_books(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Add tag names to each book that has a title, joining on the external id.

    Writes `tagged_books`.
    """
    tables = read_tables(spark, data_dir, "books", "book_tags", "tag_names")
    return OutputFolder(spark, out_dir)["tagged_books"].publish(
        catalogue.tagged_books(*tables)
    )


def tagged_book_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags and vector of each book that has both a title and a saved vector."""
    tables = read_tables(spark, data_dir, "books", "book_tags", "tag_names")
    vectors = read_table(spark, data_dir, "book_vectors")
    return catalogue.tagged_books(*tables).join(vectors, "book_id")


def requested_book_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested book's vector with its norm and cosine self-similarity."""
    requests, vectors, books = read_tables(
        spark, data_dir, "score_requests", "book_vectors", "books"
    )
    return catalogue.with_titles(
        filter_by_keys(vectors, requests, "book_id"), books
    ).withColumns(
        {
            "norm": norm("features"),
            "self_similarity": cosine_similarity("features", "features"),
        }
    )


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the book title to each rating row, or null if there is no match."""
    ratings, books = read_tables(spark, data_dir, "ratings", "books")
    return catalogue.with_titles(ratings, books).select(*ratings.columns, "title")


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate ids that would break title and tag lookups."""
    tables = read_tables(spark, data_dir, "ratings", "books", "book_tags", "tag_names")
    return catalogue.find_lookup_problems(*tables)


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each catalogue book's star counts from the ratings, ignoring stored aggregates."""
    ratings, books = read_tables(spark, data_dir, "ratings", "books")
    count_columns = [f"ratings_{suffix}" for suffix in (*STARS, "count")]
    return (
        catalogue.build_title_lookup(books)
        .join(count_ratings_by_star(ratings), "book_id", "left")
        .fillna(0, count_columns)
    )


def tag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readers who have rated a book under each tag."""
    ratings, books, book_tags, tag_names = read_tables(
        spark, data_dir, "ratings", "books", "book_tags", "tag_names"
    )
    reach = catalogue.compute_tag_reach(filter_valid_ratings(ratings), books, book_tags)
    reach_with_names = reach.join(
        catalogue.build_tag_lookup(tag_names), "tag_id", "left"
    )
    return reach_with_names.select("tag_id", "tag_name", "n_books", "n_readers")
