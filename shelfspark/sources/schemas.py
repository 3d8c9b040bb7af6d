"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

# Column types by table. For tables also read from headerless CSV, column order matches the file.
TABLE_COLUMNS = {
    "ratings": {"user_id": "bigint", "book_id": "bigint", "rating": "double"},
    "books": {
        "book_id": "bigint",
        "ext_id": "bigint",
        "best_book_id": "bigint",
        "work_id": "bigint",
        "books_count": "int",
        "isbn": "string",
        "isbn13": "string",
        "authors": "string",
        "original_publication_year": "int",
        "original_title": "string",
        "title": "string",
        "language_code": "string",
        "average_rating": "double",
        "ratings_count": "bigint",
        "work_ratings_count": "bigint",
        "work_text_reviews_count": "bigint",
        "ratings_1": "bigint",
        "ratings_2": "bigint",
        "ratings_3": "bigint",
        "ratings_4": "bigint",
        "ratings_5": "bigint",
        "image_url": "string",
        "small_image_url": "string",
    },
    "tag_names": {"tag_id": "bigint", "tag_name": "string"},
    "book_tags": {"ext_id": "bigint", "tag_id": "bigint", "tag_count": "bigint"},
    "to_read": {"user_id": "bigint", "book_id": "bigint"},
    "rating_feed": {
        "event_id": "bigint",
        "user_id": "bigint",
        "book_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "score_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "book_id": "bigint",
    },
    "csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "kind": "string",
        "line": "string",
    },
    "user_vectors": {"user_id": "bigint", "features": "array<double>"},
    "book_vectors": {"book_id": "bigint", "features": "array<double>"},
    "cluster_centres": {"cluster_id": "bigint", "centroid": "array<double>"},
    "network_weights": {
        "layer": "int",
        "unit": "int",
        "weights": "array<double>",
        "bias": "double",
        "activation": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_table_schema(table_name: str) -> str:
    """Return the DDL schema string of an input table."""
    return to_ddl(TABLE_COLUMNS[table_name])
