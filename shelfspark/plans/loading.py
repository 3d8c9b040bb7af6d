"""Ingest CSV data from the `csv_lines` table in `data_dir`, or from the files at `csv_path`.

Loads into the same `out_dir` are incremental: previously loaded files are skipped. Each loader
returns the rows of its input batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.ingest import csv_headers, csv_lines
from shelfspark.ingest.csv_files import Delivery, read_delivery
from shelfspark.ingest.csv_lines import BOOK_TAGS, BOOKS, RATINGS, TAGS, LineFormat
from shelfspark.ingest.deliveries import load_new_files
from shelfspark.operators import catalogue
from shelfspark.operators.joins import lookup
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table


def _read_input_lines(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    csv_path: str | None,
    out: OutputFolder,
) -> Delivery:
    """Return the numbered lines for `kind`; for files on disk, also write the file id mapping."""
    if csv_path is None:
        lines = csv_lines.lines_of_kind(read_table(spark, data_dir, "csv_lines"), kind)
        files = lines.select("file_id").distinct()
        return Delivery(
            lines, files.selectExpr("*", "concat('csv_lines:', file_id) AS path")
        )
    batch = read_delivery(spark, csv_path)
    return batch._replace(files=out[f"{kind}_files"].publish(batch.files))


def _load_valid_lines(
    spark: SparkSession,
    data_dir: str,
    line_format: LineFormat,
    csv_path: str | None,
    out_dir: str | None,
    replace: bool,
) -> DataFrame:
    out = OutputFolder(spark, out_dir)
    batch = _read_input_lines(spark, data_dir, line_format.kind, csv_path, out)
    out[f"{line_format.kind}_quarantine"].publish(
        csv_lines.bad_lines(batch.lines, line_format)
    )
    valid_rows = csv_lines.good_rows(batch.lines, line_format)
    return load_new_files(out[line_format.table], batch, valid_rows, replace)


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load headerless ratings files, rejecting an entire file if any line is malformed.

    Writes `ratings`, and `ratings_refused_files` with each rejected file's first malformed line.
    """
    out = OutputFolder(spark, out_dir)
    batch = _read_input_lines(spark, data_dir, RATINGS.kind, csv_path, out)
    rejected = csv_lines.first_bad_lines(csv_lines.bad_lines(batch.lines, RATINGS))
    rejected = out["ratings_refused_files"].publish(rejected)
    accepted = lookup(batch.lines, rejected.select("file_id"), "file_id", "anti")
    return load_new_files(
        out["ratings"], batch, csv_lines.good_rows(accepted, RATINGS), replace
    )


def ratings_bad_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """List each malformed ratings line with its first validation error, so files can be fixed.

    Writes `ratings_quarantine`.
    """
    out = OutputFolder(spark, out_dir)
    lines = _read_input_lines(spark, data_dir, RATINGS.kind, csv_path, out).lines
    return out["ratings_quarantine"].publish(csv_lines.bad_lines(lines, RATINGS))


def load_ratings_with_header(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load ratings files, mapping columns by header name.

    Writes `ratings`, `ratings_with_header_quarantine`, and `ratings_headers`, whose `refusal`
    column records why a file was rejected.
    """
    out = OutputFolder(spark, out_dir)
    batch = _read_input_lines(spark, data_dir, csv_headers.TABLE_KIND, csv_path, out)
    headers = out["ratings_headers"].publish(
        csv_headers.parse_file_headers(batch.lines)
    )
    parsed = csv_headers.parse_lines(batch.lines, headers)
    invalid_rows = parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )
    out[f"{csv_headers.TABLE_KIND}_quarantine"].publish(invalid_rows)
    valid_rows = parsed.filter("reason IS NULL").drop("line", "reason")
    return load_new_files(out["ratings"], batch, valid_rows, replace)


def infer_rating_file_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Infer column names, types and completeness for each ratings file that has a header."""
    batch = _read_input_lines(
        spark, data_dir, csv_headers.TABLE_KIND, csv_path, OutputFolder(spark, out_dir)
    )
    return csv_headers.infer_schemas(batch.lines)


def load_books_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load catalogue files, handling quoted fields, and return the ids, authors and titles.

    Writes all 23 columns to `books` and malformed lines to `books_quarantine`.
    """
    return _load_valid_lines(spark, data_dir, BOOKS, csv_path, out_dir, replace).select(
        "file_id", "line_no", "book_id", "ext_id", "authors", "original_title", "title"
    )


def load_tags_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load tag lookup files; a quoted name may contain commas and quotes.

    Writes `tag_names` and `tags_quarantine`.
    """
    return _load_valid_lines(spark, data_dir, TAGS, csv_path, out_dir, replace)


def load_book_tags_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load the mapping from external book ids to tags; an invalid count becomes null.

    Writes `book_tags` and `book_tags_quarantine`.
    """
    return _load_valid_lines(spark, data_dir, BOOK_TAGS, csv_path, out_dir, replace)


def upsert_book_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert catalogue files into the title lookup table, using the last input line per book.

    The lookup table is `book_titles`, which is initialised from `books` on the first run.
    """
    out = OutputFolder(spark, out_dir)
    titles_table = out["book_titles"]
    existing = titles_table.read_or_publish(
        lambda: catalogue.build_title_lookup(read_table(spark, data_dir, "books"))
    )
    updates = (
        csv_lines.good_rows(
            _read_input_lines(spark, data_dir, BOOKS.kind, csv_path, out).lines, BOOKS
        )
        .groupBy("book_id")
        .agg(
            F.expr(
                "max(struct(file_id, line_no, original_title)).original_title AS title"
            )
        )
    )
    return titles_table.publish(catalogue.upsert_titles(existing, updates))
