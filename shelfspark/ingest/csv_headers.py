"""Parse ratings CSV files with a header row, ignoring column order and ASCII case.

Inputs have `file_id`, `line_no` and `line` columns. Lines are split on every comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.csv_fields import (
    DECIMAL,
    INTEGER,
    ascii_lower,
    matches,
    optional,
    plain_fields,
)
from shelfspark.ingest.csv_lines import RATINGS
from shelfspark.operators.joins import lookup
from shelfspark.sources.folders import materialise
from shelfspark.sources.schemas import TABLE_COLUMNS

TABLE_KIND = "ratings_with_header"


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, with a `refusal` if a required column is missing or repeated."""
    headers = lines.filter("line_no = 1").selectExpr("file_id", "line AS header")
    reason = F.when(F.col("header").isNull(), "no header")
    for name in TABLE_COLUMNS["ratings"]:
        occurrences = F.expr(f"size(filter(names, name -> name = '{name}'))")
        reason = reason.when(occurrences != 1, f"{name} is not named exactly once")
    return (
        lines.select("file_id")
        .distinct()
        .join(headers, "file_id", "left")
        .withColumn("names", plain_fields(ascii_lower(F.col("header"))))
        .select("file_id", "header", reason.alias("refusal"))
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the rating columns from accepted files, adding a `reason` to malformed lines.

    Empty fields are valid and parse as null.
    """
    layouts = (
        headers.filter("refusal IS NULL")
        .withColumn("names", plain_fields(ascii_lower(F.col("header"))))
        .selectExpr(
            "file_id",
            "size(names) AS n_fields",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in RATINGS.checked
            ),
        )
    )
    reason = F.when(F.expr("size(fields) <> n_fields"), "field_count")
    for name, pattern in RATINGS.checked.items():
        reason = reason.when(
            ~matches(F.expr(f"get(fields, {name}_at)"), optional(pattern)), name
        )
    typed_columns = [
        F.expr(f"try_cast(get(fields, {name}_at) AS {dtype}) AS {name}")
        for name, dtype in TABLE_COLUMNS["ratings"].items()
    ]
    return _split_data_lines(lines, layouts).select(
        *lines.columns, *typed_columns, reason.alias("reason")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each column's narrowest type per file, using lines with the expected field count."""
    headers = lines.filter("line_no = 1").select("file_id", plain_fields(F.col("line")))
    headers = materialise(headers.toDF("file_id", "names"))
    field = F.col("field")
    counts = (
        _split_data_lines(
            lines, headers.selectExpr("file_id", "size(names) AS n_fields")
        )
        .filter("size(fields) = n_fields")
        .selectExpr("file_id", "posexplode(fields) AS (position, field)")
        .groupBy("file_id", "position")
        .agg(
            F.expr("count_if(field <> '') AS n_values"),
            F.expr("count_if(field = '') AS n_empty"),
            F.count_if(matches(field, INTEGER)).alias("n_integers"),
            F.count_if(matches(field, DECIMAL)).alias("n_decimals"),
        )
    )
    inferred_type = """CASE
        WHEN n_values > 0 AND n_integers = n_values THEN 'integer'
        WHEN n_values > 0 AND n_decimals = n_values THEN 'double'
        ELSE 'string' END"""
    return (
        headers.selectExpr("file_id", "posexplode(names) AS (position, column_name)")
        .join(counts, ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position",
            "column_name",
            f"{inferred_type} AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
            "coalesce(n_empty, 0) AS n_empty",
        )
    )


def _split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join non-header lines to their file's layout and split them into `fields`."""
    # The generator blocks predicate pushdown, so filters cannot make Spark repeat the split.
    fields = F.explode(F.array(plain_fields(F.col("line"))))
    return lookup(lines.filter("line_no > 1"), layouts, "file_id").withColumn(
        "fields", fields
    )
