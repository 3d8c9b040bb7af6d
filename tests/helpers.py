"""Helpers for building test inputs and comparing results."""

import math
import re
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.schemas import TABLE_COLUMNS, get_table_schema
from shelfspark.sources.tables import create_small_df

# Disable broadcasts and partition coalescing, and lower the hot-key threshold to a few rows.
LOW_MEMORY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.shelfspark.broadcastBytes": "0",
    "spark.shelfspark.blockRows": "150",
    "spark.shelfspark.keyRows": "20",
    "spark.shelfspark.tileVectors": "16",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_table_df(spark, table, rows):
    """Create a DataFrame with the schema of an input table."""
    return create_small_df(spark, rows, get_table_schema(table))


def make_vector_df(spark, key, ids, matrix):
    rows = zip(map(int, ids), np.asarray(matrix, dtype=float).tolist())
    return create_small_df(spark, rows, f"{key} bigint, features array<double>")


def book(book_id, ext_id, original_title, authors=None):
    """Create a catalogue row whose edition title differs from the title shown in reports."""
    fields = {
        "book_id": book_id,
        "ext_id": ext_id,
        "original_title": original_title,
        "title": "edition",
        "authors": authors,
    }
    return tuple(fields.get(column) for column in TABLE_COLUMNS["books"])


def write_rows(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(get_table_schema(table)))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, tables):
    for table, rows in tables.items():
        write_rows(Path(folder, f"{table}.parquet"), table, rows)
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_shuffled_columns(df, capsys):
    """Return the input column names of each shuffle in a DataFrame's query plan."""
    df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_shuffle_file_sizes(spark):
    """Return the size of each shuffle file in Spark's local directories."""
    sizes = {}
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    for path in (
        path for folder in local_dirs for path in Path(folder).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def collect_vectors(df, key):
    """Collect a vector DataFrame into a dictionary of NumPy arrays keyed by id."""
    return {row[key]: np.array(row.features) for row in df.collect()}


def collect_sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples, in a deterministic order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        (tuple(row.values()) for row in arrow_table.to_pylist()), key=_row_sort_key
    )


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(expected, dict) and isinstance(actual, dict):
        return _is_close([*actual.items()], [*expected.items()])
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual, data_dir, sql):
    expected = run_sql(data_dir, sql)
    expected_types = from_arrow_schema(expected.schema).simpleString()
    assert actual.schema.simpleString() == expected_types, (
        actual.dtypes,
        expected_types,
    )
    assert_same_rows(actual, expected)


def ridge_fit(rows, fixed_vectors, reg):
    """Fit one ridge regression per id on (id, other id, rating) rows, given the fixed vectors."""
    fitted = {}
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        design = np.array([fixed_vectors[row[1]] for row in key_rows])
        penalty = reg * len(key_rows) * np.eye(design.shape[1])
        rhs = design.T @ [row[2] for row in key_rows]
        fitted[key] = np.linalg.solve(design.T @ design + penalty, rhs)
    return fitted
