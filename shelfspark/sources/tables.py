"""Read input tables from `<name>.parquet` files or directories under a data directory.

If that path does not exist, batch reads fall back to the versioned table under `<name>`, so the
output directory of the CSV loaders can be used as a data directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.folders import join_path, exists, is_file
from shelfspark.sources.outputs import VersionedFolder
from shelfspark.sources.schemas import get_table_schema

FILES_PER_BATCH = 1000
MAX_PARAMETER_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def table_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Resolve table names to input paths, falling back to versioned tables."""
    paths = []
    for name in names:
        if exists(spark, table_path(data_dir, name)):
            paths.append(table_path(data_dir, name))
        elif version_paths := VersionedFolder(
            spark, join_path(data_dir, name)
        ).current_paths():
            paths += version_paths
        else:
            raise FileNotFoundError(f"{data_dir} holds no table named {name}")
    return paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(get_table_schema(name)).parquet(
        *table_paths(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_latest_version(
    spark: SparkSession, data_dir: str, name: str, versioned_dir: str | None
) -> DataFrame:
    """Read a table's latest version from `versioned_dir` if given, otherwise from `data_dir`."""
    if versioned_dir:
        return VersionedFolder(spark, versioned_dir).read()
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(get_table_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters or metrics via Arrow; scans need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_parameter_rows(df: DataFrame) -> list[Row]:
    """Collect a table whose size is fixed by hyperparameters, such as centroids or weights."""
    rows = df.limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"a table of model parameters may have at most {MAX_PARAMETER_ROWS} rows"
        )
    return rows
