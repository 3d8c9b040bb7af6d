"""Idempotent incremental loading of delivered files into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.ingest.csv_files import Delivery
from shelfspark.operators.joins import filter_by_keys
from shelfspark.sources.folders import join_path, exists, materialise
from shelfspark.sources.outputs import ADDITION, VersionedFolder

# The manifest is stored inside each version, so it is committed with the rows. Parquet readers
# skip paths that start with an underscore.
LOADED_FILES = "_loaded/files"


def load_new_files(
    table: VersionedFolder, delivery: Delivery, df: DataFrame, replace: bool = False
) -> DataFrame:
    """Append the rows of `df` from files that are not yet loaded, and return all input rows.

    Files are identified by path and content, so a modified file counts as a new one. With
    `replace`, this delivery replaces the table's contents.
    """
    reader = table.spark.read
    files = (
        delivery.lines.groupBy("file_id")
        .agg(
            F.expr("bit_xor(xxhash64(line_no, line)) AS digest"),
            F.expr("count(*) AS n_lines"),
        )
        .join(delivery.files, "file_id")
    )
    manifests = (
        []
        if replace
        else [join_path(path, LOADED_FILES) for path in table.current_paths()]
    )
    manifests = [path for path in manifests if exists(table.spark, path)]
    if manifests:
        loaded_files = reader.parquet(*manifests)
        files = materialise(
            files.join(loaded_files, ["path", "digest", "n_lines"], "anti")
        )
    with table.new_version(label="" if replace else ADDITION) as version_dir:
        files.write.parquet(join_path(version_dir, LOADED_FILES))
        new_rows = filter_by_keys(df, files, "file_id") if manifests else df
        new_rows.write.mode("append").parquet(version_dir)
    return df if manifests else reader.schema(df.schema).parquet(version_dir)
