"""Parquet storage for a tokenized corpus, optimized for selective reads.

A store is a directory with two tables. `tokens` has one file per shard, sorted by `doc_id` within
and across files, with the token ids in a list column. `shards` has one row per shard with its
starting token offset. It is written last, so its presence marks the store as complete.

Row groups and pages are small and the files include page indexes. A filter on `doc_id` or a range
of token offsets therefore decodes only the pages that contain those documents, and reading counts
or metadata never scans the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.kernels.arrays import flatten_lists, list_sizes, to_ragged_lists
from shelfspark.llm.texts import text_or_empty
from shelfspark.llm.tokens import (
    compute_checksums,
    broadcast_tokenizer,
    get_worker_encoder,
)
from shelfspark.sources.folders import join_path

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = (
    "shard int, n_documents long, shard_tokens long, longest long, shard_start long"
)


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and sizing options for the token files.

    Attributes:
        encoding: `dictionary` bit-packs indices into the distinct token ids; `delta` bit-packs
            differences, which suits vocabularies too large for a dictionary page.
        row_group_bytes: Size of a row group, the unit of work assigned to a read task.
        page_bytes: Size of a page, the unit that a reader can skip using the page index.
        page_rows: Maximum documents per page, which keeps the index on `doc_id` selective.
        compression: Parquet codec.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
    metadata: Sequence[str] = (),
) -> None:
    """Tokenize the full `text` of every row, append `end_id`, and write a new store at `path`.

    Null or empty text is stored as just `end_id`. Null ids sort first. Rows with a duplicate
    `doc_id` are all stored, ordered by a hash of their text. Empty input produces an empty store.
    The `metadata` columns are nested in a struct of that name to avoid column name collisions;
    other columns are ignored. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    columns = [F.col("doc_id").cast("long"), text_or_empty("text").alias("text")]
    if metadata:
        columns.append(F.struct(*metadata).alias("metadata"))
    texts = documents.select(*columns)
    extra_schema = texts.schema[2:]

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids, sizes in get_worker_encoder(
            tokenizer_bc, end_id
        ).encode_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": tokens_written + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "token_ids": to_ragged_lists(ids, sizes),
                    **{name: batch[name] for name in extra_schema.names},
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing: range partitioning samples its input and would tokenize it twice.
    (
        texts.orderBy("doc_id", F.xxhash64("text"))
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            encode_shard,
            StructType([*StructType.fromDDL(TOKENS_SCHEMA), *extra_schema]),
        )
        .write.options(**layout.writer_options())
        .parquet(join_path(path, "tokens"))
    )
    tokens = spark.read.schema(TOKENS_SCHEMA).parquet(join_path(path, "tokens"))
    shard_stats = tokens.groupBy("shard").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("shard_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_stats.withColumn("shard_start", shard_start).write.parquet(
        join_path(path, "shards")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens`, `token_ids` and, if any was stored, `metadata`.

    `start` is the global token offset: the number of tokens in all preceding documents.
    """
    return _read_documents(spark, path, F.lit(True))


def read_token_range(spark: SparkSession, path: str, begin: int, end: int) -> DataFrame:
    """Return the rows of `read_token_store`, trimmed to the token offsets in `[begin, end)`.

    Use this to resume a training run or to read its portion of the corpus. Offsets outside the
    store are ignored, and an empty range returns no rows.
    """
    shard = F.col("shard")
    offset = F.col("shard_offset")
    shard_start = F.col("shard_start")
    in_range = (shard_start < end) & (shard_start + F.col("shard_tokens") > begin)
    # Collect both bounds: Parquet skips pages only when a stored column is compared to a literal.
    lower_bound = F.min(F.struct(shard, begin - shard_start - F.col("longest")))
    upper_bound = F.max(F.struct(shard, end - shard_start))
    low, high = (
        _read_shards(spark, path)
        .filter(in_range)
        .select(lower_bound, upper_bound)
        .first()
    )
    if low is None:
        return _read_documents(spark, path, F.lit(False))
    is_after_low = (shard > low[0]) | ((shard == low[0]) & (offset > low[1]))
    is_before_high = (shard < high[0]) | ((shard == high[0]) & (offset < high[1]))

    start = F.greatest("start", F.lit(begin))
    n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - start
    ids = F.slice(
        "token_ids", (start - F.col("start") + 1).cast("int"), n_tokens.cast("int")
    )
    overlapping = _read_documents(spark, path, is_after_low & is_before_high).filter(
        n_tokens > 0
    )
    return overlapping.withColumns(
        {"start": start, "n_tokens": n_tokens, "token_ids": ids}
    )


def ids_checksum(token_ids: str) -> Column:
    """Return the unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            compute_checksums(flatten_lists(id_lists), list_sizes(id_lists))
        )

    return compute_crc32(token_ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(join_path(path, "shards"))


def _read_documents(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    """Read matching `tokens` rows with global offsets. The broadcast table has one row per file."""
    tokens = spark.read.parquet(join_path(path, "tokens")).filter(predicate)
    payload_columns = tokens.drop("doc_id", "shard", "shard_offset").columns
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    joined = tokens.join(F.broadcast(_read_shards(spark, path)), "shard")
    return joined.select("doc_id", start, *payload_columns)
