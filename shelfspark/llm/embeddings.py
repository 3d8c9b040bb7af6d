"""Validation, sampling and batching of embedding tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import to_matrix


class ValidVectors(NamedTuple):
    """The valid rows of an embedding table, with their row count and vector dimension."""

    rows: DataFrame
    count: int
    width: int


def filter_valid_vectors(
    embeddings: DataFrame, *extra_cols: str, width: int | None = None
) -> ValidVectors:
    """Return `vec_id`, `embedding` and `extra_cols` for the rows with a valid embedding.

    A valid row has an id and a non-null, nonzero vector with only finite components. Its dimension
    must equal `width`, which defaults to the most common dimension.
    """
    dim = F.size("embedding")
    valid = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", *extra_cols
    ).filter(_is_valid_embedding())
    if width is not None:
        valid = valid.filter(dim == width)
    dim_counts = valid.groupBy(dim.alias("width")).count()
    width, count = dim_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
    return ValidVectors(valid.filter(dim == width), count, width)


def sample_matrix(df: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample up to `size` distinct vectors by hash, so the result is independent of row order.

    The cutoff is computed from the hashes alone, so only the sampled vectors are shuffled.
    """
    vector_hash = F.xxhash64(F.lit(seed), "embedding")
    lowest_hashes = (
        df.select(vector_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    (cutoff,) = lowest_hashes.select(F.max("draw")).first()
    sampled = df.filter(vector_hash <= F.lit(cutoff)).select("embedding").distinct()
    return to_matrix(sampled.orderBy(vector_hash).limit(size).toArrow()["embedding"])


def iter_matrix_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of up to `max_rows` rows, each with its embeddings as a float64 matrix."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch[start : start + max_rows]
            yield chunk, to_matrix(chunk["embedding"])


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.sort_array("embedding")[0].isNotNull()
    return F.col("vec_id").isNotNull() & F.when(
        max_abs > 0, has_no_nulls & (max_abs < np.inf)
    )
