"""Helpers for text columns and for processing Arrow text batches in size-bounded slices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1024 * 1024


def text_or_empty(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` of text each, never splitting a text."""
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[1]
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_non_empty_parts(
    lists: pa.ListArray,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Flatten split texts into row indices and dictionary-encoded parts, dropping empty parts."""
    parts = pc.list_flatten(lists)
    is_non_empty = pc.greater(pc.binary_length(parts), 0)
    row_ids = np.asarray(
        pc.list_parent_indices(lists).filter(is_non_empty), dtype=np.int64
    )
    return row_ids, pc.dictionary_encode(parts.filter(is_non_empty))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the row indices and words."""
    return flatten_non_empty_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
