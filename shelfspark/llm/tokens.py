"""Encode full documents as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfspark.kernels.arrays import flatten_lists, list_sizes, to_ragged_lists
from shelfspark.llm.texts import iter_text_slices, utf8_bytes

ENCODE_BYTES = 2 * 1024 * 1024
REMEMBERED_BYTES = 24 * 1024 * 1024
STRINGS_PER_CALL = 256
WORDS_PER_LINE = 64
SPACE = 0x20
BYTE_LEVEL_SPACE = "Ġ"
TRAILING_MARKS = b"!#$%&)*,.:;?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
SPACING_PROBE = "It's  one of the 1 000 ways,\n \n in \xa0 a line - e.g. naïve ΟΔΟΣ 語 "


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, by default `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer so that executors do not need a copy of its file."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast((tokenizer.to_str(), {}))


def get_worker_encoder(tokenizer_bc: Broadcast, end_id: int) -> DocumentEncoder:
    """Return this Python worker's encoder for a broadcast tokenizer.

    It is stored in the worker's copy of the broadcast, so later tasks reuse its word cache.
    """
    tokenizer_json, encoders = tokenizer_bc.value
    if end_id not in encoders:
        encoders[end_id] = DocumentEncoder(tokenizer_json, end_id)
    return encoders[end_id]


class DocumentEncoder:
    """Encodes texts, caching the token ids of each distinct word.

    Texts are split before each space followed by a visible character, and between a letter and
    trailing punctuation. Byte-level and word-level BPE tokens never span these boundaries, so the
    ids match those of the full text. If splitting changes the encoding of `SPACING_PROBE` or of
    an added token, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        self.uses = np.zeros(0, dtype=np.float32)
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([SPACING_PROBE, *added])
        pretokenized_ids = flatten_lists(self._recall(_pretokenize(probe)[0]))
        self.by_word = np.array_equal(
            pretokenized_ids, flatten_lists(self._tokenize(probe))
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded batch slices, each with the token ids and counts of its `text`."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], ENCODE_BYTES):
                yield batch[row_slice], *self.encode(batch["text"][row_slice])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending `end_id` to each text."""
        if self.by_word:
            words, word_offsets = _pretokenize(texts)
            id_lists = self._recall(words)
        else:
            id_lists = self._tokenize(texts)
            word_offsets = np.arange(len(texts) + 1)
        offsets = np.append(0, np.cumsum(list_sizes(id_lists)))[word_offsets]
        return (
            np.insert(flatten_lists(id_lists), offsets[1:], self.end_id),
            np.diff(offsets) + 1,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, tokenizing only cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self._forget_rare_words()
        encoded = pc.dictionary_encode(words)
        distinct_words = encoded.dictionary
        # The extra last element is a dummy slot for cached words that are not in this batch.
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cached_codes = pc.index_in(self.known_words, distinct_words).fill_null(-1)
        cache_indices[np.asarray(cached_codes)] = np.arange(len(self.known_words))
        is_cache_miss = cache_indices[:-1] < 0
        is_alpha = np.asarray(pc.match_substring_regex(distinct_words, r"^ \pL+$"))
        for mask, tokenize in (
            (is_alpha, self._tokenize_in_lines),
            (~is_alpha, self._tokenize),
        ):
            new_codes = np.flatnonzero(is_cache_miss & mask)
            cache_indices[new_codes] = len(self.known_words) + np.arange(len(new_codes))
            new_words = distinct_words.take(new_codes)
            self.known_words = pa.concat_arrays([self.known_words, new_words])
            self.known_ids = pa.concat_arrays([self.known_ids, tokenize(new_words)])
        self.uses = np.pad(self.uses, (0, len(self.known_words) - len(self.uses)))
        self.uses[cache_indices[:-1]] += 1
        return self.known_ids.take(cache_indices[:-1]).take(encoded.indices)

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used half of the cache and halve the remaining use counts."""
        keep = np.argsort(self.uses, kind="stable")[(len(self.uses) + 1) // 2 :]
        self.known_words, self.known_ids = self.known_words.take(
            keep
        ), self.known_ids.take(keep)
        self.uses = self.uses[keep] / 2

    def _tokenize_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Tokenize alphabetic words in concatenated batches, which halves the cost.

        The ids are split back per word on the end-of-word suffix, if any, or on the leading space.
        """
        starts = np.append(np.arange(0, len(words), WORDS_PER_LINE), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(starts, words), pa.scalar("", words.type)
        )
        ids = flatten_lists(self._tokenize(lines))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        is_boundary = np.bincount(ids) > 0
        for token_id in np.flatnonzero(is_boundary).tolist():
            token = self.tokenizer.id_to_token(token_id)
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token[0] == BYTE_LEVEL_SPACE
            )
        bounds = np.flatnonzero(is_boundary[ids])
        if len(bounds) != len(words):
            return self._tokenize(words)
        sizes = (
            np.diff(bounds, prepend=-1) if suffix else np.diff(bounds, append=len(ids))
        )
        return to_ragged_lists(ids, sizes)

    def _tokenize(self, strings: pa.Array) -> pa.ListArray:
        id_lists = []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return to_ragged_lists(ids, np.fromiter(map(len, id_lists), np.int64))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words with their leading spaces, and the offsets of each text's words."""
    data, text_offsets = utf8_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[
        spaces[(next_bytes > SPACE) & ~np.isin(next_bytes, WIDE_SPACE_LEADS)]
    ] = True
    candidates = np.flatnonzero((data > SPACE) & (data <= max(TRAILING_MARKS)))
    follows_letter = np.isin(data[candidates - 1], list(string.ascii_letters.encode()))
    is_boundary[
        candidates[follows_letter & np.isin(data[candidates], list(TRAILING_MARKS))]
    ] = True
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, text_offsets)


def compute_checksums(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each segment of `ids` given by `sizes`, as little-endian uint32."""
    values = ids.astype("<u4")
    bounds = pairwise([0, *np.cumsum(sizes).tolist()])
    return np.fromiter(
        (zlib.crc32(values[start:end]) for start, end in bounds), np.int64
    )
