"""Document-level text statistics used as features by the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.texts import (
    flatten_non_empty_parts,
    iter_text_slices,
    utf8_bytes,
    split_words,
)

# Characters are classified by their UTF-8 lead byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "punctuation": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = (
    "n_characters",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_word_pair_share",
    "top_word_pair_share",
    "n_lines",
    "mean_line_length",
    "finished_line_share",
    "distinct_line_share",
    "top_line_share",
)
SHORT_WORD, LONG_WORD = 3, 15


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Ratios and means over zero items are 0."""
    blocks = [np.empty((0, len(STATISTICS)))]
    for row_slice in iter_text_slices(texts):
        chunk = texts[row_slice]
        blocks.append(
            np.column_stack(
                [
                    *_character_statistics(chunk),
                    *_word_statistics(chunk),
                    *_line_statistics(chunk),
                ]
            )
        )
    return np.concatenate(blocks)


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, dtype=np.uint8)
    for class_id, class_bytes in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = utf8_bytes(texts)
    bins = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)[
        :, :-1
    ]
    totals = counts.sum(axis=1)
    return [totals, *(counts.T / np.maximum(totals, 1))]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    row_ids, words = split_words(texts)
    codes = np.asarray(words.indices, dtype=np.int64)
    lengths = np.asarray(pc.utf8_length(words.dictionary))
    has_no_letters = ~np.asarray(pc.match_substring_regex(words.dictionary, r"\pL"))
    features = (lengths, lengths <= SHORT_WORD, lengths >= LONG_WORD, has_no_letters)
    is_same_row = row_ids[1:] == row_ids[:-1]
    bigram_codes = codes[:-1] * len(words.dictionary) + codes[1:]
    return [
        *_count_and_means(
            row_ids, [feature[codes] for feature in features], len(texts)
        ),
        *_repetition_statistics(row_ids, codes, len(texts)),
        *_repetition_statistics(
            row_ids[1:][is_same_row], bigram_codes[is_same_row], len(texts)
        ),
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    row_ids, lines = flatten_non_empty_parts(pc.split_pattern(texts, "\n"))
    codes = np.asarray(lines.indices, dtype=np.int64)
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.dictionary), -1
    )
    features = (
        pc.utf8_length(lines.dictionary),
        pc.match_substring_regex(last_chars, '[.!?"。]'),
    )
    return [
        *_count_and_means(
            row_ids, [np.asarray(x)[codes] for x in features], len(texts)
        ),
        *_repetition_statistics(row_ids, codes, len(texts)),
    ]


def _count_and_means(
    row_ids: np.ndarray, features: list[np.ndarray], n_rows: int
) -> list[np.ndarray]:
    counts = np.bincount(row_ids, minlength=n_rows)
    return [
        counts,
        *(np.bincount(row_ids, x, n_rows) / np.maximum(counts, 1) for x in features),
    ]


def _repetition_statistics(
    row_ids: np.ndarray, codes: np.ndarray, n_rows: int
) -> list[np.ndarray]:
    """Return each row's distinct-item ratio and the relative frequency of its most common item."""
    n_codes = codes.max(initial=0) + 1
    keys, counts = np.unique(row_ids * n_codes + codes, return_counts=True)
    max_counts = np.zeros(n_rows, dtype=np.int64)
    np.maximum.at(max_counts, keys // n_codes, counts)
    totals = np.maximum(np.bincount(row_ids, minlength=n_rows), 1)
    return [
        np.bincount(keys // n_codes, minlength=n_rows) / totals,
        max_counts / totals,
    ]
