"""Shingle sets, parity sketches and join keys for Jaccard similarity joins.

A set is a sorted array of 64-bit shingle hashes. Each shingle flips one bit of the set's sketch,
chosen by the high bits of its hash. Shared shingles cancel when two sketches are XORed, so their
Hamming distance never exceeds the size of the sets' symmetric difference.

A sketch is split into blocks. Sets that differ by d shingles differ in at most d blocks, so they
match in one of any d + 1 (the pigeonhole principle). A block's key is the XOR of the full hashes
that map to it rather than its few sketch bits, which would often collide for unrelated sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.texts import utf8_bytes

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The lowest bits of a key hold its size band.
BAND_MASK = 0x3F
SKETCH_BITS_PER_SHINGLE = 4
# Use more blocks than the pigeonhole principle requires, so a set can skip its frequent keys.
BLOCKS_PER_DIFFERENCE = 1.6
MIN_BLOCKS = 32


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over shingles of `words` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set; too few words give one shingle, or none if blank."""
        rows, hashes = _hash_words(texts)
        padding = self.words - 1
        size = len(rows) + padding * len(texts)
        padded = np.zeros(size + padding, dtype=np.uint64)
        padded[np.arange(len(rows)) + padding * rows] = hashes
        shingles = np.zeros(size, dtype=np.uint64)
        for step in range(self.words):
            shingles = (
                shingles ^ (shingles >> 32) ^ padded[step : step + size]
            ) * HASH_MULTIPLIER
        start = 0
        for n_words in np.bincount(rows, minlength=len(texts)).tolist():
            row_shingles = np.sort(
                shingles[start : start + max(n_words - padding, min(n_words, 1))]
            )
            yield np.concatenate(
                [
                    row_shingles[:1],
                    row_shingles[1:][row_shingles[1:] != row_shingles[:-1]],
                ]
            )
            start += n_words + padding

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of `size` and any similar set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands of a set; a pair is joined in the band of its smaller set."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def leading_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the keys of the fullest blocks, for prefix filtering.

        At most `max_difference` of them are missing from a similar set's leading keys, because all
        sets order their blocks the same way and take the same number of extra keys in a band.
        """
        keys, _ = self._fullest_first(shingles, band)
        n_extra = self.max_difference(2**band) // 4 + 4
        return keys[: self.max_difference(len(shingles)) + n_extra]

    def posting_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return all non-empty blocks' keys, padded with empty ones to `max_difference + 1`."""
        keys, n_nonempty = self._fullest_first(shingles, band)
        return keys[: max(n_nonempty, self.max_difference(len(shingles)) + 1)]

    def _fullest_first(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a set's block keys in a band, fullest first, and the non-empty block count."""
        max_size = 2**band * 100 // self.percent
        n_blocks = (
            int(BLOCKS_PER_DIFFERENCE * self.max_difference(max_size)) + MIN_BLOCKS
        )
        blocks = ((shingles >> 32) * np.uint64(n_blocks) >> 32).astype(np.int64)
        keys = np.arange(n_blocks, dtype=np.uint64) * HASH_MULTIPLIER
        np.bitwise_xor.at(keys, blocks, shingles)
        block_sizes = np.minimum(np.bincount(blocks, minlength=n_blocks), 127).astype(
            np.int8
        )
        band_keys = keys.view(np.int64) & ~BAND_MASK | band
        return band_keys[np.argsort(-block_sizes, kind="stable")], np.count_nonzero(
            block_sizes
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def spanning_links(
        self,
        sets: Sequence[np.ndarray],
        groups: np.ndarray,
        n_probes: int,
        first_target: int,
    ) -> Iterator[tuple[int, int]]:
        """Yield similar pairs that connect different `groups`, merging the groups in place.

        Each of the first `n_probes` sets is checked against the later sets from `first_target` on.
        Only pairs whose sketches are within the Hamming distance bound are compared exactly.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = build_parity_sketches(sets)
        for probe in range(n_probes):
            start = max(probe + 1, first_target)
            targets = start + np.flatnonzero(groups[start:] != groups[probe])
            distances = np.bitwise_count(sketches[targets] ^ sketches[probe]).sum(
                axis=1, dtype=int
            )
            max_distances = (
                (sizes[targets] + sizes[probe])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            candidates = targets[distances <= max_distances]
            while len(candidates):
                target, candidates = candidates[0], candidates[1:]
                if self.holds(sets[probe], sets[target]):
                    yield probe, target
                    groups[groups == groups[target]] = groups[probe]
                    candidates = candidates[groups[candidates] != groups[probe]]


def build_parity_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one sketch per set as a row of 64-bit words, wide enough for the largest set."""
    n_words = max(map(len, sets)) * SKETCH_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros((len(sets), n_words), dtype=np.uint64)
    for sketch, shingles in zip(sketches, sets, strict=True):
        bits = (shingles >> 32) * np.uint64(64 * n_words) >> 32
        np.bitwise_xor.at(
            sketch, (bits >> 6).astype(np.int64), np.uint64(1) << (bits & 63)
        )
    return sketches


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and hash, the sum of the hashes of its 8-byte chunks."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " " * 8, ""
    )
    data, row_offsets = utf8_bytes(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    n_chunks = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(n_chunks) - n_chunks
    chunk_offsets = np.repeat(starts - 8 * first_chunks, n_chunks) + 8 * np.arange(
        n_chunks.sum()
    )
    bytes_left = (np.repeat(ends, n_chunks) - chunk_offsets).view(np.uint64)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_offsets]
    chunks <<= 64 - 8 * np.minimum(bytes_left, 8)
    hashes = np.add.reduceat(_mix_bits(_mix_bits(chunks) + bytes_left), first_chunks)
    return (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, row_offsets))),
        hashes,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> 32
        values *= HASH_MULTIPLIER
    return values ^ (values >> 32)
