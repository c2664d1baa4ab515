"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    dictionary_encode_words,
    get_lengths,
    run_starts,
    splitmix64,
    spans,
)

SIGNATURE_SCHEMA = "n_shingles bigint, buckets array<bigint>, sketch array<bigint>, parity array<bigint>"
_SHINGLES_PER_BATCH = 512
_WORDS_PER_BATCH = 1 << 17


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap with two to four bits per shingle, packed into 64-bit words.

    Each shingle flips one bit, so shared shingles cancel out when two bitmaps are XORed.
    """
    n_bits = 64 << (len(shingles) // 32).bit_length()
    flip_counts = np.bincount(
        (shingles >> 32).astype(np.int64) & n_bits - 1, minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def symmetric_difference_lower_bound(
    parities: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the size of the symmetric difference of each row pair's shingle sets.

    The bound is the Hamming distance between their parity bitmaps, after XOR-folding the longer to the shorter's width.
    """
    words = parities.flatten().to_numpy().view(np.uint64)
    widths = get_lengths(parities)
    offsets = lengths_to_offsets(widths)
    width_keys = widths[left] << 32 | widths[right]
    distances = np.empty(len(left), np.int64)

    def xor_fold(rows: np.ndarray, width: int) -> np.ndarray:
        bitmaps = np.lib.stride_tricks.sliding_window_view(words, widths[rows[0]])[
            offsets[rows]
        ]
        return (
            bitmaps
            if bitmaps.shape[1] == width
            else np.bitwise_xor.reduce(bitmaps.reshape(len(rows), -1, width), axis=1)
        )

    for width_key in np.unique(width_keys).tolist():
        pair_indices, (min_width, max_width) = np.flatnonzero(
            width_keys == width_key
        ), sorted(divmod(width_key, 1 << 32))
        for batch in np.array_split(
            pair_indices,
            min(
                math.ceil(len(pair_indices) * max_width / _WORDS_PER_BATCH),
                len(pair_indices),
            ),
        ):
            diff_bits = xor_fold(left[batch], min_width) ^ xor_fold(
                right[batch], min_width
            )
            distances[batch] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` permutations over shingles of ``shingle_words`` words.

    The minima in each band determine an LSH bucket, and texts that share a bucket are candidate pairs. The
    sketch keeps only the low ``bits`` of each minimum, packed into one plane of 64-bit words per bit. With
    the defaults, a pair with Jaccard similarity 0.8 shares no bucket with probability about 1 in 8 million.
    """

    shingle_words: int = 5
    bands: int = 40
    rows: int = 5
    bits: int = 2

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text has one shingle, an empty text none."""
        hashes, codes, offsets = dictionary_encode_words(texts)
        word_hashes = np.append(hashes[codes], np.zeros(self.shingle_words, np.uint64))
        lengths = np.diff(offsets)
        shingle_counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = spans(offsets[:-1], shingle_counts)
        text_lengths = np.repeat(lengths, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = splitmix64(
                shingles + word_hashes[starts + i] * (text_lengths > i)
            )
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in pairwise([0, *shingle_counts.cumsum().tolist()])
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so that its low bits are independent."""
        multipliers = (
            splitmix64(np.arange(1, self.n_minima + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minima = np.full((len(shingle_sets), self.n_minima), 0xFFFFFFFF, np.uint32)
        for set_minima, shingles in zip(minima, shingle_sets, strict=True):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                np.minimum(
                    set_minima,
                    (
                        values[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                    ).min(axis=0),
                    out=set_minima,
                )
        return splitmix64(minima.astype(np.uint64) << 32 | multipliers)

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``SIGNATURE_SCHEMA`` columns for each text."""
        shingle_sets = self.shingle_sets(texts)
        minima = self._minima(shingle_sets)
        buckets = minima.reshape(len(shingle_sets), self.bands, self.rows).sum(axis=2)
        low_bytes = np.pad(minima.astype(np.uint8), [(0, 0), (0, -self.n_minima % 64)])
        sketches = np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        )
        matrices = (matrix.view(np.int64) for matrix in (buckets, sketches))
        list_columns = [
            to_list_array(
                matrix.ravel(), np.arange(len(shingle_sets) + 1) * matrix.shape[1]
            )
            for matrix in matrices
        ]
        parities = list(map(_parity_bitmap, shingle_sets))
        list_columns.append(
            to_list_array(
                np.concatenate(parities), lengths_to_offsets(list(map(len, parities)))
            )
        )
        return [pa.array(map(len, shingle_sets), pa.int64()), *list_columns]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between corresponding sketches in ``left`` and ``right``.

        A popcount gives the number of minima that differ in any stored bit, and the resulting match
        rate is corrected for random collisions.
        """
        bit_planes = np.hsplit((left ^ right).view(np.uint64), self.bits)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes)).sum(axis=1)
        return self._corrected(1 - n_mismatches / self.n_minima)

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(
        self, similarity: float, max_false_negative_rate: float = 1e-8
    ) -> float:
        """Return the estimate that pairs with this similarity fall below with probability at most ``max_false_negative_rate``."""
        mismatch_prob = (1 - similarity) * (1 - 0.5**self.bits)
        n = self.n_minima
        tail_prob = 0.0
        for n_mismatches in range(n, 0, -1):
            tail_prob += (
                math.comb(n, n_mismatches)
                * mismatch_prob**n_mismatches
                * (1 - mismatch_prob) ** (n - n_mismatches)
            )
            if tail_prob > max_false_negative_rate:
                return self._corrected(1 - n_mismatches / n)
        return 1.0
