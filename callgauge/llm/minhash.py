"""Compute shingle sets, MinHash signatures and LSH band buckets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from callgauge.llm.words import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, buckets array<bigint>, signature binary"
)

# Signatures store one byte per minimum (b-bit MinHash; Li and König, 2010), so values can collide.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts with a Jaccard similarity of at least ``threshold``.

    Each text is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing.
    A shorter text has one shingle, and a text without words has none. The band size and signature
    filter are derived from the threshold, so that each has a false negative rate of at most
    ``miss_rate`` for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle, and 0 < threshold <= 1"
            )
        if not 0 < self.n_hashes <= 1024:
            raise ValueError("n_hashes must be between 1 and 1024")

    @cached_property
    def band_rows(self) -> int:
        def miss_probability(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.n_hashes // rows)

        sizes = range(1, self.n_hashes + 1)
        return max(
            (rows for rows in sizes if miss_probability(rows) <= self.miss_rate),
            default=1,
        )

    @cached_property
    def max_mismatches(self) -> int:
        """Maximum number of signature positions in which a similar pair may differ."""
        n = self.n_hashes
        p = (1 - self.threshold) * (1 - _COLLISION_PROBABILITY)
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next((k for k, prob in enumerate(cdf) if prob >= 1 - self.miss_rate), n)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reaches(self, count, total):
        """Check ``count / total >= threshold`` using exact arithmetic, for arrays or columns."""
        numerator, denominator = self._ratio
        return count * denominator >= total * numerator

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that a short text still produces one full shingle.
        starts = words.offsets + pad_width * np.arange(len(texts) + 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        hashes = rolling_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]

        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            hashes[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns. Texts without shingles get no buckets."""
        hashes, offsets = self.shingle_hashes(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        minima = self._minima(hashes, offsets[:-1][sizes > 0])

        bands = rolling_hashes(minima, self.band_rows)[:: self.band_rows]
        buckets = (bands + np.arange(len(bands), dtype=np.uint64)[:, None]).T
        signatures = np.zeros((len(texts), self.n_hashes), np.uint8)
        signatures[sizes > 0] = minima.T.astype(np.uint8)
        return [
            sizes,
            pa.array(digests, pa.binary()),
            to_list_array(buckets.ravel().view(np.int64), (sizes > 0) * len(bands)),
            pa.array(map(bytes, signatures), pa.binary()),
        ]

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the minimum hash of each set, with one row per hash function.

        Uses universal multiply-add-shift hashing (Dietzfelbinger, 1996).
        """
        rng = np.random.default_rng(self.seed)
        coefficients = rng.integers(0, 2**64, (self.n_hashes, 2), np.uint64)
        keys = hashes >> np.uint64(32)
        values = np.empty_like(hashes)
        minima = np.empty((self.n_hashes, len(starts)), np.uint64)
        for row, (multiplier, increment) in zip(minima, coefficients):
            np.multiply(keys, multiplier, out=values)
            values += increment
            np.minimum.reduceat(values, starts, out=row)
        return minima >> np.uint64(32)
