"""Whitespace tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded. Null texts are treated as empty.

    Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten()
        self.offsets = split.offsets.to_numpy()
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            self.offsets = counts_to_offsets(is_word)[self.offsets]
        encoded = words.dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = np.diff(self.offsets).astype(np.int64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start positions of all word n-grams that lie within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.bincount(self.owners, values[self.codes], len(self.counts)).astype(
            np.float64
        )


class TokenCache:
    """A cache of token ids per word, stored in flat arrays limited to roughly ``max_bytes``.

    ``tokenize`` maps an array of words to an array of token id lists. Entries are looked up by
    hash, then compared with the stored word to detect collisions.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 << 20
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._places = np.zeros(max_bytes // 8, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def encode(
        self, distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text, given in the :class:`TokenizedTexts` layout."""
        indices = self._find(distinct)
        token_ids = self._ids.take(indices).take(codes)
        return to_list_array(
            token_ids.flatten(), np.diff(token_ids.offsets.to_numpy()[offsets])
        )

    def _find(self, words: pa.Array) -> np.ndarray:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
            self._places[self._places >= half] = 0
        slots = hash_strings(words) % len(self._places)
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        if len(misses):
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._places[slots[misses]] = indices[misses]
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(words.take(misses))]
            )
            self._words = pa.concat_arrays(
                [self._words, words.take(misses).cast(pa.string())]
            )
        return indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_object_array(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``values`` along the first axis."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros_like(values[:num_windows], np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= _MULTIPLIER
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_object_array(strings: pa.Array) -> np.ndarray:
    """Convert to an array of Python strings or bytes; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)
