"""Find repeated passages and all their occurrences in a shard of text segments.

A *segment* is a run of consecutive windows from one document, stored as a ``SEGMENT_SCHEMA`` row
with its words, document key and starting word index. Identical windows always have the same
partition key (``route``), so a shard with all rows for its keys can be processed independently.
"""

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from callgauge.llm.tasks import Batches
from callgauge.llm.words import TokenizedTexts, concat_ranges, rolling_hashes

SEGMENT_SCHEMA = "route bigint, id bigint, version bigint, start bigint, words string"

# Small automata fit in the CPU cache and are several times faster to build and run.
_SHARD_ROWS = 512

_CORPUS_ORDER = [(name, "ascending") for name in ("id", "version", "start")]


def deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the earliest copy of each segment, as later copies cannot contain a first occurrence."""
    sorted_segments = segments.sort_by(_CORPUS_ORDER)
    codes = sorted_segments["words"].dictionary_encode().indices.to_numpy()
    return sorted_segments.take(np.unique(codes, return_index=True)[1])


def split_into_shards(batches: Batches) -> Batches:
    """Split segments sorted by ``route`` into small shards, keeping each key in a single shard."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows["route"].to_numpy()
        key_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        split_points = np.union1d(
            key_starts[np.diff(key_starts // _SHARD_ROWS, prepend=-1) > 0],
            key_starts[-1:],
        )
        for start, end in pairwise(split_points):
            yield rows.slice(start, end - start)
        pending = [deduplicate_segments(rows.slice(key_starts[-1]))]
    yield from pending


def find_first_occurrences(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return ``id, version, start, count`` for each run of first-occurrence windows."""
    shard = shard.sort_by(_CORPUS_ORDER)
    words = TokenizedTexts(shard["words"])
    is_first = np.zeros(len(words.codes), bool)
    is_first[words.run_starts(window)] = True

    dup_starts, dup_lengths = _find_later_occurrences(
        words, _find_repeated_passages(words, window)
    )
    is_first[concat_ranges(dup_starts, dup_lengths - window + 1)] = False

    positions = np.flatnonzero(is_first)
    segment_idx = words.owners[positions]
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | (np.diff(segment_idx, prepend=-1) > 0)
    )
    rows = shard.select(["id", "version", "start"]).take(segment_idx[run_starts])
    start = (
        rows["start"].to_numpy()
        + positions[run_starts]
        - words.offsets[segment_idx[run_starts]]
    )
    count = np.diff(run_starts, append=len(positions))
    return pa.record_batch(
        [*rows.columns[:2], start, count], [*rows.column_names, "count"]
    )


def _find_repeated_passages(
    words: TokenizedTexts, window: int
) -> Iterator[tuple[int, int]]:
    """Return the start and end position of each distinct repeated passage.

    A passage is a maximal run of repeated windows that always occur together. Any occurrence of one
    of its windows therefore implies the whole passage, and no window belongs to two passages.
    """
    positions = words.run_starts(window)
    hashes = rolling_hashes(words.hashes, window)[positions]
    _, first_idx, hash_ids, counts = np.unique(hashes, True, True, True)
    repeated_idx = np.flatnonzero(counts[hash_ids] > 1)
    positions = positions[repeated_idx]
    hash_ids = hash_ids[repeated_idx]

    is_adjacent = (np.diff(positions) == 1) & (np.diff(words.owners[positions]) == 0)
    pair_keys = np.where(is_adjacent, hash_ids[:-1] * len(counts) + hash_ids[1:], -1)
    _, pair_ids, pair_counts = np.unique(
        pair_keys, return_inverse=True, return_counts=True
    )
    always_cooccur = pair_counts[pair_ids] == np.maximum(
        counts[hash_ids[:-1]], counts[hash_ids[1:]]
    )
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = ~(is_adjacent & always_cooccur)

    start_idx = np.flatnonzero(is_boundary[:-1])
    end_idx = np.flatnonzero(is_boundary[1:])
    is_first = first_idx[hash_ids[start_idx]] == repeated_idx[start_idx]
    return zip(
        positions[start_idx[is_first]].tolist(),
        (positions[end_idx[is_first]] + window).tolist(),
    )


def _find_later_occurrences(
    words: TokenizedTexts, passages: Iterator[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every occurrence of each passage except the first.

    The automaton matches dictionary-encoded words, so hash collisions cannot cause false matches.
    """
    word_ids = tuple(words.codes.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    lengths = []
    for start, end in passages:
        automaton.add_word(word_ids[start:end], len(lengths))
        lengths.append(end - start)
    automaton.make_automaton()
    matches = list(automaton.iter(word_ids)) if lengths else []

    ends, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    starts = ends + 1 - np.array(lengths, np.int64)[passage_ids]
    same_segment_idx = np.flatnonzero(words.owners[starts] == words.owners[ends])
    dup_idx = np.delete(
        same_segment_idx, np.unique(passage_ids[same_segment_idx], return_index=True)[1]
    )
    return starts[dup_idx], ends[dup_idx] + 1 - starts[dup_idx]
