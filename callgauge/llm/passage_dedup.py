"""Deduplicate passages across a corpus using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Running every document through every shard's
automaton would be quadratic, so text is sent only to the shard that could match it. Each window has
an *anchor* (minimizer), the minimum hash of its shorter word n-grams (Schleimer et al., 2003).
Identical windows have the same anchor, and adjacent windows usually share one, forming a *segment*.

1. Scan all documents and count their anchors. A segment with a unique anchor has no duplicates.
2. Scan the documents again and partition the remaining segments by anchor. Each shard verifies its
   repeated passages, builds an automaton from them and finds their occurrences. Segments with a hot
   (skewed) anchor are partitioned per window, and tasks deduplicate segments before the shuffle.
3. Join the first-occurrence windows back to each document and remove all other windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from callgauge.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    select_keyed_texts,
    row_struct,
)
from callgauge.llm.phrase_automata import (
    SEGMENT_SCHEMA,
    deduplicate_segments,
    find_first_occurrences,
    split_into_shards,
)
from callgauge.llm.tasks import Batches, PassthroughColumns, iter_chunks, map_batches
from callgauge.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_object_array,
    concat_ranges,
    rolling_hashes,
)
from callgauge.sources.scratch import materialize, workspace

# Maximum number of hot anchors to broadcast. Segments of any others are shuffled without being
# split, which gives the same result.
_MAX_HOT_ANCHORS = 2_000_000

_SEGMENTS_PER_BATCH = 20_000
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 20,
    hot_threshold: int = 1000,
    carry: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Remove duplicate passages and return ``text, n_words, n_removed, spans`` for each row.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a smaller id or in the same document. Windows are matched against the
    original input using exact word comparison. ``spans`` holds the zero-based, end-exclusive index
    ranges of the removed words. Whitespace in the remaining text is preserved, so text without
    duplicates is unchanged, and null stays null. Duplicate rows count as one document and all get
    the same result. Null ids sort last.

    An anchor is hot if it has more than ``hot_threshold`` segments; this only affects performance.
    """
    if window < 1 or hot_threshold < 1:
        raise ValueError("window and hot_count must be positive")
    processor = _WindowProcessor(window)
    first_windows_df = _find_first_windows(
        select_keyed_texts(docs_df), processor, hot_threshold
    )
    text_bytes = col("text").cast("string").cast("binary").alias("text")
    keyed_df = docs_df.select(
        document_key(), struct(*carry).alias("carried"), text_bytes
    )
    keyed_df = keyed_df.join(first_windows_df, "doc", "left").select(
        "carried", "runs", "text"
    )
    schema = StructType(
        [keyed_df.schema["carried"], *from_arrow_schema(_RESULT_SCHEMA)]
    )
    deduped_df = map_batches(keyed_df, processor.cut, schema)
    return deduped_df.select(
        "carried.*", col("text").cast("string"), *_RESULT_SCHEMA.names[1:]
    )


def drop_repeated_passages(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Apply :func:`remove_repeated_passages` to ``text``, keeping all input columns.

    Rows whose words are all removed are dropped; rows that had no words are kept. If there is an
    ``n_chars`` column, it is recomputed for the modified rows.
    """
    passthrough = row_struct().withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_passages(docs_df, window, carry=[passthrough])
    row = col("row").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs_df.columns:
        length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    filtered_df = deduped_df.where(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.select(row.alias("row")).select("row.*")


class _Segments(NamedTuple):
    """The anchor, first-word position and window count of each segment in a chunk."""

    anchors: np.ndarray
    places: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on windows of ``size`` words.

    Up to ``size`` consecutive windows are run-length encoded as a single integer, a *run*:
    ``start * size + count - 1``, where ``start`` is the word index of the first window.
    """

    size: int

    RUN = "id bigint, version bigint, run bigint"

    def list_anchors(self, batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            anchors, positions, counts = self._stretches(words)
            doc_keys, starts = _locate_words(chunk, words, positions)
            yield pa.record_batch(
                {"anchor": anchors, **doc_keys, "run": self._as_runs(starts, counts)}
            )

    def route(self, chunk: pa.RecordBatch, hot_anchors: np.ndarray) -> Batches:
        """Yield a chunk's segments with their partition keys, skipping the unique ``runs``."""
        words = TokenizedTexts(chunk["text"])
        unique_runs = chunk["runs"]
        doc_offsets = np.repeat(
            words.offsets[:-1], unique_runs.value_lengths().fill_null(0)
        )
        is_shared = np.ones(len(words.codes), bool)
        is_shared[doc_offsets + unique_runs.flatten().to_numpy() // self.size] = False
        segments = self._stretches(words)
        shared_idx = np.flatnonzero(is_shared[segments.places])
        # Limit the batch size: segments overlap, so a long, repetitive text expands many times over.
        for batch_idx in np.array_split(
            shared_idx, len(shared_idx) // _SEGMENTS_PER_BATCH + 1
        ):
            yield self._spell_out(
                chunk, words, _Segments(*(c[batch_idx] for c in segments)), hot_anchors
            )

    def locate(self, batches: Batches) -> Batches:
        for shard in split_into_shards(batches):
            first_windows = find_first_occurrences(shard, self.size)
            runs = self._as_runs(
                first_windows["start"].to_numpy(), first_windows["count"].to_numpy()
            )
            yield first_windows.select(["id", "version"]).append_column(
                "run", pa.array(runs)
            )

    def cut(self, batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            rows = map(
                self._cut_text,
                to_object_array(chunk["text"]),
                to_object_array(chunk["runs"]),
            )
            result = pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)
            yield result.add_column(0, "carried", chunk["carried"])

    def _spell_out(
        self,
        chunk: pa.RecordBatch,
        words: TokenizedTexts,
        segments: _Segments,
        hot_anchors: np.ndarray,
    ) -> pa.RecordBatch:
        anchors, positions, counts = segments
        is_hot = np.searchsorted(hot_anchors, anchors, "right") > np.searchsorted(
            hot_anchors, anchors
        )
        hot_positions = concat_ranges(positions[is_hot], counts[is_hot])
        window_hashes = rolling_hashes(
            words.hashes[np.arange(self.size)[:, None] + hot_positions], self.size
        )
        partition_keys = np.append(anchors[~is_hot], window_hashes.view(np.int64))
        positions = np.append(positions[~is_hot], hot_positions)
        lengths = (
            np.append(counts[~is_hot], np.ones_like(hot_positions)) + self.size - 1
        )

        word_lists = to_list_array(
            words.distinct.take(words.codes[concat_ranges(positions, lengths)]), lengths
        )
        doc_keys, starts = _locate_words(chunk, words, positions)
        columns = {
            "route": partition_keys,
            **doc_keys,
            "start": starts,
            "words": pc.binary_join(word_lists, " "),
        }
        return deduplicate_segments(pa.record_batch(columns))

    def _as_runs(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return starts * self.size + counts - 1

    def _stretches(self, words: TokenizedTexts) -> _Segments:
        ngram_size = max(self.size * 2 // 5, 1)
        hashes = rolling_hashes(words.hashes, ngram_size)
        min_hashes = hashes.copy()
        for shift in range(1, self.size - ngram_size + 1):
            np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        positions = words.run_starts(self.size)
        anchors = min_hashes[positions]
        # Also start a new segment when the anchor slides out of the window and is replaced by an
        # equal hash, so that a segment never contains two identical windows.
        is_start = np.diff(words.owners[positions], prepend=-1) > 0
        is_start[1:] |= (anchors[1:] != anchors[:-1]) | (hashes[positions] == anchors)[
            :-1
        ]
        start_idx = np.flatnonzero(is_start)
        counts = np.diff(start_idx, append=len(positions))
        return _Segments(
            anchors[start_idx].view(np.int64), positions[start_idx], counts
        )

    def _cut_text(self, text: bytes | None, first_runs: np.ndarray | None) -> tuple:
        in_word = _IS_WORD_BYTE.take(np.frombuffer(b" %b " % (text or b""), np.uint8))
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
        spans = self._repeated_spans(len(word_starts), first_runs)
        if spans:
            byte_offsets = np.append(word_starts, len(text))[np.ravel(spans)].tolist()
            boundaries = iter([0, *byte_offsets, len(text)])
            text = b"".join(
                text[start:end] for start, end in zip(boundaries, boundaries)
            )
        return text, len(word_starts), sum(end - start for start, end in spans), spans

    def _repeated_spans(
        self, n_words: int, first_runs: np.ndarray | None
    ) -> list[tuple[int, int]]:
        """Return the merged word spans of all windows outside the first-occurrence runs."""
        runs = np.zeros(0, np.int64) if first_runs is None else np.sort(first_runs)
        starts, extra_windows = np.divmod(runs, self.size)
        gap_starts = np.concatenate([[0], starts + extra_windows + 1])
        gap_ends = np.concatenate([starts, [n_words - self.size + 1]])
        is_gap = gap_starts < gap_ends
        spans = []
        for start, end in zip(gap_starts[is_gap].tolist(), gap_ends[is_gap].tolist()):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + self.size - 1))
        return spans


def _find_first_windows(
    texts_df: DataFrame, processor: _WindowProcessor, hot_threshold: int
) -> DataFrame:
    """Return ``doc, runs`` with each document's windows that are first occurrences in the corpus."""
    spark = texts_df.sparkSession
    with workspace(spark, "passages") as checkpoint:
        with workspace(spark, "anchors") as checkpoint_anchors:
            anchors_df = checkpoint_anchors(
                _unique_and_hot_anchors(texts_df, processor, hot_threshold)
            )
            hot_df = (
                anchors_df.where("count > 1")
                .sort(desc("count"))
                .limit(_MAX_HOT_ANCHORS)
            )
            hot_anchors_bc = spark.sparkContext.broadcast(
                np.sort(hot_df.select("anchor").toArrow()[0])
            )
            unique_runs_df = checkpoint(
                _group_runs_by_document(anchors_df.where("count = 1"))
            )

        def route_segments(batches: Batches) -> Batches:
            for chunk in iter_chunks(batches):
                yield from processor.route(chunk, hot_anchors_bc.value)

        joined_df = texts_df.join(unique_runs_df, "doc", "left").select(
            "doc", "runs", "text"
        )
        segments_df = map_batches(
            joined_df, route_segments, SEGMENT_SCHEMA
        ).repartition("route")
        shard_runs_df = map_batches(
            segments_df.sortWithinPartitions("route"),
            processor.locate,
            _WindowProcessor.RUN,
        )
        runs = flatten(collect_list("runs")).alias("runs")
        # Checkpoint to the workspace to free the large shuffles before the texts are rewritten.
        runs_df = checkpoint(
            unique_runs_df.union(_group_runs_by_document(shard_runs_df))
            .groupBy("doc")
            .agg(runs)
        )
        return materialize(runs_df, "first-windows")


def _locate_words(
    chunk: pa.RecordBatch, words: TokenizedTexts, positions: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Map chunk positions to document keys (``id``, ``version``) and per-document word indices."""
    doc_idx = words.owners[positions]
    doc_keys = {
        name: chunk["doc"].field(name).take(doc_idx) for name in ("id", "version")
    }
    return doc_keys, positions - words.offsets[doc_idx]


def _unique_and_hot_anchors(
    texts_df: DataFrame, processor: _WindowProcessor, hot_threshold: int
) -> DataFrame:
    """Count segments per anchor and keep only the unique and hot anchors.

    Rows with a ``count`` of 1 identify their single segment; ``anchor`` is set only for the rest.
    """
    is_unique = col("count") == 1
    segment_aggs = (F.min(name).alias(name) for name in ("id", "version", "run"))
    return (
        map_batches(
            texts_df, processor.list_anchors, f"anchor bigint, {_WindowProcessor.RUN}"
        )
        .groupBy("anchor")
        .agg(count("*").alias("count"), *segment_aggs)
        .where(is_unique | (col("count") > hot_threshold))
        .withColumn("anchor", when(~is_unique, col("anchor")))
    )


def _group_runs_by_document(runs_df: DataFrame) -> DataFrame:
    # Repartition first: a document's runs are scattered across tasks, so map-side combine won't help.
    key_cols = ["id", "version"]
    grouped_df = (
        runs_df.repartition(*key_cols)
        .groupBy(key_cols)
        .agg(collect_list("run").alias("runs"))
    )
    return grouped_df.select(struct(key_cols).alias("doc"), "runs")
