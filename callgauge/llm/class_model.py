"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into ASCII-lowercased words plus one end token. Exact word counts are stored in
a distributed vocabulary table. Classes come from exchange clustering of *symbols*: each common word
has its own symbol, while unseen words and words too rare to cluster by their own contexts are
bucketed by suffix.
"""

import json
import math
import zlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from callgauge.llm.exchange import BOUNDARY, exchange_classes
from callgauge.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_texts,
    sum_by_key,
    valid_text,
)
from callgauge.llm.words import TokenizedTexts, to_list_array, to_object_array
from callgauge.sources.files import Location
from callgauge.sources.scratch import materialize

_SUFFIX_LENGTH = 3
_CHUNKS_PER_COUNT = 20

# A model is saved as its vocabulary table plus a sidecar file that Parquet readers skip.
_PARAMETERS_FILE = "_parameters.json"
_ARRAY_NAMES = ("classes", "transitions", "symbol_words")


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and counts in descending order; the top ``n_common`` get their own symbols."""

    words: pa.Array
    counts: np.ndarray
    n_common: int
    n_endings: int

    @property
    def n_symbols(self) -> int:
        return 1 + self.n_common + self.n_endings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words outside the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        hashes = [
            zlib.crc32(suffix.encode())
            for suffix in to_object_array(suffixes.dictionary)
        ]
        buckets = (
            np.array(hashes, np.int64)[suffixes.indices.to_numpy()] % self.n_endings
        )
        symbols = 1 + np.where(ranks < self.n_common, ranks, self.n_common + buckets)
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has ``word, count`` for every word in the training texts."""

    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    transitions: np.ndarray
    symbol_words: np.ndarray
    smoothing: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        parameters = json.loads((Location(spark, path) / _PARAMETERS_FILE).read_text())
        vocabulary = spark.read.parquet(path)
        frequent_words = _get_frequent_words(vocabulary, parameters["least_listed"])
        lexicon = Lexicon(
            *frequent_words, parameters["n_common"], parameters["n_endings"]
        )
        arrays = (np.array(parameters[name]) for name in _ARRAY_NAMES)
        return cls(
            vocabulary,
            spark.sparkContext.broadcast(lexicon),
            *arrays,
            parameters["smoothing"]
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. A partially written model cannot be loaded."""
        lexicon = self.lexicon.value
        parameters = {
            "least_listed": int(lexicon.counts.min(initial=np.iinfo(np.int64).max)),
            "n_common": lexicon.n_common,
            "n_endings": lexicon.n_endings,
            "smoothing": self.smoothing,
            **{name: getattr(self, name).tolist() for name in _ARRAY_NAMES},
        }
        self.vocabulary.write.parquet(path)
        model_dir = Location(self.vocabulary.sparkSession, path)
        (model_dir / _PARAMETERS_FILE).write_text(json.dumps(parameters))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` per row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        an add-one unigram baseline. A null or empty text contains only the end token. Rows are
        scored independently, so null and duplicate ids are preserved.

        Words in the broadcast lexicon are scored map-side. Only the remaining words are joined to
        the vocabulary, so words that were frequent in training cannot skew the shuffle.
        """
        schema = "n_tokens bigint, known bigint, base double, score double, rare array<string>"
        partial_scores = map_texts(docs, self._partial_scorer(), schema, ["doc_id"])
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_scores = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_base"),
                F.sum(log10(col("count") / self.smoothing + 1)).alias("rare_score"),
            )
        )
        n_tokens = int(self.transitions.sum())
        vocab_size = int(self.symbol_words.sum()) + (n_tokens > 0)
        base_normalizer = col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
        score = col("score") + zeroifnull("rare_score")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            lit(n_tokens).cast("bigint").alias("train_tokens"),
            (col("base") + zeroifnull("rare_base") - base_normalizer).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    def _log_steps(self) -> np.ndarray:
        """Return log10 of P(class | previous class) divided by the class's total smoothed count.

        Each suffix bucket counts one extra word to represent unknown words. Transitions are
        smoothed with a prior proportional to the size of the destination class.
        """
        n_classes = len(self.transitions)
        n_endings = self.lexicon.value.n_endings
        words_per_class = np.bincount(self.classes, self.symbol_words, n_classes)
        words_per_class += np.bincount(self.classes[-n_endings:], minlength=n_classes)
        words_per_class[BOUNDARY] = 1
        class_totals = self.transitions.sum(axis=0) + self.smoothing * words_per_class
        prior = self.smoothing * n_classes
        weights = (
            self.transitions / np.where(class_totals > 0, class_totals, 1)
            + prior / class_totals.sum()
        )
        return np.log10(weights / (self.transitions.sum(axis=1, keepdims=True) + prior))

    def _partial_scorer(self):
        """Build a chunk scorer that treats words outside the lexicon as unseen and lists them."""
        lexicon = self.lexicon
        classes = self.classes
        smoothing = self.smoothing
        log_transitions = self._log_steps()
        n_end_tokens = self.transitions[BOUNDARY].sum()

        def score_chunk(texts: pa.Array) -> list:
            words = TokenizedTexts(pc.ascii_lower(texts))
            symbols, counts = lexicon.value.look_up(words.distinct)
            class_ids = classes[_with_boundaries(words, symbols)]
            start_offsets = words.offsets[:-1] + np.arange(len(texts))
            transition_scores = np.add.reduceat(
                log_transitions[class_ids[:-1], class_ids[1:]], start_offsets
            )
            n_known = words.total(counts > 0).astype(np.int64)
            rare_words = words.distinct.take(words.codes[counts[words.codes] == 0])
            return [
                words.counts + 1,
                n_known + (n_end_tokens > 0),
                words.total(np.log10(counts + 1)) + np.log10(n_end_tokens + 1),
                words.total(np.log10(counts + smoothing))
                + np.log10(n_end_tokens + smoothing)
                + transition_scores,
                to_list_array(rare_words, words.counts - n_known),
            ]

        return score_chunk


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    sweeps: int = 4,
    smoothing: float = 0.5,
    common_share: float = 5e-5,
    n_endings: int = 1024,
    broadcast_share: float = 5e-7,
) -> ClassModel:
    """Fit a model on the ``text`` of every row, including duplicates; null is treated as empty.

    Words with a relative frequency of at least ``common_share`` get their own symbol; the rest are
    hashed into ``n_endings`` suffix buckets. Counts are broadcast for words with a relative
    frequency of at least ``broadcast_share``, which caps the broadcast at ``1 / broadcast_share``
    words and does not affect scores. ``smoothing`` is added to every word's count. If the input is
    empty, all words are unknown.
    """
    if n_classes < 2 or smoothing <= 0 or not 0 < broadcast_share <= common_share:
        raise ValueError(
            "need two classes, some smoothing and 0 < broadcast_share <= common_share"
        )
    texts = docs.select(valid_text())
    word_counts = map_batches(texts, _count_words, "word string, count bigint").groupBy(
        "word"
    )
    vocabulary = materialize(
        word_counts.agg(F.sum("count").alias("count")), "vocabulary"
    )

    n_words = vocabulary.select(F.sum("count")).first()[0] or 0
    words, counts = _get_frequent_words(vocabulary, n_words * broadcast_share)
    n_common = int((counts >= n_words * common_share).sum())
    lexicon = Lexicon(words, counts, n_common, n_endings)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    bigrams = _count_symbol_bigrams(texts, broadcast_lexicon)
    classes, transitions = exchange_classes(
        bigrams, lexicon.n_symbols, n_classes, sweeps
    )
    symbol_words = _count_words_per_symbol(vocabulary, broadcast_lexicon)
    return ClassModel(
        vocabulary, broadcast_lexicon, classes, transitions, symbol_words, smoothing
    )


def _get_frequent_words(
    vocabulary: DataFrame, min_count: float
) -> tuple[pa.Array, np.ndarray]:
    frequent_words = vocabulary.filter(col("count") >= min_count).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return frequent_words["word"].combine_chunks(), frequent_words["count"].to_numpy()


def _count_words(batches: Batches) -> Batches:
    tokenized = (
        TokenizedTexts(pc.ascii_lower(chunk[0])) for chunk in iter_chunks(batches)
    )
    return sum_by_key(
        pa.table({"word": w.distinct, "count": np.bincount(w.codes)}) for w in tokenized
    )


def _count_symbol_bigrams(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    def encode_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(pc.ascii_lower(chunk[0]))
        symbols = _with_boundaries(words, lexicon.value.look_up(words.distinct)[0])
        n_symbols = lexicon.value.n_symbols
        return (symbols[:-1] * n_symbols + symbols[1:]).astype(
            np.min_scalar_type(n_symbols**2)
        )

    def count_bigrams(batches: Batches) -> Batches:
        for chunks in batched(
            map(encode_bigrams, iter_chunks(batches)), _CHUNKS_PER_COUNT
        ):
            bigram_ids, counts = np.unique(np.concatenate(chunks), return_counts=True)
            left, right = np.array(
                np.divmod(bigram_ids, lexicon.value.n_symbols), np.int32
            )
            yield pa.record_batch({"left": left, "right": right, "count": counts})

    return map_batches(texts, count_bigrams, "left int, right int, count bigint")


def _count_words_per_symbol(vocabulary: DataFrame, lexicon: Broadcast) -> np.ndarray:
    def count_symbols(batches: Batches) -> Batches:
        return sum_by_key(
            pa.table(
                {"symbol": lexicon.value.look_up(words)[0], "n": np.ones(len(words))}
            )
            for words in (pa.concat_batches(group)[0] for group in batched(batches, 16))
        )

    partial_counts = map_batches(
        vocabulary.select("word"), count_symbols, "symbol bigint, n double"
    )
    counts = partial_counts.groupBy("symbol").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        counts["symbol"].to_numpy(), counts["n"].to_numpy(), lexicon.value.n_symbols
    )


def _with_boundaries(words: TokenizedTexts, symbols: np.ndarray) -> np.ndarray:
    """Concatenate the symbols of all texts, with a boundary before, between and after texts."""
    return np.insert(symbols[words.codes], words.offsets, BOUNDARY)
