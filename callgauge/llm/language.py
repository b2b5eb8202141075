"""Identify languages from words, backing off to shorter character n-grams for unknown words.

Implements the HeLI method (Jauhiainen et al., 2016). A word is a lowercased run of letters and
marks. A word in any language's vocabulary is scored by its log frequency in each language. Other
words get the mean score of their n-grams, at the highest order with a match in any language.
Features missing from a language default to a fixed low frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log10

from callgauge.llm.corpus import row_struct
from callgauge.llm.tasks import (
    Batches,
    PassthroughColumns,
    iter_chunks,
    map_batches,
    map_texts,
    sum_by_key,
    valid_text,
)
from callgauge.llm.words import (
    TokenizedTexts,
    to_object_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    hash_strings,
)
from callgauge.operators.lookup import broadcast_if_small
from callgauge.sources.scratch import workspace

UNDETERMINED = "und"

# Sentinel order for whole-word features. An n-gram's order is its length in characters.
_WHOLE_WORD_ORDER = 0

# Matches everything except letters and the marks that follow them.
_WORD_SEPARATOR_PATTERN = r"^\PL+|[^\pL\pM]\PL*"

_ENTRY_SCHEMA = pa.schema(
    {"lang": "string", "order": "int32", "key": "int64", "gain": "float64"}
)


@dataclass(frozen=True)
class _FeatureIndex:
    """Feature index for one order. Key ``i`` maps to entries ``offsets[i]:offsets[i + 1]``."""

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Log10 frequencies relative to a missing feature, keyed by order in backoff sequence."""

    languages: list[str]
    features: dict[int, _FeatureIndex]

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LanguageModel":
        return _build_model(
            spark.read.parquet(path).select(_ENTRY_SCHEMA.names).toArrow()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, with one row per language and feature."""
        entries = [_ENTRY_SCHEMA.empty_table()]
        for order, features in self.features.items():
            keys = np.repeat(features.keys, np.diff(features.offsets))
            labels = pa.array(self.languages).take(features.languages)
            columns = [labels, np.full(len(keys), order), keys, features.gains]
            entries.append(pa.table(columns, schema=_ENTRY_SCHEMA))
        spark.createDataFrame(pa.concat_tables(entries).combine_chunks()).write.parquet(
            path
        )

    def predict(
        self, docs: DataFrame, carry: PassthroughColumns = ("doc_id",)
    ) -> DataFrame:
        """Return ``lang_pred, score, n_words`` for each row, based only on its full ``text``.

        ``score`` is the top language's normalized score, from 0 to 1; ties are broken by language
        name. Null texts and texts without letters get ``und`` and 0, as do all texts if the model
        has no languages. Requires no shuffle; duplicate rows and null ids are preserved.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, n_words bigint"
        return map_texts(docs, lambda texts: model_bc.value.judge(texts), schema, carry)

    def judge(self, texts: pa.Array) -> list:
        tokens, words = _split(texts)
        n_words = tokens.total(words.counts).astype(np.int64)
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts)), n_words]
        gains = self._word_gains(words.distinct)
        log_scores = np.array([tokens.total(words.total(column)) for column in gains.T])
        # Words are not independent, so confidence grows only with the square root of their count.
        odds = 10 ** (
            (log_scores - log_scores.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
        )
        lang_indices = np.where(
            n_words > 0, log_scores.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return [labels, np.where(n_words > 0, 1 / odds.sum(axis=0), 0), n_words]

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        n_langs = len(self.languages)
        gains = np.zeros((len(words), n_langs), np.float32)
        unmatched = np.arange(len(words))
        for order, features in self.features.items():
            keys, word_indices = _hash_features(words.take(unmatched), order)
            key_indices = np.minimum(
                np.searchsorted(features.keys, keys), len(features.keys) - 1
            )
            is_match = features.keys[key_indices] == keys
            key_indices = key_indices[is_match]
            word_indices = word_indices[is_match]
            sizes = features.offsets[key_indices + 1] - features.offsets[key_indices]
            entry_indices = concat_ranges(features.offsets[key_indices], sizes)
            cells = (
                np.repeat(word_indices, sizes) * n_langs
                + features.languages[entry_indices]
            )
            sums = np.bincount(
                cells, features.gains[entry_indices], len(unmatched) * n_langs
            )
            n_matches = np.bincount(word_indices, minlength=len(unmatched))
            gains[unmatched] = (
                sums.reshape(-1, n_langs) / np.maximum(n_matches, 1)[:, None]
            )
            unmatched = unmatched[n_matches == 0]
        return gains


def fit_languages(
    docs: DataFrame, max_order: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicate rows.

    Words and n-grams are counted over all these rows. Each (language, order) pair gets an equal
    quota of ``max_entries`` and keeps features with a relative frequency of at least 1 / quota.
    This bounds the model size; pruned words are still scored by their n-grams.
    """
    orders = _backoff_orders(max_order)
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), valid_text()
    )
    count_sum = F.sum("count").alias("count")

    def count_features(batches: Batches) -> Batches:
        return sum_by_key(
            table
            for chunk in iter_chunks(batches)
            for table in _extract_features(chunk, orders)
        )

    words = map_batches(
        labelled, _count_words, "lang string, word string, count bigint"
    )
    words = words.groupBy("lang", "word").agg(count_sum).select("lang", "count", "word")
    schema = "lang string, order int, key bigint, count bigint"
    features = map_batches(words, count_features, schema)
    with workspace(docs.sparkSession, "languages") as store:
        features = store(features.groupBy("lang", "order", "key").agg(count_sum))
        totals = store(
            features.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        )
        min_frequency = max(totals.count(), 1) / max_entries
        frequency = col("count") / col("total")
        entries = (
            features.join(broadcast_if_small(totals), ["lang", "order"])
            .filter(frequency >= min_frequency)
            .select(
                "lang",
                "order",
                "key",
                log10(frequency / (min_frequency / 2)).alias("gain"),
            )
            .toArrow()
        )
    return _build_model(entries)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, preserving all columns.

    Null texts and texts without letters are always dropped. An empty model drops only those.
    """
    predictions = model.predict(docs, carry=[row_struct()])
    is_confident = col("score") >= (min_score if model.languages else 0)
    return predictions.filter((col("n_words") > 0) & is_confident).select("row.*")


def _split(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Split texts into whitespace-separated tokens, and each distinct token into words."""
    tokens = TokenizedTexts(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), _WORD_SEPARATOR_PATTERN, " "
    )
    return tokens, TokenizedTexts(letters)


def _count_words(batches: Batches) -> Batches:
    def count_chunk(lang: pa.Scalar, texts: pa.Array) -> pa.Table:
        tokens, words = _split(texts)
        counts = np.bincount(
            words.codes, np.bincount(tokens.codes)[words.owners]
        ).astype(np.int64)
        langs = pa.repeat(lang, len(counts))
        return pa.table({"lang": langs, "word": words.distinct, "count": counts})

    return sum_by_key(
        count_chunk(lang, chunk[1])
        for batch in batches
        for lang in batch["lang"].unique()
        for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))])
    )


def _extract_features(
    word_counts: pa.RecordBatch, orders: list[int]
) -> Iterator[pa.Table]:
    for order in orders:
        keys, word_indices = _hash_features(word_counts["word"], order)
        yield pa.table(
            {
                "lang": word_counts["lang"].take(word_indices),
                "order": np.full(len(keys), order, np.int32),
                "key": keys,
                "count": word_counts["count"].take(word_indices),
            }
        )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes and the index of each feature's source word.

    Words are padded with a space on both sides before extracting n-grams.
    """
    if order == _WHOLE_WORD_ORDER:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padded = f" {'  '.join(to_object_array(words))} "
    hashes = rolling_hashes(np.frombuffer(padded.encode("utf-32-le"), np.uint32), order)
    lengths = pc.utf8_length(words).to_numpy() + 2
    # Skip the padding for unigrams, since a space alone does not help identify the language.
    margin = int(order == 1)
    counts = np.maximum(lengths - order + 1 - 2 * margin, 0)
    starts = concat_ranges(counts_to_offsets(lengths)[:-1] + margin, counts)
    return hashes[starts].view(np.int64), np.repeat(np.arange(len(words)), counts)


def _backoff_orders(max_order: int) -> list[int]:
    return [_WHOLE_WORD_ORDER, *range(max_order, 0, -1)]


def _build_model(entries: pa.Table) -> LanguageModel:
    languages = entries["lang"].unique().sort()
    features = {}
    for order in _backoff_orders(pc.max(entries["order"]).as_py() or 0):
        order_entries = entries.filter(pc.field("order") == order).sort_by("key")
        if len(order_entries):
            keys, sizes = np.unique(order_entries["key"].to_numpy(), return_counts=True)
            lang_indices = pc.index_in(order_entries["lang"], languages).to_numpy()
            features[order] = _FeatureIndex(
                keys,
                counts_to_offsets(sizes),
                lang_indices,
                order_entries["gain"].to_numpy(),
            )
    return LanguageModel(languages.to_pylist(), features)
