"""Frequent contiguous sequence mining over trails (ordered item lists) of any length."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    every,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from callgauge.functions.clock import floor_div
from callgauge.functions.validation import evaluate_once
from callgauge.operators.lookup import Lookup
from callgauge.sources.scratch import materialize

# Number of sequence start positions per chunk, and the initial maximum sequence length it covers.
_STARTS_PER_STRETCH, _FIRST_REACH = 512, 32

# Sentinel code for items that are too rare to be part of a frequent sequence.
_INFREQUENT_CODE = -1


def find_frequent_sequences(steps: DataFrame, min_support: int) -> DataFrame:
    """Find contiguous sequences of two or more ``items`` in at least ``min_support`` ``trails``.

    ``steps`` has one row with the ``item`` for each consecutive ``position`` of each ``trail``.
    Rows are packed into overlapping chunks, so a trail does not have to fit in a single task. A
    sequence is frequent only if its prefix (head) and suffix (tail) are. Frequent sequences of
    length n therefore generate all candidates up to length 2n, and the number of passes is
    logarithmic in the length of the longest result. Each pass scans the chunks without
    repartitioning them and partially aggregates its counts before the shuffle.
    """
    frequent_items = steps.groupBy("item").count().filter(col("count") >= min_support)
    items = _assign_sequence_ids(frequent_items.select("item"))
    encoded = (
        Lookup(items, "item")
        .attach(steps)
        .withColumn("code", coalesce("run", lit(_INFREQUENT_CODE)))
    )
    sequences = items.select(
        "run", array("run").alias("codes"), array("item").alias("items")
    )
    results, length, max_length = [], 1, 0
    while True:
        if max_length < 2 * length:
            max_length = max(2 * length, _FIRST_REACH)
            chunks = materialize(_stretches(encoded, max_length), "stretches")
        heads = _prefix_columns(sequences, "head")
        tails = _prefix_columns(sequences, "tail")
        extended = _assign_sequence_ids(
            _filter_by_support(
                _overlapping_pairs(chunks, heads, tails, length), min_support
            )
            .join(heads, "head")
            .join(tails, "tail")
            .select(
                "shift",
                "trails",
                _concat_head_tail("codes"),
                _concat_head_tail("items"),
            )
        )
        results.append(extended.select("items", "trails"))
        sequences = extended.filter(col("shift") == length)
        if sequences.isEmpty():
            return reduce(DataFrame.unionByName, results)
        length *= 2


def _filter_by_support(pairs: DataFrame, min_support: int) -> DataFrame:
    support = count_if(isnull("split_trail")) + count_distinct("split_trail")
    counts = pairs.groupBy("head", "tail", "shift").agg(support.alias("trails"))
    return counts.filter(col("trails") >= min_support)


def _assign_sequence_ids(sequences: DataFrame) -> DataFrame:
    """Assign each sequence a surrogate join key, materialized so that the IDs stay stable."""
    return materialize(
        sequences.withColumn("run", monotonically_increasing_id()), "runs"
    )


def _prefix_columns(sequences: DataFrame, side: str) -> DataFrame:
    return sequences.select("run", "codes", "items").toDF(
        side, f"{side}_codes", f"{side}_items"
    )


def _concat_head_tail(name: str) -> Column:
    return concat(F.slice(f"head_{name}", 1, col("shift")), f"tail_{name}").alias(name)


def _stretches(steps: DataFrame, max_length: int) -> DataFrame:
    """Split trails into overlapping chunks of item ``codes``.

    A chunk covers up to ``max_length`` codes from each of its first ``starts`` positions. The
    trail ID is kept, as ``split_trail``, only if the trail may span multiple chunks.
    """
    position = col("position")
    chunk_start = col("stretch") * _STARTS_PER_STRETCH
    first_chunk, last_chunk = (
        floor_div(position - lag, _STARTS_PER_STRETCH) for lag in (max_length - 1, 0)
    )
    offset = col("offset")
    return (
        steps.withColumn("stretch", explode(sequence(first_chunk, last_chunk)))
        .withColumn("offset", position - chunk_start)
        .groupBy("trail", "stretch")
        .agg(
            sort_array(collect_list(struct("offset", "code")))["code"].alias("codes"),
            count_if(offset < _STARTS_PER_STRETCH).cast("int").alias("starts"),
            every(offset.between(1, _STARTS_PER_STRETCH - 1)).alias("is_whole"),
        )
        .filter((col("starts") > 0) & (size("codes") > 1))
        .select(
            "codes", "starts", when(~col("is_whole"), col("trail")).alias("split_trail")
        )
    )


def _overlapping_pairs(
    chunks: DataFrame, heads: DataFrame, tails: DataFrame, length: int
) -> DataFrame:
    """Pair each ``head`` with every ``tail`` 1 to ``length`` positions later, once per chunk."""

    def join_sequence_ids(
        df: DataFrame, sequences: DataFrame, side: str, start: Column | int
    ) -> DataFrame:
        join_key = f"{side}_codes"
        keyed = df.withColumn(join_key, F.slice("window", start, length))
        return Lookup(sequences.select(side, join_key), join_key).attach(keyed, "inner")

    # Skip the prefix shared with the previous window in sort order: it is already counted there.
    matches = zip_with(
        "window", "before", lambda code, prev_code: code.eqNullSafe(prev_code)
    )
    first_shift = greatest(col("differs_at") - length, lit(1))
    shifted = (
        join_sequence_ids(_sorted_windows(chunks, length), heads, "head", 1)
        .withColumn(
            "differs_at", evaluate_once(array_position(matches, False).cast("int"))
        )
        .withColumn("shift", explode(sequence(first_shift, size("window") - length)))
    )
    return join_sequence_ids(shifted, tails, "tail", col("shift") + 1)


def _sorted_windows(chunks: DataFrame, length: int) -> DataFrame:
    """Return each distinct ``window`` per chunk, with its sort-order predecessor as ``before``.

    A window has ``2 * length`` codes. At the end of a trail it has fewer, but more than ``length``.
    """
    starts = sequence(lit(1), least("starts", size("codes") - length))
    windows = sort_array(
        transform(starts, lambda start: F.slice("codes", start, 2 * length))
    )
    return (
        chunks.filter(size("codes") > length)
        .select("split_trail", evaluate_once(windows).alias("window"))
        .withColumn("before", concat(array(array()), "window"))
        .select("split_trail", inline(arrays_zip("window", "before")))
        .filter(col("window") != col("before"))
    )
