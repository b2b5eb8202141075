"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each symbol is removed from its class and reassigned to the class with the highest likelihood gain
(Kneser and Ney, 1993). As in Uszkoreit and Brants (2008), tasks process disjoint sets of symbols in
parallel using local copies of the class counts, which are recomputed exactly after every round.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, stack, struct

from callgauge.llm.tasks import Batches, map_batches
from callgauge.sources.scratch import workspace

# Symbol id and class id of the boundary between texts. The class is reserved for this symbol.
BOUNDARY = 0

# Reassign only a subset of the symbols per round, since parallel moves can cancel each other out.
_ROUNDS_PER_SWEEP = 2


class _SymbolContexts(NamedTuple):
    """Counts of ``symbol`` occurring before and after each of its ``neighbours``."""

    symbol: int
    neighbours: np.ndarray
    before: np.ndarray
    after: np.ndarray


def exchange_classes(
    bigrams: DataFrame, n_symbols: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each symbol and the matrix of class transition counts.

    ``bigrams`` has columns ``left, right, count``; counts of duplicate pairs are summed. The result
    is the assignment with the highest likelihood across all sweeps.
    """
    spark = bigrams.sparkSession
    classes = 1 + np.arange(n_symbols) % (n_classes - 1)
    classes[BOUNDARY] = BOUNDARY
    with workspace(spark, "exchange") as store:
        contexts = store(_build_context_rows(bigrams))
        transitions = _count_transitions(contexts, classes, n_classes)
        history = [(classes, transitions)]
        for step in range(sweeps * _ROUNDS_PER_SWEEP):
            classes = _reassign_symbols(
                contexts, classes, transitions, step % _ROUNDS_PER_SWEEP
            )
            transitions = _count_transitions(contexts, classes, n_classes)
            history.append((classes, transitions))
    return max(history, key=lambda state: log_likelihood(state[1]))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _build_context_rows(bigrams: DataFrame, symbols_per_row: int = 64) -> DataFrame:
    """Collect contexts into one row per fixed range of symbols, independent of partitioning."""
    counts = bigrams.groupBy("left", "right").agg(F.sum("count").alias("count"))
    both_directions = stack(
        lit(2),
        *("left", "right", "count", lit(0).cast("bigint")),
        *("right", "left", lit(0).cast("bigint"), "count"),
    )
    entries = counts.select(both_directions.alias(*_SymbolContexts._fields))
    groups = entries.groupBy(floor(col("symbol") / symbols_per_row))
    return groups.agg(collect_list(struct("*")).alias("entries")).select("entries")


def _iter_context_groups(batches: Batches) -> Iterator[list[_SymbolContexts]]:
    for batch in batches:
        for row in batch["entries"]:
            symbols, *columns = (field.to_numpy() for field in row.values.flatten())
            order = np.argsort(symbols, kind="stable")
            splits = np.split(order, np.flatnonzero(np.diff(symbols[order])) + 1)
            yield [
                _SymbolContexts(symbols[idx[0]], *(c[idx] for c in columns))
                for idx in splits
            ]


def _count_transitions(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_classes, n_classes))
        for group in _iter_context_groups(batches):
            for symbol, neighbours, before, _ in group:
                counts[classes[symbol]] += np.bincount(
                    classes[neighbours], before, n_classes
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts = map_batches(
        contexts, count_partition, "cell bigint, count double"
    ).toArrow()
    transitions = np.zeros(n_classes**2)
    np.add.at(
        transitions,
        partial_counts["cell"].to_numpy(),
        partial_counts["count"].to_numpy(),
    )
    return transitions.reshape(n_classes, n_classes)


def _reassign_symbols(
    contexts: DataFrame, classes: np.ndarray, transitions: np.ndarray, round_index: int
) -> np.ndarray:
    def reassign_partition(batches: Batches) -> Batches:
        for group in _iter_context_groups(batches):
            local_classes = classes.copy()
            local_transitions = transitions.copy()
            for entry in group:
                if (
                    entry.symbol != BOUNDARY
                    and entry.symbol % _ROUNDS_PER_SWEEP == round_index
                ):
                    _reassign_symbol(entry, local_classes, local_transitions)
            moved_symbols = np.flatnonzero(local_classes != classes)
            yield pa.record_batch(
                {"symbol": moved_symbols, "target": local_classes[moved_symbols]}
            )

    moves = map_batches(
        contexts, reassign_partition, "symbol bigint, target bigint"
    ).toArrow()
    updated_classes = classes.copy()
    updated_classes[moves["symbol"].to_numpy()] = moves["target"].to_numpy()
    return updated_classes


def _reassign_symbol(
    entry: _SymbolContexts, classes: np.ndarray, transitions: np.ndarray
) -> None:
    """Move a symbol to its best class, updating ``classes`` and ``transitions`` in place."""
    is_other = entry.neighbours != entry.symbol
    neighbour_classes = classes[entry.neighbours[is_other]]
    outgoing = np.bincount(neighbour_classes, entry.before[is_other], len(transitions))
    incoming = np.bincount(neighbour_classes, entry.after[is_other], len(transitions))
    self_loop_count = entry.before[~is_other].sum()

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id, :] += sign * outgoing
        transitions[:, class_id] += sign * incoming
        transitions[class_id, class_id] += sign * self_loop_count

    update_transitions(classes[entry.symbol], -1)
    within_class = transitions.diagonal()
    gains = (
        _x_log_x_delta(transitions, outgoing).sum(axis=1)
        + _x_log_x_delta(transitions.T, incoming).sum(axis=1)
        # The diagonal cell receives the outgoing, incoming and self-loop counts together.
        + _x_log_x_delta(within_class + outgoing, incoming + self_loop_count)
        - _x_log_x_delta(within_class, incoming)
        - 2 * _x_log_x_delta(transitions.sum(axis=1) + incoming, entry.before.sum())
    )
    gains[BOUNDARY] = -np.inf
    classes[entry.symbol] = gains.argmax()
    update_transitions(classes[entry.symbol], 1)


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
