"""Skew-resistant ordered computations that spread each hot key across multiple tasks.

A window partitioned by user sorts a heavy user's entire history in one task. Here each key's rows
are split into slices that are processed in parallel, then combined using one or two summary rows
per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callgauge.functions.clock import MILLISECOND, MINUTE, floor_div, period_index
from callgauge.sources.scratch import cached

# A slice is split further if it exceeds 1% of all rows, with the threshold clamped to this range.
_SMALLEST_CUT, _LARGEST_UNCUT = 20_000, 10_000_000
_SAMPLED_FOR_SIZING = 0.005

# At this many hot keys, slice every key instead of listing the hot ones in the query plan.
_MOST_NAMED = 1000


@dataclass(frozen=True)
class SlicedOrder:
    """A per-key sort ``order``, split into progressively finer ``slices``.

    Slice expressions must be non-decreasing in the sort order, e.g. a timestamp truncated to the
    minute. Keys and slices must not be null. ``is_cut`` selects which keys are sliced.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]
    is_cut: Column = field(default_factory=lambda: lit(True))

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the slice columns used by :meth:`place` and :meth:`in_slice`."""
        slice_exprs = (when(self.is_cut, expr) for expr in self.slices)
        return rows.withColumns(dict(zip(self._cuts(), slice_exprs)))

    def place(self, depth: int | None = None) -> list[str]:
        """Return the partition columns: keys plus the first ``depth`` slices (all by default)."""
        return [*self.keys, *self._cuts()[:depth]]

    def in_slice(self, depth: int | None = None) -> WindowSpec:
        return Window.partitionBy(*self.place(depth)).orderBy(*self.order)

    def with_previous(self, rows: DataFrame, *value_cols: str) -> DataFrame:
        """Add a ``previous`` struct with the ``value_cols`` of the key's preceding row, or null."""
        sliced = self.with_slices(rows)
        slice_cols = self._cuts()
        join_keys = self.place()
        previous = lag(struct(*value_cols)).over(self.in_slice())
        if slice_cols:
            # lag() cannot cross slice boundaries, so join in the last row of the preceding slice.
            last_row = max_by(struct(*value_cols), struct(*self.order)).alias("_last")
            boundaries = self._coarser().with_previous(
                self._by_slice(rows).agg(last_row), "_last"
            )
            carry = boundaries.select(
                *join_keys, col("previous._last").alias("_carried")
            )
            sliced = sliced.join(carry, join_keys, "left")
            previous = coalesce(previous, "_carried")
        return sliced.select(*rows.columns, previous.alias("previous"))

    def with_running_sums(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add a running sum for each named expression, including the current row."""
        prior_sums = self._with_totals_before(rows, F.sum, _null_safe_add, exprs)
        return prior_sums.withColumns(
            {name: _null_safe_add(col(name), expr) for name, expr in exprs.items()}
        )

    def with_least_before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the minimum of each named expression over the key's preceding rows."""
        return self._with_totals_before(rows, F.min, least, exprs)

    def _cuts(self) -> list[str]:
        return [f"_slice{depth}" for depth in range(len(self.slices))]

    def _by_slice(self, rows: DataFrame) -> GroupedData:
        return self.with_slices(rows.filter(self.is_cut)).groupBy(self.place())

    def _coarser(self) -> "SlicedOrder":
        """Return the ordering of the slices themselves, with one less level of slicing."""
        slice_cols = self._cuts()
        return SlicedOrder(
            self.keys, slice_cols, [col(name) for name in slice_cols[:-1]]
        )

    def _with_totals_before(
        self,
        rows: DataFrame,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        exprs: dict[str, Column],
    ) -> DataFrame:
        sliced = self.with_slices(rows)
        slice_cols = self._cuts()
        join_keys = self.place()
        preceding = self.in_slice().rowsBetween(Window.unboundedPreceding, -1)
        totals = {name: aggregate(expr).over(preceding) for name, expr in exprs.items()}
        if slice_cols:
            # Recurse on one partial aggregate row per slice to get the totals of preceding slices.
            partials = (
                aggregate(expr).alias(f"_part_{name}") for name, expr in exprs.items()
            )
            carry_cols = {f"_{name}": col(f"_part_{name}") for name in exprs}
            per_slice = self._by_slice(rows).agg(*partials)
            carry = self._coarser()._with_totals_before(
                per_slice, aggregate, combine, carry_cols
            )
            sliced = sliced.join(
                carry.select(*join_keys, *carry_cols), join_keys, "left"
            )
            totals = {
                name: combine(col(f"_{name}"), total) for name, total in totals.items()
            }
        return sliced.select(
            *rows.columns, *(total.alias(name) for name, total in totals.items())
        )


def build_time_order(
    rows: DataFrame, keys: Sequence[str], time: str, tiebreaker: str
) -> SlicedOrder:
    """Build an ordering by ``time`` then ``tiebreaker``, slicing hot keys as finely as needed.

    Hot keys are sliced by minute and, while slices remain oversized, by millisecond and then by
    ranges of the numeric ``tiebreaker``. Sizes are estimated from a sample; they affect only the
    query plan, never the result.
    """
    slice_exprs = [
        period_index(time, MINUTE),
        period_index(time, MILLISECOND),
        struct(time, floor_div(col(tiebreaker), _SMALLEST_CUT)),
    ]
    with cached(
        rows.select(*keys, time, tiebreaker).sample(_SAMPLED_FOR_SIZING, seed=0)
    ) as sample:
        hot_keys = _oversized_groups(sample, keys)
        depth = min(len(hot_keys), 1)
        while 0 < depth < len(slice_exprs) and _oversized_groups(
            sample, [*keys, *slice_exprs[:depth]]
        ):
            depth += 1
    is_sliced = (
        xxhash64(*keys).isin(hot_keys) if len(hot_keys) < _MOST_NAMED else lit(True)
    )
    return SlicedOrder(keys, [time, tiebreaker], slice_exprs[:depth], is_sliced)


def user_timeline(calls: DataFrame) -> SlicedOrder:
    """Return the chronological ordering of each user's archived calls."""
    return build_time_order(calls, ["user_id"], "called_at", "call_id")


def _oversized_groups(
    sample: DataFrame, group_cols: Sequence[Column | str]
) -> list[int]:
    """Return the hashes of up to ``_MOST_NAMED`` groups estimated to exceed the split threshold."""
    max_rows = min(
        max(sample.count() / _SAMPLED_FOR_SIZING / 100, _SMALLEST_CUT), _LARGEST_UNCUT
    )
    counts = sample.groupBy(xxhash64(*group_cols)).count()
    oversized = counts.filter(col("count") / _SAMPLED_FOR_SIZING > max_rows)
    return [row[0] for row in oversized.take(_MOST_NAMED)]


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
