"""Exact per-key quantiles computed from a histogram of distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, signum, when

from callgauge.functions.clock import floor_div
from callgauge.sources.scratch import materialize


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, sliced: bool = False
) -> DataFrame:
    """Build a per-key cumulative histogram of ``value_col`` for computing exact quantiles.

    ``frequency`` counts rows equal to the value, ``cumulative`` rows at or below it, and ``total``
    all rows for the key. Set ``sliced`` unless the number of distinct values per key is bounded.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    if not sliced:
        return _with_cumulative_counts(counts, keys, value_col)
    return cumulative_counts_by_slice(materialize(counts, "histogram"), keys, value_col)


def cumulative_counts_by_slice(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute :func:`cumulative_counts` from a materialized ``frequency`` table of any size."""
    counts = counts.withColumn("_slice", _magnitude_slice(col(value_col)))
    slice_counts = counts.groupBy(*keys, "_slice").agg(
        F.sum("frequency").alias("frequency")
    )
    count_below = (col("cumulative") - col("frequency")).alias("_below")
    offsets = _with_cumulative_counts(slice_counts, keys, "_slice").select(
        *keys, "_slice", count_below, "total"
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(value_col)
    return (
        counts.join(offsets, [*keys, "_slice"])
        .withColumn("cumulative", col("_below") + F.sum("frequency").over(slice_window))
        .drop("_slice", "_below")
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    freq_sum = F.sum("frequency")
    sums = {
        "cumulative": freq_sum.over(window.orderBy(value_col)),
        "total": freq_sum.over(window),
    }
    return counts.withColumns(sums)


def _magnitude_slice(value: Column) -> Column:
    """Map a number to an ordered log-scale slice: 16 per power of two, about 2,000 in total."""
    return (signum(value) * floor(log2(F.abs(value) + 1) * 16)).cast("int")


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`cumulative_counts` output to the value at the 1-based ``rank``."""
    return F.min(when(col("cumulative") >= rank, col(value_col)))


def quantile_of(value_col: str, permille: int | Column) -> Column:
    """Aggregate :func:`cumulative_counts` output to a nearest-rank quantile (no interpolation)."""
    return value_at(value_col, floor_div(col("total") * permille + 999, 1000))
