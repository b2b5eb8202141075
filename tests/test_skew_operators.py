"""Compare the skew-handling operators, which split hot keys, with their plain Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    nullif,
    pmod,
    repeat,
    spark_partition_id,
    timestamp_micros,
    when,
)

from callgauge.functions.clock import floor_div
from callgauge.operators.lookup import Lookup
from callgauge.operators.ordering import SlicedOrder, user_timeline
from callgauge.operators.quantiles import cumulative_counts
from callgauge.session import default_settings
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(pmod(F.hash("id"), 1500))
    value = F.hash("id", lit(1)) % F.pow(lit(10), pmod("id", 7)).cast("int")
    return spark.range(-3000, 3000, numPartitions=3).withColumns(
        {"key": key, "value": value}
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(spark, rows, no_broadcast, how):
    lookup_df = spark.range(0, 1500, 2).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )
    rows = rows.withColumn("key", nullif("key", lit(1)))
    lookup = Lookup(lookup_df, "key")
    assert not lookup.fits_broadcast
    assert collect_sorted_rows(lookup.attach(rows, how)) == collect_sorted_rows(
        rows.join(lookup_df, "key", how)
    )


def test_large_lookup_spreads_hot_keys_across_tasks(spark, no_broadcast):
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        (col("id") % 10).alias("key")
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(spark.range(100).toDF("key"), "key").attach(
            skewed_df, "inner"
        )
        assert joined_df.select("key", spark_partition_id()).distinct().count() > 10


def test_lookup_with_few_wide_rows_is_not_broadcast(spark):
    lookup_df = spark.range(100).withColumnRenamed("id", "key")
    assert Lookup(lookup_df, "key").fits_broadcast
    assert not Lookup(
        lookup_df.withColumn("text", repeat(lit("x"), 10**6)), "key"
    ).fits_broadcast


@pytest.mark.parametrize("widths", [[], [1], [50], [1000, 100, 10]], ids=str)
def test_sliced_order_matches_plain_window_functions(rows, widths):
    order = SlicedOrder(
        ["key"], ["id"], [floor_div(col("id"), width) for width in widths]
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = [
        (
            order.with_previous(rows, "value"),
            "previous.value",
            lag("value").over(window),
        ),
        (
            order.with_running_sums(rows, total=col("value")),
            "total",
            F.sum("value").over(window),
        ),
        (
            order.with_least_before(rows, low=col("value")),
            "low",
            F.min("value").over(preceding),
        ),
    ]
    for sliced_df, column, expected_col in cases:
        assert collect_sorted_rows(sliced_df, "id", column) == collect_sorted_rows(
            rows.select("id", expected_col.alias("plain"))
        )


@pytest.mark.parametrize(
    ("users", "micros_apart", "cuts"),
    [(1000, 0, 0), (1, 10**6, 1), (1, 100, 2), (1, 0, 3)],
)
def test_timeline_slice_granularity_adapts_to_bursts(spark, users, micros_apart, cuts):
    calls_df = spark.range(200_000).select(
        (col("id") % users).alias("user_id"),
        timestamp_micros(col("id") * micros_apart).alias("called_at"),
        col("id").alias("call_id"),
    )
    order = user_timeline(calls_df)
    assert len(order.slices) == cuts
    assert (
        order.with_slices(calls_df)
        .groupBy(order.place())
        .count()
        .filter("count > 20000")
        .isEmpty()
    )


def test_cumulative_counts_do_not_depend_on_slicing(rows):
    unsliced_df = cumulative_counts(rows, ["key"], "value")
    sliced_df = cumulative_counts(rows, ["key"], "value", sliced=True)
    assert collect_sorted_rows(sliced_df, *unsliced_df.columns) == collect_sorted_rows(
        unsliced_df
    )
