"""Traffic distribution by time and route, computed from the call history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    get,
    sort_array,
    struct,
    zeroifnull,
)

from callgauge.functions.calls import route
from callgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize

_MINUTES_ABOVE_P95 = (DAY // MINUTE) * 5 // 100
_DAYS_COMPARED = 7


def _largest_count_at_offset(counts: Column, offset: int) -> Column:
    """Return the count at zero-based ``offset`` in descending order; idle periods count as 0."""
    return zeroifnull(get(sort_array(counts, asc=False), offset))


def compute_daily_peaks(calls: DataFrame) -> DataFrame:
    """Compute daily peak and p95 load per API version for capacity planning."""
    return (
        calls.groupBy("api_version", period_start("called_at", SECOND).alias("second"))
        .agg(count_distinct("call_id").alias("calls"))
        .groupBy("api_version", period_start("second", MINUTE).alias("minute"))
        .agg(
            F.sum("calls").alias("calls"),
            F.min(struct(-col("calls"), "second", "calls")).alias("busiest"),
        )
        .groupBy(utc_date("minute").alias("call_date"), "api_version")
        .agg(
            F.sum("calls").alias("call_count"),
            F.min("busiest")["second"].alias("peak_second"),
            F.min("busiest")["calls"].alias("peak_second_calls"),
            F.max("calls").alias("peak_minute_calls"),
            _largest_count_at_offset(collect_list("calls"), _MINUTES_ABOVE_P95).alias(
                "p95_minute_calls"
            ),
        )
    )


def detect_traffic_spikes(
    calls: DataFrame, min_calls: int = 20, factor: int = 3
) -> DataFrame:
    """Find hours when a route's traffic exceeds ``factor`` times its baseline, with the top caller.

    The baseline is the median for the same hour over the previous seven days, so the first week
    is excluded.
    """
    hourly_counts = materialize(_count_hourly_route_calls(calls), "route-hours")
    day = period_index("hour_start", DAY)
    count = col("call_count")
    baseline_window = (
        Window.partitionBy("route", utc_hour("hour_start"))
        .orderBy(day)
        .rangeBetween(-_DAYS_COMPARED, -1)
    )
    baseline = _largest_count_at_offset(
        collect_list(count).over(baseline_window), _DAYS_COMPARED // 2
    )
    return (
        hourly_counts.withColumn("usual_count", baseline)
        .filter(day >= hourly_counts.select(F.min(day)).scalar() + _DAYS_COMPARED)
        .filter((count >= min_calls) & (count > col("usual_count") * factor))
        .select(
            "route",
            "hour_start",
            "call_count",
            "usual_count",
            "top_user_id",
            "top_user_calls",
        )
    )


def _count_hourly_route_calls(calls: DataFrame) -> DataFrame:
    return (
        calls.withColumns(
            {"route": route(), "hour_start": period_start("called_at", HOUR)}
        )
        .groupBy("route", "hour_start", "user_id")
        .count()
        .groupBy("route", "hour_start")
        .agg(
            F.sum("count").alias("call_count"),
            F.min(struct(-col("count"), "user_id"))["user_id"].alias("top_user_id"),
            F.max("count").alias("top_user_calls"),
        )
    )


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak load per day and API version for capacity planning."""
    return compute_daily_peaks(read_table(spark, data_dir, "call_history"))


def route_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours when a route received at least 20 calls and over three times its baseline."""
    return detect_traffic_spikes(read_table(spark, data_dir, "call_history"))
