"""Metrics from sketches and histograms whose size does not scale with the number of users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
    stack,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from callgauge.functions.calls import role_or_unknown, route
from callgauge.functions.clock import utc_date, week_start
from callgauge.operators.quantiles import cumulative_counts, quantile_of
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import API_TOPICS
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import save, new_scratch_path

# A sketch size of 2 ** 14 gives a standard error of 0.8%.
_SKETCH_LG_K = 14

# Theta sketches are large, so each route's per-task sketches are merged in two stages.
_MERGE_GROUPS = 1000


def summarize_daily_routes(calls: DataFrame) -> DataFrame:
    """Compute the call count and a HyperLogLog sketch of users per route and day."""
    return calls.groupBy(
        route().alias("route"), utc_date("called_at").alias("call_date")
    ).agg(
        count("*").alias("call_count"),
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_LG_K).alias("users"),
    )


def estimate_route_users_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to calls and estimated users per route by day, week and overall."""
    day = lit("day"), col("call_date")
    week = lit("week"), week_start("call_date")
    all_time = lit("all"), col("first_day")
    periods = stack(lit(3), *day, *week, *all_time).alias("period", "period_start")
    return (
        summaries.withColumn("first_day", summaries.select(F.min("call_date")).scalar())
        .select("route", periods, "call_count", "users")
        .groupBy("route", "period", "period_start")
        .agg(
            F.sum("call_count").alias("call_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )


def compute_version_overlap(calls: DataFrame) -> DataFrame:
    """Estimate distinct users per route on the old API version, the new version and both."""
    v1_sketch, v2_sketch = (
        theta_sketch_agg(when(col("api_version") == version, col("user")), _SKETCH_LG_K)
        for version in API_TOPICS
    )
    v1_users = theta_sketch_estimate("old")
    v2_users = theta_sketch_estimate("new")
    overlap = theta_sketch_estimate(theta_intersection("old", "new"))
    return (
        calls.filter(col("api_version").isin(*API_TOPICS))
        .withColumn("user", xxhash64("user_id"))
        .groupBy(route().alias("route"), spark_partition_id() % _MERGE_GROUPS)
        .agg(v1_sketch.alias("old"), v2_sketch.alias("new"))
        .groupBy("route")
        .agg(
            *(
                theta_union_agg(name, _SKETCH_LG_K).alias(name)
                for name in ("old", "new")
            )
        )
        .select(
            "route",
            v1_users.alias("v1_users"),
            v2_users.alias("v2_users"),
            least(overlap, v1_users, v2_users).alias("both_users"),
        )
    )


def compute_rate_quantiles(
    calls: DataFrame,
    rule: RateRule = DEFAULT_RULE,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute each role's quantiles of calls per user and window, for tuning rate limits.

    Counts that sum to n calls have at most sqrt(2n) distinct values, so an exact histogram is
    smaller than the combined quantile sketches of many tasks would be.
    """
    counts = (
        calls.withColumn("user_role", role_or_unknown())
        .groupBy("user_role", "user_id", rule.window_start("called_at"))
        .count()
    )
    return (
        cumulative_counts(counts, ["user_role"], "count")
        .withColumn("permille", explode(lit(list(permilles))))
        .groupBy("user_role", "permille")
        .agg(
            F.max("total").alias("window_count"),
            quantile_of("count", col("permille")).alias("request_count"),
        )
    )


def approx_route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per route by day, week and overall from saved daily summaries."""
    summaries = summarize_daily_routes(read_table(spark, data_dir, "call_history"))
    return estimate_route_users_by_period(
        save(summaries, new_scratch_path(spark, "route-summaries"))
    )


def approx_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per route on api-v1, api-v2 and both."""
    return compute_version_overlap(read_table(spark, data_dir, "call_history"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each role's median and upper quantiles of calls per 30 seconds, to set rate limits."""
    return compute_rate_quantiles(read_table(spark, data_dir, "call_history"))
