"""Per-user features derived only from call timestamps, API versions, methods and paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from callgauge.functions.calls import is_write, route
from callgauge.functions.clock import utc_date, utc_hour
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import NEW_VERSION

_NIGHT_END_HOUR = 6
_ROUTE_HASH_BUCKETS = 512
_ADDITIVE_COLUMNS = ("calls", "writes", "v2_calls", "night_calls", "windows", "alerts")


def aggregate_daily_activity(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate call and rate-limit window counts by ``user_id`` and ``call_date``."""
    is_night = utc_hour("window_start") < _NIGHT_END_HOUR
    return (
        calls.groupBy("user_id", rule.window_start("called_at"))
        .agg(
            count("*").alias("calls"),
            count_if(is_write()).alias("writes"),
            count_if(col("api_version") == NEW_VERSION).alias("v2_calls"),
        )
        .groupBy("user_id", utc_date("window_start").alias("call_date"))
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", "writes", "v2_calls")),
            F.sum(when(is_night, col("calls")).otherwise(0)).alias("night_calls"),
            count("*").alias("windows"),
            count_if(rule.exceeded_by("calls")).alias("alerts"),
            F.max("calls").alias("peak"),
        )
    )


def aggregate_user_activity(
    daily_activity: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`aggregate_daily_activity` output per user and count the active ``days``."""
    return daily_activity.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.max("peak").alias("peak"),
        count("*").alias("days"),
        *extra_aggs,
    )


def column_ratio(numerator: str, denominator: str = "calls") -> Column:
    return col(numerator) / col(denominator)


def activity_features() -> list[Column]:
    """Return volume, burstiness and usage features for :func:`aggregate_user_activity` output."""
    return [
        *(log1p(name) for name in ("calls", "days", "peak", "alerts")),
        log(column_ratio("calls", "windows")),
        column_ratio("alerts", "windows"),
        *(column_ratio(name) for name in ("writes", "v2_calls", "night_calls")),
    ]


def build_behaviour_features(calls: DataFrame) -> DataFrame:
    """Build a ``features`` array of activity and route usage for each ``user_id``.

    Feature hashing maps every route, however rare, into a fixed number of buckets. Their relative
    frequencies are square-root scaled so that common routes do not dominate rare, informative ones.
    """
    bucket_counts = map_from_entries(collect_list(struct("slot", "visits"))).alias(
        "by_slot"
    )
    route_diversity = array(
        log(F.sum("routes")), F.max("most") / F.sum("visits")
    ).alias("spread")
    scaled_frequencies = transform(
        sequence(lit(0), lit(_ROUTE_HASH_BUCKETS - 1)),
        lambda bucket: sqrt(zeroifnull(col("by_slot")[bucket]) / col("visits")),
    )
    route_features = (
        calls.groupBy("user_id", route().alias("route"))
        .count()
        .groupBy(
            "user_id", pmod(F.hash("route"), lit(_ROUTE_HASH_BUCKETS)).alias("slot")
        )
        .agg(F.sum("count"), F.max("count"), count("*"))
        .toDF("user_id", "slot", "visits", "most", "routes")
        .groupBy("user_id")
        .agg(bucket_counts, route_diversity, F.sum("visits").alias("visits"))
        .select("user_id", concat(scaled_frequencies, "spread").alias("route_mix"))
    )
    features = concat(array(*activity_features()), "route_mix").alias("features")
    user_activity = aggregate_user_activity(aggregate_daily_activity(calls)).join(
        route_features, "user_id"
    )
    return user_activity.select("user_id", features)
