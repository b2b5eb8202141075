"""Detect daily activity that deviates from user and peer baselines, even within the rate limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zip_with,
)

from callgauge.functions.calls import role_or_unknown, route
from callgauge.functions.clock import utc_date
from callgauge.learning.features import aggregate_daily_activity, column_ratio
from callgauge.operators.lookup import Lookup
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize

# Prior weight, in days, used to shrink a user's baseline towards the peer baseline.
_PEER_DAYS = 3

# Prior weight, in calls, used to smooth a user's route distribution towards the peer distribution.
_PEER_CALLS = 5

# Added to every variance to keep scores finite for constant features.
_MIN_VARIANCE = 0.01

# Smoothing term added to per-call ratio denominators, so a single call cannot look anomalous.
_QUIET_CALLS = 5


def compute_route_surprisal(calls: DataFrame) -> DataFrame:
    """Compute ``peer_role`` and route rarity, relative to the role and the user, per user and day.

    ``surprise`` sums the negative log frequency of each call's route among the role's visits. A
    visit is a distinct user, date, role and route, so a script cannot skew the baseline by
    repeating calls. ``novelty`` is the log-likelihood ratio of the day's route distribution to that
    of the user's other days, which can reveal an account takeover even if the activity is typical
    for the role.
    """
    call_date = utc_date("called_at").alias("call_date")
    role = role_or_unknown().alias("role")
    visits = calls.groupBy("user_id", call_date, role, route().alias("route")).count()
    visits = materialize(visits, "visits")
    route_totals = visits.groupBy("role", "route").agg(
        F.count("*").alias("route_visits")
    )
    role_totals = visits.groupBy("role").agg(F.count("*").alias("role_visits"))
    visits = Lookup(role_totals, "role").attach(
        Lookup(route_totals, "role", "route").attach(visits)
    )
    count = col("count")
    peer_frequency = column_ratio("route_visits", "role_visits")
    baseline_calls = (
        _sum_over_other_days("user_id", "role", "route") + _PEER_CALLS * peer_frequency
    )
    daily_stats = visits.withColumn("usual_calls", baseline_calls).groupBy(
        "user_id", "call_date"
    )
    daily_stats = daily_stats.agg(
        F.max(struct("count", "role"))["role"].alias("peer_role"),
        F.sum(count * -log(peer_frequency)).alias("surprise"),
        F.max("count").alias("top_route_calls"),
        F.sum(count * log(column_ratio("count", "usual_calls"))).alias("excess"),
        F.sum("count").alias("count"),
    )
    # Normalize counts after aggregating, so the per-user window processes only one row per day.
    novelty = col("excess") - count * log(
        count / (_sum_over_other_days("user_id") + _PEER_CALLS)
    )
    return daily_stats.withColumn("novelty", novelty).drop("excess", "count")


def _sum_over_other_days(*partition_keys: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*partition_keys)) - col("count")


def _anomaly_features() -> dict[str, Column]:
    smoothed_calls = col("calls") + _QUIET_CALLS
    return {
        "volume": log("calls"),
        "burstiness": log(column_ratio("calls", "windows")),
        "writing": col("writes") / smoothed_calls,
        "night_use": col("night_calls") / smoothed_calls,
        "repetition": col("top_route_calls") / smoothed_calls,
        "rare_routes": col("surprise") / smoothed_calls,
        "new_routes": col("novelty") / smoothed_calls,
    }


def _z_scores(trait: str) -> tuple[Column, Column]:
    """Return a feature's z-scores against the user's leave-one-out baseline and the peer baseline."""
    deviation = col(trait) - col(f"{trait}_mean")
    user_window = Window.partitionBy("user_id")
    peer_variance = col(f"{trait}_variance") + _MIN_VARIANCE
    total_weight = F.count("*").over(user_window) - 1 + _PEER_DAYS
    user_mean = (F.sum(deviation).over(user_window) - deviation) / total_weight
    sum_squares = (
        F.sum(deviation * deviation).over(user_window)
        - deviation * deviation
        + _PEER_DAYS * peer_variance
    )
    user_variance = sum_squares / total_weight - user_mean * user_mean
    return (deviation - user_mean) / sqrt(user_variance), deviation / sqrt(
        peer_variance
    )


def score_daily_anomalies(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE, threshold: float = 4.0
) -> DataFrame:
    """Score each user's daily activity against their own baseline and their role's baseline.

    Each score is the L2 norm of the feature z-scores, clipped at zero because below-average
    activity is not abuse. ``anomaly_score`` is the geometric mean of the two scores, so a day is
    flagged only if it deviates from both baselines. ``main_trait`` is the feature with the largest
    combined z-score, and ``rate_alerted`` indicates whether the day also triggers the rate rule.
    """
    features = _anomaly_features()
    daily_stats = aggregate_daily_activity(calls, rule).join(
        compute_route_surprisal(calls), ["user_id", "call_date"]
    )
    daily_stats = materialize(daily_stats.withColumns(features), "user-days")
    peer_baselines = daily_stats.groupBy("peer_role").agg(
        *(avg(feature).alias(f"{feature}_mean") for feature in features),
        *(var_pop(feature).alias(f"{feature}_variance") for feature in features),
    )
    user_z_scores, peer_z_scores = zip(*map(_z_scores, features))
    clipped_z_scores = {
        name: transform(array(*z_scores), lambda z: greatest(z, lit(0.0)))
        for name, z_scores in (("own", user_z_scores), ("peer", peer_z_scores))
    }
    user_score, peer_score = (
        sqrt(aggregate(name, lit(0.0), lambda acc, z: acc + z * z))
        for name in clipped_z_scores
    )
    combined_z_scores = zip_with("own", "peer", lambda a, b: a + b)
    top_position = array_position(combined_z_scores, array_max(combined_z_scores)).cast(
        "int"
    )
    top_feature = element_at(lit(list(features)), top_position)
    return (
        Lookup(peer_baselines, "peer_role")
        .attach(daily_stats)
        .withColumns(clipped_z_scores)
        .select(
            "user_id",
            "call_date",
            "peer_role",
            col("calls").alias("call_count"),
            (col("alerts") > 0).alias("rate_alerted"),
            F.round(user_score, 4).alias("own_score"),
            F.round(peer_score, 4).alias("peer_score"),
            F.round(sqrt(user_score * peer_score), 4).alias("anomaly_score"),
            when(array_max(combined_z_scores) > 0, top_feature).alias("main_trait"),
        )
        .withColumn("anomalous", col("anomaly_score") >= threshold)
    )


def behaviour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores per user and day, relative to user and peer baselines."""
    return score_daily_anomalies(read_table(spark, data_dir, "call_history"))
