"""User analytics on the call history: volume, usage patterns, growth and access violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from callgauge.functions.calls import api_area, is_write, role_or_unknown, route
from callgauge.functions.clock import (
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from callgauge.operators.lookup import Lookup
from callgauge.operators.ordering import user_timeline
from callgauge.operators.quantiles import cumulative_counts_by_slice, value_at
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import API_TOPICS, NEW_VERSION, OLD_VERSION
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize

# Maps each restricted API area to its allowed roles.
ACCESS_RULES = MappingProxyType(
    {"admin": ("SuperUser",), "review": ("Moderator", "SuperUser")}
)


def aggregate_usage_with_subtotals(calls: DataFrame) -> DataFrame:
    """Count calls and distinct users by version, method and role, labeling subtotals ``ALL``."""
    dimensions = ["api_version", "http_method", "user_role"]
    # Pre-aggregate by user, because the cube expands each input row into eight.
    return (
        calls.withColumn("user_role", role_or_unknown())
        .groupBy(*dimensions, "user_id")
        .count()
        .cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("count").alias("call_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .fillna("ALL", dimensions)
        .select("total_level", *dimensions, "call_count", "user_count")
    )


def get_top_callers(calls: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` callers per day and role, with their share of the day's calls."""
    counts = (
        calls.withColumns(
            {"call_date": utc_date("called_at"), "user_role": role_or_unknown()}
        )
        .groupBy("call_date", "user_role", "user_id")
        .agg(count("*").alias("call_count"))
    )
    day_totals = counts.groupBy("call_date").agg(F.sum("call_count").alias("day_calls"))
    day_share = (col("call_count") / col("day_calls")).alias("day_share")
    # Filtering on the row number lets each task shuffle only its local top N.
    rank_window = Window.partitionBy("call_date", "user_role").orderBy(
        desc("call_count"), "user_id"
    )
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(day_totals, "call_date")
        .select("call_date", "user_role", "place", "user_id", "call_count", day_share)
    )


def build_usage_profiles(
    history: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Profile each user's call volume, distinct routes and call rate to help detect bots."""
    columns = [
        "user_id",
        "called_at",
        "call_id",
        is_write().alias("write"),
        route().alias("route"),
    ]
    gap = micros_between("previous.called_at", "called_at").alias("gap")
    timeline = user_timeline(history)
    calls = timeline.with_previous(history.select(columns).distinct(), "called_at")
    calls = calls.select(
        "user_id", rule.window_start("called_at"), "route", gap, "write"
    )
    # Count each user's calls by window, by route and by time since the previous call in one pass.
    dimensions = ["window_start", "route", "gap"]
    counts = calls.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(count("*").alias("frequency"), count_if("write").alias("writes"))
    partial_profiles = materialize(
        _aggregate_partial_profiles(counts, timeline.is_cut), "profile-parts"
    )
    profiles = partial_profiles.groupBy("user_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("call_count", "active_days", "route_count")
        ),
        (F.sum("writes") / F.sum("call_count")).alias("write_share"),
        F.max("peak_count").alias("peak_count"),
        F.max("part_median").alias("part_median"),
    )
    skewed_user_gaps = partial_profiles.filter(timeline.is_cut & isnotnull("gap"))
    # Calls with a null user ID do not belong to a single caller, so their median gap is null.
    median = when(isnotnull("user_id"), coalesce("median_gap_seconds", "part_median"))
    return (
        profiles.join(_compute_median_gaps(skewed_user_gaps), "user_id", "left")
        .withColumn("median_gap_seconds", median)
        .drop("part_median")
    )


def _aggregate_partial_profiles(counts: DataFrame, is_skewed: Column) -> DataFrame:
    """Aggregate counts to one row per user, or one per day, route and ``gap`` for skewed users."""
    day = utc_date("window_start")
    is_window = isnotnull("window_start")
    counts = counts.select(
        "user_id",
        when(is_skewed, struct(day, "route", "gap")).alias("part"),
        day.alias("day"),
        when(is_window, col("frequency")).alias("calls"),
        when(is_window, col("writes")).alias("writes"),
        isnotnull("route").alias("is_route"),
        "gap",
        when(isnotnull("gap"), col("frequency")).alias("gaps"),
    )
    running_window = Window.partitionBy("user_id", "part").orderBy("gap", "day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "opens_day": isnotnull("day")
        & ~lag("day").over(running_window).eqNullSafe(col("day")),
        "cumulative": F.sum("gaps").over(running_window),
        "total": F.sum("gaps").over(full_window),
    }
    return (
        counts.withColumns(window_columns)
        .groupBy("user_id", "part")
        .agg(
            F.sum("calls").alias("call_count"),
            count_if("opens_day").alias("active_days"),
            count_if("is_route").alias("route_count"),
            F.sum("writes").alias("writes"),
            F.max("calls").alias("peak_count"),
            F.sum("gaps").alias("frequency"),
            _median_gap().alias("part_median"),
        )
        .withColumn("gap", col("part.gap"))
        .drop("part")
    )


def _compute_median_gaps(gaps: DataFrame) -> DataFrame:
    """Compute each user's exact median time between calls from the ``frequency`` of each gap."""
    median = _median_gap().alias("median_gap_seconds")
    return (
        cumulative_counts_by_slice(gaps, ["user_id"], "gap")
        .groupBy("user_id")
        .agg(median)
    )


def _median_gap() -> Column:
    """Build an aggregate for the median gap in seconds from ``cumulative`` and ``total`` counts."""
    lower, upper = (
        value_at("gap", floor_div(col("total") + offset, 2)) for offset in (1, 2)
    )
    return (lower + upper) / (2 * to_micros(SECOND))


def _get_active_days(calls: DataFrame) -> DataFrame:
    return calls.select("user_id", utc_date("called_at").alias("day")).distinct()


def active_users(calls: DataFrame) -> DataFrame:
    """Count daily active, rolling seven-day active and new users for each day of the history.

    Each active day starts an interval that lasts seven days or until the user's next active day,
    whichever is sooner. A user's intervals never overlap, so sums can replace distinct counts.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_end = least(date_add("day", 6), date_sub(lead("day").over(user_window), 1))
    intervals = (
        _get_active_days(calls)
        .select(
            "day",
            interval_end.alias("until"),
            lag("day").over(user_window).isNull().alias("new"),
        )
        .groupBy("day", "until", "new")
        .count()
    )
    intervals = materialize(intervals, "stays")
    calendar = intervals.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("call_date")
    )
    interval_days = intervals.withColumn("call_date", explode(sequence("day", "until")))
    is_active_day = col("call_date") == col("day")
    user_counts = interval_days.groupBy("call_date").agg(
        F.sum(when(is_active_day, col("count"))).alias("daily_users"),
        F.sum("count").alias("weekly_users"),
        F.sum(when(is_active_day & col("new"), col("count"))).alias("new_users"),
    )
    return calendar.join(user_counts, "call_date", "left").fillna(0)


def retention(calls: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first call date."""
    cohort_activity = (
        _get_active_days(calls)
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_since"))
        .count()
    )
    cohort_activity = materialize(cohort_activity, "returns")
    last_day = cohort_activity.select(
        F.max(date_add("cohort_date", "days_since"))
    ).scalar()
    counts_by_day = map_from_entries(collect_list(struct("days_since", "count")))
    active_count = zeroifnull(try_element_at("by_day", "days_since"))
    return (
        cohort_activity.groupBy("cohort_date")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("age", datediff(last_day, "cohort_date"))
        .withColumn("days_since", explode(sequence(lit(0), "age")))
        .withColumns({"cohort_size": col("by_day")[0], "active_users": active_count})
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .drop("by_day", "age")
    )


def classify_migration_stages(calls: DataFrame) -> DataFrame:
    """Classify each user's stage of migration from the old API version to the new one."""
    is_v1 = col("api_version") == OLD_VERSION
    is_v2 = col("api_version") == NEW_VERSION
    users = (
        calls.filter(col("api_version").isin(*API_TOPICS))
        .groupBy("user_id")
        .agg(
            count_if(is_v1).alias("v1_calls"),
            count_if(is_v2).alias("v2_calls"),
            F.max(when(is_v1, col("called_at"))).alias("last_v1_at"),
            F.min(when(is_v2, col("called_at"))).alias("first_v2_at"),
        )
    )
    users = materialize(users, "versions")
    is_mixed = col("last_v1_at") >= col("first_v2_at")
    v1_after_v2_counts = (
        Lookup(users.filter(is_mixed).select("user_id", "first_v2_at"), "user_id")
        .attach(calls.filter(is_v1), "inner")
        .filter(col("called_at") >= col("first_v2_at"))
        .groupBy("user_id")
        .agg(count("*").alias("v1_calls_after"))
    )
    stage = (
        when(col("v2_calls") == 0, "v1_only")
        .when(col("v1_calls") == 0, "v2_only")
        .when(is_mixed, "mixed")
        .otherwise("migrated")
    )
    return (
        users.join(v1_after_v2_counts, "user_id", "left")
        .fillna(0)
        .withColumn("stage", stage)
    )


def find_access_violations(
    calls: DataFrame, rules: Mapping[str, Sequence[str]] = ACCESS_RULES
) -> DataFrame:
    """Find users who called a restricted API area without an allowed role."""
    role = col("user_role")
    violations = (
        (col("area") == area) & (role.isNull() | ~role.isin(*allowed_roles))
        for area, allowed_roles in rules.items()
    )
    return (
        calls.withColumn("area", api_area())
        .filter(reduce(or_, violations, lit(False)))
        .groupBy("user_id", "area")
        .agg(
            count("*").alias("violation_count"),
            count_if(is_write()).alias("write_count"),
            count_if(role.isNull()).alias("no_role_count"),
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
        )
    )


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls and distinct users by version, method and role, with all subtotals."""
    return aggregate_usage_with_subtotals(read_table(spark, data_dir, "call_history"))


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten users by call count for each day and role."""
    return get_top_callers(read_table(spark, data_dir, "call_history"))


def user_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user in the call history to help detect bots."""
    return build_usage_profiles(read_table(spark, data_dir, "call_history"))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active, weekly active and new users for each day of the call history."""
    return active_users(read_table(spark, data_dir, "call_history"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-N retention for each daily cohort of new users."""
    return retention(read_table(spark, data_dir, "call_history"))


def version_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report migration stages to show who still depends on api-v1 before it is retired."""
    return classify_migration_stages(read_table(spark, data_dir, "call_history"))


def role_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls to the admin and review areas by users without the required role."""
    return find_access_violations(read_table(spark, data_dir, "call_history"))
