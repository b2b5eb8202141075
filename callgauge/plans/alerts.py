"""Reports on the causes of rate alerts and the effectiveness of the rate rule."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    row_number,
    stack,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from callgauge.functions.calls import is_write
from callgauge.functions.clock import period_index, period_start, add_duration, utc_date
from callgauge.operators.frames import get_valid_frames
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.quantiles import cumulative_counts
from callgauge.operators.rates import (
    DEFAULT_RULE,
    RateRule,
    format_alert_line,
    alerts,
    count_calls_per_window,
)
from callgauge.operators.users import get_valid_users
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize


def get_stored_user_alerts(
    frame_log: DataFrame, store: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Return alerts for stored users from the raw log, enriching and counting in one batch job.

    Calls are counted first and only the alerts are joined to users, so no intermediate JSON is
    written or read.
    """
    calls = get_valid_frames(frame_log)
    users = get_valid_users(store)
    return (
        alerts(calls, rule, time="msg_time")
        .join(users, "user_id")
        .select(
            "window_start",
            add_duration("window_start", rule.window).alias("window_end"),
            "user_id",
            "user_name",
            "request_count",
            format_alert_line().alias("alert_line"),
        )
    )


def get_alert_evidence(calls: DataFrame, rule: RateRule = DEFAULT_RULE) -> DataFrame:
    """Summarize the user's activity in each alert window of the call archive."""
    top_path = F.min(struct(-col("calls"), "api_path"))
    return (
        calls.groupBy(rule.window_start("called_at"), "user_id", "api_path")
        .agg(
            count("*").alias("calls"),
            count_if(is_write()).alias("writes"),
            F.max(struct("called_at", "call_id", "user_role")).alias("last_call"),
        )
        .groupBy("window_start", "user_id")
        .agg(
            F.sum("calls").alias("request_count"),
            F.sum("writes").alias("write_count"),
            count("*").alias("path_count"),
            top_path["api_path"].alias("top_path"),
            F.max("calls").alias("top_path_count"),
            F.max("last_call")["user_role"].alias("user_role"),
        )
        .filter(rule.exceeded_by())
    )


def merge_alerts_into_episodes(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Merge each user's alerts in consecutive windows into a single episode."""
    alert_no = row_number().over(Window.partitionBy("user_id").orderBy("window_start"))
    return (
        alerts(calls, rule)
        .withColumn("episode", period_index("window_start", rule.window) - alert_no)
        .groupBy("user_id", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            add_duration(F.max("window_start"), rule.window).alias("episode_end"),
            count("*").alias("window_count"),
            F.sum("request_count").alias("request_count"),
            F.max("request_count").alias("peak_count"),
        )
        .drop("episode")
    )


def rank_offenders(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE, min_days: int = 3
) -> DataFrame:
    """Rank users with alerts on at least ``min_days`` days by their total calls over the limit."""
    day_no = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    offenders = (
        alerts(calls, rule)
        .groupBy("user_id", utc_date("window_start").alias("day"))
        .agg(count("*").alias("alerts"), F.sum("request_count").alias("calls"))
        .withColumn("streak", unix_date("day") - day_no)
        .groupBy("user_id", "streak")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("calls").alias("calls"),
            count("*").alias("days"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.sum("days").alias("alert_days"),
            F.max("days").alias("longest_streak"),
            (F.sum("calls") - F.sum("alerts") * rule.threshold).alias("excess_calls"),
        )
        .filter(col("alert_days") >= min_days)
    )
    offenders = materialize(offenders, "offenders")
    # Rank the distinct totals to avoid shuffling all users into a single partition.
    rank = (col("total") - col("cumulative") + 1).alias("offender_rank")
    ranks = cumulative_counts(offenders, [], "excess_calls", sliced=True)
    ranked = Lookup(ranks.select("excess_calls", rank), "excess_calls").attach(
        offenders
    )
    return ranked.select(*offenders.columns, "offender_rank")


def count_alerts_by_rule(
    calls: DataFrame,
    window_seconds: Sequence[int] = (10, 30, 60, 300),
    thresholds: Sequence[int] = (3, 5, 10, 20, 50),
) -> DataFrame:
    """Count the alerts that each combination of window length and threshold would have raised.

    The archive is aggregated once, using the greatest common divisor of the window lengths.
    """
    base_rule = RateRule(window=timedelta(seconds=gcd(*window_seconds)))
    windows = (
        struct(
            lit(seconds).alias("window_seconds"),
            period_start("window_start", timedelta(seconds=seconds)).alias("start"),
        )
        for seconds in window_seconds
    )
    exploded_thresholds = explode(lit(list(thresholds)))
    rule_cols = ["window_seconds", "threshold"]
    per_user = (
        count_calls_per_window(calls, base_rule)
        .select("user_id", "request_count", inline(array(*windows)))
        .groupBy("window_seconds", "start", "user_id")
        .agg(F.sum("request_count").alias("calls"))
        .filter(col("calls") > min(thresholds))
        .withColumn("threshold", exploded_thresholds)
        .withColumn("excess", col("calls") - col("threshold"))
        .filter(col("excess") > 0)
        .groupBy(*rule_cols, "user_id")
        .agg(count("*").alias("alerts"), F.sum("excess").alias("excess"))
    )
    rule_grid = (
        calls.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(window_seconds))).alias("window_seconds"))
        .withColumn("threshold", exploded_thresholds)
    )
    return (
        per_user.unionByName(rule_grid, allowMissingColumns=True)
        .groupBy(rule_cols)
        .agg(
            zeroifnull(F.sum("alerts")).alias("alert_count"),
            count("user_id").alias("user_count"),
            zeroifnull(F.sum("excess")).alias("excess_calls"),
        )
    )


def compute_rolling_peaks(calls: DataFrame, rule: RateRule = DEFAULT_RULE) -> DataFrame:
    """Return each user's daily peak call count over a sliding window, where it exceeds the limit.

    A call enters the rolling count at its timestamp and exits one window later. Within a fixed
    window, the count is therefore the entries so far plus the pending exits. These two running
    sums only require sorting within each user and fixed window.
    """
    entry_cols = col("called_at"), col("calls"), lit(0).cast("bigint")
    exit_cols = (
        add_duration("called_at", rule.window),
        lit(0).cast("bigint"),
        col("calls"),
    )
    running_window = Window.partitionBy("user_id", "window_start").orderBy("at")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_count = F.sum("leave").over(full_window) + F.sum(
        col("enter") - col("leave")
    ).over(running_window)
    return (
        calls.groupBy("user_id", "called_at")
        .agg(count("*").alias("calls"))
        .select(
            "user_id",
            stack(lit(2), *entry_cols, *exit_cols).alias("at", "enter", "leave"),
        )
        .withColumn("window_start", rule.window_start("at"))
        .withColumns(
            {"rolling": rolling_count, "fixed": F.sum("enter").over(full_window)}
        )
        .filter(col("enter") > 0)
        .groupBy("user_id", utc_date("at").alias("call_date"))
        .agg(
            F.max("rolling").alias("rolling_peak"),
            F.min(struct(-col("rolling"), "at"))["at"].alias("peak_at"),
            F.max("fixed").alias("fixed_peak"),
        )
        .filter(rule.exceeded_by("rolling_peak"))
        .withColumn("missed", ~rule.exceeded_by("fixed_peak"))
    )


def flag_redelivery_alerts(
    message_log: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Return alerts from the enriched log, flagging false positives caused by redelivery."""
    return (
        get_valid_messages(message_log)
        .groupBy(rule.window_start("enriched_at"), "user_id")
        .agg(
            count("*").alias("request_count"),
            count_distinct("msg_partition", "msg_offset").alias("record_count"),
        )
        .filter(rule.exceeded_by())
        .withColumn("false_alert", ~rule.exceeded_by("record_count"))
    )


def compare_event_and_arrival_alerts(
    message_log: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Compare event-time alerts with arrival-time alerts, which a flushed backlog inflates."""
    timestamps = create_map(lit("stamped"), "enriched_at", lit("arrival"), "msg_time")
    event_alert = rule.exceeded_by("stamped_count")
    arrival_alert = rule.exceeded_by("arrival_count")
    raised_by = (
        when(event_alert & arrival_alert, "both")
        .when(event_alert, "stamped")
        .otherwise("arrival")
    )
    return (
        get_valid_messages(message_log)
        .select("user_id", explode(timestamps).alias("clock", "time"))
        .groupBy(rule.window_start("time"), "user_id")
        .agg(
            count_if(col("clock") == "stamped").alias("stamped_count"),
            count_if(col("clock") == "arrival").alias("arrival_count"),
        )
        .filter(event_alert | arrival_alert)
        .withColumn("raised_by", raised_by)
    )


def known_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored users with more than 5 calls in a 30-second window of the raw log."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return get_stored_user_alerts(frame_log, store)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the write count, API paths and user role for each alert in the archive."""
    return get_alert_evidence(read_table(spark, data_dir, "call_history"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive alerts in the archive as episodes, so one long burst is one incident."""
    return merge_alerts_into_episodes(read_table(spark, data_dir, "call_history"))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users who exceeded the rate limit on three or more days."""
    return rank_offenders(read_table(spark, data_dir, "call_history"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive alerts for 20 combinations of window length and threshold, to tune the rule."""
    return count_alerts_by_rule(read_table(spark, data_dir, "call_history"))


def rolling_peak_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's daily rolling 30-second peak, exposing bursts that fixed windows split."""
    return compute_rolling_peaks(read_table(spark, data_dir, "call_history"))


def alerts_from_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alerts were raised only because enriched log records were redelivered."""
    return flag_redelivery_alerts(read_table(spark, data_dir, "enriched_messages"))


def alerts_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enriched log alerts by event and arrival time, to tell backlogs from real bursts."""
    return compare_event_and_arrival_alerts(
        read_table(spark, data_dir, "enriched_messages")
    )
