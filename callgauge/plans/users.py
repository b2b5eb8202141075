"""Audits that reconcile the user store, the user files and the call logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from callgauge.functions.clock import utc_date
from callgauge.functions.text import ANY_UUID
from callgauge.functions.validation import first_failed_check
from callgauge.operators.frames import get_valid_frames
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.ordering import SlicedOrder, user_timeline
from callgauge.operators.parsing import filter_valid, filter_rejected
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.operators.user_rows import (
    get_first_row_per_user,
    parse_user_rows,
    parse_valid_user_rows,
    with_file_refused,
    with_load_outcome,
)
from callgauge.operators.users import (
    parse_store,
    get_valid_users,
    store_key,
    filter_user_entries,
)
from callgauge.schemas import USER_DETAIL_COLUMNS
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize


def find_conflicting_fields(store: DataFrame, lines: DataFrame) -> DataFrame:
    """Find field changes in the user files that a load ignores because the user already exists."""
    users = get_valid_users(store)
    user_lookup = Lookup(
        users.select("user_id", struct(*USER_DETAIL_COLUMNS).alias("stored")), "user_id"
    )
    fields = (
        struct(
            lit(name.removeprefix("user_")).alias("field"),
            col("stored")[name].alias("stored_value"),
            col(name).alias("file_value"),
        )
        for name in USER_DETAIL_COLUMNS
    )
    return (
        user_lookup.attach(parse_valid_user_rows(lines), "inner")
        .select("file_id", "line_no", "user_id", inline(array(*fields)))
        .filter(col("stored_value") != col("file_value"))
        .select("file_id", "line_no", "field", "user_id", "stored_value", "file_value")
    )


def find_stale_users(message_log: DataFrame, store: DataFrame) -> DataFrame:
    """Find users whose details in published messages no longer match the store."""
    entries = parse_store(store)
    stored_entry = struct(*USER_DETAIL_COLUMNS, "reason").alias("stored")
    name_changed, email_changed, role_changed = (
        col(c) != col("stored")[c] for c in USER_DETAIL_COLUMNS
    )
    finding = first_failed_check(
        not_stored=col("stored").isNull(),
        unreadable=col("stored.reason").isNotNull(),
        role_changed=role_changed,
        details_changed=name_changed | email_changed,
    )
    published_details = (
        get_valid_messages(message_log)
        .groupBy("user_id", *USER_DETAIL_COLUMNS)
        .agg(count("*").alias("messages"), F.max("enriched_at").alias("last_at"))
    )
    return (
        published_details.join(
            entries.select("user_id", stored_entry), "user_id", "left"
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .groupBy("user_id", "finding")
        .agg(
            F.sum("messages").alias("message_count"), F.max("last_at").alias("last_at")
        )
    )


def find_unknown_callers(
    frame_log: DataFrame,
    store: DataFrame,
    lines: DataFrame,
    rule: RateRule = DEFAULT_RULE,
) -> DataFrame:
    """Find callers missing from the store, with their missed alerts and the action to add them."""
    rows = parse_user_rows(lines).select("file_id", "user_id", "reason")
    rows = with_file_refused(materialize(rows, "user-rows"))
    remediation = (
        when(bool_and("file_refused"), "fix_file").otherwise("load").alias("remedy")
    )
    remediations = filter_valid(rows).groupBy("user_id").agg(remediation)
    return (
        get_valid_frames(frame_log)
        .groupBy("user_id", rule.window_start("msg_time"))
        .agg(
            count("*").alias("request_count"),
            F.min("msg_time").alias("first_at"),
            F.max("msg_time").alias("last_at"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("request_count").alias("frame_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            count_if(rule.exceeded_by()).alias("missed_alerts"),
        )
        .join(filter_user_entries(store), "user_id", "left_anti")
        .join(remediations, "user_id", "left")
        .fillna({"remedy": "not_listed"})
    )


def find_malformed_keys(frame_log: DataFrame, store: DataFrame) -> DataFrame:
    """Find malformed store keys that contain a UUID, and count the calls left unenriched.

    A key is reported only if its user has no correctly keyed entry, so fixing it would recover
    those calls.
    """
    calls = get_valid_frames(frame_log)
    frame_counts = calls.groupBy("user_id").agg(count("*").alias("frame_count"))
    return (
        store.filter(col("store_key").rlike(ANY_UUID))
        .withColumn("user_id", lower(regexp_extract("store_key", ANY_UUID, 0)))
        .filter(col("store_key") != store_key())
        .join(filter_user_entries(store), "user_id", "left_anti")
        .join(frame_counts, "user_id", "left")
        .fillna({"frame_count": 0})
        .select("store_key", store_key().alias("proper_key"), "frame_count")
    )


def find_idle_accounts(
    calls: DataFrame, store: DataFrame, idle_days: int = 14
) -> DataFrame:
    """Find stored accounts with no calls at all, or none in the history's last ``idle_days`` days."""
    last_calls = calls.groupBy("user_id").agg(
        F.max("called_at").alias("last_called_at")
    )
    last_calls = materialize(last_calls, "last-calls")
    last_day = last_calls.select(utc_date(F.max("last_called_at"))).scalar()
    return (
        get_valid_users(store)
        .select("user_id", "user_role")
        .join(last_calls, "user_id", "left")
        .withColumn("idle_days", datediff(last_day, utc_date("last_called_at")))
        .filter(col("last_called_at").isNull() | (col("idle_days") >= idle_days))
    )


def build_user_detail_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's name, email and role from their calls."""
    timeline = user_timeline(calls)
    runs = materialize(_collapse_runs_per_slice(calls, timeline), "detail-runs")
    change_flag = (~col("previous").eqNullSafe(struct(*USER_DETAIL_COLUMNS))).cast(
        "int"
    )
    versions = (
        timeline.with_running_sums(
            timeline.with_previous(runs, *USER_DETAIL_COLUMNS), version_no=change_flag
        )
        .groupBy("user_id", "version_no", *USER_DETAIL_COLUMNS)
        .agg(F.min("called_at").alias("valid_from"), F.sum("calls").alias("call_count"))
    )
    versions = materialize(versions, "detail-versions")
    # Self-join on the version number to find the next version without sorting a user's versions.
    version_ends = versions.select(
        "user_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(version_ends, ["user_id", "version_no"], "left").select(
        "user_id",
        "version_no",
        *USER_DETAIL_COLUMNS,
        "valid_from",
        "valid_to",
        "call_count"
    )


def _collapse_runs_per_slice(calls: DataFrame, timeline: SlicedOrder) -> DataFrame:
    """Collapse each run of identical details in a slice to one row with its first call's sort key."""
    details = struct(*USER_DETAIL_COLUMNS)
    slice_window = timeline.in_slice()
    run_start_cols = (
        F.max(when(col("changed"), col(name))).alias(name) for name in timeline.order
    )
    return (
        calls.filter(col("user_role").isNotNull())
        .select("user_id", *timeline.order, *USER_DETAIL_COLUMNS)
        .distinct()
        .transform(timeline.with_slices)
        .withColumn("changed", ~details.eqNullSafe(lag(details).over(slice_window)))
        .withColumn("run", count_if("changed").over(slice_window))
        .groupBy(*timeline.place(), "run", *USER_DETAIL_COLUMNS)
        .agg(*run_start_cols, count("*").alias("calls"))
        .select("user_id", *timeline.order, *USER_DETAIL_COLUMNS, "calls")
    )


def scan_user_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value store into a typed user table, with a ``reason`` for invalid entries."""
    entries = parse_store(read_table(spark, data_dir, "user_store"))
    return entries.select("user_id", "stored_user_id", *USER_DETAIL_COLUMNS, "reason")


def validate_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each row that would cause a load to reject its file, with the reason."""
    rejected_rows = filter_rejected(
        parse_user_rows(read_table(spark, data_dir, "user_file_lines"))
    )
    return rejected_rows.select("file_id", "line_no", "reason", "line_text")


def users_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the user files, keeping the first valid row for each user."""
    return get_first_row_per_user(
        parse_valid_user_rows(read_table(spark, data_dir, "user_file_lines"))
    )


def users_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the user files and report the outcome for each row."""
    rows = parse_user_rows(read_table(spark, data_dir, "user_file_lines"))
    rows = materialize(rows.drop("line_text"), "user-rows")
    outcomes = with_load_outcome(rows, read_table(spark, data_dir, "user_store"))
    return outcomes.select("file_id", "line_no", "user_id", "outcome")


def user_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields in the pending user files that conflict with the store."""
    store = read_table(spark, data_dir, "user_store")
    lines = read_table(spark, data_dir, "user_file_lines")
    return find_conflicting_fields(store, lines)


def stale_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose details in the enriched log differ from the store."""
    message_log = read_table(spark, data_dir, "enriched_messages")
    store = read_table(spark, data_dir, "user_store")
    return find_stale_users(message_log, store)


def unknown_caller_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw log's unknown callers and whether loading the pending files would add them."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    lines = read_table(spark, data_dir, "user_file_lines")
    return find_unknown_callers(frame_log, store, lines)


def misfiled_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users stored under malformed keys, with the number of affected calls."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return find_malformed_keys(frame_log, store)


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored accounts, including privileged ones, that are unused or idle for two weeks."""
    calls = read_table(spark, data_dir, "call_history")
    store = read_table(spark, data_dir, "user_store")
    return find_idle_accounts(calls, store)


def user_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successive versions of each user's name, email and role in the call history."""
    return build_user_detail_history(read_table(spark, data_dir, "call_history"))
