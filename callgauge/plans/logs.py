"""Log audits: missing offsets, duplicate records, publish lag and late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from callgauge.functions.clock import (
    MILLISECOND,
    SECOND,
    floor_div,
    to_micros,
    period_start,
)
from callgauge.operators.lateness import (
    compute_close_markers,
    compute_close_offsets,
    is_late,
)
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.ordering import SlicedOrder
from callgauge.operators.quantiles import cumulative_counts, quantile_of
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize

_WORD_BITS = 64
_WORDS_PER_SLICE = 1 << 16


def find_offset_gaps(records: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Summarize the range, duplicates and gaps of ``msg_offset`` in each partition.

    Offsets are packed into 64-bit masks before the shuffle. A gap is either a run of zeros
    within a mask or the missing range between consecutive masks in a partition.
    """
    word_index = floor_div(col("msg_offset"), _WORD_BITS).alias("word")
    offset_bit = expr(f"shiftleft(1L, int(pmod(msg_offset, {_WORD_BITS})))")
    trimmed_bits = rtrim(F.bin("mask"), lit("0"))
    last_offset = col("word") * _WORD_BITS + (length(F.bin("mask")) - 1)
    masks = (
        records.groupBy(*partition_cols, word_index)
        .agg(bit_or(offset_bit).alias("mask"), count("*").alias("rows"))
        .withColumns(
            {"first": last_offset - length(trimmed_bits) + 1, "last": last_offset}
        )
    )
    ordering = SlicedOrder(
        partition_cols, ["word"], [floor_div(col("word"), _WORDS_PER_SLICE)]
    )
    zero_runs = regexp_extract_all(trimmed_bits, lit("0+"), 0)
    internal_gaps = transform(zero_runs, lambda run: length(run).cast("bigint"))
    preceding_gap = zeroifnull(col("first") - col("previous.last") - 1)
    record_count = F.sum(bit_count("mask"))
    return (
        ordering.with_previous(masks, "last")
        .withColumn("gaps", array_remove(array_append(internal_gaps, preceding_gap), 0))
        .groupBy(partition_cols)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            record_count.alias("record_count"),
            (F.sum("rows") - record_count).alias("repeated_rows"),
            F.sum(size("gaps")).alias("gap_count"),
            (F.max("last") - F.min("first") + 1 - record_count).alias(
                "missing_offsets"
            ),
            zeroifnull(F.max(array_max("gaps"))).alias("longest_gap"),
        )
    )


def compute_publish_lag_quantiles(
    message_log: DataFrame,
    period: timedelta = timedelta(minutes=10),
    slow_threshold: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Compute exact quantiles of enrichment-to-publish lag per partition and period."""
    lags = (
        get_valid_messages(message_log)
        .select(
            "msg_partition",
            "msg_offset",
            period_start("msg_time", period).alias("period_start"),
            (unix_millis("msg_time") - unix_millis("enriched_at")).alias("lag"),
        )
        .distinct()
    )
    keys = ["msg_partition", "period_start"]
    slow_frequency = when(
        col("lag") > slow_threshold // MILLISECOND, col("frequency")
    ).otherwise(0)
    return (
        cumulative_counts(lags, keys, "lag", sliced=True)
        .groupBy(keys)
        .agg(
            F.sum("frequency").alias("message_count"),
            quantile_of("lag", 500).alias("p50_lag_ms"),
            quantile_of("lag", 990).alias("p99_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            F.sum(slow_frequency).alias("slow_count"),
        )
    )


def count_losses_by_lateness(
    message_log: DataFrame,
    rule: RateRule = DEFAULT_RULE,
    lateness_seconds: Sequence[int] = (0, 30, 120, 600, 1800, 3600),
) -> DataFrame:
    """Count the late messages and missed alerts under each allowed lateness setting."""
    calls = get_valid_messages(message_log).select(
        "msg_partition",
        "msg_offset",
        "user_id",
        "enriched_at",
        rule.window_start("enriched_at"),
    )
    lateness_values = explode(lit(list(lateness_seconds)))
    calls = materialize(calls, "calls").withColumn("lateness_seconds", lateness_values)
    lateness_micros = col("lateness_seconds").cast("bigint") * to_micros(SECOND)
    keys = "lateness_seconds", "msg_partition"
    close_offsets = compute_close_offsets(
        compute_close_markers(calls, rule, lateness_micros, *keys), *keys
    )
    alert_count = count_if(rule.exceeded_by("calls"))
    return (
        Lookup(materialize(close_offsets, "closing-offsets"), *keys, "window_start")
        .attach(calls)
        .groupBy("lateness_seconds", "window_start", "user_id")
        .agg(count("*").alias("calls"), count_if(~is_late()).alias("on_time"))
        .groupBy("lateness_seconds")
        .agg(
            F.sum("calls").alias("message_count"),
            (F.sum("calls") - F.sum("on_time")).alias("late_count"),
            alert_count.alias("alert_count"),
            (alert_count - count_if(rule.exceeded_by("on_time"))).alias("lost_alerts"),
        )
    )


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate offsets in each partition of the raw and enriched logs."""
    frames, messages = (
        read_table(spark, data_dir, table).withColumn("source_table", lit(table))
        for table in ("api_frames", "enriched_messages")
    )
    records = frames.unionByName(messages.withColumn("topic", lit("")))
    return find_offset_gaps(records, ["source_table", "topic", "msg_partition"])


def publish_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the enriched log's publish lag per partition and ten-minute window."""
    return compute_publish_lag_quantiles(
        read_table(spark, data_dir, "enriched_messages")
    )


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare losses at allowed lateness values of up to one hour, to help tune the setting."""
    return count_losses_by_lateness(read_table(spark, data_dir, "enriched_messages"))
