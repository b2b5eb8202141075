"""Alert as soon as a user exceeds the limit, without waiting for the window to close."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    get,
    least,
    lit,
    sort_array,
)

from callgauge.functions.clock import MINUTE
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, collect_partition_values
from callgauge.streaming.job import StreamJob
from callgauge.streaming.merging import IncrementalMergeJob

_WINDOW_SCHEMA = """
    window_start timestamp, user_id string, request_count bigint, earliest array<timestamp>,
    last_at timestamp
"""
_UPSERT_KEY = ["window_start", "user_id"]


@dataclass(kw_only=True)
class EarlyAlertJob(IncrementalMergeJob):
    """Upsert alerts by window and user, from the call that exceeds the threshold onward.

    Each micro-batch idempotently appends a partial aggregate per user and window: the count, the
    latest timestamp and the earliest ``threshold + 1`` timestamps. Only the affected windows are
    re-aggregated, and only partitions with new or updated alerts are rewritten.
    """

    rule: RateRule = DEFAULT_RULE
    slice_length: timedelta = MINUTE

    reads = "enriched_messages"
    usual_interval = StreamJob.usual_interval

    @cached_property
    def parts(self) -> Table:
        return self.sliced_table("parts", _WINDOW_SCHEMA)

    @cached_property
    def alerts(self) -> Table:
        return self.sliced_table("alerts", _WINDOW_SCHEMA)

    def arrivals(self, records: DataFrame) -> DataFrame:
        return get_valid_messages(records).select("user_id", "enriched_at")

    def result(self) -> DataFrame:
        triggered_at = get("earliest", self.rule.threshold).alias("triggered_at")
        return self.alerts.read().select(
            *_UPSERT_KEY, "request_count", triggered_at, "last_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.parts.append(self._combine(self._instants(batch_df)), batch_id)
        partials = self.parts.read(
            time_slice=self.parts.partitions("time_slice", newest_only=True)
        )
        windows = self._combine(
            partials.join(self.parts.last_written(), _UPSERT_KEY, "left_semi")
        )
        with cached(windows.filter(self.rule.exceeded_by())) as updates_df:
            if affected_slices := collect_partition_values(updates_df, "time_slice"):
                unchanged_df = self.alerts.read(time_slice=affected_slices).join(
                    updates_df, _UPSERT_KEY, "left_anti"
                )
                self.alerts.replace(
                    unchanged_df.unionByName(updates_df),
                    batch_id,
                    time_slice=affected_slices,
                )

    def _instants(self, calls: DataFrame) -> DataFrame:
        # Pre-aggregate so each window group gets at most one row per millisecond, at any volume.
        repeat_count = least("request_count", lit(self.rule.threshold + 1)).cast("int")
        return (
            calls.groupBy("user_id", col("enriched_at").alias("last_at"))
            .agg(count("*").alias("request_count"))
            .withColumn("window_start", self.rule.window_start("last_at"))
            .withColumn("earliest", array_repeat("last_at", repeat_count))
        )

    def _combine(self, partials: DataFrame) -> DataFrame:
        timestamps = sort_array(flatten(collect_list("earliest")))
        windows = partials.groupBy(_UPSERT_KEY).agg(
            F.sum("request_count").alias("request_count"),
            F.slice(timestamps, 1, self.rule.threshold + 1).alias("earliest"),
            F.max("last_at").alias("last_at"),
        )
        return self.sliced(windows, "window_start")


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with the timestamp of the triggering call and the latest call count."""
    return EarlyAlertJob.replay(spark, data_dir).result()
