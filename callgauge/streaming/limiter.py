"""Determine which individual calls a rate limit would deny."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from callgauge.functions.clock import add_duration
from callgauge.operators.throttling import with_rate_limit_decisions
from callgauge.sources.scratch import workspace
from callgauge.sources.table import Table
from callgauge.streaming.alerts import RateJob

_RECORD_KEY = ["user_id", "enriched_at", "msg_partition", "msg_offset"]
_CALL_SCHEMA = """
    window_start timestamp, user_id string, enriched_at timestamp,
    msg_partition int, msg_offset bigint
"""
_THROTTLED_WINDOW_SCHEMA = """
    user_id string, window_start timestamp, accepted_count bigint, denied_count bigint,
    first_denied_at timestamp
"""


@dataclass(kw_only=True)
class RateLimiterJob(RateJob):
    """Deny each call that would exceed the threshold of accepted calls in a sliding window.

    Calls are buffered in a table until their window closes, so late calls are evaluated in
    event-time order. Only calls accepted in the latest closed window can affect later decisions;
    they are stored as the used quota.
    """

    part_schema = f"{_CALL_SCHEMA}, count bigint"

    @cached_property
    def denied(self) -> Table:
        return Table(
            self.spark, self.path("denied"), f"{_CALL_SCHEMA}, denied_count bigint"
        )

    @cached_property
    def throttled(self) -> Table:
        return Table(self.spark, self.path("throttled"), _THROTTLED_WINDOW_SCHEMA)

    @cached_property
    def in_use(self) -> Table:
        return Table(
            self.spark, self.path("allowance_in_use"), f"{_CALL_SCHEMA}, copies bigint"
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.window(), *_RECORD_KEY).count()

    def result(self) -> DataFrame:
        """Return one row per user and window with at least one denied call."""
        return self.throttled.read()

    def settle(self, buffered: DataFrame, cutoff: Column, batch_id: int) -> None:
        new_calls = buffered.groupBy("window_start", *_RECORD_KEY).agg(
            F.sum("count").alias("copies")
        )
        prior_calls = self.in_use.read().withColumn("is_new", lit(False))
        with workspace(self.spark, "limiter") as materialize:
            calls = materialize(
                new_calls.withColumn("is_new", lit(True)).unionByName(prior_calls)
            )
            decisions = materialize(
                with_rate_limit_decisions(calls, self.rule, materialize).filter(
                    "is_new"
                )
            )
            self.denied.append(decisions.filter(col("denied_count") > 0), batch_id)
            self.throttled.append(_aggregate_throttled_windows(decisions), batch_id)
            is_latest_window = add_duration("window_start", self.rule.window) == cutoff
            accepted = decisions.filter(is_latest_window & (col("accepted_count") > 0))
            used_quota = accepted.withColumn("copies", col("accepted_count"))
            # Write this last so that a replayed batch starts from the same quota state.
            self.in_use.replace(used_quota, batch_id)


def _aggregate_throttled_windows(decisions: DataFrame) -> DataFrame:
    denied_at = when(col("denied_count") > 0, col("enriched_at"))
    return (
        decisions.groupBy("user_id", "window_start")
        .agg(
            F.sum("accepted_count").alias("accepted_count"),
            F.sum("denied_count").alias("denied_count"),
            F.min(denied_at).alias("first_denied_at"),
        )
        .filter(col("denied_count") > 0)
    )


def stream_rate_limiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's throttled windows under a limit of 5 accepted calls in any 30 seconds."""
    return RateLimiterJob.replay(spark, data_dir, on_invalid="skip").result()
