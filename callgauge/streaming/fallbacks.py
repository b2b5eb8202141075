"""Detect calls to the new API that were immediately retried on the old API."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from callgauge.functions.clock import (
    to_micros,
    micros_between,
    period_start,
    add_duration,
)
from callgauge.operators.frames import call_fields, get_valid_frames
from callgauge.operators.ordering import build_time_order
from callgauge.schemas import NEW_VERSION, OLD_VERSION
from callgauge.sources.table import Table
from callgauge.streaming.settling import WindowFinalizingJob

_FALLBACK_SCHEMA = """
    msg_partition int, msg_offset bigint, user_id string, http_method string, api_path string,
    v2_at timestamp, v1_at timestamp
"""
_MATCH_INTERVALS_PER_WINDOW = 12
_MAX_OFFSET = 2**63 - 1


@dataclass(kw_only=True)
class VersionFallbackJob(WindowFinalizingJob):
    """Match each new-API frame to the next identical old-API frame at most ``within`` later.

    A stream-stream join would produce every pair of identical frames when a client repeats a call.
    Instead, both streams are buffered in short windows, and old-API frames are also copied to the
    previous window if they could match a frame in it. When a window closes, a single sorted pass
    finds the next old-API frame for each new-API frame (a forward as-of join).
    """

    within: timedelta = timedelta(seconds=5)
    witnesses: int = 2

    reads = "api_frames"
    time_column = "msg_time"
    part_schema = """
        window_start timestamp, topic string, msg_value binary, msg_time timestamp,
        msg_partition int, msg_offset bigint
    """

    @property
    def step(self) -> timedelta:
        return self.within

    @cached_property
    def fallbacks(self) -> Table:
        return Table(self.spark, self.path("fallbacks"), _FALLBACK_SCHEMA)

    def arrivals(self, records: DataFrame) -> DataFrame:
        return get_valid_frames(records, [OLD_VERSION, NEW_VERSION]).select(
            *records.columns, "user_id"
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        duration = self.within * _MATCH_INTERVALS_PER_WINDOW
        is_new = col("topic") == NEW_VERSION
        current = period_start("msg_time", duration)
        lookback = period_start(add_duration("msg_time", -self.within), duration)
        windows = array_distinct(
            array(current, when(is_new, current).otherwise(lookback))
        )
        position_columns = (
            when(is_new, col(key)).alias(key) for key in ("msg_partition", "msg_offset")
        )
        frames = records.select(
            explode(windows).alias("window_start"),
            "topic",
            "msg_value",
            "msg_time",
            *position_columns
        )
        return frames.withColumn(
            "closes_at", add_duration("window_start", duration + self.within)
        )

    def result(self) -> DataFrame:
        return self.fallbacks.read()

    def settle(self, buffered: DataFrame, cutoff: Column, batch_id: int) -> None:
        # Sort by descending time with old-API frames last on ties, so the old-API frames that
        # precede a new-API frame are exactly those with a strictly later timestamp.
        frames = buffered.distinct().withColumns(
            {
                "backwards": timestamp_micros(-unix_micros("msg_time")),
                "turn": coalesce("msg_offset", lit(_MAX_OFFSET)),
            }
        )
        latest_first = build_time_order(
            frames, ["window_start", "msg_value"], "backwards", "turn"
        )
        old_api_time = when(col("topic") == OLD_VERSION, col("msg_time"))
        matches = (
            latest_first.with_least_before(frames, v1_at=old_api_time)
            .filter(col("topic") == NEW_VERSION)
            .filter(micros_between("msg_time", "v1_at") <= to_micros(self.within))
            .withColumns({"v2_at": col("msg_time"), **call_fields(col("msg_value"))})
        )
        self.fallbacks.append(matches, batch_id)


def stream_version_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return api-v2 calls that were retried on api-v1 within five seconds."""
    return VersionFallbackJob.replay(spark, data_dir).result()
