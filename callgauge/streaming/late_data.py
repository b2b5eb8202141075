"""Capture messages that arrive after their window closed and report the resulting missed alerts."""

import logging
import math
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from callgauge.functions.clock import to_micros
from callgauge.operators.lateness import (
    compute_close_markers,
    compute_close_offsets,
    is_late,
)
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import MESSAGE_LOG_SCHEMA
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table
from callgauge.streaming.merging import IncrementalMergeJob

log = logging.getLogger(__name__)


@dataclass(kw_only=True)
class LateDataJob(IncrementalMergeJob):
    """Count on-time and late calls separately, and write late messages to a side output.

    Spark's watermark advances between micro-batches, so which records are late depends on batch
    size. This job instead stores the offset at which each window closed in each partition, so a
    record is classified the same way even if it is reprocessed much later.
    """

    rule: RateRule = DEFAULT_RULE
    allowed_lateness: timedelta = timedelta(0)

    reads = "enriched_messages"

    @cached_property
    def marks(self) -> Table:
        schema = "msg_partition int, window_start timestamp, closed_at bigint"
        return self.sliced_table("closing_marks", schema)

    @cached_property
    def counts(self) -> Table:
        schema = "window_start timestamp, user_id string, on_time_count bigint, late_count bigint"
        return self.sliced_table("counts", schema)

    @cached_property
    def late(self) -> Table:
        schema = f"{MESSAGE_LOG_SCHEMA}, user_id string, enriched_at timestamp"
        return Table(self.spark, self.path("late"), schema)

    def arrivals(self, records: DataFrame) -> DataFrame:
        columns = [*records.columns, "user_id", "enriched_at"]
        return get_valid_messages(records).select(
            *columns, self.rule.window_start("enriched_at")
        )

    def result(self) -> DataFrame:
        alerted = self.rule.exceeded_by("on_time_count")
        total_exceeds_threshold = (
            col("on_time_count") + col("late_count") > self.rule.threshold
        )
        alert_flags = {
            "alerted": alerted,
            "alert_lost": ~alerted & total_exceeds_threshold,
        }
        return self.counts.read().drop("time_slice").withColumns(alert_flags)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            self._close_windows(batch, batch_id)
        ) as close_offsets:
            joined = Lookup(close_offsets, "msg_partition", "window_start").attach(
                batch
            )
            self.late.append(joined.filter(is_late()), batch_id)
            counts = joined.groupBy("window_start", "user_id").agg(
                count_if(~is_late()).alias("on_time_count"),
                count_if(is_late()).alias("late_count"),
            )
            self.upsert(self.counts, counts, "window_start", _sum_counts, batch_id)
        log.info(
            "batch %d had %d late messages", batch_id, self.late.last_written().count()
        )

    def _close_windows(self, calls: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's close markers and return close offsets from its oldest window on."""
        lateness = lit(to_micros(self.allowed_lateness))
        markers = compute_close_markers(calls, self.rule, lateness, "msg_partition")
        self.marks.append(self.sliced(markers, "window_start"), batch_id)
        affected_slices = self.marks.partitions("time_slice", newest_only=True)
        oldest = min(map(int, affected_slices), default=math.inf)
        slices = [
            index
            for index in self.marks.partitions("time_slice")
            if int(index) >= oldest
        ]
        return compute_close_offsets(
            self.marks.read(time_slice=slices), "msg_partition"
        )


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "user_id").agg(
        F.sum("on_time_count").alias("on_time_count"),
        F.sum("late_count").alias("late_count"),
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late calls per user and window with zero allowed lateness."""
    return LateDataJob.replay(spark, data_dir).result()
