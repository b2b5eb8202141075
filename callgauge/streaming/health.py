"""Monitor the raw log's health: frame counts per lane and idle partitions."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    length,
    when,
    zeroifnull,
)

from callgauge.functions.clock import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from callgauge.operators.enrichment import LANES
from callgauge.operators.frames import filter_topics, parse_frames
from callgauge.schemas import API_TOPICS
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table
from callgauge.sources.user_store import create_scratch_store
from callgauge.streaming.enrich import LiveUserLookup
from callgauge.streaming.job import StreamJob
from callgauge.streaming.merging import IncrementalMergeJob

_METRIC_COLUMNS = ["frame_count", *(f"{lane}_count" for lane in LANES), "payload_bytes"]
_PARTITION_KEY = ["topic", "msg_partition"]


@dataclass(kw_only=True)
class LaneHealthJob(IncrementalMergeJob):
    """Count frames per lane, topic and ``period``, and flag periods with a high invalid rate."""

    store: str
    topics: tuple[str, ...] = API_TOPICS
    period: timedelta = timedelta(minutes=5)
    invalid_percent: int = 10
    slice_length: timedelta = DAY

    reads = "api_frames"

    @cached_property
    def health(self) -> Table:
        metric_fields = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
        schema = (
            f"topic string, period_start timestamp, {metric_fields}, unhealthy boolean"
        )
        return self.sliced_table("health", schema)

    @cached_property
    def users(self) -> LiveUserLookup:
        return LiveUserLookup(self.spark, self.store)

    def arrivals(self, records: DataFrame) -> DataFrame:
        size = zeroifnull(length("msg_value")).alias("size")
        frames = parse_frames(records, self.topics)
        return frames.select("topic", "msg_time", "user_id", "reason", size)

    def result(self) -> DataFrame:
        return self.health.read().drop("time_slice")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        period = period_start("msg_time", self.period).alias("period_start")
        with self.users.routed(batch) as routed:
            metrics = routed.groupBy("topic", period).agg(
                count("*").alias("frame_count"),
                *(
                    count_if(col("lane") == lane).alias(f"{lane}_count")
                    for lane in LANES
                ),
                F.sum("size").alias("payload_bytes"),
            )
            self.upsert(self.health, metrics, "period_start", self._combine, batch_id)

    def _combine(self, partial_metrics: DataFrame) -> DataFrame:
        unhealthy = (
            col("invalid_count") * 100 > col("frame_count") * self.invalid_percent
        )
        return (
            partial_metrics.groupBy("topic", "period_start")
            .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
            .withColumn("unhealthy", unhealthy)
        )


@dataclass(kw_only=True)
class SilentPartitionJob(StreamJob):
    """Report partitions that are idle for more than ``gap``, including ongoing gaps.

    The only state is each partition's activity spans, one more than the gaps between them. The job
    uses event time, so job downtime does not count as a gap, and a late record can shorten or
    remove one.
    """

    topics: tuple[str, ...] = API_TOPICS
    gap: timedelta = timedelta(minutes=5)

    reads = "api_frames"

    @cached_property
    def spans(self) -> Table:
        schema = """
            topic string, msg_partition int, first_at timestamp, last_at timestamp,
            silent_until timestamp, ongoing boolean
        """
        return Table(self.spark, self.path("spans"), schema)

    def arrivals(self, records: DataFrame) -> DataFrame:
        return filter_topics(records, self.topics).select(*_PARTITION_KEY, "msg_time")

    def result(self) -> DataFrame:
        gaps = self.spans.read().filter(col("silent_until").isNotNull())
        silent_from = col("last_at").alias("silent_from")
        return gaps.select(*_PARTITION_KEY, silent_from, "silent_until", "ongoing")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A period of length `gap` cannot contain a longer gap, so its min and max times suffice.
        period = period_index("msg_time", self.gap).alias("period")
        periods = batch.groupBy(*_PARTITION_KEY, period).agg(
            F.min("msg_time").alias("first_at"), F.max("msg_time").alias("last_at")
        )
        with cached(periods):
            self.spans.merge(periods, self._fuse, batch_id)

    def _fuse(self, spans: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(_PARTITION_KEY).orderBy("first_at")
        active_until = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = micros_between(active_until, "first_at") > to_micros(self.gap)
        resumed_at = lead("first_at").over(window_spec)
        idle_until = coalesce("resumed_at", spans.select(F.max("last_at")).scalar())
        exceeds_gap = micros_between("last_at", "quiet_until") > to_micros(self.gap)
        return (
            spans.withColumn("after_silence", is_new_span)
            .withColumn("span", count_if("after_silence").over(window_spec))
            .groupBy(*_PARTITION_KEY, "span")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("resumed_at", resumed_at)
            .withColumn("quiet_until", idle_until)
            .withColumn("silent_until", when(exceeds_gap, col("quiet_until")))
            .withColumn("ongoing", col("resumed_at").isNull())
        )


def stream_lane_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames per lane, topic and five-minute period, flagging periods over 10% invalid."""
    store = create_scratch_store(spark, data_dir)
    return LaneHealthJob.replay(spark, data_dir, store=store.root.uri).result()


def stream_silent_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than five minutes in which a raw log partition had no records."""
    return SilentPartitionJob.replay(spark, data_dir).result()
