"""Deduplicate records, regardless of how far apart the duplicates arrive.

Each record is compared only with the stored offset or time partition that could hold its
duplicates. No state store is needed, and no watermark limits how late a duplicate can arrive.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from callgauge.functions.clock import floor_div
from callgauge.operators.frames import call_fields, get_valid_frames
from callgauge.operators.messages import parse_messages
from callgauge.operators.parsing import filter_valid, filter_rejected
from callgauge.schemas import API_TOPICS, MESSAGE_LOG_SCHEMA
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, collect_partition_values
from callgauge.streaming.job import StreamJob
from callgauge.streaming.merging import IncrementalMergeJob

_ARCHIVED_MESSAGE_SCHEMA = """
    msg_partition int, msg_offset bigint, enriched_at timestamp, api_version string,
    user_id string, http_method string, api_path string, stored_user_id string,
    user_name string, user_email string, user_role string, offset_range bigint
"""
_RECORD_KEY = ["msg_partition", "msg_offset"]
_RANGE_KEY = ["msg_partition", "offset_range"]


@dataclass(kw_only=True)
class ArchiveJob(StreamJob):
    """Write the enriched log to a typed archive, deduplicated by partition and offset.

    Duplicates have different timestamps if a frame was enriched twice. The first to arrive is
    kept; within a micro-batch, the one with the earliest timestamp is kept.
    """

    offsets_per_range: int = 10_000_000

    usual_interval = IncrementalMergeJob.usual_interval
    reads = "enriched_messages"

    @cached_property
    def archive(self) -> Table:
        return Table(
            self.spark, self.path("archive"), _ARCHIVED_MESSAGE_SCHEMA, _RANGE_KEY
        )

    @cached_property
    def quarantine(self) -> Table:
        return Table(
            self.spark, self.path("quarantine"), f"{MESSAGE_LOG_SCHEMA}, reason string"
        )

    def arrivals(self, records: DataFrame) -> DataFrame:
        payload_if_rejected = when(col("reason").isNotNull(), col("msg_value"))
        offset_range = floor_div(col("msg_offset"), self.offsets_per_range)
        columns = {"msg_value": payload_if_rejected, "offset_range": offset_range}
        return parse_messages(records).withColumns(columns)

    def result(self) -> DataFrame:
        return self.archive.read().drop("offset_range")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(filter_rejected(batch_df), batch_id)
            earliest = F.min(struct(self.archive.schema.names)).alias("copy")
            deduped_df = filter_valid(batch_df).groupBy(_RECORD_KEY).agg(earliest)
            existing_df = self.archive.read(
                **{
                    name: collect_partition_values(batch_df, name)
                    for name in _RANGE_KEY
                }
            )
            new_df = deduped_df.join(existing_df, _RECORD_KEY, "left_anti")
            self.archive.append(new_df.select("copy.*"), batch_id)


@dataclass(kw_only=True)
class FrameDedupJob(IncrementalMergeJob):
    """Deduplicate re-read records and re-sent calls by topic, timestamp and payload."""

    topics: tuple[str, ...] = API_TOPICS

    reads = "api_frames"

    @cached_property
    def frames(self) -> Table:
        return self.sliced_table(
            "frames", "topic string, msg_time timestamp, msg_value binary"
        )

    def arrivals(self, records: DataFrame) -> DataFrame:
        return get_valid_frames(records, self.topics).select(
            "topic", "msg_time", "msg_value"
        )

    def result(self) -> DataFrame:
        fields = (
            field.alias(name) for name, field in call_fields(col("msg_value")).items()
        )
        return self.frames.read().select(
            col("topic").alias("api_version"), "msg_time", *fields
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.sliced(batch_df, "msg_time").distinct()) as frames:
            existing_df = self.frames.read(
                time_slice=collect_partition_values(frames, "time_slice")
            )
            self.frames.append(
                frames.join(existing_df, batch_df.columns, "left_anti"), batch_id
            )


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched log as a typed archive with one row per valid record."""
    return ArchiveJob.replay(spark, data_dir).result()


def stream_dedup_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct calls in the raw log, so that duplicates cannot inflate counts."""
    return FrameDedupJob.replay(spark, data_dir).result()
