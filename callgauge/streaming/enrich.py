"""Decode call frames, enrich them from the user store and publish each as a JSON message."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string

from callgauge.functions.clock import current_time_micros
from callgauge.operators.enrichment import (
    ENRICHED,
    FAILURE,
    NO_USER,
    build_lane_records,
    route_frames,
    get_store_users,
)
from callgauge.operators.frames import parse_frames
from callgauge.operators.lookup import Lookup, broadcast_if_small, fits_broadcast
from callgauge.operators.messages import parse_messages
from callgauge.operators.parsing import filter_valid, fail_on_rejected
from callgauge.operators.users import store_key
from callgauge.schemas import API_TOPICS, CALL_LINE_FORMAT, USER_DETAIL_COLUMNS
from callgauge.sources.console import print_lines
from callgauge.sources.lanes import LaneLog, open_lanes
from callgauge.sources.logs import KafkaLog
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table
from callgauge.sources.user_store import open_store, create_scratch_store
from callgauge.streaming.job import StreamJob

log = logging.getLogger(__name__)

_CALL_COLUMNS = ["api_version", "user_id", "http_method", "api_path"]


class LiveUserLookup:
    """User store lookup that picks up changes while a job is running.

    A small store is broadcast. A large one is semi-joined to each micro-batch's caller keys, so
    the full store is never shuffled or parsed, and loading users does not trigger a copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = open_store(spark, path)
        self._small_store = self._lookup_if_small()
        if not self._store.version:
            log.warning("no users have been loaded into %s yet", path)

    @contextmanager
    def routed(self, frames: DataFrame) -> Iterator[DataFrame]:
        """Yield the parsed frames joined to the current user store and assigned to lanes."""
        if self._store.refresh():
            self._small_store = self._lookup_if_small()
        if self._small_store:
            yield route_frames(frames, self._small_store)
            return
        with cached(frames):
            keys = broadcast_if_small(
                frames.select(store_key().alias("store_key")).distinct()
            )
            entries = self._store.read().join(keys, "store_key", "left_semi")
            with cached(get_store_users(entries)) as users:
                yield route_frames(frames, Lookup(users, "user_id"))

    def _lookup_if_small(self) -> Lookup | None:
        entries = self._store.read()
        if not fits_broadcast(entries):
            return None
        return Lookup(get_store_users(entries), "user_id", is_small=True)


@dataclass(kw_only=True)
class PublishJob(StreamJob):
    """Publish the enriched lane to a Kafka topic with at-least-once delivery."""

    source: LaneLog
    target: KafkaLog

    reads = "enriched_messages"

    def arrivals(self, records: DataFrame) -> DataFrame:
        return records.select("msg_value")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.target.publish(batch)

    def result(self) -> DataFrame:
        return self.arrivals(
            open_lanes(self.spark, self.source.path).read(lane=[ENRICHED])
        )


@dataclass(kw_only=True)
class EnrichJob(StreamJob):
    """Route each frame to the enriched, no-user, failure or invalid lane.

    Every micro-batch is joined to the current user store, so new users are picked up without a
    restart. Messages carry their processing time or, with ``frame_clock``, their frame's event
    time, which makes replays deterministic. ``keep_unknown`` publishes calls from unknown users
    without user details instead of routing them to the no-user lane. ``log_calls`` prints a line
    per decoded call; ``call_log`` is an output directory for those lines and suits any volume.
    """

    store: str
    topics: tuple[str, ...] = API_TOPICS
    frame_clock: bool = False
    keep_unknown: bool = False
    log_calls: bool = False
    call_log: str | None = None
    fail_on_invalid: bool = False
    publish_to: KafkaLog | None = None
    _busy_since: int | None = field(default=None, init=False)

    reads = "api_frames"

    @cached_property
    def lanes(self) -> Table:
        return open_lanes(self.spark, self.output)

    @cached_property
    def users(self) -> LiveUserLookup:
        return LiveUserLookup(self.spark, self.store)

    @cached_property
    def call_lines(self) -> Table:
        return Table(self.spark, self.call_log, "line string")

    def stages(self) -> Iterator[StreamJob]:
        yield self
        if self.publish_to:
            yield PublishJob(
                spark=self.spark,
                source=LaneLog(self.output),
                output=self.output,
                checkpoint=f"{self.checkpoint}/publish",
                target=self.publish_to,
            )

    def arrivals(self, records: DataFrame) -> DataFrame:
        frames = parse_frames(records, self.topics)
        return fail_on_rejected(frames) if self.fail_on_invalid else frames

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._busy_since = current_time_micros()
        line = format_string(CALL_LINE_FORMAT, *_CALL_COLUMNS).alias("line")
        if self.log_calls:
            print_lines(filter_valid(batch), line)
        if self.call_log:
            self.call_lines.append(filter_valid(batch).select(line), batch_id)
        with self.users.routed(batch) as routed:
            if self.keep_unknown:
                routed = routed.replace(NO_USER, ENRICHED, "lane")
            self.lanes.append(
                build_lane_records(routed, self.frame_clock, self.topics), batch_id
            )
        self._busy_since = None

    def published_until(self) -> int:
        """Return a lower bound, in epoch microseconds, on the timestamps of future messages."""
        now = current_time_micros()
        return min(now, self._busy_since or now)

    def result(self) -> DataFrame:
        """Return the published messages as typed rows."""
        messages = parse_messages(self.lanes.read(lane=[ENRICHED]))
        return messages.select(*_CALL_COLUMNS, *USER_DETAIL_COLUMNS, "enriched_at")

    def lanes_by_user(self) -> DataFrame:
        """Return the frame count and the first and last timestamps per user and lane."""
        return (
            self.lanes.read(lane=[ENRICHED, NO_USER, FAILURE])
            .groupBy("user_id", "lane")
            .agg(
                count("*").alias("frame_count"),
                F.min("msg_time").alias("first_at"),
                F.max("msg_time").alias("last_at"),
            )
        )


def job_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw call log and return the published messages."""
    return EnrichJob.replay(
        spark, data_dir, store=create_scratch_store(spark, data_dir).root.uri
    ).result()
