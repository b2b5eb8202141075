"""Retry enrichment for calls in the no-user lane after new users have been loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callgauge.jobs.users import load_users
from callgauge.operators.enrichment import (
    ENRICHED,
    NO_USER,
    filter_lanes,
    build_lane_records,
    route_frames,
    build_user_lookup,
)
from callgauge.operators.frames import parse_frames
from callgauge.operators.messages import parse_messages
from callgauge.schemas import API_TOPICS
from callgauge.sources.datasets import read_table
from callgauge.sources.lanes import open_lanes
from callgauge.sources.scratch import new_scratch_path
from callgauge.sources.table import Table
from callgauge.sources.user_store import create_scratch_store


def retry_unmatched_calls(
    lanes: Table,
    store: DataFrame,
    use_frame_time: bool = False,
    topics: Sequence[str] = API_TOPICS,
) -> DataFrame:
    """Retry the user lookup for unmatched calls and return the rewritten records.

    A single atomic commit publishes the matched calls and removes them from the no-user lane, so a
    failure cannot lose or duplicate a call. ``topics`` must match the topics used for enrichment.
    """
    unmatched_calls = lanes.read(lane=[NO_USER]).withColumn("api_version", col("topic"))
    routed_calls = route_frames(unmatched_calls, build_user_lookup(store))
    lanes.replace(
        build_lane_records(routed_calls, use_frame_time, topics), lane=[NO_USER]
    )
    return lanes.last_written()


def retry_unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending user files, retry calls from unknown users and return each call's outcome."""
    store = create_scratch_store(spark, data_dir)
    frames = parse_frames(read_table(spark, data_dir, "api_frames"))
    lanes = open_lanes(spark, new_scratch_path(spark, "lanes"))
    lanes.append(
        build_lane_records(
            filter_lanes(route_frames(frames, build_user_lookup(store.read())), NO_USER)
        )
    )

    load_users(read_table(spark, data_dir, "user_file_lines"), store)
    retried_calls = retry_unmatched_calls(lanes, store.read())

    enriched_calls = parse_messages(filter_lanes(retried_calls, ENRICHED)).withColumn(
        "outcome", lit("enriched")
    )
    unmatched_calls = filter_lanes(retried_calls, NO_USER).withColumn(
        "outcome", lit("waiting")
    )
    return enriched_calls.unionByName(unmatched_calls, allowMissingColumns=True).select(
        "topic",
        col("frame_partition").alias("msg_partition"),
        "msg_offset",
        "user_id",
        "outcome",
        "user_name",
        "user_role",
    )
