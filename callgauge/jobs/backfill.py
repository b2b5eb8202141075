"""Rebuild daily partitions of the typed enriched calls table from retained raw frames."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from callgauge.functions.clock import utc_date
from callgauge.operators.enrichment import (
    LANES,
    build_nested_records,
    route_frames,
    build_user_lookup,
)
from callgauge.operators.frames import parse_frames
from callgauge.schemas import USER_DETAIL_COLUMNS
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import new_scratch_path
from callgauge.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)

_ENRICHED_CALL_SCHEMA = """
    call struct<api_version string, user_id string, http_method string, api_path string>,
    user struct<stored_user_id string, user_name string, user_email string, user_role string>,
    enriched_at timestamp, enriched_date date
"""


def open_enriched_calls(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _ENRICHED_CALL_SCHEMA, partition_by=["enriched_date"])


def backfill(
    raw_df: DataFrame,
    store: DataFrame,
    target: Table,
    first_day: date | None = None,
    last_day: date | None = None,
) -> dict[str, int]:
    """Overwrite the partitions from ``first_day`` to ``last_day``, inclusive.

    Return the frame count per lane. Days with no frames left in the raw log are not modified.
    """
    if first_day:
        raw_df = raw_df.filter(
            col("msg_time") >= datetime.combine(first_day, time.min, UTC)
        )
    if last_day:
        raw_df = raw_df.filter(
            col("msg_time") <= datetime.combine(last_day, time.max, UTC)
        )
    frames_df = parse_frames(raw_df)
    days = collect_partition_values(
        frames_df.withColumn("day", utc_date("msg_time")), "day"
    )

    observation = Observation()
    lane_counts = (count_if(col("lane") == lane).alias(lane) for lane in LANES)
    routed_df = route_frames(frames_df, build_user_lookup(store)).observe(
        observation, *lane_counts
    )
    enriched_df = build_nested_records(routed_df, col("msg_time"))
    target.replace(
        enriched_df.withColumn("enriched_date", utc_date("enriched_at")),
        enriched_date=days,
    )
    log.info("backfilled %d days; frames by lane: %s", len(days), observation.get)
    return observation.get


def backfill_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire raw log and return the enriched calls, using the frame timestamps."""
    target = open_enriched_calls(spark, new_scratch_path(spark, "enriched-calls"))
    raw_df = read_table(spark, data_dir, "api_frames")
    backfill(raw_df, read_table(spark, data_dir, "user_store"), target)
    detail_cols = (f"user.{name}" for name in USER_DETAIL_COLUMNS)
    return target.read().select("enriched_date", "enriched_at", "call.*", *detail_cols)
