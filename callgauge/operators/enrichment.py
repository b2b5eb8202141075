"""Enrich calls with data from the user store and route frames to output lanes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, struct, when

from callgauge.functions.clock import MILLISECOND, period_start, processing_time
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import serialize_message
from callgauge.operators.users import parse_store
from callgauge.schemas import API_TOPICS, USER_DETAIL_COLUMNS

ENRICHED = "enriched"
NO_USER = "no_user"
FAILURE = "failure"
INVALID = "invalid"
LANES = (INVALID, NO_USER, FAILURE, ENRICHED)


def get_store_users(store: DataFrame) -> DataFrame:
    """Return the user columns needed for enrichment and any parse error for each store entry."""
    parse_error = col("reason").alias("entry_fault")
    return parse_store(store).select(
        "user_id", "stored_user_id", *USER_DETAIL_COLUMNS, parse_error
    )


def build_user_lookup(store: DataFrame) -> Lookup:
    return Lookup(get_store_users(store), "user_id")


def route_frames(frames: DataFrame, user_lookup: Lookup) -> DataFrame:
    """Add the user columns and ``lane`` to parsed frames without dropping or duplicating rows.

    ``reason`` holds the frame's parse error in the invalid lane, and the store entry's parse
    error in the failure lane.
    """
    lane = (
        when(col("reason").isNotNull(), INVALID)
        .when(col("entry_fault").isNotNull(), FAILURE)
        .when(col("user_role").isNull(), NO_USER)
        .otherwise(ENRICHED)
    )
    routing_cols = {"lane": lane, "reason": coalesce("reason", "entry_fault")}
    return user_lookup.attach(frames).withColumns(routing_cols).drop("entry_fault")


def filter_lanes(routed: DataFrame, *lanes: str) -> DataFrame:
    return routed.filter(col("lane").isin(*lanes))


def build_lane_records(
    routed: DataFrame, use_frame_time: bool = False, topics: Sequence[str] = API_TOPICS
) -> DataFrame:
    """Build output records: a keyless message in the enriched lane, the original frame otherwise.

    Messages use processing time, or the frame's timestamp if ``use_frame_time`` is set. They keep
    the frame's offset, and partitions are renumbered to be unique across topics, so partition and
    offset identify a message as they would in a broker's log.
    """
    routed = routed.withColumn(
        "_clock", col("msg_time") if use_frame_time else processing_time()
    )
    enriched_at = col("_clock")
    topic_index = array_position(lit(list(topics)), col("topic")).cast("int") - 1
    message_cols = {
        "msg_partition": col("msg_partition") * len(topics) + topic_index,
        "msg_time": enriched_at,
        "msg_key": lit(None),
        "msg_value": serialize_message(enriched_at),
        "http_method": lit(None),
        "api_path": lit(None),
    }
    output_cols = (
        when(col("lane") == ENRICHED, value).otherwise(col(name)).alias(name)
        for name, value in message_cols.items()
    )
    frame_partition = col("msg_partition").alias("frame_partition")
    return routed.select(
        "lane",
        "topic",
        frame_partition,
        "msg_offset",
        "user_id",
        "reason",
        *output_cols
    )


def build_nested_records(routed: DataFrame, enriched_at: Column) -> DataFrame:
    """Return the enriched lane as ``call`` and ``user`` structs plus ``enriched_at``."""
    return filter_lanes(routed, ENRICHED).select(
        struct("api_version", "user_id", "http_method", "api_path").alias("call"),
        struct("stored_user_id", *USER_DETAIL_COLUMNS).alias("user"),
        period_start(enriched_at, MILLISECOND).alias("enriched_at"),
    )
