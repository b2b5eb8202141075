"""Decode the call logs into typed tables, enrich them and route them to output lanes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callgauge.functions.calls import name_or_unknown
from callgauge.operators.enrichment import (
    ENRICHED,
    NO_USER,
    filter_lanes,
    route_frames,
    build_user_lookup,
)
from callgauge.operators.frames import parse_frames, get_valid_frames
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import get_valid_messages
from callgauge.operators.parsing import filter_rejected
from callgauge.operators.users import parse_store, get_valid_users, filter_user_entries
from callgauge.schemas import USER_DETAIL_COLUMNS
from callgauge.sources.datasets import read_table

_RECORD_KEY = ["api_version", "msg_partition", "msg_offset"]
_CALL_COLUMNS = ["user_id", "http_method", "api_path"]


def decode_calls(frame_log: DataFrame) -> DataFrame:
    """Decode the valid frames of both API versions into one typed table of calls."""
    return get_valid_frames(frame_log).select(*_RECORD_KEY, "msg_time", *_CALL_COLUMNS)


def build_enriched_lane(frame_log: DataFrame, store: DataFrame) -> DataFrame:
    """Return calls that match a valid stored user, enriched with that user's details."""
    user_lookup = Lookup(get_valid_users(store), "user_id")
    enriched = user_lookup.attach(decode_calls(frame_log), "inner")
    return enriched.select(
        *_RECORD_KEY, "msg_time", *_CALL_COLUMNS, *USER_DETAIL_COLUMNS
    )


def build_no_user_lane(frame_log: DataFrame, store: DataFrame) -> DataFrame:
    """Return calls whose user has no key in the store, without reading any stored values."""
    user_ids = filter_user_entries(store).select("user_id")
    unmatched_calls = Lookup(user_ids, "user_id").attach(
        decode_calls(frame_log), "left_anti"
    )
    return unmatched_calls.select(*_RECORD_KEY, *_CALL_COLUMNS)


def build_failure_lane(frame_log: DataFrame, store: DataFrame) -> DataFrame:
    """Return calls whose user has an invalid store entry, with the rejection reason."""
    rejected_entries = filter_rejected(parse_store(store))
    reason_lookup = Lookup(rejected_entries.select("user_id", "reason"), "user_id")
    failures = reason_lookup.attach(decode_calls(frame_log), "inner")
    return failures.select(*_RECORD_KEY, *_CALL_COLUMNS, "reason")


def enrich_with_unknown_fallback(frame_log: DataFrame, store: DataFrame) -> DataFrame:
    """Enrich calls, defaulting the name to ``Unknown`` for users missing from the store."""
    routed = route_frames(parse_frames(frame_log), build_user_lookup(store))
    return filter_lanes(routed, ENRICHED, NO_USER).select(
        *_RECORD_KEY,
        *_CALL_COLUMNS,
        (col("lane") == ENRICHED).alias("known"),
        name_or_unknown().alias("user_name"),
        "user_email",
        "user_role",
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log and decode its calls."""
    return decode_calls(read_table(spark, data_dir, "api_frames"))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's calls by valid stored users, enriched with user details."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return build_enriched_lane(frame_log, store)


def unknown_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's calls whose user is not in the store."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return build_no_user_lane(frame_log, store)


def enrichment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's calls whose user has an invalid store entry."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return build_failure_lane(frame_log, store)


def enrich_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw log's calls with user details, keeping calls by unknown users."""
    frame_log = read_table(spark, data_dir, "api_frames")
    store = read_table(spark, data_dir, "user_store")
    return enrich_with_unknown_fallback(frame_log, store)


def enriched_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enriched log's valid messages into a typed table, keeping duplicates."""
    messages = get_valid_messages(read_table(spark, data_dir, "enriched_messages"))
    return messages.select(
        *_RECORD_KEY,
        "enriched_at",
        *_CALL_COLUMNS,
        "stored_user_id",
        *USER_DETAIL_COLUMNS,
    )
