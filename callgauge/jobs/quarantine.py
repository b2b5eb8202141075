"""Quarantine malformed records from a stored log, with their raw payload and rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from callgauge.functions.text import lower_hex
from callgauge.operators.frames import parse_frames
from callgauge.operators.messages import parse_messages
from callgauge.operators.parsing import filter_rejected
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import save, new_scratch_path


def quarantine_frames(frame_log: DataFrame, path: str) -> DataFrame:
    """Write frames that fail to decode to a new directory and return them."""
    return save(
        filter_rejected(parse_frames(frame_log)).select(*frame_log.columns, "reason"),
        path,
    )


def quarantine_messages(message_log: DataFrame, path: str) -> DataFrame:
    """Write messages that fail consumer validation to a new directory and return them."""
    return save(
        filter_rejected(parse_messages(message_log)).select(
            *message_log.columns, "reason"
        ),
        path,
    )


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw frames that fail to decode, with the rejection reason and hex-encoded payload."""
    frame_log = read_table(spark, data_dir, "api_frames")
    payload_hex = lower_hex("msg_value").alias("payload_hex")
    rejected_frames = quarantine_frames(
        frame_log, new_scratch_path(spark, "quarantine")
    )
    return rejected_frames.select(
        "topic", "msg_partition", "msg_offset", "reason", payload_hex
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid enriched messages, with the rejection reason and payload size."""
    message_log = read_table(spark, data_dir, "enriched_messages")
    payload_bytes = length("msg_value").alias("payload_bytes")
    rejected_messages = quarantine_messages(
        message_log, new_scratch_path(spark, "quarantine")
    )
    return rejected_messages.select(
        "msg_partition", "msg_offset", "reason", payload_bytes
    )
