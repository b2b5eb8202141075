"""Parse binary call frames: a 16-byte user UUID, one method byte, then the UTF-8 path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, length, lit, substr, when

from callgauge.functions.text import decode_utf8, format_uuid
from callgauge.functions.validation import first_failed_check
from callgauge.operators.parsing import filter_valid
from callgauge.schemas import API_TOPICS, METHODS

_UUID_BYTES = 16


def filter_topics(log: DataFrame, topics: Sequence[str] = API_TOPICS) -> DataFrame:
    """Filter a batch or streaming log to ``topics``; ``topic`` identifies the API version."""
    return log.filter(col("topic").isin(*topics))


def call_fields(payload: Column) -> dict[str, Column]:
    """Decode the call fields of a frame. The payload is assumed to be valid."""
    method_code = F.ascii(payload.substr(_UUID_BYTES + 1, 1).cast("string"))
    return {
        "user_id": format_uuid(payload),
        "http_method": get(lit(list(METHODS)), method_code - 1),
        "api_path": decode_utf8(substr(payload, lit(_UUID_BYTES + 2))),
    }


def parse_frames(log: DataFrame, topics: Sequence[str] = API_TOPICS) -> DataFrame:
    """Add the decoded call fields. Invalid frames get nulls and a rejection ``reason``."""
    payload = col("msg_value")
    method_bytes = [bytes([code]) for code in range(1, len(METHODS) + 1)]
    has_valid_method = payload.substr(_UUID_BYTES + 1, 1).isin(method_bytes)
    reason = first_failed_check(
        null_payload=payload.isNull(),
        short_uuid=length(payload) < _UUID_BYTES,
        missing_method=length(payload) == _UUID_BYTES,
        unknown_method=~has_valid_method,
    )
    fields = {
        name: when(has_valid_method, field)
        for name, field in call_fields(payload).items()
    }
    return filter_topics(log, topics).withColumns(
        {"api_version": col("topic"), **fields, "reason": reason}
    )


def get_valid_frames(log: DataFrame, topics: Sequence[str] = API_TOPICS) -> DataFrame:
    return filter_valid(parse_frames(log, topics))
