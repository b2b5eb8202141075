"""Parse and serialize enriched messages: JSON objects with a call, user and enrichment time."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lower,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)

from callgauge.functions.clock import MILLISECOND
from callgauge.functions.text import is_uuid
from callgauge.functions.validation import any_null, first_failed_check
from callgauge.operators.parsing import filter_valid, with_json_object
from callgauge.operators.users import (
    has_missing_field,
    extract_user_fields,
    to_user_struct,
)
from callgauge.schemas import MESSAGE_JSON_SCHEMA, METHODS, ROLES

_FIRST_MILLI, _LAST_MILLI = (
    (bound.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)) // MILLISECOND
    for bound in (datetime.min, datetime.max)
)


def parse_messages(log: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add the parsed message fields to each record, plus a rejection ``reason`` if it is invalid.

    With ``keep_unknown``, messages without a user object are accepted and get null user fields.
    Timestamps outside the years 1 to 9999 are treated as malformed.
    """
    payload = col("msg_value")
    message = col("_message")
    call = message["apiUsageEvent"]
    user = message["user"]
    timestamp = message["timestamp"]
    timestamp_in_range = timestamp.between(_FIRST_MILLI, _LAST_MILLI)
    call_incomplete = any_null(
        call["apiVersion"], call["userId"], call["method"], call["path"]
    )
    user_incomplete = (
        has_missing_field(user) & user.isNotNull()
        if keep_unknown
        else has_missing_field(user)
    )
    columns = {
        "enriched_at": timestamp_millis(when(timestamp_in_range, timestamp)),
        "api_version": call["apiVersion"],
        "user_id": lower(call["userId"]),
        "http_method": call["method"],
        "api_path": call["path"],
        **extract_user_fields(user),
        "reason": first_failed_check(
            null_payload=payload.isNull(),
            malformed_json=message.isNull() | ~timestamp_in_range,
            missing_field=timestamp.isNull() | call_incomplete | user_incomplete,
            bad_uuid=~is_uuid(call["userId"]) | ~is_uuid(user["userId"]),
            unknown_method=~call["method"].isin(*METHODS),
            unknown_role=~user["role"].isin(*ROLES),
        ),
    }
    parsed = with_json_object(
        log, "_message", payload.cast("string"), MESSAGE_JSON_SCHEMA
    )
    return parsed.withColumns(columns).drop("_message")


def get_valid_messages(log: DataFrame) -> DataFrame:
    return filter_valid(parse_messages(log))


def serialize_message(
    enriched_at: Column, stored_user_id: str = "stored_user_id"
) -> Column:
    """Serialize a row with the fields of :func:`parse_messages` to JSON bytes for publishing.

    The ``user`` field is omitted for rows without a user.
    """
    call = struct(
        col("api_version").alias("apiVersion"),
        col("user_id").alias("userId"),
        col("http_method").alias("method"),
        col("api_path").alias("path"),
    )
    message = struct(
        call.alias("apiUsageEvent"),
        when(col("user_role").isNotNull(), to_user_struct(stored_user_id)).alias(
            "user"
        ),
        unix_millis(enriched_at).alias("timestamp"),
    )
    return to_json(message).cast("binary")
