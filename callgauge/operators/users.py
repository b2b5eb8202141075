"""Parse and serialize user store entries: JSON user records keyed by ``user:{<uuid>}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lower, struct, to_json, when

from callgauge.functions.text import LOWER_UUID, is_uuid
from callgauge.functions.validation import any_null, first_failed_check
from callgauge.operators.parsing import filter_valid, with_json_object
from callgauge.schemas import (
    ROLES,
    STORE_KEY_FORMAT,
    USER_DETAIL_COLUMNS,
    USER_JSON_SCHEMA,
)

_KEY_PREFIX, _KEY_SUFFIX = STORE_KEY_FORMAT.split("%s")
_USER_KEY_PATTERN = rf"\A\Q{_KEY_PREFIX}\E{LOWER_UUID}\Q{_KEY_SUFFIX}\E\z"
_UUID_LENGTH = 36


def store_key(user_id_col: str = "user_id") -> Column:
    return format_string(STORE_KEY_FORMAT, user_id_col)


def to_user_struct(user_id_col: str = "user_id") -> Column:
    """Build a struct of the user columns with the field names of the wire format."""
    return struct(
        col(user_id_col).alias("userId"),
        col("user_name").alias("name"),
        col("user_email").alias("email"),
        col("user_role").alias("role"),
    )


def extract_user_fields(user: Column) -> dict[str, Column]:
    """Map column names to the fields of a parsed user struct (see :func:`to_user_struct`)."""
    return {
        "stored_user_id": lower(user["userId"]),
        "user_name": user["name"],
        "user_email": user["email"],
        "user_role": user["role"],
    }


def has_missing_field(user: Column) -> Column:
    return any_null(user["userId"], user["name"], user["email"], user["role"])


def filter_user_entries(store: DataFrame) -> DataFrame:
    """Keep entries with a valid user key and extract its ``user_id``. Values are not validated."""
    key = col("store_key")
    user_id = key.substr(len(_KEY_PREFIX) + 1, _UUID_LENGTH)
    return store.filter(key.rlike(_USER_KEY_PATTERN)).withColumn("user_id", user_id)


def parse_store(store: DataFrame) -> DataFrame:
    """Parse each user entry into user columns, or nulls and a rejection ``reason`` if invalid."""
    value, user = col("store_value"), col("_user")
    reason = first_failed_check(
        null_payload=value.isNull(),
        malformed_json=user.isNull(),
        missing_field=has_missing_field(user),
        bad_uuid=~is_uuid(user["userId"]),
        unknown_role=~user["role"].isin(*ROLES),
    )
    return (
        with_json_object(filter_user_entries(store), "_user", value, USER_JSON_SCHEMA)
        .withColumn("reason", reason)
        .withColumns(extract_user_fields(when(col("reason").isNull(), user)))
        .drop("_user")
    )


def get_valid_users(store: DataFrame) -> DataFrame:
    """Return the user ID and detail columns of each valid store entry."""
    return filter_valid(parse_store(store)).select("user_id", *USER_DETAIL_COLUMNS)


def to_store_entries(file_rows: DataFrame) -> DataFrame:
    """Convert valid user file rows to key-value store entries."""
    return file_rows.select(
        store_key().alias("store_key"),
        to_json(to_user_struct()).alias("store_value"),
        "file_id",
        "line_no",
    )
