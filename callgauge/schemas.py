"""Schemas, allowed values and text formats. The library never infers a schema."""

# Topics of the raw call log. A topic's name is the API version of its calls.
OLD_VERSION = "api-v1"
NEW_VERSION = "api-v2"
API_TOPICS = (OLD_VERSION, NEW_VERSION)

# Default topic of the enriched log.
ENRICHED_TOPIC = "enriched-api-telemetry"

# HTTP methods in the order of their wire codes, which start at 1.
METHODS = ("Get", "Post", "Put", "Patch")

# Account roles, least privileged first.
ROLES = ("User", "Moderator", "SuperUser")

# Placeholder for the name or role of a caller who is not in the user store.
UNKNOWN = "Unknown"

FRAME_LOG_SCHEMA = """
    msg_offset bigint, topic string, msg_partition int, msg_time timestamp,
    msg_key binary, msg_value binary
"""
MESSAGE_LOG_SCHEMA = """
    msg_offset bigint, msg_partition int, msg_time timestamp, msg_key binary, msg_value binary
"""
STORE_DUMP_SCHEMA = "store_key string, store_value string"
FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
CALL_HISTORY_SCHEMA = """
    call_id bigint, called_at timestamp, api_version string, user_id string, http_method string,
    api_path string, user_name string, user_email string, user_role string
"""
ABUSE_REVIEWS_SCHEMA = (
    "review_id bigint, user_id string, reviewed_at timestamp, abusive boolean"
)
DAY_REVIEWS_SCHEMA = """
    review_id bigint, user_id string, day_start timestamp, reviewed_at timestamp, misused boolean
"""

USER_DETAIL_COLUMNS = ("user_name", "user_email", "user_role")

# User file columns are mapped by position; the header is ignored.
USER_CSV_COLUMNS = ("user_id", *USER_DETAIL_COLUMNS)

# JSON schemas for stored users and enriched messages. Message timestamps are epoch milliseconds.
USER_JSON_SCHEMA = "userId string, name string, email string, role string"
CALL_JSON_SCHEMA = "apiVersion string, userId string, method string, path string"
MESSAGE_JSON_SCHEMA = f"apiUsageEvent struct<{CALL_JSON_SCHEMA}>, user struct<{USER_JSON_SCHEMA}>, timestamp bigint"

# Formats for user store keys and printed output. External programs depend on these.
STORE_KEY_FORMAT = "user:{%s}"
ALERT_LINE_FORMAT = "User ID: %s, Count: %d"
RECORD_LINE_FORMAT = "Key: %s, Value: %s"
CALL_LINE_FORMAT = "Original message: %s %s %s %s"
UPLOADED_LINE_FORMAT = "Uploaded user %s"
EXISTING_LINE_FORMAT = "User %s already exists"
