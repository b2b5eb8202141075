"""String helpers for UUIDs, UTF-8 decoding and ASCII case conversion."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lower, make_valid_utf8, translate

LOWER_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
ANY_UUID = LOWER_UUID.replace("[0-9a-f]", r"\p{XDigit}")

# Start position (1-based) and length of each hyphen-separated group in a 16-byte UUID.
_UUID_BYTE_RANGES = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def is_uuid(text: Column) -> Column:
    """Check whether the entire string is a UUID (8-4-4-4-12 hex digits), ignoring case."""
    return text.rlike(rf"\A{ANY_UUID}\z")


def lower_hex(data: Column | str) -> Column:
    return lower(F.hex(data))


def format_uuid(data: Column) -> Column:
    """Format the first 16 bytes (big-endian) as a lowercase, hyphenated UUID string."""
    groups = (F.hex(data.substr(start, length)) for start, length in _UUID_BYTE_RANGES)
    return lower(concat_ws("-", *groups))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that distinct non-ASCII letters remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
