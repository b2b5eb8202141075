"""Column expressions derived from an API call's path, HTTP method and user details."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from callgauge.functions.text import ascii_lower
from callgauge.schemas import UNKNOWN

# Maximum gap between a user's consecutive calls within one session.
SESSION_GAP = timedelta(minutes=30)

# Matching a digit before the lookbehind is twice as fast as starting with the lookbehind.
_DIGIT_SEGMENT = "[0-9](?<![^/][0-9])[0-9]*+(?![^/])"


def resource_path(path: Column | str = "api_path") -> Column:
    """Return the path without its query string."""
    return substring_index(path, "?", 1)


def route(path: Column | str = "api_path") -> Column:
    """Return the route template: the resource path with numeric segments replaced by ``{id}``."""
    return regexp_replace(resource_path(path), _DIGIT_SEGMENT, "{id}")


def api_area(path: Column | str = "api_path") -> Column:
    """Return the first non-empty segment of the resource path in lowercase, e.g. ``admin``."""
    return ascii_lower(regexp_extract(path, r"\A/*([^/?]*)", 1))


def is_write() -> Column:
    return col("http_method") != "Get"


def role_or_unknown() -> Column:
    return coalesce("user_role", lit(UNKNOWN))


def name_or_unknown() -> Column:
    return coalesce("user_name", lit(UNKNOWN))
