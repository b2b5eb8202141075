"""Strict JSON parsing and handling of rejected records."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    try_validate_utf8,
    when,
)

from callgauge.functions.validation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``; null unless exactly one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a random sentinel, which is only parsed as the second element if
    there is no trailing content. The sentinel is also the array's field name, so a record cannot
    inject JSON that closes and reopens the array.
    """
    prefix = lit(f'{{"{_SENTINEL_FIELD}":[')
    suffix = lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    wrapped = concat(prefix, try_validate_utf8(text), suffix)
    schema = f"{_SENTINEL_FIELD} array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, corrupt string"
    elements = col("_sealed")[_SENTINEL_FIELD]
    is_valid = col("_sealed.corrupt").isNull() & get(elements, 1)[_SENTINEL_FIELD]
    return (
        df.withColumn(
            "_sealed", evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        )
        .withColumn(output_col, evaluate_once(when(is_valid, get(elements, 0))))
        .drop("_sealed")
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the records that have no rejection ``reason``."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def fail_on_rejected(parsed: DataFrame) -> DataFrame:
    """Pass records through, failing the query on the first rejected one with its log position."""
    error_message = format_string(
        "%s in partition %d at offset %d", "reason", "msg_partition", "msg_offset"
    )
    return parsed.filter(assert_true(col("reason").isNull(), error_message).isNull())
