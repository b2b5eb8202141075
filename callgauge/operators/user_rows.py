"""Parse and validate user CSV rows and determine the load outcome of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    struct,
    substr,
    when,
)

from callgauge.functions.text import is_uuid
from callgauge.functions.validation import evaluate_once, first_failed_check
from callgauge.operators.lookup import Lookup
from callgauge.operators.parsing import filter_valid, filter_rejected
from callgauge.operators.users import filter_user_entries
from callgauge.schemas import ROLES, USER_CSV_COLUMNS, USER_DETAIL_COLUMNS

OUTCOMES = ("uploaded", "already_exists", "file_refused", "invalid")

# A field is either quoted, with inner quotes doubled, or unquoted up to the next comma. Avoid
# ``from_csv``: it accepts malformed quoting, and a U+FFFF in one row corrupts subsequent rows.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_ROW_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(USER_CSV_COLUMNS))}\z"

_LINE_KEY = ["file_id", "line_no"]


def parse_user_rows(lines: DataFrame) -> DataFrame:
    """Add user columns, or nulls and a rejection ``reason``. Skip headers and empty lines."""
    line, row = col("line_text"), col("_row")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",{_FIELD_PATTERN}"))
    fields = {
        name: _unquote(row[position]) for position, name in enumerate(USER_CSV_COLUMNS)
    }
    reason = first_failed_check(
        malformed_row=row.isNull(),
        bad_uuid=~is_uuid(fields["user_id"]),
        unknown_role=~fields["user_role"].isin(*ROLES),
    )
    fields["user_id"] = lower(fields["user_id"])
    is_valid = col("reason").isNull()
    return (
        lines.filter((col("line_no") > 1) & (line != ""))
        .withColumn("_row", evaluate_once(when(line.rlike(_ROW_PATTERN), raw_fields)))
        .withColumn("reason", reason)
        .withColumns({name: when(is_valid, field) for name, field in fields.items()})
        .drop("_row")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_valid_user_rows(lines: DataFrame) -> DataFrame:
    return filter_valid(parse_user_rows(lines))


def get_first_row_per_user(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate by user, keeping the first row by file ID and then line number."""
    earliest = F.min(struct(*_LINE_KEY, *USER_DETAIL_COLUMNS)).alias("earliest")
    return valid_rows.groupBy("user_id").agg(earliest).select("user_id", "earliest.*")


def with_file_refused(rows: DataFrame) -> DataFrame:
    """Add ``file_refused``: whether any row of the same file is invalid."""
    rejected_files = (
        filter_rejected(rows)
        .select("file_id", lit(True).alias("file_refused"))
        .distinct()
    )
    return (
        Lookup(rejected_files, "file_id").attach(rows).fillna({"file_refused": False})
    )


def with_load_outcome(
    rows: DataFrame, store: DataFrame, reject_invalid_files: bool = True
) -> DataFrame:
    """Add each row's ``outcome``: invalid, file_refused, already_exists or uploaded.

    Rows to upload are selected by aggregation and joined back on file ID and line number. This
    avoids skew: the rows of a heavily duplicated user ID are never shuffled to a single task.
    """
    if reject_invalid_files:
        rows = with_file_refused(rows)
    else:
        rows = rows.withColumn("file_refused", lit(False))
    uploads = (
        get_first_row_per_user(filter_valid(rows).filter(~col("file_refused")))
        .join(filter_user_entries(store), "user_id", "left_anti")
        .select(*_LINE_KEY, lit("uploaded").alias("outcome"))
    )
    outcome = (
        when(col("reason").isNotNull(), "invalid")
        .when(col("file_refused"), "file_refused")
        .otherwise(coalesce("outcome", lit("already_exists")))
    )
    return (
        rows.join(uploads, _LINE_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("file_refused")
    )
