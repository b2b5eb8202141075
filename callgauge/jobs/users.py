"""Load user files into the store and repair corrupt entries."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, min_by, when

from callgauge.operators.parsing import filter_rejected
from callgauge.operators.user_rows import (
    OUTCOMES,
    get_first_row_per_user,
    parse_user_rows,
    parse_valid_user_rows,
    with_load_outcome,
)
from callgauge.operators.users import parse_store, to_store_entries
from callgauge.schemas import (
    EXISTING_LINE_FORMAT,
    UPLOADED_LINE_FORMAT,
    USER_DETAIL_COLUMNS,
)
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import cached, materialize, save, new_scratch_path
from callgauge.sources.table import Table
from callgauge.sources.user_store import create_scratch_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a user load: every input row with its ``outcome``, and row counts per outcome."""

    rows: DataFrame
    counts: dict[str, int]

    def quarantine(self) -> DataFrame:
        """Return the rows in the ``outcome=invalid`` partition, with their text and ``reason``."""
        return self.rows.filter(col("outcome") == "invalid")

    def faulty_files(self) -> DataFrame:
        """Return the invalid row count and first error for each file that a strict load rejects."""
        file_columns = [
            column for column in ("file_id", "file_path") if column in self.rows.columns
        ]
        return (
            self.quarantine()
            .groupBy(file_columns)
            .agg(
                count("*").alias("invalid_rows"),
                F.min("line_no").alias("line_no"),
                min_by("reason", "line_no").alias("reason"),
            )
        )

    def loaded(self) -> DataFrame:
        """Return the rows that were inserted or already existed, with a status ``message``."""
        rows = self.rows.filter(col("outcome").isin("uploaded", "already_exists"))
        return rows.withColumn("message", _outcome_message())


def _outcome_message() -> Column:
    uploaded_message = format_string(UPLOADED_LINE_FORMAT, "user_id")
    exists_message = format_string(EXISTING_LINE_FORMAT, "user_id")
    return when(col("outcome") == "uploaded", uploaded_message).otherwise(
        exists_message
    )


def load_users(
    lines: DataFrame,
    store: Table,
    refuse_files: bool = True,
    report_path: str | None = None,
) -> LoadReport:
    """Insert new users into the store without updating existing entries.

    All rows are validated and the report is written before the store is updated in a single commit.
    With ``refuse_files``, an invalid row rejects its whole file; otherwise only that row is skipped.
    """
    observation = Observation()
    count_exprs = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    with cached(parse_user_rows(lines)) as parsed_rows:
        report_rows = with_load_outcome(
            parsed_rows, store.read(), refuse_files
        ).observe(observation, *count_exprs)
        report_rows = save(
            report_rows,
            report_path or new_scratch_path(store.spark, "load-report"),
            "outcome",
        )
    report = LoadReport(report_rows, observation.get)
    if report.counts["uploaded"]:
        store.append(to_store_entries(report_rows.filter(col("outcome") == "uploaded")))
    log.info("user rows by outcome: %s", report.counts)
    return report


def repair_store(lines: DataFrame, store: Table) -> DataFrame:
    """Replace each corrupt entry with the earliest valid file row for its user, if one exists.

    Returns the current state of every entry that was corrupt before the repair.
    """
    snapshot = store.read()
    corrupt_keys = filter_rejected(parse_store(snapshot)).select("user_id", "store_key")
    replacements = get_first_row_per_user(parse_valid_user_rows(lines)).join(
        corrupt_keys, "user_id", "left_semi"
    )
    repaired_entries = materialize(to_store_entries(replacements), "repairs")
    repaired_count = repaired_entries.count()
    if repaired_count:
        store.replace(
            snapshot.join(repaired_entries, "store_key", "left_anti").unionByName(
                repaired_entries
            )
        )
    log.info("repaired %d user entries", repaired_count)
    return parse_store(
        store.read().join(corrupt_keys, "store_key", "left_semi")
    ).select(
        "user_id",
        col("reason").isNull().alias("repaired"),
        *USER_DETAIL_COLUMNS,
        "file_id",
        "line_no"
    )


def job_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending user files, rejecting any file with an invalid row, and return the store."""
    store = create_scratch_store(spark, data_dir)
    load_users(read_table(spark, data_dir, "user_file_lines"), store)
    return parse_store(store.read()).select(
        "store_key", *USER_DETAIL_COLUMNS, "file_id", "line_no"
    )


def users_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users inserted by a load that quarantines invalid rows rather than whole files."""
    store = create_scratch_store(spark, data_dir)
    load_users(
        read_table(spark, data_dir, "user_file_lines"), store, refuse_files=False
    )
    inserted = store.read().filter(col("file_id").isNotNull())
    return parse_store(inserted).select(
        "user_id", *USER_DETAIL_COLUMNS, "file_id", "line_no"
    )


def repair_user_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair corrupt store entries from the user files and return their resulting state."""
    lines = read_table(spark, data_dir, "user_file_lines")
    return repair_store(lines, create_scratch_store(spark, data_dir))
