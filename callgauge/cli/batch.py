"""CLI commands for batch jobs and reports."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, trim

from callgauge.catalog import QUERIES
from callgauge.jobs.backfill import backfill, open_enriched_calls
from callgauge.jobs.erasure import erase_users, import_table, open_table
from callgauge.jobs.history import (
    archive_calls,
    fill_user_details,
    open_archive,
    republish,
)
from callgauge.jobs.retention import daily_usage, expire_calls, open_totals
from callgauge.jobs.retry import retry_unmatched_calls
from callgauge.jobs.users import load_users, repair_store
from callgauge.operators.parsing import filter_rejected
from callgauge.operators.user_rows import parse_user_rows
from callgauge.schemas import (
    API_TOPICS,
    CALL_HISTORY_SCHEMA,
    FRAME_LOG_SCHEMA,
    STORE_DUMP_SCHEMA,
)
from callgauge.sources.console import print_lines
from callgauge.sources.datasets import TABLE_SCHEMAS, read_table
from callgauge.sources.lanes import open_lanes
from callgauge.sources.scratch import save, new_scratch_path
from callgauge.sources.user_files import read_user_files
from callgauge.sources.user_store import import_store, open_store, read_store

INVALID_ROWS_EXIT_CODE = 2
STALE_FILES_EXIT_CODE = 3


def _parse_table_spec(text: str) -> tuple[str, str]:
    kind, _, path = text.partition("=")
    if kind not in TABLE_SCHEMAS or not path:
        raise ArgumentTypeError(
            f"expected KIND=FOLDER with one of: {', '.join(TABLE_SCHEMAS)}"
        )
    return kind, path


_ARGUMENTS = {
    "files": {"nargs": "+", "metavar": "FILE", "help": "CSV files, folders or globs"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--store": {"required": True, "help": "folder of the user store"},
    "--dump": {"required": True, "help": "Parquet dump with store_key and store_value"},
    "--lanes": {"required": True, "help": "output folder of the enrich command"},
    "--frames": {"required": True, "help": "raw call log in Parquet"},
    "--history": {"required": True, "help": "typed calls in Parquet"},
    "--archive": {"required": True, "help": "folder of the call archive"},
    "--totals": {
        "required": True,
        "help": "folder of the daily totals of the expired calls",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC day to retain",
    },
    "--accounts": {"required": True, "help": "text files with one user id per line"},
    "--table": {
        "required": True,
        "action": "append",
        "type": _parse_table_spec,
        "metavar": "KIND=FOLDER",
        "help": "a stored table, such as user_store=/data/store; repeat it for other kinds",
    },
    "--data": {
        "required": True,
        "help": "folder with a <table>.parquet for each table",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--report": {
        "help": "new folder for the report on the rows; by default in scratch space"
    },
    "--print-rows": {
        "action": "store_true",
        "help": "also print the report, line by line",
    },
    "--skip-bad-rows": {
        "action": "store_true",
        "help": "load the good rows of faulty files",
    },
    "--frame-clock": {
        "action": "store_true",
        "help": "stamp messages with their frame's time",
    },
    "--topics": {
        "nargs": "+",
        "default": API_TOPICS,
        "help": "topics, as given to enrich",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first UTC day; by default the earliest",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last UTC day; by default the latest",
    },
}


def _load_users(spark: SparkSession, args: Namespace) -> int:
    """Add the users of CSV files to the store, never overwriting one."""
    lines_df = read_user_files(spark, *args.files)
    store = open_store(spark, args.store)
    report_path = args.report or new_scratch_path(spark, "load-report")
    report = load_users(lines_df, store, not args.skip_bad_rows, report_path)
    if args.print_rows:
        _print_rows(report.loaded(), col("message"))
        action = "Skipped rows of" if args.skip_bad_rows else "Refused"
        error_cols = ["file_path", "invalid_rows", "line_no", "reason"]
        line = format_string(
            f"{action} %s: %d invalid, the first in line %d (%s)", *error_cols
        )
        _print_rows(report.faulty_files(), line)
    _print_summary(report.counts, report_path)
    return INVALID_ROWS_EXIT_CODE if report.counts["invalid"] else 0


def _check_users(spark: SparkSession, args: Namespace) -> int:
    """Report the rows that would make a load refuse their CSV file."""
    report_path = args.report or new_scratch_path(spark, "check-report")
    invalid_df = save(
        filter_rejected(parse_user_rows(read_user_files(spark, *args.files))),
        report_path,
    )
    if args.print_rows:
        error_cols = ["file_path", "line_no", "reason", "line_text"]
        _print_rows(invalid_df, format_string("%s:%d: %s: %s", *error_cols))
    invalid_count = invalid_df.count()
    _print_summary({"invalid": invalid_count}, report_path)
    return INVALID_ROWS_EXIT_CODE if invalid_count else 0


def _print_rows(df: DataFrame, line: Column) -> None:
    print_lines(df.orderBy("file_id", "line_no"), line)


def _print_summary(counts: dict[str, int], report_path: str) -> None:
    summary = ", ".join(f"{count} {outcome}" for outcome, count in counts.items())
    print(f"Rows: {summary}. The report is in {report_path}")


def _import_store(spark: SparkSession, args: Namespace) -> None:
    """Start a user store from the dump of a key-value database."""
    import_store(spark.read.schema(STORE_DUMP_SCHEMA).parquet(args.dump), args.store)


def _export_store(spark: SparkSession, args: Namespace) -> None:
    """Write the user store as a dump of keys and JSON values."""
    read_store(spark, args.store).select("store_key", "store_value").write.parquet(
        args.output
    )


def _repair_store(spark: SparkSession, args: Namespace) -> None:
    """Replace unreadable user entries by good rows of CSV files."""
    repair_store(read_user_files(spark, *args.files), open_store(spark, args.store))


def _retry_unmatched_calls(spark: SparkSession, args: Namespace) -> None:
    """Enrich the calls in the no-user lane whose user has been loaded since."""
    lanes = open_lanes(spark, args.lanes)
    store = read_store(spark, args.store)
    counts_df = (
        retry_unmatched_calls(lanes, store, args.frame_clock, args.topics)
        .groupBy("lane")
        .count()
    )
    print_lines(counts_df, format_string("%d calls went to lane %s", "count", "lane"))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild days of the typed enriched table from retained raw frames."""
    raw_df = spark.read.schema(FRAME_LOG_SCHEMA).parquet(args.frames)
    target = open_enriched_calls(spark, args.output)
    backfill(
        raw_df, read_store(spark, args.store), target, args.first_day, args.last_day
    )


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Add typed calls to the call archive."""
    calls_df = spark.read.schema(CALL_HISTORY_SCHEMA).parquet(args.history)
    archive_calls(calls_df, open_archive(spark, args.archive))


def _fill_history(spark: SparkSession, args: Namespace) -> None:
    """Add user details to archived calls whose caller is known by now."""
    fill_user_details(open_archive(spark, args.archive), read_store(spark, args.store))


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Write typed calls as enriched JSON messages again."""
    republish(spark.read.schema(CALL_HISTORY_SCHEMA).parquet(args.history), args.output)


def _expire_history(spark: SparkSession, args: Namespace) -> None:
    """Fold old calls of the archive into daily totals, and list the files that can be removed."""
    archive = open_archive(spark, args.archive)
    if not archive.version:
        raise FileNotFoundError(f"there is no archive at {args.archive}")
    expire_calls(archive, open_totals(spark, args.totals), args.before)
    for path in archive.stale_files:
        print(path)


def _daily_usage(spark: SparkSession, args: Namespace) -> None:
    """Write each user's daily usage, over both the expired and the retained days."""
    usage_df = daily_usage(
        open_archive(spark, args.archive), open_totals(spark, args.totals)
    )
    usage_df.write.parquet(args.output)


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Start stored tables from those of a data folder."""
    for kind, path in args.table:
        import_table(read_table(spark, args.data, kind), kind, path)


def _erase_users(spark: SparkSession, args: Namespace) -> int:
    """Drop accounts from stored tables, and list the old files that must then be removed."""
    tables = {kind: open_table(spark, kind, path) for kind, path in args.table}
    if len(tables) < len(args.table):
        raise ValueError("each kind of table can be given only once")
    ids_df = spark.read.text(args.accounts).select(trim("value").alias("user_id"))
    result = erase_users(ids_df.filter(col("user_id") != ""), tables)
    result.report.write.parquet(args.output)
    for path in result.stale_files:
        print(path)
    return STALE_FILES_EXIT_CODE if result.stale_files else 0


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and write its result as Parquet."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


_COMMANDS = {
    "load-users": (
        _load_users,
        "files",
        "--store",
        "--skip-bad-rows",
        "--report",
        "--print-rows",
    ),
    "check-users": (_check_users, "files", "--report", "--print-rows"),
    "import-store": (_import_store, "--dump", "--store"),
    "export-store": (_export_store, "--store", "--output"),
    "repair-store": (_repair_store, "files", "--store"),
    "retry": (
        _retry_unmatched_calls,
        "--lanes",
        "--store",
        "--frame-clock",
        "--topics",
    ),
    "backfill": (
        _backfill,
        "--frames",
        "--store",
        "--output",
        "--first-day",
        "--last-day",
    ),
    "import-history": (_import_history, "--history", "--archive"),
    "fill-history": (_fill_history, "--archive", "--store"),
    "republish": (_republish, "--history", "--output"),
    "expire-history": (_expire_history, "--archive", "--totals", "--before"),
    "daily-usage": (_daily_usage, "--archive", "--totals", "--output"),
    "import-tables": (_import_tables, "--data", "--table"),
    "erase-users": (_erase_users, "--accounts", "--table", "--output"),
    "report": (_run_report, "name", "--data", "--output"),
}


def add_batch_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    for name, (handler, *arguments) in _COMMANDS.items():
        parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
        parser.set_defaults(run=handler)
        for argument in arguments:
            parser.add_argument(argument, **_ARGUMENTS[argument])
