"""Erase users from every stored table that holds copies of their IDs, names and emails.

Rows are scanned for IDs rather than parsed, so malformed records are deleted too. The ``mentions``
column lists all IDs found in a row. Counts are pre-aggregated by ``mentions`` before any shuffle,
so high-volume users do not cause skew, and rows can be matched again without a primary key. As long
as the user IDs can be broadcast, retained rows stream through the tasks without a shuffle.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    split,
    transform,
    when,
    zeroifnull,
)

from callgauge.functions.text import ANY_UUID, is_uuid, decode_utf8, format_uuid
from callgauge.jobs.history import archive_calls, open_archive
from callgauge.operators.lookup import Lookup
from callgauge.operators.users import get_valid_users
from callgauge.schemas import CALL_HISTORY_SCHEMA
from callgauge.session import default_settings
from callgauge.sources.datasets import TABLE_SCHEMAS, read_table
from callgauge.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    workspace,
)
from callgauge.sources.table import Table, collect_partition_values
from callgauge.sources.user_store import open_store

log = logging.getLogger(__name__)

# Spark sorts each task's rows by partition before writing, unless it can keep a writer open per
# partition. Each stored file belongs to one partition, and this open cost limits a 128 MiB split to
# four files. Spark would fall back to sorting at the fifth partition.
_REWRITE_CONF = {
    "spark.sql.files.openCostInBytes": "32m",
    "spark.sql.maxConcurrentOutputFileWriters": "5",
}


class IncompleteErasureError(RuntimeError):
    """Raised when a table still references an erased user. Rerun the erasure."""


@dataclass(frozen=True)
class ErasureResult:
    """Erasure report and the files that still need cleanup.

    ``report`` has ``source_table, user_id, erased_rows, kept_rows`` for each table and user.
    Erased rows are no longer visible to readers, but remain on disk until the caller deletes the
    ``stale_files`` left by earlier table versions and interrupted writes.
    """

    report: DataFrame
    stale_files: list[str]


def _extract_user_ids(*columns: str) -> Column:
    # The lookahead also matches overlapping IDs, where one starts in the last group of another.
    text = concat_ws(" ", *(decode_utf8(col(name)) for name in columns))
    matches = regexp_extract_all(text, lit(f"(?=({ANY_UUID}))"))
    return array_join(array_distinct(transform(matches, lower)), " ")


def _referenced_user_ids(kind: str) -> Column:
    """Return the space-separated user IDs referenced by each row of the given table kind."""
    match kind:
        case "user_store":
            return _extract_user_ids("store_key", "store_value")
        case "user_file_lines":
            return _extract_user_ids("line_text")
        case "enriched_messages":
            return _extract_user_ids("msg_value")
        case "api_frames":
            return format_uuid(col("msg_value"))
    return when(is_uuid(col("user_id")), col("user_id"))


def open_table(spark: SparkSession, kind: str, path: str) -> Table:
    """Open the stored table at ``path`` that holds rows of the source table ``kind``."""
    if kind == "user_store":
        return open_store(spark, path)
    if TABLE_SCHEMAS[kind] == CALL_HISTORY_SCHEMA:
        return open_archive(spark, path)
    return Table(spark, path, TABLE_SCHEMAS[kind])


def import_table(df: DataFrame, kind: str, path: str) -> Table:
    """Create a stored table at ``path`` from rows of the source table ``kind``."""
    table = open_table(df.sparkSession, kind, path)
    if table.version:
        raise FileExistsError(f"there is a table at {path} already")
    if TABLE_SCHEMAS[kind] == CALL_HISTORY_SCHEMA:
        archive_calls(df, table)
    else:
        table.append(df)
    return table


def erase_users(users_df: DataFrame, tables: Mapping[str, Table]) -> ErasureResult:
    """Delete rows referencing any ``user_id`` in ``users_df`` from ``tables`` (keyed by kind).

    Any number of IDs is accepted. Case and duplicates are ignored, but every ID must be a UUID.
    Each table is updated atomically and only affected partitions are rewritten, so rerunning
    completes an interrupted erasure. A row that references several users is counted for each.

    Tables of a kind not found in a data directory, such as daily totals, are matched on
    ``user_id``. Stop all other writers first: their uncommitted writes are reported as stale files.
    """
    for table in tables.values():
        if not table.version:
            raise FileNotFoundError(f"there is no table at {table.root.uri}")
    users_df = materialize(
        users_df.select(lower("user_id").alias("user_id")).distinct(), "ids"
    )
    if invalid_row := users_df.filter(~is_uuid(coalesce("user_id", lit("")))).first():
        raise ValueError(f"{invalid_row.user_id!r} is not a UUID")

    user_lookup = Lookup(users_df, "user_id")
    reports = []
    with workspace(users_df.sparkSession, "erasure") as materializer:
        for kind, table in tables.items():
            erased_counts_df = _erase_from_table(
                table, _referenced_user_ids(kind), user_lookup, materializer
            )
            retained_count = _verify_erasure_and_count(
                table, _referenced_user_ids(kind), user_lookup
            )
            reports.append(
                users_df.join(erased_counts_df, "user_id", "left").select(
                    lit(kind).alias("source_table"),
                    "user_id",
                    zeroifnull("erased_rows").alias("erased_rows"),
                    lit(retained_count).cast("bigint").alias("kept_rows"),
                )
            )
        report_df = materialize(reduce(DataFrame.union, reports), "erasure-report")
    stale_files = [
        path for table in tables.values() for path in table.stale_files + table.drafts
    ]
    if stale_files:
        log.warning(
            "%d folders of earlier versions may still hold erased rows",
            len(stale_files),
        )
    return ErasureResult(report_df, stale_files)


def _preaggregate_for_lookup(df: DataFrame, user_lookup: Lookup) -> DataFrame:
    """Add a ``count`` column, aggregating identical rows only if the lookup join needs a shuffle.

    Aggregation holds an entry in task memory for every user, including those not being erased.
    """
    if user_lookup.fits_broadcast:
        return df.withColumn("count", lit(1))
    return df.groupBy(df.columns).count()


def _erase_from_table(
    table: Table, mentions: Column, user_lookup: Lookup, materializer: Materializer
) -> DataFrame:
    """Rewrite affected partitions without the users' rows and return ``user_id, erased_rows``."""
    mentions_df = table.read().select(*table.partition_by, mentions.alias("mentions"))
    counts_df = _preaggregate_for_lookup(mentions_df, user_lookup)
    exploded_df = counts_df.withColumn("user_id", explode(split("mentions", " ")))
    grouped = user_lookup.attach(exploded_df, "left_semi").groupBy(
        *mentions_df.columns, "user_id"
    )
    matched_df = materializer(grouped.agg(F.sum("count").alias("count")))
    if not matched_df.isEmpty():
        partitions = {
            column: collect_partition_values(matched_df, column)
            for column in table.partition_by
        }
        affected_df = table.read(**partitions).withColumn("mentions", mentions)
        delete_lookup = Lookup(matched_df.select("mentions").distinct(), "mentions")
        # A shuffle mixes rows from different table partitions, so the write then needs the sort.
        conf = _REWRITE_CONF if partitions and delete_lookup.fits_broadcast else {}
        with default_settings(table.spark, conf):
            table.replace(delete_lookup.attach(affected_df, "left_anti"), **partitions)
    return matched_df.groupBy("user_id").agg(F.sum("count").alias("erased_rows"))


def _verify_erasure_and_count(
    table: Table, mentions: Column, user_lookup: Lookup
) -> int:
    """Reread the table, verify that no row references an erased user, and return the row count."""
    counts_df = _preaggregate_for_lookup(
        table.read().select(mentions.alias("mentions")), user_lookup
    )
    exploded_df = counts_df.select("count", posexplode_outer(split("mentions", " ")))
    erased_lookup = Lookup(
        user_lookup.table.withColumn("erased", lit(True)),
        "user_id",
        is_small=user_lookup.fits_broadcast,
    )
    count_once_per_row = when(zeroifnull("place") == 0, col("count"))
    row_count, remaining_matches = (
        erased_lookup.attach(exploded_df.toDF("count", "place", "user_id"))
        .select(zeroifnull(F.sum(count_once_per_row)), count("erased"))
        .first()
    )
    if remaining_matches:
        raise IncompleteErasureError(f"{table.root.uri} still names erased accounts")
    return row_count


def job_erase_users(
    spark: SparkSession, data_dir: str, domain: str = "campus.test"
) -> DataFrame:
    """Erase an email domain's users from scratch copies of the tables and return the report."""
    scratch_dir = new_scratch_path(spark, "tables")
    tables = {
        kind: import_table(
            read_table(spark, data_dir, kind), kind, f"{scratch_dir}/{kind}"
        )
        for kind in TABLE_SCHEMAS
    }
    users_df = get_valid_users(tables["user_store"].read())
    return erase_users(
        users_df.filter(col("user_email").endswith(f"@{domain}")), tables
    ).report
