"""Maintain the call archive: backfill missing user details and republish archived calls."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
)

from callgauge.functions.clock import utc_date
from callgauge.functions.validation import any_null
from callgauge.operators.lookup import Lookup
from callgauge.operators.messages import serialize_message
from callgauge.operators.users import get_valid_users
from callgauge.schemas import (
    CALL_HISTORY_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    USER_DETAIL_COLUMNS,
)
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import new_scratch_path
from callgauge.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)


def _has_user_details() -> Column:
    return coalesce(*USER_DETAIL_COLUMNS).isNotNull()


def open_archive(spark: SparkSession, path: str) -> Table:
    """Open the archive, partitioned by whether the user was known at call time and by date."""
    schema = f"{CALL_HISTORY_SCHEMA}, was_known boolean, call_date date"
    return Table(spark, path, schema, partition_by=["was_known", "call_date"])


def archive_calls(calls: DataFrame, archive: Table) -> None:
    partition_columns = {
        "was_known": _has_user_details(),
        "call_date": utc_date("called_at"),
    }
    archive.append(calls.withColumns(partition_columns))


def fill_user_details(archive: Table, store: DataFrame) -> DataFrame:
    """Backfill missing user details from the store and return the calls backfilled by any run.

    Reads only the ``was_known=False`` partitions and overwrites only the dates that change.
    """
    stored_details = struct(*USER_DETAIL_COLUMNS).alias("stored")
    user_lookup = Lookup(
        get_valid_users(store).select("user_id", stored_details), "user_id"
    )
    matched_calls = user_lookup.attach(
        archive.read(was_known=[False]).filter(~_has_user_details()), "left_semi"
    )
    affected_dates = collect_partition_values(matched_calls, "call_date")
    if affected_dates:
        detail_columns = {
            name: when(_has_user_details(), col(name)).otherwise(col("stored")[name])
            for name in USER_DETAIL_COLUMNS
        }
        partitions = {"was_known": [False], "call_date": affected_dates}
        archive.replace(
            user_lookup.attach(archive.read(**partitions)).withColumns(detail_columns),
            **partitions,
        )
    log.info("filled in users on %d days", len(affected_dates))
    return archive.read(was_known=[False]).filter(_has_user_details())


def republish(calls: DataFrame, path: str) -> int:
    """Write archived calls to a new directory as a message log, using the call ID as the offset.

    Messages cannot contain nulls, so calls with incomplete user details are skipped. Returns the
    number of skipped calls.
    """
    is_incomplete = any_null(*map(col, USER_DETAIL_COLUMNS))
    observation = Observation()
    calls = calls.observe(observation, count_if(is_incomplete).alias("held_back"))
    calls.filter(~is_incomplete).select(
        col("call_id").alias("msg_offset"),
        lit(0).alias("msg_partition"),
        col("called_at").alias("msg_time"),
        lit(None).cast("binary").alias("msg_key"),
        serialize_message(col("called_at"), stored_user_id="user_id").alias(
            "msg_value"
        ),
    ).write.parquet(path)
    log.info("held back %d calls without a complete user", observation.get["held_back"])
    return observation.get["held_back"]


def fill_history_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived calls from previously unknown users, backfilled with current details."""
    archive = open_archive(spark, new_scratch_path(spark, "archive"))
    archive_calls(read_table(spark, data_dir, "call_history"), archive)
    backfilled_calls = fill_user_details(
        archive, read_table(spark, data_dir, "user_store")
    )
    return backfilled_calls.select(
        "call_id", "called_at", "user_id", *USER_DETAIL_COLUMNS
    )


def republish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived calls as enriched JSON messages for replay to a consumer."""
    path = new_scratch_path(spark, "republished")
    republish(read_table(spark, data_dir, "call_history"), path)
    return (
        spark.read.schema(MESSAGE_LOG_SCHEMA)
        .parquet(path)
        .select(
            col("msg_offset").alias("call_id"),
            unix_millis("msg_time").alias("timestamp_ms"),
            col("msg_value").cast("string").alias("message"),
        )
    )
