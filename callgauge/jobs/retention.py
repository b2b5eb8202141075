"""Enforce retention on the call archive by rolling up expired calls into daily totals.

Each run has a batch ID, stored in the ``fold`` column. Its totals are written first, but take
effect only once the archive commits that ID, atomically with deleting the calls. If a run fails at
any point, each call is still counted exactly once and the next run overwrites any uncommitted batch.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from callgauge.functions.calls import is_write
from callgauge.jobs.history import archive_calls, open_archive
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import new_scratch_path
from callgauge.sources.table import Table, collect_partition_values

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("call_count", "write_count", "alert_count")
_TOTALS_SCHEMA = """
    user_id string, call_date date, call_count bigint, write_count bigint, alert_count bigint,
    fold int
"""


class TotalsMismatchError(RuntimeError):
    """Raised when stored totals do not reconcile with the calls. The archive is left unchanged."""


def open_totals(spark: SparkSession, path: str) -> Table:
    """Open the totals table for one archive's expired calls. Query it with :func:`daily_usage`."""
    return Table(spark, path, _TOTALS_SCHEMA, partition_by=["fold"])


def expire_calls(
    archive: Table, totals: Table, cutoff: date, rule: RateRule = DEFAULT_RULE
) -> list[date]:
    """Replace calls before the UTC date ``cutoff`` with daily totals and return the expired dates.

    Later partitions are neither read nor written. No files are deleted; remove those listed in
    ``archive.stale_files`` to reclaim storage.
    """
    expired_dates = collect_partition_values(
        archive.read().filter(col("call_date") < cutoff), "call_date"
    )
    if expired_dates:
        batch_id = archive.last_batch + 1
        calls = archive.read(call_date=expired_dates)
        totals.replace(
            _aggregate_daily_totals(calls, rule).withColumn("fold", lit(batch_id)),
            fold=[batch_id],
        )
        _check_totals(totals.read(fold=[batch_id]), calls)
        archive.replace(calls.limit(0), batch_id, call_date=expired_dates)
    log.info("folded the calls of %d days into totals", len(expired_dates))
    return expired_dates


def daily_usage(
    archive: Table, totals: Table, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Return call, write and alert counts per user and day.

    Rows marked ``expired`` come from the stored totals; the rest are aggregated from the archive.
    Late-arriving calls for an expired date appear in a separate row until the next run rolls them
    up. Their alerts are computed independently of the calls that have already expired.
    """
    expired_usage = (
        totals.read(fold=range(archive.last_batch + 1))
        .groupBy("user_id", "call_date")
        .agg(
            lit(True).alias("expired"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    retained_usage = _aggregate_daily_totals(archive.read(), rule).withColumn(
        "expired", lit(False)
    )
    return expired_usage.unionByName(retained_usage)


def _aggregate_daily_totals(calls: DataFrame, rule: RateRule) -> DataFrame:
    return (
        calls.groupBy("user_id", "call_date", rule.window_start("called_at"))
        .agg(count("*").alias("calls"), count_if(is_write()).alias("writes"))
        .groupBy("user_id", "call_date")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum("writes").alias("write_count"),
            count_if(rule.exceeded_by("calls")).alias("alert_count"),
        )
    )


def _check_totals(totals: DataFrame, calls: DataFrame) -> None:
    stored_counts = totals.select("user_id", "call_date", "call_count", "write_count")
    negated_counts = calls.select(
        "user_id", "call_date", lit(-1), -is_write().cast("int")
    )
    mismatch = (
        stored_counts.union(negated_counts)
        .groupBy("user_id", "call_date")
        .agg(F.sum("call_count").alias("calls"), F.sum("write_count").alias("writes"))
        .filter("calls <> 0 or writes <> 0")
        .first()
    )
    if mismatch:
        raise TotalsMismatchError(f"the totals exceed the calls by {mismatch.asDict()}")


def job_expire_history(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 17)
) -> DataFrame:
    """Roll up the archive's expired calls into totals and return each user's daily usage."""
    archive = open_archive(spark, new_scratch_path(spark, "archive"))
    totals = open_totals(spark, new_scratch_path(spark, "daily-totals"))
    archive_calls(read_table(spark, data_dir, "call_history"), archive)
    expire_calls(archive, totals, cutoff)
    return daily_usage(archive, totals)
