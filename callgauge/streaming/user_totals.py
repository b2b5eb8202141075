"""Lifetime call counts and the latest call per user, combining the archive and the live log."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from callgauge.functions.clock import MINUTE
from callgauge.operators.messages import get_valid_messages
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, collect_partition_values
from callgauge.streaming.job import StreamJob

_TOTALS_SCHEMA = """
    user_id string, history_calls bigint, stream_calls bigint, first_at timestamp,
    last_at timestamp, last_path string, bucket int
"""


@dataclass(kw_only=True)
class UserTotalsJob(StreamJob):
    """Bootstrap a totals table from ``history``, then merge the enriched log into it.

    The table has one row per user after every micro-batch. It is hash-partitioned by user ID into
    ``buckets`` buckets, and a batch rewrites only the buckets that contain its users.
    """

    history: DataFrame
    buckets: int = 32

    reads = "enriched_messages"
    usual_interval = 5 * MINUTE

    @cached_property
    def totals(self) -> Table:
        return Table(self.spark, self.path("totals"), _TOTALS_SCHEMA, ["bucket"])

    def stages(self) -> Iterator[StreamJob]:
        if not self.totals.version:
            partials = _to_partial_totals(self.history, "called_at", archived=True)
            self.totals.append(self._add_up(partials))
        yield self

    def arrivals(self, records: DataFrame) -> DataFrame:
        return _to_partial_totals(
            get_valid_messages(records), "enriched_at", archived=False
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._add_up(batch)) as updates:
            affected_buckets = collect_partition_values(updates, "bucket")
            self.totals.merge(updates, self._add_up, batch_id, bucket=affected_buckets)

    def result(self) -> DataFrame:
        return self.totals.read().drop("bucket")

    def _add_up(self, partials: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("user_id"), lit(self.buckets)).alias("bucket")
        return (
            partials.groupBy("user_id")
            .agg(
                F.sum("history_calls").alias("history_calls"),
                F.sum("stream_calls").alias("stream_calls"),
                F.min("first_at").alias("first_at"),
                F.max(struct("last_at", "last_path")).alias("latest"),
            )
            .select(
                "user_id",
                "history_calls",
                "stream_calls",
                "first_at",
                "latest.*",
                bucket,
            )
        )


def _to_partial_totals(calls: DataFrame, time_column: str, archived: bool) -> DataFrame:
    return calls.select(
        "user_id",
        lit(int(archived)).alias("history_calls"),
        lit(int(not archived)).alias("stream_calls"),
        col(time_column).alias("first_at"),
        col(time_column).alias("last_at"),
        col("api_path").alias("last_path"),
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's archived and live call counts, with their first and latest call."""
    history = read_table(spark, data_dir, "call_history")
    return UserTotalsJob.replay(spark, data_dir, history=history).result()
