"""Group each user's calls into sessions."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from callgauge.functions.calls import SESSION_GAP, is_write
from callgauge.functions.clock import (
    to_micros,
    micros_between,
    period_start,
    add_duration,
)
from callgauge.sources.table import Table
from callgauge.streaming.settling import WindowFinalizingJob

_CALL_STRUCT = "struct<called_at: timestamp, call_id: bigint, api_path: string>"


@dataclass(kw_only=True)
class SessionJob(WindowFinalizingJob):
    """Emit each session once it is idle for more than ``gap`` and no late call can extend it.

    Calls within a period of length ``gap`` belong to the same session and are pre-aggregated before
    the shuffle, so even a continuously active user has only one row per period to sort.
    """

    gap: timedelta = SESSION_GAP
    witnesses: int = 2

    reads = "call_history"
    time_column = "called_at"
    part_schema = f"""
        user_id string, entry {_CALL_STRUCT}, exit {_CALL_STRUCT}, call_count bigint, write_count bigint
    """

    @property
    def step(self) -> timedelta:
        return self.gap

    @cached_property
    def sessions(self) -> Table:
        schema = f"{self.part_schema}, ended boolean"
        return Table(self.spark, self.path("sessions"), schema, partition_by=["ended"])

    def arrivals(self, records: DataFrame) -> DataFrame:
        if self.lateness is not None:
            return records
        return records.select(
            "user_id", "called_at", "call_id", "api_path", "http_method"
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        call = struct("called_at", "call_id", "api_path")
        metrics = {
            "call_count": lit(1),
            "write_count": when(is_write(), 1).otherwise(0),
        }
        closes_at = add_duration(period_start("called_at", self.gap), self.gap).alias(
            "closes_at"
        )
        single_call_sessions = records.withColumns(
            {"entry": call, "exit": call, **metrics}
        )
        return _fuse(single_call_sessions.groupBy("user_id", closes_at))

    def settle(self, buffered: DataFrame, cutoff: Column, batch_id: int) -> None:
        def merge_sessions(unioned: DataFrame) -> DataFrame:
            window_spec = Window.partitionBy("user_id").orderBy("entry.called_at")
            preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
            idle_micros = micros_between(
                F.max("exit.called_at").over(preceding), "entry.called_at"
            )
            sessionized = unioned.withColumn(
                "starts", idle_micros > to_micros(self.gap)
            ).withColumn("session", count_if("starts").over(window_spec))
            ended = micros_between("exit.called_at", cutoff) > to_micros(self.gap)
            return _fuse(sessionized.groupBy("user_id", "session")).withColumn(
                "ended", ended
            )

        self.sessions.merge(buffered, merge_sessions, batch_id, ended=[False])

    def result(self) -> DataFrame:
        return self.sessions.read(ended=[True]).select(
            "user_id",
            col("entry.called_at").alias("session_start"),
            col("exit.called_at").alias("session_end"),
            "call_count",
            "write_count",
            col("entry.api_path").alias("entry_path"),
            col("exit.api_path").alias("exit_path"),
        )


def _fuse(grouped: GroupedData) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("call_count", "write_count"))
    return grouped.agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), *sums
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity timeout."""
    return SessionJob.replay(spark, data_dir).result()
