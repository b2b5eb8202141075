"""Notify once when a user exceeds the limit, then suppress their alerts for a cooldown period."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from callgauge.functions.clock import add_duration
from callgauge.operators.throttling import with_notification
from callgauge.sources.table import Table
from callgauge.streaming.alerts import RateJob

_DECISION_SCHEMA = """
    user_id string, window_start timestamp, request_count bigint, notified_at timestamp,
    suppressed boolean
"""


@dataclass(kw_only=True)
class CooldownJob(RateJob):
    """Decide whether each alert triggers a notification or is suppressed.

    A notification is written as soon as its window closes. It starts a cooldown of length
    ``pause``, during which the user's alerts are recorded as suppressed. Only active cooldowns are
    kept as state between micro-batches.
    """

    pause: timedelta = timedelta(minutes=5)

    part_schema = "window_start timestamp, user_id string, count bigint"

    @cached_property
    def decisions(self) -> Table:
        return Table(
            self.spark,
            self.path("decisions"),
            _DECISION_SCHEMA,
            partition_by=["suppressed"],
        )

    @cached_property
    def pauses(self) -> Table:
        return Table(
            self.spark, self.path("pauses"), "user_id string, window_start timestamp"
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.window(), "user_id").count()

    def result(self) -> DataFrame:
        """Return each notification with the number of alerts suppressed so far by its cooldown."""
        return (
            self.decisions.read()
            .groupBy("user_id", col("notified_at").alias("window_start"))
            .agg(
                F.max(when(~col("suppressed"), col("request_count"))).alias(
                    "request_count"
                ),
                count_if("suppressed").alias("suppressed_count"),
            )
        )

    def settle(self, partials: DataFrame, watermark: Column, batch_id: int) -> None:
        counts = partials.groupBy("window_start", "user_id").agg(
            F.sum("count").alias("request_count")
        )
        alerts = counts.filter(self.rule.exceeded_by())
        cooldowns = self.pauses.read()
        decisions = (
            with_notification(
                alerts.unionByName(cooldowns, allowMissingColumns=True), self.pause
            )
            .filter(col("request_count").isNotNull())
            .withColumn("suppressed", col("window_start") != col("notified_at"))
        )
        self.decisions.append(decisions, batch_id)

        # Commit cooldown state last, so that a replayed batch starts from the same state.
        new_cooldowns = (
            self.decisions.last_written()
            .filter("not suppressed")
            .select(cooldowns.columns)
        )
        active_df = cooldowns.union(new_cooldowns).filter(
            add_duration("window_start", self.pause) > watermark
        )
        self.pauses.replace(active_df, batch_id)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications at least five minutes apart per user, with suppressed alert counts."""
    return CooldownJob.replay(spark, data_dir, on_invalid="skip").result()
