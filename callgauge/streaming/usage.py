"""Incrementally updated usage tables with exact distinct user counts."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, row_number

from callgauge.functions.calls import resource_path, route
from callgauge.functions.clock import period_start, utc_date
from callgauge.operators.messages import get_valid_messages
from callgauge.sources.scratch import cached
from callgauge.sources.table import Table, collect_partition_values
from callgauge.streaming.job import StreamJob
from callgauge.streaming.merging import IncrementalMergeJob


class UsageRollup:
    """Call counts and a ``user_count`` per key, in a table partitioned by one of the key columns.

    Distinct counts are not additive, so a second table tracks the users already counted for each
    key. It has one row per key and user, so a key's users are never collected into a single set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        divide_by: str,
        **counts: Column,
    ):
        metric_schema = ", ".join(f"{name} bigint" for name in [*counts, "user_count"])
        options = {"partition_by": [divide_by], "gather": True}
        self.totals = Table(
            spark, f"{path}/totals", f"{key_schema}, {metric_schema}", **options
        )
        self._counted = Table(
            spark, f"{path}/counted", f"{key_schema}, user_id string", **options
        )
        self._keys = self._counted.schema.names[:-1]
        self._divide_by = divide_by
        self._counts = counts

    def add(self, calls: DataFrame, batch_id: int) -> dict[str, list]:
        """Merge a micro-batch into the totals and return the affected partitions."""
        user_keys = [*self._keys, "user_id"]
        count_exprs = (expr.alias(name) for name, expr in self._counts.items())
        with cached(calls.groupBy(user_keys).agg(*count_exprs)) as user_usage:
            partitions = {
                self._divide_by: collect_partition_values(user_usage, self._divide_by)
            }
            new_users = user_usage.join(
                self._counted.read(**partitions), user_keys, "left_anti"
            )
            self._counted.append(new_users, batch_id)
            # Read the new users back from the table, so that a replayed batch gets the same rows.
            new_users = self._counted.last_written()
            updates = user_usage.unionByName(
                new_users.withColumn("user_count", lit(1)), allowMissingColumns=True
            )
            self.totals.merge(updates, self._add_up, batch_id, **partitions)
        return partitions

    def _add_up(self, partials: DataFrame) -> DataFrame:
        metrics = [*self._counts, "user_count"]
        return partials.groupBy(self._keys).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )


@dataclass(kw_only=True)
class RouteUsageJob(StreamJob):
    """Maintain call and user counts per day and endpoint; late calls update their event date."""

    reads = "call_history"
    usual_interval = timedelta(minutes=15)

    @cached_property
    def usage(self) -> UsageRollup:
        return UsageRollup(
            self.spark,
            self.output,
            "call_date date, api_version string, http_method string, route string",
            divide_by="call_date",
            call_count=count("*"),
            unknown_calls=count_if(col("user_role").isNull()),
        )

    def arrivals(self, records: DataFrame) -> DataFrame:
        day = utc_date("called_at").alias("call_date")
        endpoint = route().alias("route")
        return records.select(
            day, endpoint, "api_version", "http_method", "user_id", "user_role"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.usage.add(batch, batch_id)

    def result(self) -> DataFrame:
        keys = ["call_date", "api_version", "http_method", "route"]
        return self.usage.totals.read().select(
            *keys, "call_count", "user_count", "unknown_calls"
        )


@dataclass(kw_only=True)
class TopResourceJob(IncrementalMergeJob):
    """Maintain a leaderboard of the top ``places`` resources by distinct callers per ``period``."""

    period: timedelta = timedelta(minutes=10)
    places: int = 5

    reads = "enriched_messages"

    @cached_property
    def usage(self) -> UsageRollup:
        key_schema = "time_slice bigint, period_start timestamp, resource string"
        return UsageRollup(
            self.spark, self.output, key_schema, "time_slice", call_count=count("*")
        )

    @cached_property
    def board(self) -> Table:
        schema = """
            period_start timestamp, place int, resource string, user_count bigint, call_count bigint
        """
        return self.sliced_table("board", schema)

    def arrivals(self, records: DataFrame) -> DataFrame:
        period = period_start("enriched_at", self.period).alias("period_start")
        return get_valid_messages(records).select(
            period, resource_path().alias("resource"), "user_id"
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("time_slice")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        affected_partitions = self.usage.add(
            self.sliced(batch, "period_start"), batch_id
        )
        # Filtering on the row number lets each task shuffle only its local top resources.
        rank_window = Window.partitionBy("period_start").orderBy(
            desc("user_count"), desc("call_count"), "resource"
        )
        top_resources = (
            self.usage.totals.read(**affected_partitions)
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= self.places)
        )
        self.board.replace(top_resources, batch_id, **affected_partitions)


def stream_route_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, distinct users and unknown-user calls per day, version, method and endpoint."""
    return RouteUsageJob.replay(spark, data_dir).result()


def stream_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five resources by distinct callers in each ten-minute window."""
    return TopResourceJob.replay(spark, data_dir).result()
