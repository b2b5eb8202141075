"""Count calls per user and window in the enriched log, and alert on counts over the limit.

Counts are partially aggregated in each task before the shuffle, so a high-volume user produces one
row per window and micro-batch, like any other user.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    when,
)

from callgauge.functions.calls import name_or_unknown
from callgauge.functions.clock import (
    format_interval,
    to_micros,
    add_duration,
    current_time_micros,
)
from callgauge.operators.messages import parse_messages
from callgauge.operators.parsing import filter_valid, fail_on_rejected
from callgauge.operators.rates import (
    DEFAULT_RULE,
    RateRule,
    format_alert_line,
    compute_baseline_peaks,
)
from callgauge.sources.console import print_lines
from callgauge.sources.datasets import read_table
from callgauge.sources.table import Table
from callgauge.streaming.settling import WindowFinalizingJob

_COUNT_COLUMNS = ["window_start", "window_end", "user_id", "request_count"]
_NAMED_COUNT_COLUMNS = ["window_start", "user_id", "request_count", "user_name"]


@dataclass(kw_only=True)
class RateJob(WindowFinalizingJob):
    """Base class for jobs that apply a rate rule to the enriched log.

    ``roles`` filters messages by user role; ``keep_unknown`` includes messages without a user.
    ``on_invalid`` controls whether invalid messages are quarantined, are skipped or fail the job.
    """

    rule: RateRule = DEFAULT_RULE
    roles: tuple[str, ...] = ()
    keep_unknown: bool = False
    on_invalid: Literal["quarantine", "skip", "fail"] = "quarantine"

    reads = "enriched_messages"
    time_column = "enriched_at"

    @property
    def step(self) -> timedelta:
        return self.rule.window

    def trusted_time(self) -> Column:
        """Cap event time at the broker timestamp, since enrichment always precedes publishing."""
        return least("enriched_at", "msg_time")

    def arrivals(self, records: DataFrame) -> DataFrame:
        messages = parse_messages(records, self.keep_unknown)
        is_rejected = isnotnull("reason")
        if self.roles:
            messages = messages.filter(is_rejected | col("user_role").isin(*self.roles))
        if self.lateness is None:
            messages = messages.withColumn(
                "msg_value", when(is_rejected, col("msg_value"))
            )
        required_cols = ["enriched_at", "user_id", "user_name", "reason"]
        messages = messages.select(*records.columns, *required_cols)
        if self.on_invalid == "fail":
            return fail_on_rejected(messages).drop("reason")
        return messages if self.on_invalid == "quarantine" else filter_valid(messages)

    def window(self) -> list[Column]:
        """Return the ``window_start`` and ``closes_at`` columns for a message."""
        start = self.rule.window_start("enriched_at")
        return [start, add_duration(start, self.rule.window).alias("closes_at")]


@dataclass(kw_only=True)
class WindowCountJob(RateJob):
    """Write the final call count for each user and window.

    Windows overlap if ``slide`` is shorter than the window duration. ``with_names`` adds the user
    name from the latest message in the window.
    """

    slide: timedelta | None = None
    with_names: bool = False
    console: bool = False

    folder: ClassVar[str] = "counts"
    part_schema = """
        window_start timestamp, user_id string, request_count bigint,
        latest struct<enriched_at timestamp, msg_partition int, msg_offset bigint, name string>
    """

    @property
    def step(self) -> timedelta:
        return self.slide or self.rule.window

    @cached_property
    def rows(self) -> Table:
        dtypes = self._final_rows(
            self.spark.createDataFrame([], self.part_schema)
        ).dtypes
        return Table(
            self.spark, self.path(self.folder), ", ".join(map(" ".join, dtypes))
        )

    def select(self, counts: DataFrame) -> DataFrame:
        """Select the output rows from the final counts."""
        return counts

    def summarize(self, records: DataFrame) -> DataFrame:
        window = F.window(
            "enriched_at", format_interval(self.rule.window), format_interval(self.step)
        )
        name = name_or_unknown().alias("name")
        name_struct = struct("enriched_at", "msg_partition", "msg_offset", name)
        latest = F.max(name_struct) if self.with_names else lit(None)
        return (
            records.groupBy(window, "user_id")
            .agg(count("*").alias("request_count"), latest.alias("latest"))
            .withColumns(
                {"window_start": col("window.start"), "closes_at": col("window.end")}
            )
        )

    def settle(self, partials: DataFrame, watermark: Column, batch_id: int) -> None:
        if self.console:
            print_lines(self._final_rows(partials), format_alert_line())
        else:
            self.rows.append(self._final_rows(partials), batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()

    def _final_rows(self, partials: DataFrame) -> DataFrame:
        window_end = add_duration("window_start", self.rule.window).alias("window_end")
        counts = partials.groupBy("window_start", window_end, "user_id").agg(
            F.sum("request_count").alias("request_count"),
            F.max("latest")["name"].alias("user_name"),
        )
        return self.select(counts if self.with_names else counts.drop("user_name"))


@dataclass(kw_only=True)
class RateAlertJob(WindowCountJob):
    """Write one alert for each user and window whose call count exceeds the threshold."""

    folder = "alerts"

    def select(self, counts: DataFrame) -> DataFrame:
        return counts.filter(self.rule.exceeded_by()).withColumn(
            "alert_line", format_alert_line()
        )


@dataclass(kw_only=True)
class WallClockAlertJob(RateAlertJob):
    """Alert on processing-time windows, which close even when the stream is idle.

    Records are never late in processing time. The trade-off is that a backlog looks like a burst,
    and a replay produces different alerts from the original run.
    """

    lateness: timedelta | None = timedelta(0)

    runs_when_idle = True

    def __post_init__(self) -> None:
        if self.lateness is None:
            raise ValueError(
                "windows of the job's own clock cannot wait for the input to end"
            )

    def time_reached(self, max_event_times: dict[str, int]) -> int:
        return current_time_micros()

    def on_time(self, records: DataFrame, batch_id: int) -> DataFrame:
        # The stored watermark gives the batch's original processing time, even on replay.
        processing_time = self.cuts[1] + to_micros(self.lateness)
        return records.withColumn("enriched_at", timestamp_micros(lit(processing_time)))


@dataclass(kw_only=True)
class BaselineAlertJob(WindowCountJob):
    """Alert only when a user exceeds both the threshold and their baseline peak.

    Per-user limits are computed from ``history`` on the first run and are not updated afterwards.
    """

    history: DataFrame

    folder = "alerts"

    @cached_property
    def limits(self) -> Table:
        schema = "user_id string, usual_peak bigint, user_limit bigint"
        limits = Table(self.spark, self.path("limits"), schema)
        if not limits.version:
            user_limit = greatest("usual_peak", lit(self.rule.threshold))
            limits.append(
                compute_baseline_peaks(self.history, self.rule).withColumn(
                    "user_limit", user_limit
                )
            )
        return limits

    def select(self, counts: DataFrame) -> DataFrame:
        return (
            counts.filter(self.rule.exceeded_by())
            .join(self.limits.read(), "user_id", "left")
            .fillna({"user_limit": self.rule.threshold})
            .filter(col("request_count") > col("user_limit"))
            .select(*counts.drop("window_end").columns, "usual_peak", "user_limit")
        )


def job_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with more than 5 calls in a 30-second window of the enriched log."""
    return RateAlertJob.replay(spark, data_dir).result()


def count_per_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call counts per user and 30-second window that alerts are based on."""
    return WindowCountJob.replay(spark, data_dir, on_invalid="skip").result()


def stream_alerts_for_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the User role only; moderators and super users are exempt."""
    job = RateAlertJob.replay(
        spark, data_dir, roles=("User",), with_names=True, on_invalid="skip"
    )
    return job.result().select(_NAMED_COUNT_COLUMNS)


def stream_alerts_keep_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that also count messages without a user, under the name Unknown."""
    job = RateAlertJob.replay(spark, data_dir, keep_unknown=True, with_names=True)
    return job.result().select(_NAMED_COUNT_COLUMNS)


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts on windows that slide every 10 seconds, to catch bursts across boundaries."""
    job = RateAlertJob.replay(
        spark, data_dir, slide=timedelta(seconds=10), on_invalid="skip"
    )
    return job.result().select(_COUNT_COLUMNS)


def stream_wall_clock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts based on processing time. A stored log is read all at once."""
    return WallClockAlertJob.replay(spark, data_dir, on_invalid="skip").result()


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts against per-user baseline peaks, so consistently busy users are not flagged."""
    history = read_table(spark, data_dir, "call_history")
    return BaselineAlertJob.replay(
        spark, data_dir, history=history, on_invalid="skip"
    ).result()
