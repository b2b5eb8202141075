"""End-to-end pipeline in a single job, where each stage reads the previous stage's output."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callgauge.functions.clock import processing_time
from callgauge.jobs.users import load_users
from callgauge.operators.lookup import Lookup
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import API_TOPICS
from callgauge.sources.datasets import read_table
from callgauge.sources.lanes import LaneLog
from callgauge.sources.user_store import open_store, create_scratch_store
from callgauge.streaming.alerts import RateAlertJob
from callgauge.streaming.enrich import EnrichJob
from callgauge.streaming.job import Job, StreamJob

# Maximum time an executor's clock may lag behind the driver's.
_CLOCK_SKEW = timedelta(seconds=2)


@dataclass(kw_only=True)
class _LowLatencyAlertJob(RateAlertJob):
    """Close each window as soon as ``enricher`` has published all messages timestamped in it."""

    enricher: EnrichJob
    _complete_before: int = field(default=0, init=False)

    runs_when_idle = True
    single_pass = True

    def is_empty(self, batch: DataFrame) -> bool:
        # Lane files are never empty, and this job does not filter out any messages.
        return not batch.inputFiles()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        # Everything published so far will be read by the next batch at the latest.
        self._complete_before = self.enricher.published_until()

    def time_reached(self, latest_event_times: dict[str, int]) -> int:
        return self._complete_before

    def select(self, counts: DataFrame) -> DataFrame:
        return super().select(counts).withColumn("alerted_at", processing_time())


@dataclass(kw_only=True)
class MonitorJob(Job):
    """Enrich the raw log and concurrently raise rate alerts as each window closes.

    Calls are timestamped at enrichment (processing time), so no message is late and windows close
    even on an idle stream. With ``frame_clock``, calls use their frame's event time instead, and
    windows stay open until the input ends or, if ``lateness`` is set, the watermark passes them.
    """

    store: str
    topics: tuple[str, ...] = API_TOPICS
    rule: RateRule = DEFAULT_RULE
    frame_clock: bool = False
    lateness: timedelta | None = None
    witnesses: int = 2

    reads = "api_frames"

    @cached_property
    def enricher(self) -> EnrichJob:
        return EnrichJob(
            spark=self.spark,
            source=self.source,
            output=self.path("lanes"),
            checkpoint=f"{self.checkpoint}/enrich",
            store=self.store,
            topics=self.topics,
            frame_clock=self.frame_clock,
        )

    @cached_property
    def counter(self) -> RateAlertJob:
        settings = {
            "spark": self.spark,
            "source": LaneLog(self.enricher.output),
            "output": self.output,
            "checkpoint": f"{self.checkpoint}/count",
            "rule": self.rule,
            "with_names": True,
            "on_invalid": "fail",
        }
        if self.frame_clock:
            return RateAlertJob(
                lateness=self.lateness, witnesses=self.witnesses, **settings
            )
        lateness = _CLOCK_SKEW if self.lateness is None else self.lateness
        return _LowLatencyAlertJob(
            enricher=self.enricher, lateness=lateness, **settings
        )

    def stages(self) -> Iterator[StreamJob]:
        yield self.enricher
        yield self.counter

    def result(self) -> DataFrame:
        """Return each published message with the count and time of its window's alert, if any."""
        alerts = self.counter.result().drop("user_name")
        messages = self.enricher.result().select(
            "*", self.rule.window_start("enriched_at")
        )
        columns = [
            "api_version",
            "user_id",
            "http_method",
            "api_path",
            "user_name",
            "enriched_at",
        ]
        joined = Lookup(alerts, "user_id", "window_start").attach(messages)
        return joined.select(*columns, "request_count", "alerted_at")


@dataclass(kw_only=True)
class LoadEnrichAlertJob(MonitorJob):
    """Load user files, enrich the raw log and raise rate alerts, using event time by default."""

    user_lines: DataFrame
    frame_clock: bool = True

    def stages(self) -> Iterator[StreamJob]:
        load_users(self.user_lines, open_store(self.spark, self.store))
        yield from super().stages()

    def result(self) -> DataFrame:
        return self.counter.result().select(
            "window_start", "user_id", "user_name", "request_count"
        )


def job_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's calls, timestamped at enrichment and joined to their alerts."""
    store_uri = create_scratch_store(spark, data_dir).root.uri
    return MonitorJob.replay(spark, data_dir, store=store_uri).result()


def job_load_enrich_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending user files and return heavy-user alerts for the raw log."""
    lines = read_table(spark, data_dir, "user_file_lines")
    store_uri = create_scratch_store(spark, data_dir).root.uri
    return LoadEnrichAlertJob.replay(
        spark, data_dir, user_lines=lines, store=store_uri
    ).result()
