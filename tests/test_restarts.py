"""Streaming jobs produce exact results across micro-batches, restarts and crashes."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callgauge.definitions import load_sql_definitions
from callgauge.functions.clock import DAY, HOUR
from callgauge.sources.datasets import read_table, table_path
from callgauge.sources.files import Location
from callgauge.sources.user_store import create_scratch_store
from callgauge.streaming.alerts import (
    BaselineAlertJob,
    RateAlertJob,
    RateJob,
    WindowCountJob,
)
from callgauge.streaming.cooldown import CooldownJob
from callgauge.streaming.dedup import ArchiveJob, FrameDedupJob
from callgauge.streaming.early_alerts import EarlyAlertJob
from callgauge.streaming.end_to_end import LoadEnrichAlertJob
from callgauge.streaming.fallbacks import VersionFallbackJob
from callgauge.streaming.health import LaneHealthJob, SilentPartitionJob
from callgauge.streaming.late_data import LateDataJob
from callgauge.streaming.limiter import RateLimiterJob
from callgauge.streaming.sessions import SessionJob
from callgauge.streaming.tail import TailJob
from callgauge.streaming.usage import RouteUsageJob, TopResourceJob
from callgauge.streaming.user_totals import UserTotalsJob
from tests.builders import (
    StreamingJobHarness,
    call,
    dataframe,
    messages,
    collect_sorted_rows,
    uid,
)
from tests.compare import assert_same_rows, run_sql

JOBS = {
    "job_rate_alerts": RateAlertJob,
    "job_tail": TailJob,
    "job_load_enrich_alert": LoadEnrichAlertJob,
    "count_per_user_window": WindowCountJob,
    "stream_baseline_alerts": BaselineAlertJob,
    "stream_alert_cooldown": CooldownJob,
    "stream_rate_limiter": RateLimiterJob,
    "stream_early_alerts": EarlyAlertJob,
    "stream_late_data": LateDataJob,
    "stream_archive_messages": ArchiveJob,
    "stream_dedup_frames": FrameDedupJob,
    "stream_version_fallbacks": VersionFallbackJob,
    "stream_lane_health": LaneHealthJob,
    "stream_silent_partitions": SilentPartitionJob,
    "stream_sessions": SessionJob,
    "stream_route_daily_usage": RouteUsageJob,
    "stream_top_resources": TopResourceJob,
    "stream_user_totals": UserTotalsJob,
}


def settings_for(job_class, spark, data_dir):
    factories = {
        "slice_length": lambda: timedelta(minutes=45),
        "store": lambda: create_scratch_store(spark, data_dir).root.uri,
        "history": lambda: read_table(spark, data_dir, "call_history"),
        "user_lines": lambda: read_table(spark, data_dir, "user_file_lines"),
    }
    job_fields = job_class.__dataclass_fields__
    return {
        name: factory() for name, factory in factories.items() if name in job_fields
    }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path: Path, name
):
    job_class = JOBS[name]
    harness = StreamingJobHarness(
        spark, tmp_path, job_class, **settings_for(job_class, spark, awkward_dir)
    )
    records = pq.read_table(table_path(awkward_dir, job_class.reads))
    batch_size = records.num_rows // 3

    harness.deliver(records.slice(0, batch_size))
    harness.deliver(records.slice(batch_size, batch_size))
    harness.job().catch_up()
    harness.crash()
    harness.deliver(records.slice(2 * batch_size))

    assert_same_rows(
        harness.job().finish().result(),
        run_sql(load_sql_definitions()[name], awkward_dir),
    )


@pytest.mark.parametrize("order", ["reversed", "by partition"])
def test_alerts_are_independent_of_file_order_by_default(
    spark, sample_dir, tmp_path, order
):
    harness = StreamingJobHarness(spark, tmp_path, RateAlertJob)
    records = pq.read_table(table_path(sample_dir, RateAlertJob.reads))
    if order == "reversed":
        batches = [
            records.slice(start, 2500) for start in range(0, len(records), 2500)
        ][::-1]
    else:
        partition = pc.field("msg_partition")
        batches = [
            records.filter(partition == n) for n in records["msg_partition"].unique()
        ]
    for batch in batches:
        harness.deliver(batch)
    expected = run_sql(load_sql_definitions()["job_rate_alerts"], sample_dir)
    assert_same_rows(harness.job().finish().result(), expected)


def test_each_valid_record_is_counted_or_stored_as_late(spark, sample_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, WindowCountJob, lateness=HOUR)
    records = pq.read_table(table_path(sample_dir, WindowCountJob.reads))
    harness.deliver(records.slice(2000, 2000))
    harness.deliver(records.slice(0, 2000))
    harness.job().catch_up()
    harness.crash()
    harness.deliver(records.slice(4000))
    job = harness.job().finish()
    [on_time_count], late_count = (
        job.result().groupBy().sum("request_count").first(),
        job.late.read().count(),
    )
    assert late_count and on_time_count + late_count == len(
        run_sql("SELECT 1 FROM message_calls", sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_alert_cooldown",
        "stream_rate_limiter",
        "stream_late_data",
        "stream_top_resources",
    ],
)
def test_job_recovers_from_crash_between_table_commits(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    job_class = JOBS[name]
    rate_settings = {"on_invalid": "skip", "lateness": HOUR}
    settings = (
        rate_settings if issubclass(job_class, RateJob) else {"slice_length": DAY}
    )
    harness = StreamingJobHarness(spark, tmp_path, job_class, **settings)
    records = pq.read_table(table_path(sample_dir, job_class.reads))
    harness.deliver(records.slice(0, 2500))
    harness.job().catch_up()
    harness.deliver(records.slice(2500))

    # Each attempt at the next micro-batch commits one more table and then fails.
    original_publish = Location.publish_as

    def publish_and_fail(staging, target):
        original_publish(staging, target)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_and_fail)
        for _ in range(4 if issubclass(job_class, RateJob) else 2):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                harness.job().catch_up()

    assert_same_rows(
        harness.job().finish().result(),
        run_sql(load_sql_definitions()[name], sample_dir),
    )


def test_job_rejects_changed_checkpoint_or_settings(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, EarlyAlertJob)
    harness.deliver(messages((1, 0)))
    job = harness.job().catch_up()
    with pytest.raises(ValueError, match="was not written under"):
        replace(job, checkpoint=str(tmp_path / "another")).catch_up()
    with pytest.raises(ValueError, match="must keep its settings"):
        replace(job, slice_length=timedelta(hours=2)).catch_up()


def test_job_rejects_changed_settings_for_existing_output(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, CooldownJob).job().catch_up()
    for overrides in (
        {"roles": ("User",)},
        {"keep_unknown": True},
        {"pause": DAY},
        {"lateness": DAY},
    ):
        with pytest.raises(ValueError, match="must keep its settings"):
            replace(job, **overrides).catch_up()


def test_user_totals_keep_one_row_per_user_and_rewrite_only_affected_buckets(
    spark, tmp_path
):
    history_df = dataframe(spark, "call_history", [call(n, n, 0) for n in range(20)])
    harness = StreamingJobHarness(
        spark, tmp_path, UserTotalsJob, history=history_df, buckets=8
    )
    for batch in (1, 2):
        harness.deliver(messages((1, batch)))
        totals = harness.job().catch_up().totals
        assert totals.last_written().count() < totals.read().count() == 20
        assert (uid(1), batch) in collect_sorted_rows(
            totals.read(), "user_id", "stream_calls"
        )
