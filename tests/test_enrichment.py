import json
import time
from contextlib import nullcontext
from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from callgauge.jobs.backfill import backfill, open_enriched_calls
from callgauge.jobs.history import archive_calls, fill_user_details, open_archive
from callgauge.jobs.retry import retry_unmatched_calls
from callgauge.jobs.users import load_users
from callgauge.operators.frames import parse_frames
from callgauge.operators.lookup import BROADCAST_BYTES_KEY
from callgauge.operators.messages import parse_messages
from callgauge.operators.rates import RateRule
from callgauge.session import default_settings
from callgauge.sources.datasets import table_path
from callgauge.sources.lanes import LaneLog, LaneReader, open_lanes
from callgauge.sources.user_store import import_store, create_scratch_store
from callgauge.streaming import settling
from callgauge.streaming.dedup import ArchiveJob
from callgauge.streaming.end_to_end import (
    LoadEnrichAlertJob,
    MonitorJob,
    job_live_monitor,
)
from callgauge.streaming.enrich import EnrichJob, LiveUserLookup, job_enrich
from tests import builders as make
from tests.builders import StreamingJobHarness, at, collect_sorted_rows, uid
from tests.compare import assert_same_rows, run_sql

# Offset in seconds, far enough ahead that the wall clock will not close the window.
FAR_FUTURE = 3_000_000_000


@pytest.fixture
def store(spark, tmp_path):
    users_df = make.dataframe(
        spark, "user_store", [make.entry(1), make.entry(9, role="Admin")]
    )
    return import_store(users_df, str(tmp_path / "store"))


def test_messages_include_call_user_and_processing_time(spark, awkward_dir):
    start_time = time.time()
    published_df = job_enrich(spark, awkward_dir)
    expected_sql = """
        SELECT api_version, user_id, http_method, api_path, user_name, user_email, user_role
        FROM routed_calls WHERE lane = 'enriched'
    """
    assert_same_rows(
        published_df.drop("enriched_at"), run_sql(expected_sql, awkward_dir)
    )
    timestamps = [
        ts.timestamp() for (ts,) in collect_sorted_rows(published_df, "enriched_at")
    ]
    assert start_time < min(timestamps) <= max(timestamps) < time.time()


def test_routes_each_frame_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, no_broadcast
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        EnrichJob,
        store=create_scratch_store(spark, awkward_dir).root.uri,
    )
    frames = pq.read_table(table_path(awkward_dir, "api_frames"))
    harness.deliver(frames.slice(0, 300))
    harness.job().catch_up()
    harness.crash()
    harness.deliver(frames.slice(300))
    lanes_df = harness.job().catch_up().lanes.read()
    expected_sql = """
        SELECT topic, msg_partition AS frame_partition, msg_offset, reason, lane FROM routed_calls
        UNION ALL
        SELECT topic, msg_partition, msg_offset, reason, 'invalid' FROM frames WHERE reason NOTNULL
    """
    actual_df = lanes_df.select(
        "topic", "frame_partition", "msg_offset", "reason", "lane"
    )
    assert_same_rows(actual_df, run_sql(expected_sql, awkward_dir))


def test_users_loaded_mid_run_match_new_and_retried_calls(spark, tmp_path, store):
    harness = StreamingJobHarness(spark, tmp_path, EnrichJob, store=store.root.uri)
    job = harness.job()
    user_lines_df = make.dataframe(
        spark, "user_file_lines", make.file_lines(1, make.csv_row(2))
    )

    def deliver_and_get_lanes(*frames):
        harness.deliver(list(frames))
        previous_batch = job.lanes.last_batch
        while job.lanes.last_batch == previous_batch:
            query.processAllAvailable()
        return [
            lane
            for _, lane in collect_sorted_rows(job.lanes.read(), "msg_offset", "lane")
        ]

    [query] = job.start(every=timedelta(milliseconds=100))
    try:
        deliver_and_get_lanes(
            make.frame(0, 0, make.payload(2)), make.frame(1, 0, make.payload(3))
        )
        load_users(user_lines_df, store)
        assert deliver_and_get_lanes(make.frame(2, 1, make.payload(2))) == [
            "no_user",
            "no_user",
            "enriched",
        ]
        for _ in range(2):
            retry_unmatched_calls(open_lanes(spark, job.output), store.read())
        lanes = deliver_and_get_lanes(make.frame(3, 2, make.payload(9)))
        assert lanes == ["enriched", "no_user", "enriched", "failure"]
    finally:
        query.stop()


def test_call_logging_does_not_change_output(spark, tmp_path, store, capsys):
    harness = StreamingJobHarness(
        spark, tmp_path, EnrichJob, store=store.root.uri, log_calls=True
    )
    harness.deliver(
        [make.frame(5, 0, make.payload(1), topic) for topic in ("api-v1", "api-v2")]
    )
    lanes_df = harness.job().catch_up().lanes.read()
    assert f"Original message: api-v2 {uid(1)} Get status" in capsys.readouterr().out
    rows = collect_sorted_rows(
        lanes_df, "lane", "msg_partition", "msg_offset", "msg_key"
    )
    assert rows == [("enriched", 0, 5, None), ("enriched", 1, 5, None)]


def test_logs_calls_to_directory_and_counts_by_user_and_lane(spark, tmp_path, store):
    settings = {"frame_clock": True, "call_log": f"{tmp_path}/calls"}
    harness = StreamingJobHarness(
        spark, tmp_path, EnrichJob, store=store.root.uri, **settings
    )
    harness.deliver(
        [make.frame(n, n, make.payload(user)) for n, user in enumerate([1, 1, 2, 9])]
    )
    expected = [
        (1, "enriched", 2, 0, 1),
        (2, "no_user", 1, 2, 2),
        (9, "failure", 1, 3, 3),
    ]
    assert collect_sorted_rows(harness.job().catch_up().lanes_by_user()) == sorted(
        (uid(user), lane, count, at(first), at(last))
        for user, lane, count, first, last in expected
    )
    log_lines = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/calls"), "line")
    assert log_lines == sorted(
        (f"Original message: api-v1 {uid(n)} Get status",) for n in (1, 1, 2, 9)
    )


def test_restart_publishes_only_new_messages(spark, tmp_path, store):
    batches = []
    topic = SimpleNamespace(
        publish=lambda messages: batches.append(
            collect_sorted_rows(messages, "msg_value")
        )
    )
    harness = StreamingJobHarness(
        spark, tmp_path, EnrichJob, store=store.root.uri, publish_to=topic
    )
    for path in (b"first", b"second"):
        harness.deliver([make.frame(n, 0, make.payload(n, path=path)) for n in (1, 2)])
        harness.job().catch_up()
    harness.job().catch_up()
    paths = [
        [json.loads(value)["apiUsageEvent"]["path"] for (value,) in batch]
        for batch in batches
    ]
    assert paths == [["first"], ["second"]]


def test_archive_deduplicates_redelivered_frames(spark, tmp_path, store):
    harness = StreamingJobHarness(spark, tmp_path, EnrichJob, store=store.root.uri)
    paths = {"output": f"{tmp_path}/archive", "checkpoint": f"{tmp_path}/archiving"}
    for _ in range(2):
        harness.deliver([make.frame(7, 0, make.payload(1))] * 2)
        lane_log = LaneLog(harness.job().catch_up().output)
        archived_df = (
            ArchiveJob(spark=spark, source=lane_log, **paths).catch_up().result()
        )
        assert collect_sorted_rows(archived_df, "msg_partition", "msg_offset") == [
            (0, 7)
        ]


def test_micro_batch_does_not_shuffle_large_user_store(spark, tmp_path):
    users_df = make.dataframe(spark, "user_store", [make.entry(n) for n in range(300)])
    path = import_store(users_df, str(tmp_path / "large")).root.uri
    frames_df = parse_frames(
        make.dataframe(spark, "api_frames", [make.frame(0, 0, make.payload(7))])
    )
    settings = {
        BROADCAST_BYTES_KEY: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings), LiveUserLookup(spark, path).routed(
        frames_df
    ) as routed_df:
        assert collect_sorted_rows(routed_df, "user_name") == [("Tester 7",)]
        plan = routed_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan


def test_frame_with_clock_skew_does_not_suppress_alerts(spark, tmp_path, store):
    user_lines_df = make.dataframe(
        spark, "user_file_lines", make.file_lines(1, make.csv_row(2))
    )
    settings = {
        "store": store.root.uri,
        "user_lines": user_lines_df,
        "lateness": timedelta(minutes=1),
    }
    harness = StreamingJobHarness(spark, tmp_path, LoadEnrichAlertJob, **settings)
    harness.deliver([make.frame(0, 86_400, make.payload(2))])
    harness.job().catch_up()
    harness.deliver([make.frame(n, n, make.payload(1)) for n in [*range(1, 21), 100]])
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        (at(0), uid(1), "Tester 1", 20)
    ]


def test_monitor_alerts_on_idle_stream_and_resumes(spark, tmp_path, store):
    rule = RateRule(window=timedelta(seconds=1), threshold=0)
    harness = StreamingJobHarness(
        spark, tmp_path, MonitorJob, store=store.root.uri, rule=rule
    )
    harness.deliver([make.frame(0, 0, make.payload(1))])
    job, deadline = harness.job(), time.time() + 120
    queries = job.start(every=timedelta(milliseconds=200))
    try:
        while job.counter.result().isEmpty():
            assert time.time() < deadline
            for query in queries:
                query.awaitTermination(0.25)
    finally:
        for query in queries:
            query.stop()
    harness.deliver([make.frame(1, 0, make.payload(1))])
    assert collect_sorted_rows(harness.job().finish().result(), "request_count") == [
        (1,),
        (1,),
    ]


def test_monitor_counts_new_calls_after_crash_while_idle(spark, tmp_path, store):
    harness = StreamingJobHarness(
        spark, tmp_path, MonitorJob, store=store.root.uri, rule=RateRule(threshold=0)
    )
    harness.job().catch_up()
    harness.crash()
    harness.deliver([make.frame(0, 0, make.payload(1))])
    assert collect_sorted_rows(harness.job().finish().result(), "request_count") == [
        (1,)
    ]


@pytest.fixture
def monitor(spark, tmp_path, store):
    return StreamingJobHarness(
        spark, tmp_path, MonitorJob, store=store.root.uri, rule=RateRule(threshold=0)
    )


def publish(job: MonitorJob, records: list[tuple]) -> None:
    messages_df = make.dataframe(job.spark, "enriched_messages", records)
    job.enricher.lanes.append(messages_df.selectExpr("*", "'enriched' AS lane"))


def test_monitor_counts_batch_in_single_pass_without_caching(
    spark, monitor, monkeypatch
):
    job = monitor.job()
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(settling, "cached", nullcontext)
    count_read = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    reader = LaneReader(spark, job.counter.source, f"{job.checkpoint}/read")
    for batch_id in range(2):
        publish(job, make.messages((1, FAR_FUTURE), (2, FAR_FUTURE)) * 2)
        messages_df = reader.messages(reader.claim(batch_id)).where(count_read())
        job.counter.process(job.counter.arrivals(messages_df), batch_id)
    assert rows_read.value == 8
    job.counter.close()
    assert collect_sorted_rows(job.counter.result(), "request_count") == [(4,), (4,)]


def test_monitor_writes_late_messages_exactly_once_after_interruption(
    monitor, monkeypatch
):
    job = monitor.job()
    reader = LaneReader(job.spark, job.counter.source, f"{job.checkpoint}/read")
    monkeypatch.setattr(
        job.enricher, "published_until", lambda: int(at(40).timestamp() * 1e6)
    )

    def process_batch(counter, batch_id):
        counter.process(
            counter.arrivals(reader.messages(reader.claim(batch_id))), batch_id
        )

    def raise_interrupted(*args):
        raise InterruptedError

    publish(job, make.messages((1, 1)))
    process_batch(job.counter, 0)
    process_batch(job.counter, 1)
    publish(job, make.messages((1, -900), (1, 29.999), (1, 30), first_offset=1) * 2)
    monkeypatch.setattr(job.counter.late, "append", raise_interrupted)
    with pytest.raises(InterruptedError):
        process_batch(job.counter, 2)

    for _ in range(2):
        process_batch(counter := monitor.job().counter, 2)
    counter.close()
    assert collect_sorted_rows(counter.late.read(), "msg_offset") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(counter.result(), "window_start", "request_count") == [
        (at(0), 1),
        (at(30), 2),
    ]


def test_monitor_skips_invalid_frames_but_fails_on_invalid_message(monitor):
    # Synthetic frames: a null payload, an empty payload and an unknown caller.
    monitor.deliver(
        [make.frame(0, 0, payload) for payload in (None, b"", make.payload(2))]
    )
    assert monitor.job().catch_up().result().isEmpty()
    publish(monitor.job(), [make.record(5, None)])
    with pytest.raises(
        StreamingQueryException, match="null_payload in partition 0 at offset 5"
    ):
        monitor.job().catch_up()


def test_monitor_counts_by_per_call_enrichment_timestamp(spark, sample_dir):
    calls_pdf = job_live_monitor(spark, sample_dir).toPandas()
    assert len(calls_pdf) == len(
        run_sql("FROM routed_calls WHERE lane = 'enriched'", sample_dir)
    )
    assert calls_pdf.enriched_at.nunique() > 1
    windows = calls_pdf.groupby(["user_id", calls_pdf.enriched_at.dt.floor("30s")])
    counts = windows.user_id.transform("size")
    assert calls_pdf.request_count.equals(counts.where(counts > 5))
    assert (calls_pdf.alerted_at >= calls_pdf.enriched_at).equals(counts > 5)


def test_keep_unknown_publishes_unmatched_calls_without_user(spark, tmp_path, store):
    harness = StreamingJobHarness(
        spark, tmp_path, EnrichJob, store=store.root.uri, keep_unknown=True
    )
    harness.deliver([make.frame(n, 0, make.payload(n)) for n in (1, 2, 9)])
    published_df = harness.job().catch_up().lanes.read(lane=["enriched"])
    parsed_df = parse_messages(published_df, keep_unknown=True).select(
        "msg_offset", "user_name", "reason"
    )
    assert collect_sorted_rows(parsed_df) == [(1, "Tester 1", None), (2, None, None)]


def test_fail_on_invalid_aborts_batch_without_partial_writes(spark, tmp_path, store):
    harness = StreamingJobHarness(
        spark, tmp_path, EnrichJob, store=store.root.uri, fail_on_invalid=True
    )
    harness.deliver([make.frame(0, 0, make.payload(1)), make.frame(1, 0, b"short")])
    with pytest.raises(
        StreamingQueryException, match="short_uuid in partition 0 at offset 1"
    ):
        harness.job().catch_up()
    assert harness.job().lanes.read().isEmpty()


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path, store):
    target = open_enriched_calls(spark, str(tmp_path / "calls"))
    payloads = [make.payload(1), make.payload(2), make.payload(9), None]
    rows = [
        make.frame(0, second, payload)
        for second in (86_399.9999, 86_400)
        for payload in payloads
    ]
    frames_df = make.dataframe(spark, "api_frames", rows)
    tuesday = date(2025, 3, 4)

    def rerun_backfill(user_entry, **date_range):
        backfill(
            frames_df,
            make.dataframe(spark, "user_store", [user_entry]),
            target,
            **date_range,
        )
        return collect_sorted_rows(
            target.read().selectExpr("day(enriched_date) AS day", "user.user_name")
        )

    counts = backfill(frames_df, store.read(), target)
    assert counts == {"invalid": 2, "no_user": 2, "failure": 2, "enriched": 2}
    assert rerun_backfill(make.entry(1, name="New"), first_day=tuesday) == [
        (3, "Tester 1"),
        (4, "New"),
    ]
    assert rerun_backfill(make.entry(5), last_day=date(2025, 3, 3)) == [(4, "New")]
    assert rerun_backfill(make.entry(5), first_day=date(2025, 3, 9)) == [(4, "New")]


def test_fill_user_details_leaves_other_calls_unchanged(spark, tmp_path, store):
    null_details = (None, None, None)
    partial_details = ("Own", None, None)
    calls = [
        make.call(call_id, user, 0, details=details)
        for call_id, user, details in [(1, 1, null_details)] * 2
        + [(2, 1, partial_details), (3, 9, null_details)]
    ]
    archive = open_archive(spark, str(tmp_path / "archive"))
    archive_calls(make.dataframe(spark, "call_history", calls), archive)
    fill_user_details(archive, store.read())
    version = archive.version
    fill_user_details(archive, store.read())
    assert archive.version == version
    expected = [(1, "Tester 1"), (1, "Tester 1"), (2, "Own"), (3, None)]
    assert collect_sorted_rows(archive.read(), "call_id", "user_name") == expected
