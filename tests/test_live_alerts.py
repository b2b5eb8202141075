"""Test the incremental output of the streaming alert jobs."""

import random
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from callgauge.operators.messages import get_valid_messages
from callgauge.operators.rates import RateRule
from callgauge.operators.throttling import with_notification, with_rate_limit_decisions
from callgauge.session import default_settings
from callgauge.sources.scratch import workspace
from callgauge.streaming.alerts import RateAlertJob, WallClockAlertJob
from callgauge.streaming.cooldown import CooldownJob
from callgauge.streaming.early_alerts import EarlyAlertJob
from callgauge.streaming.late_data import LateDataJob
from callgauge.streaming.limiter import RateLimiterJob
from tests import builders as make
from tests.builders import StreamingJobHarness, at, collect_sorted_rows, uid

ZERO_LATENESS_SETTINGS = {"lateness": timedelta(0), "on_invalid": "skip"}


def test_alert_is_written_once_when_window_closes(spark, tmp_path, caplog):
    harness = StreamingJobHarness(spark, tmp_path, RateAlertJob, lateness=timedelta(0))
    harness.deliver(
        [*make.messages(*[(1, 29.999)] * 6, *[(2, 0)] * 5), make.record(99, b"{")]
    )
    assert harness.job().catch_up().result().isEmpty()

    harness.deliver(make.messages(*[(3, 30)] * 7))
    first_alert = (at(0), at(30), uid(1), 6, f"User ID: {uid(1)}, Count: 6")
    assert collect_sorted_rows(harness.job().catch_up().result()) == [first_alert]

    harness.deliver(make.messages((2, 7)))
    job = harness.job().finish()
    last_alert = (at(30), at(60), uid(3), 7, f"User ID: {uid(3)}, Count: 7")
    assert collect_sorted_rows(job.result()) == [first_alert, last_alert]
    assert collect_sorted_rows(job.quarantine.read(), "msg_value", "reason") == [
        (b"{", "malformed_json")
    ]
    assert "after the allowed lateness" in caplog.text
    with pytest.raises(ValueError, match="finished"):
        harness.job().catch_up()


def test_wall_clock_windows_close_on_idle_stream(spark, tmp_path):
    rule = RateRule(window=timedelta(seconds=1))
    harness = StreamingJobHarness(
        spark, tmp_path, WallClockAlertJob, rule=rule, on_invalid="skip"
    )
    harness.deliver(
        make.messages(*[(1, hour * 3600) for hour in range(6)], *[(2, 0)] * 5)
    )
    job, start_time = harness.job(), time.time()
    [query] = job.start(every=timedelta(milliseconds=200))
    try:
        while job.result().isEmpty() and time.time() < start_time + 120:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    [(window_end, user, count)] = collect_sorted_rows(
        job.result(), "window_end", "user_id", "request_count"
    )
    assert (user, count) == (uid(1), 6)
    assert start_time < window_end.timestamp() < time.time()

    harness.deliver(make.messages(*[(3, 0)] * 7))
    assert collect_sorted_rows(harness.job().finish().result(), "request_count") == [
        (6,),
        (7,),
    ]


def test_early_alert_is_emitted_and_updated_before_window_closes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, EarlyAlertJob)
    harness.deliver(make.messages(*[(1, second) for second in range(10, 16)]))
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        (at(0), uid(1), 6, at(15), at(15))
    ]
    harness.deliver(make.messages((1, 2), (1, 20)))
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        (at(0), uid(1), 8, at(14), at(20))
    ]


def test_active_cooldown_persists_across_restart(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, CooldownJob, **ZERO_LATENESS_SETTINGS
    )
    harness.deliver(make.messages(*[(1, 0)] * 6, (2, 40)))
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        (uid(1), at(0), 6, 0)
    ]
    harness.deliver(make.messages(*[(1, 60), (1, 299), (1, 300), (1, 330)] * 7))
    expected = [(uid(1), at(0), 6, 2), (uid(1), at(300), 7, 1)]
    assert collect_sorted_rows(harness.job().finish().result()) == expected


def test_rate_limiter_state_persists_across_batches(spark, tmp_path):
    rng = random.Random(8)
    calls = sorted((rng.randrange(360) / 2, rng.randrange(4)) for _ in range(150))
    accepted, denied = defaultdict(list), Counter()
    for second, user in calls:
        if sum(accepted_at > second - 30 for accepted_at in accepted[user]) < 5:
            accepted[user].append(second)
        else:
            denied[uid(user), at(second)] += 1

    harness = StreamingJobHarness(
        spark, tmp_path, RateLimiterJob, **ZERO_LATENESS_SETTINGS
    )
    records = make.messages(*[(user, second) for second, user in calls])
    harness.deliver(records[:40])
    harness.deliver(records[40:90])
    assert not harness.job().catch_up().denied.read().isEmpty()
    harness.crash()
    harness.deliver(records[90:])
    actual_df = harness.job().finish().denied.read()
    assert Counter(collect_sorted_rows(actual_df, "user_id", "enriched_at")) == denied


def test_late_messages_go_to_side_output(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, LateDataJob, allowed_lateness=timedelta(seconds=7)
    )
    records = make.messages((1, 1), (2, 36.999), (1, 2), (2, 37), (1, 3), (1, 31))
    harness.deliver(records[:4])
    harness.deliver([*records[4:], records[2]])
    job = harness.job().catch_up()
    assert collect_sorted_rows(job.late.read(), "msg_offset", "msg_value") == [
        (4, records[4][-1])
    ]
    assert (at(0), uid(1), 3, 1, False, False) in collect_sorted_rows(job.result())


@pytest.mark.parametrize("settings", [{"window": timedelta(0)}, {"threshold": -1}])
def test_rate_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        RateRule(**settings)


def test_future_dated_messages_are_counted_without_closing_windows(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, RateAlertJob, lateness=timedelta(hours=1)
    )
    harness.deliver([make.record(0, make.document(2, 10**9))] * 6)
    harness.job().catch_up()
    harness.deliver(make.messages(*[(1, 0)] * 6, first_offset=1))
    alerts = collect_sorted_rows(
        harness.job().finish().result(), "window_start", "user_id"
    )
    assert [user for _, user in alerts] == [uid(1), uid(2)]


def test_start_requires_allowed_lateness(spark, tmp_path):
    with pytest.raises(ValueError, match="choose a lateness"):
        StreamingJobHarness(spark, tmp_path, RateAlertJob).job().start()


def test_early_alerts_write_only_changed_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, EarlyAlertJob)
    harness.deliver(
        make.messages(*[(1, 0), (2, 90)] * 6, *[(user, 0) for user in range(3, 30)])
    )
    harness.deliver(make.messages((3, 1)))
    harness.deliver(make.messages((1, 2)))
    job = harness.job().catch_up()
    assert job.alerts.version == 2
    assert collect_sorted_rows(
        job.parts.last_written(), "user_id", "request_count"
    ) == [(uid(1), 1)]
    assert collect_sorted_rows(
        job.alerts.last_written(), "user_id", "request_count"
    ) == [(uid(1), 7)]


def test_early_alerts_write_one_file_per_table_partition(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, EarlyAlertJob)
    harness.deliver(
        make.messages(*[(user, 60 * n) for user in range(20) for n in range(3)] * 6)
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        job = harness.job().catch_up()
    assert collect_sorted_rows(job.result(), "request_count") == [(6,)] * 60
    assert [len(table.read().inputFiles()) for table in (job.parts, job.alerts)] == [
        3,
        3,
    ]


def test_rate_limits_continuous_traffic_across_time_chunks(spark):
    rng = random.Random(3)
    calls = [(0, rng.randrange(900) / 2) for _ in range(1500)]
    calls += [
        (1, 70 * burst + rng.randrange(45)) for burst in range(6) for _ in range(9)
    ]
    accepted = defaultdict(list)
    for user, second in sorted(calls):
        if sum(accepted_at > second - 30 for accepted_at in accepted[user]) < 5:
            accepted[user].append(second)

    messages_df = make.dataframe(spark, "enriched_messages", make.messages(*calls))
    with workspace(spark, "test") as materialize:
        records_df = materialize(
            get_valid_messages(messages_df).withColumn("copies", lit(1))
        )
        decisions_df = with_rate_limit_decisions(
            records_df, RateRule(), materialize, windows_per_leg=4
        )
        actual = collect_sorted_rows(
            decisions_df.filter("accepted_count = 1"), "user_id", "enriched_at"
        )
    assert actual == sorted(
        (uid(user), at(s)) for user, times in accepted.items() for s in times
    )


def test_continuous_alerts_notify_once_per_cooldown(spark):
    window_start = timestamp_seconds(col("id") * 30)
    alerts_df = (
        spark.range(500_000)
        .select(lit("u"), window_start)
        .toDF("user_id", "window_start")
    )
    actual_df = with_notification(alerts_df, timedelta(minutes=5))
    expected_condition = (
        "unix_seconds(notified_at) = unix_seconds(window_start) div 300 * 300"
    )
    assert actual_df.filter(expected_condition).count() == 500_000
