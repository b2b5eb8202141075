"""Incremental output of the session, fallback, silent-partition and heavy-hitter streaming jobs."""

import random
from collections import Counter
from datetime import timedelta

from callgauge.streaming.fallbacks import VersionFallbackJob
from callgauge.streaming.health import SilentPartitionJob
from callgauge.streaming.heavy_hitters import HeavyHitterJob
from callgauge.streaming.sessions import SessionJob
from tests import builders as make
from tests.builders import StreamingJobHarness, at, collect_sorted_rows, uid


def test_late_call_merges_two_open_sessions(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, SessionJob, lateness=timedelta(hours=1), witnesses=1
    )
    harness.deliver([make.call(1, 1, 0, "in"), make.call(2, 1, 3600, "out")])
    assert harness.job().catch_up().result().isEmpty()
    harness.deliver([make.call(3, 1, 1800, method="Put"), make.call(4, 2, 20_000)])
    merged_session = (uid(1), at(0), at(3600), 3, 1, "in", "out")
    assert collect_sorted_rows(harness.job().catch_up().result()) == [merged_session]


def test_pending_frame_joins_earliest_match_after_restart(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, VersionFallbackJob, lateness=timedelta(0), witnesses=1
    )
    payload = make.payload(1)
    other_payload = make.payload(2)
    harness.deliver(
        [make.frame(0, 59, payload, "api-v2"), make.frame(0, 61, other_payload)]
    )
    assert harness.job().catch_up().result().isEmpty()
    harness.deliver(
        [
            make.frame(1, 64, payload),
            make.frame(2, 63, payload),
            make.frame(3, 500, other_payload),
        ]
    )
    assert collect_sorted_rows(harness.job().catch_up().result(), "v2_at", "v1_at") == [
        (at(59), at(63))
    ]


def test_sessions_split_before_and_at_epoch(spark, tmp_path):
    epoch = -make.START.timestamp()
    harness = StreamingJobHarness(spark, tmp_path, SessionJob)
    seconds = [-10 * 86_400, -5 * 86_400, -1800, 0, 1800.5]
    harness.deliver(
        [make.call(n, 1, epoch + second) for n, second in enumerate(seconds)]
    )
    sessions = collect_sorted_rows(
        harness.job().finish().result(), "session_start", "call_count"
    )
    assert [count for _, count in sessions] == [1, 1, 2, 1]


def test_future_timestamps_do_not_drop_fallbacks(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, VersionFallbackJob, lateness=timedelta(0)
    )
    harness.deliver([make.frame(n, 86_400 + n, make.payload(2)) for n in range(3)])
    harness.deliver([make.frame(n, 10**10, make.payload(n)) for n in range(3, 6)])
    payload = make.payload(1)
    fallback_frames = [make.frame(6, 0, payload, "api-v2"), make.frame(7, 1, payload)]
    harness.deliver([*fallback_frames, make.frame(8, 99, payload)])
    assert collect_sorted_rows(harness.job().catch_up().result(), "v2_at", "v1_at") == [
        (at(0), at(1))
    ]


def test_ongoing_silence_is_reported_then_corrected_by_late_frames(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SilentPartitionJob)
    active_frames = [make.frame(n, 300 * n, None, partition=1) for n in range(4)]
    harness.deliver([make.frame(0, 10, None), *active_frames])
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        ("api-v1", 0, at(10), at(900), True)
    ]
    harness.deliver([make.frame(1, 800, None), make.frame(2, 310, None)])
    assert collect_sorted_rows(harness.job().catch_up().result()) == [
        ("api-v1", 0, at(310), at(800), False)
    ]


def test_heavy_hitter_error_bounds_hold_beyond_sketch_capacity(spark, tmp_path):
    one_in = 20
    paths = (
        [f"rare/{n}" for n in range(60_000)]
        + [""] * 9000
        + ["é"] * 3900
        + ["near"] * 2900
    )
    random.Random(9).shuffle(paths)
    header = make.payload(1, path=b"")
    frames = [make.frame(n, 0, header + path.encode()) for n, path in enumerate(paths)]
    harness = StreamingJobHarness(spark, tmp_path, HeavyHitterJob, one_in=one_in)
    harness.deliver(frames[:40_000])
    harness.job().catch_up()
    harness.crash()
    harness.deliver(frames[40_000:])

    exact_counts = Counter(("path", path) for path in paths) + Counter(
        {("user", uid(1)): len(paths)}
    )
    heavy_hitters = collect_sorted_rows(harness.job().catch_up().result())
    assert [row[:2] for row in heavy_hitters] == [
        ("path", ""),
        ("path", "é"),
        ("user", uid(1)),
    ]
    for kind, item, estimate, total in heavy_hitters:
        assert total == len(paths)
        assert 0 <= estimate - exact_counts[kind, item] <= total / one_in / 5
