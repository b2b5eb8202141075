"""Stateful, order-dependent rules: rate limits and alert cooldowns."""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    least,
    lit,
    reverse,
    row_number,
    sort_array,
    unix_micros,
)
from pyspark.sql.types import StructType

from callgauge.functions.clock import floor_div, to_micros
from callgauge.operators.rates import RateRule
from callgauge.sources.scratch import Materializer

# Windows processed per pass for a continuously active user: one day of 30-second windows.
WINDOWS_PER_SEGMENT = 2880

_RECORD_KEY = ["msg_partition", "msg_offset"]
_RUN_KEY = ["user_id", "run"]

_Batches = Iterator[pa.RecordBatch]


def with_notification(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Add ``notified_at``: the window start of the notification that covers the alert.

    An alert triggers a new notification unless the user's last one is less than ``cooldown`` old.
    Runs in a single pass with only the last notification as state. A user has at most one alert
    per window, regardless of call volume.
    """
    cooldown_micros = to_micros(cooldown)

    def apply_cooldown(batches: _Batches) -> _Batches:
        current_user, notified_at = None, 0
        for batch in batches:
            starts = batch["window_start"]
            notification_times = []
            for user, start in zip(
                batch["user_id"].to_pylist(), starts.cast("int64").to_pylist()
            ):
                if user != current_user or start - notified_at >= cooldown_micros:
                    current_user, notified_at = user, start
                notification_times.append(notified_at)
            yield batch.append_column(
                "notified_at", pa.array(notification_times, starts.type)
            )

    sorted_alerts = alerts.repartition("user_id").sortWithinPartitions(
        "user_id", "window_start"
    )
    return sorted_alerts.mapInArrow(
        apply_cooldown, StructType([*alerts.schema]).add("notified_at", "timestamp")
    )


def with_rate_limit_decisions(
    calls: DataFrame,
    rule: RateRule,
    materializer: Materializer,
    windows_per_leg: int = WINDOWS_PER_SEGMENT,
) -> DataFrame:
    """Split the ``copies`` of each log record into ``accepted_count`` and ``denied_count``.

    A call is accepted if the user has fewer than ``threshold`` accepted calls in the preceding
    ``window``, so each decision depends on earlier ones. An inactivity gap of at least one window
    resets that state, so the *runs* between such gaps are processed in parallel. A long run is
    processed in sequential segments (``leg``), each seeded with the last accepted calls of the
    previous one. The limiter only computes how many calls are accepted at each timestamp; the
    individual records are selected afterwards.
    """
    if rule.threshold < 1:
        raise ValueError("a rate limit must accept at least one call")
    calls = calls.withColumn("at", unix_micros("enriched_at"))
    quotas = _places(
        _assign_window_runs(calls, rule, materializer, windows_per_leg),
        rule,
        materializer,
    )

    # Filtering on the row number lets each task shuffle only its first records per user and time.
    record_window = Window.partitionBy("user_id", "at").orderBy(*_RECORD_KEY)
    remaining_quota = col("places") - (
        F.sum("copies").over(record_window) - col("copies")
    )
    accepted = (
        calls.withColumn("turn", row_number().over(record_window))
        .filter(col("turn") <= rule.threshold)
        .join(quotas, ["user_id", "at"])
        .select(
            "at", *_RECORD_KEY, least("copies", remaining_quota).alias("accepted_count")
        )
        .filter(col("accepted_count") > 0)
    )
    return (
        calls.join(accepted, ["at", *_RECORD_KEY], "left")
        .fillna({"accepted_count": 0})
        .withColumn("denied_count", col("copies") - col("accepted_count"))
        .drop("at")
    )


def _assign_window_runs(
    calls: DataFrame, rule: RateRule, materializer: Materializer, windows_per_leg: int
) -> DataFrame:
    """Collect sorted call ``times`` per user and window; assign a ``run`` and segment (``leg``)."""
    attempts = least(F.sum("copies"), lit(rule.threshold)).cast("int")
    windows = materializer(
        calls.groupBy("user_id", rule.window_start("enriched_at"), "at")
        .agg(array_repeat("at", attempts).alias("times"))
        .groupBy("user_id", "window_start")
        .agg(
            sort_array(flatten(collect_list("times"))).alias("times"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_new_run = col("first") - lag("last").over(user_window) >= to_micros(rule.window)
    position = row_number().over(Window.partitionBy(_RUN_KEY).orderBy("first")) - 1
    segments = (
        windows.select("user_id", "first", is_new_run.alias("after_pause"))
        .withColumn("run", count_if("after_pause").over(user_window))
        .select(*_RUN_KEY, "first", floor_div(position, windows_per_leg).alias("leg"))
    )
    return materializer(
        windows.join(segments, ["user_id", "first"]).sortWithinPartitions("leg")
    )


def _places(
    windows: DataFrame, rule: RateRule, materializer: Materializer
) -> DataFrame:
    """Return the number of accepted calls (``places``) per user and timestamp (``at``)."""
    schema = "user_id string, run bigint, at bigint"
    results = []
    for segment in range((windows.select(F.max("leg")).first()[0] or 0) + 1):
        rows = windows.filter(col("leg") == segment).select(*_RUN_KEY, "first", "times")
        if results:
            # Replay the previous segment's last accepted calls to restore the limiter's state.
            carryover = results[-1].join(rows, _RUN_KEY, "left_semi").groupBy(_RUN_KEY)
            latest = F.slice(
                sort_array(collect_list("at"), asc=False), 1, rule.threshold
            )
            rows = rows.union(carryover.agg(F.min("at"), reverse(latest)))
        sorted_rows = rows.repartition(*_RUN_KEY).sortWithinPartitions(
            *_RUN_KEY, "first"
        )
        results.append(
            materializer(sorted_rows.mapInArrow(_make_rate_limiter(rule), schema))
        )
    counts = reduce(
        DataFrame.union, (df.groupBy("user_id", "at").count() for df in results)
    )
    return counts.groupBy("user_id", "at").agg(F.max("count").alias("places"))


def _make_rate_limiter(rule: RateRule) -> Callable[[_Batches], _Batches]:
    """Build a sliding-window rate limiter for ``mapInArrow``.

    It performs at most ``threshold`` binary searches per window, regardless of call volume.
    """
    limit = rule.threshold
    window_micros = to_micros(rule.window)

    def filter_accepted_calls(batches):
        current_run, recent = None, deque(maxlen=limit)
        for batch in batches:
            times = batch["times"].values.to_numpy()
            offsets = batch["times"].offsets.to_pylist()
            run_keys = zip(batch["user_id"].to_pylist(), batch["run"].to_pylist())
            row_indices, accepted_times = [], []
            for row_index, (run_key, position, end) in enumerate(
                zip(run_keys, offsets, offsets[1:])
            ):
                if run_key != current_run:
                    current_run = run_key
                    recent.clear()
                while position < end:
                    if len(recent) == limit:
                        position = bisect_left(
                            times, recent[0] + window_micros, position, end
                        )
                    if position < end:
                        recent.append(times[position])
                        row_indices.append(row_index)
                        accepted_times.append(times[position])
                        position += 1
            accepted_keys = batch.select(["user_id", "run"]).take(
                pa.array(row_indices, pa.int64())
            )
            yield accepted_keys.append_column(
                "at", pa.array(accepted_times, pa.int64())
            )

    return filter_accepted_calls
