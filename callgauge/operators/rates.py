"""Rate limit rule: the maximum number of calls per user in a time window."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, format_string

from callgauge.functions.clock import MILLISECOND, period_start
from callgauge.operators.quantiles import cumulative_counts, quantile_of
from callgauge.schemas import ALERT_LINE_FORMAT


@dataclass(frozen=True)
class RateRule:
    """Rule that alerts on more than ``threshold`` calls in one epoch-aligned ``window``."""

    window: timedelta = timedelta(seconds=30)
    threshold: int = 5

    def __post_init__(self) -> None:
        if self.window < MILLISECOND or self.window % MILLISECOND:
            raise ValueError(
                "the window must be a positive whole number of milliseconds"
            )
        if self.threshold < 0:
            raise ValueError("the threshold must not be negative")

    def window_start(self, time: Column | str) -> Column:
        return period_start(time, self.window).alias("window_start")

    def exceeded_by(self, count_col: str = "request_count") -> Column:
        return col(count_col) > self.threshold


DEFAULT_RULE = RateRule()


def count_calls_per_window(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE, time: str = "called_at"
) -> DataFrame:
    """Return the ``request_count`` per user and window.

    Counts are partially aggregated before the shuffle, and even the most active user ends up with
    one row per window. Downstream steps can therefore sort a user's counts in a single task.
    """
    return calls.groupBy(rule.window_start(time), "user_id").agg(
        count("*").alias("request_count")
    )


def alerts(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE, time: str = "called_at"
) -> DataFrame:
    return count_calls_per_window(calls, rule, time).filter(rule.exceeded_by())


def format_alert_line() -> Column:
    return format_string(ALERT_LINE_FORMAT, "user_id", "request_count")


def compute_baseline_peaks(
    history: DataFrame, rule: RateRule = DEFAULT_RULE, percentile: int = 95
) -> DataFrame:
    """Return each user's ``usual_peak``: a percentile of their call counts in non-empty windows."""
    counts = cumulative_counts(
        count_calls_per_window(history, rule), ["user_id"], "request_count"
    )
    baseline_peak = quantile_of("request_count", percentile * 10).alias("usual_peak")
    return counts.groupBy("user_id").agg(baseline_peak)
