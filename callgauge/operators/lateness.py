"""Late data detection per log partition, based on offsets rather than micro-batch boundaries.

A window closes at the first offset whose message timestamp is at or after the window end plus
the allowed lateness. Close offsets are computed from one aggregated row per partition and window,
which avoids sorting a partition's records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    stack,
    timestamp_micros,
    unix_micros,
)

from callgauge.functions.clock import to_micros
from callgauge.operators.rates import RateRule


def compute_close_markers(
    calls: DataFrame, rule: RateRule, lateness: Column, *keys: str
) -> DataFrame:
    """Compute ``closed_at`` per window: the first offset for which it is the latest closed window.

    ``calls`` must include ``window_start``, and ``lateness`` is in microseconds. Every window
    with calls gets a row. Markers from different parts of a log can safely be unioned.
    """
    cutoff_micros = unix_micros("enriched_at") - lateness - to_micros(rule.window)
    close_marker = rule.window_start(timestamp_micros(cutoff_micros)), col("msg_offset")
    presence_marker = col("window_start"), lit(None)
    markers = stack(lit(2), *close_marker, *presence_marker).alias(
        "window_start", "closed_at"
    )
    return (
        calls.select(*keys, markers)
        .groupBy(*keys, "window_start")
        .agg(F.min("closed_at").alias("closed_at"))
    )


def compute_close_offsets(markers: DataFrame, *keys: str) -> DataFrame:
    """Compute each window's close offset. Closing a window also closes all earlier windows."""
    latest_first = Window.partitionBy(*keys).orderBy(desc("window_start"))
    return (
        markers.groupBy(*keys, "window_start")
        .agg(F.min("closed_at").alias("closed_at"))
        .withColumn("closed_at", F.min("closed_at").over(latest_first))
    )


def is_late() -> Column:
    """Return whether a call arrived after its window's ``closed_at`` (null while still open)."""
    return coalesce(col("closed_at") < col("msg_offset"), lit(False))
