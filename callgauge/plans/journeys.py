"""Route transitions and frequent sequences, to guide prefetching and endpoint consolidation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    size,
    struct,
    when,
)

from callgauge.functions.calls import SESSION_GAP, route
from callgauge.functions.clock import to_micros, micros_between
from callgauge.operators.lookup import Lookup
from callgauge.operators.ordering import SlicedOrder, user_timeline
from callgauge.operators.sequences import find_frequent_sequences
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize


def build_route_steps(calls: DataFrame, timeline: SlicedOrder) -> DataFrame:
    """Deduplicate calls and add ``route`` and ``from_route``, the previous route in the session."""
    calls = calls.select("user_id", "called_at", "call_id", route().alias("route"))
    # Duplicates are adjacent in this sort order, so removing them needs no extra shuffle.
    dedup_keys = ["called_at", "call_id", "route"]
    steps = replace(timeline, order=dedup_keys).with_previous(calls, *dedup_keys)
    steps = steps.filter(~struct(*dedup_keys).eqNullSafe(col("previous")))
    is_same_session = micros_between("previous.called_at", "called_at") <= to_micros(
        SESSION_GAP
    )
    from_route = when(is_same_session, col("previous.route"))
    return steps.withColumn("from_route", from_route).drop("previous")


def build_session_sequences(calls: DataFrame) -> DataFrame:
    """Return each session's routes with their ``position``, collapsing consecutive duplicates."""
    timeline = user_timeline(calls)
    route_changes = (
        build_route_steps(calls, timeline)
        .filter(~col("route").eqNullSafe(col("from_route")))
        .withColumn("starts_session", col("from_route").isNull())
        .drop("from_route")
    )
    sessionized = timeline.with_running_sums(
        materialize(route_changes, "moves"),
        session_no=col("starts_session").cast("int"),
        position=lit(1),
    )
    session_key = struct("user_id", "session_no").alias("trail")
    return sessionized.select(
        session_key, "position", col("route").alias("item"), "starts_session"
    )


def count_transitions(calls: DataFrame) -> DataFrame:
    """Compute the count, distinct users and probability of each route-to-route transition."""
    transitions = (
        build_route_steps(calls, user_timeline(calls))
        .filter(col("from_route").isNotNull())
        .groupBy("from_route", col("route").alias("to_route"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    transitions = materialize(transitions, "transitions")
    outgoing_totals = transitions.groupBy("from_route").agg(
        F.sum("transition_count").alias("total")
    )
    return (
        Lookup(outgoing_totals, "from_route")
        .attach(transitions)
        .withColumn("probability", col("transition_count") / col("total"))
        .drop("total")
    )


def find_frequent_route_sequences(
    calls: DataFrame, one_in: int = 100, min_sessions: int = 5
) -> DataFrame:
    """Find route sequences in at least ``1 / one_in`` of sessions and at least ``min_sessions``."""
    sequences = materialize(build_session_sequences(calls), "trails")
    session_count = sequences.filter("starts_session").count()
    min_support = max(min_sessions, (session_count + one_in - 1) // one_in)
    return find_frequent_sequences(sequences, min_support).select(
        concat_ws(" > ", "items").alias("route_sequence"),
        size("items").alias("route_count"),
        col("trails").alias("session_count"),
    )


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route-to-route transitions within the sessions in the call history."""
    return count_transitions(read_table(spark, data_dir, "call_history"))


def frequent_route_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route sequences in at least 1% of sessions as candidates for combined endpoints."""
    return find_frequent_route_sequences(read_table(spark, data_dir, "call_history"))
