"""Physical plan properties that determine whether a query scales."""

import re

import pytest

from callgauge.catalog import QUERIES
from callgauge.operators import ordering
from callgauge.plans import callers, journeys
from callgauge.sources.scratch import materialize
from tests.builders import call, dataframe, collect_sorted_rows


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["enrich_events", "enrich_keep_unknown", "unknown_user_events"]
)
def test_enrichment_with_small_store_avoids_shuffle(plan, name):
    plan_text = plan(name)
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text
    assert "In(topic, [api-v1,api-v2])" in plan_text


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("enriched_from_json", "from_json("),
        ("alerts_by_clock", "from_json("),
        ("scan_user_store", "from_json("),
        ("users_first_wins", "regexp_extract_all("),
    ],
)
def test_each_record_is_parsed_once(plan, name, parser):
    assert plan(name).count(parser) == 1


@pytest.mark.parametrize(
    ("name", "parsers"), [("enrich_events", 1), ("stale_user_audit", 2)]
)
def test_large_lookup_scans_and_parses_each_side_once(
    plan, no_broadcast, name, parsers
):
    plan_text = plan(name)
    assert (plan_text.count("ReadSchema"), plan_text.count("from_json(")) == (
        2,
        parsers,
    )
    assert "BroadcastHashJoin" not in plan_text


@pytest.mark.parametrize(
    ("module", "name"),
    [(journeys, "route_transitions"), (callers, "user_usage_profile")],
)
def test_ordered_reports_rescan_only_for_skewed_users(plan, monkeypatch, module, name):
    def explain_and_materialize(df, label):
        df.explain("formatted")
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", explain_and_materialize)
    assert plan(name).count("call_history.parquet") == 1
    monkeypatch.setattr(
        ordering,
        "_oversized_groups",
        lambda _, group_cols: [7] * (len(group_cols) == 1),
    )
    assert plan(name).count("call_history.parquet") == 2


def test_route_steps_deduplicate_and_sort_in_one_shuffle(spark, capsys):
    calls_df = dataframe(
        spark, "call_history", [call(1, 1, 0, "a"), call(2, 1, 0, "a")] * 2
    )
    steps_df = journeys.build_route_steps(calls_df, ordering.user_timeline(calls_df))
    steps_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(steps_df, "call_id", "from_route", "route") == [
        (1, None, "a"),
        (2, "a", "a"),
    ]


def test_alert_reports_prune_to_user_and_timestamp_columns(plan):
    assert "ReadSchema: struct<called_at:timestamp,user_id:string>" in plan(
        "threshold_sweep"
    )


def test_rankings_apply_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_users_per_day"))


@pytest.mark.parametrize(
    "name",
    [
        "known_user_alerts",
        "active_users_rolling",
        "retention_cohorts",
        "route_traffic_spikes",
        "rolling_peak_bursts",
        "user_detail_history",
        "user_usage_profile",
        "log_offset_audit",
        "dormant_users",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(plan, name):
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan(name)
    )
