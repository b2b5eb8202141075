"""Tests for usage profiles of regular and skewed (high-volume) users. All calls are synthetic."""

import pytest
from pyspark.sql.functions import expr

from callgauge.functions.clock import MINUTE, period_index
from callgauge.operators.ordering import SlicedOrder
from callgauge.plans import callers
from tests.builders import call, dataframe, collect_sorted_rows, uid

DAY = 86_400


def test_profiles_read_one_materialized_row_per_regular_user_in_one_scan(spark, capsys):
    calls = [call(call_id, call_id % 3, call_id**2) for call_id in range(90)]
    profiles_df = callers.build_usage_profiles(dataframe(spark, "call_history", calls))
    profiles_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 1
    assert spark.read.parquet(*profiles_df.inputFiles()).count() == 3


@pytest.mark.parametrize(
    "is_heavy",
    ["false", f"user_id <=> '{uid(1)}'", "true"],
    ids=["nobody", "one user", "all"],
)
def test_edge_case_profiles_do_not_depend_on_skew_handling(
    spark, monkeypatch, is_heavy
):
    minute_slices = [period_index("called_at", MINUTE)]
    order = SlicedOrder(
        ["user_id"], ["called_at", "call_id"], minute_slices, expr(is_heavy)
    )
    monkeypatch.setattr(callers, "user_timeline", lambda _: order)
    calls = [
        *[call(1, 1, 0, "a/1")] * 3,
        call(1, 1, 0, "b", method="Put"),
        call(2, 1, 10, "a/2?page=3", method=None),
        call(3, 1, 100, ""),
        call(4, 1, DAY, None),
        (5, None, *call(5, 1, 0, "c")[2:]),
        call(6, 2, 0),
        (7, None, *call(7, 3, 0)[2:]),
        *[call(10 + n, 4, seconds) for n, seconds in enumerate([0, 0.5, 1, 90])],
        *[(*call(n, 5, n)[:3], None, *call(n, 5, n)[4:]) for n in (20, 21, 200)],
    ]
    assert collect_sorted_rows(
        callers.build_usage_profiles(dataframe(spark, "call_history", calls))
    ) == [
        (None, 3, 1, 1, 0.0, 2, None),
        *sorted(
            [
                (uid(1), 5, 2, 4, 0.2, 3, 50.0),
                (uid(2), 1, 1, 1, 0.0, 1, None),
                (uid(3), None, 0, 1, None, None, None),
                (uid(4), 4, 1, 1, 0.0, 3, 0.5),
            ]
        ),
    ]


def test_empty_archive_has_no_profiles(spark):
    assert callers.build_usage_profiles(dataframe(spark, "call_history", [])).isEmpty()
