"""Compare approximate aggregates with exact counts, using enough users to saturate the sketches."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when

from callgauge.plans.estimates import (
    approx_rate_quantiles,
    approx_route_users,
    approx_version_overlap,
)
from callgauge.sources.datasets import read_table, table_path
from tests.builders import START, collect_sorted_rows
from tests.compare import run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    synthetic_df = spark.range(200_000, numPartitions=3).select(
        col("id").alias("call_id"),
        timestamp_seconds(col("id") * 7 + int(START.timestamp())).alias("called_at"),
        when(col("id") % 3 == 0, "api-v1").otherwise("api-v2").alias("api_version"),
        pmod(F.hash("id"), 90_000).cast("string").alias("user_id"),
        lit("Get").alias("http_method"),
        when(col("id") % 300 == 0, "old/only").otherwise("films/1").alias("api_path"),
    )
    calls_df = read_table(spark, awkward_dir, "call_history")
    calls_df.unionByName(synthetic_df, True).write.parquet(
        table_path(data_dir, "call_history")
    )
    return data_dir


def collect_sql_rows(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_approx_route_users_is_within_tolerance(spark, crowded_dir):
    exact_sql = """
        SELECT route, period, period_start, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                     unnest([call_date, date_trunc('week', call_date)::DATE,
                             (SELECT min(call_date) FROM archived_calls)]) AS period_start
              FROM archived_calls)
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(approx_route_users(spark, crowded_dir))
    for approx, exact in zip(
        approx_rows, collect_sql_rows(exact_sql, crowded_dir), strict=True
    ):
        assert approx[:4] == exact[:4]
        assert approx[4] == pytest.approx(exact[4], rel=0.05, abs=2)


def test_approx_version_overlap_is_within_tolerance(spark, crowded_dir):
    exact_sql = """
        SELECT route, count_if(v1), count_if(v2), count_if(v1 AND v2), count(*)
        FROM (SELECT route, user_id, bool_or(api_version = 'api-v1') AS v1,
                     bool_or(api_version = 'api-v2') AS v2
              FROM archived_calls GROUP BY ALL)
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(approx_version_overlap(spark, crowded_dir))
    for approx, (route, *exact, user_count) in zip(
        approx_rows, collect_sql_rows(exact_sql, crowded_dir), strict=True
    ):
        assert approx[0] == route
        assert list(approx[1:]) == pytest.approx(
            list(map(int, exact)), abs=max(2, 0.06 * user_count)
        )
        assert approx[3] <= min(approx[1:3])
        assert [count == 0 for count in approx[1:3]] == [
            count == 0 for count in exact[:2]
        ]


def test_approx_rate_quantiles_are_within_rank_error(spark, crowded_dir):
    exact_sql = """
        SELECT role, list(calls)
        FROM (SELECT coalesce(user_role, 'Unknown') AS role, user_id, window_start,
                     count(*) AS calls
              FROM archived_calls GROUP BY ALL)
        GROUP BY ALL
    """
    counts_by_role = dict(collect_sql_rows(exact_sql, crowded_dir))
    approx_rows = collect_sorted_rows(approx_rate_quantiles(spark, crowded_dir))
    assert len(approx_rows) == 4 * len(counts_by_role)
    for role, permille, window_count, estimate in approx_rows:
        counts = counts_by_role[role]
        assert window_count == len(counts) and estimate in counts
        assert (
            sum(count < estimate for count in counts)
            <= (permille + 0.5) / 1000 * window_count
        )
        assert (
            sum(count <= estimate for count in counts)
            >= (permille - 0.5) / 1000 * window_count
        )
