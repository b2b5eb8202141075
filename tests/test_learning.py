"""Test model accuracy on held-out data and check that it does not leak into training."""

import json
import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, max_by, struct, when

from callgauge.functions.clock import utc_date
from callgauge.learning.abuse import abuse_scores, score_abuse, score_callers
from callgauge.learning.anomalies import behaviour_anomalies, score_daily_anomalies
from callgauge.learning.features import build_behaviour_features
from callgauge.learning.forecast import (
    forecast_hours,
    forecast_last_week,
    traffic_forecast,
)
from callgauge.learning.risk import (
    predict_next_week_risk,
    next_week_alert_risk,
    predict_alerts,
)
from callgauge.learning.roles import fit_roles, role_fit
from callgauge.learning.segments import segment_users, user_segments
from callgauge.sources.datasets import read_table, table_path
from tests import builders as make
from tests.builders import collect_sorted_rows

CUTOFF = datetime(2025, 4, 10, tzinfo=UTC)
LAST_WEEK = datetime(2025, 3, 24, tzinfo=UTC)


def pairwise_auc(labels, scores):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def read_quality_metrics(model_dir):
    return json.loads((model_dir / "quality.json").read_text())


@pytest.fixture
def altered(spark, sample_dir, tmp_path):
    """Return a function that writes a copy of the sample data with the given columns replaced."""

    def write_modified_sample(**overrides_by_table):
        data_dir = str(tmp_path / "altered")
        for table in ("call_history", "abuse_reviews"):
            df = read_table(spark, sample_dir, table).withColumns(
                overrides_by_table.get(table, {})
            )
            df.write.parquet(table_path(data_dir, table))
        return data_dir

    return write_modified_sample


def compress_last_week_timestamps():
    in_last_week = col("called_at") >= LAST_WEEK
    sunday = lit(datetime(2025, 3, 30, 12, tzinfo=UTC))
    return {"called_at": when(in_last_week, sunday).otherwise(col("called_at"))}


def test_abuse_model_ranks_held_out_reviews_without_leakage(
    spark, sample_dir, tmp_path, altered
):
    calls_df, reviews_df = (
        read_table(spark, sample_dir, t) for t in ("call_history", "abuse_reviews")
    )
    scores_df = score_abuse(calls_df, reviews_df, CUTOFF, str(tmp_path))
    test_pdf = scores_df.where("split = 'test'").toPandas()
    auc = pairwise_auc(test_pdf["label"], test_pdf["score"])
    assert auc >= 0.78
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc)
    user_filter = col("user_id") < "4"
    rescored_df = score_callers(calls_df.where(user_filter), str(tmp_path))
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        scores_df.where(user_filter), "user_id", "score"
    )

    is_held_out = col("reviewed_at") >= CUTOFF
    perturbed_df = abuse_scores(
        spark, altered(abuse_reviews={"abusive": col("abusive") != is_held_out})
    )
    assert collect_sorted_rows(perturbed_df, "user_id", "score") == collect_sorted_rows(
        scores_df, "user_id", "score"
    )


def test_features_distinguish_users_by_rare_routes(spark):
    calls = [make.call(0, user, 0, f"common{n}") for user in (1, 2) for n in range(60)]
    calls += [make.call(0, 3, 0, "rare"), make.call(0, 4, 0, "seldom")]
    features = dict(
        collect_sorted_rows(
            build_behaviour_features(make.dataframe(spark, "call_history", calls))
        )
    )
    assert features[make.uid(1)] == features[make.uid(2)]
    assert features[make.uid(3)] != features[make.uid(4)]


def test_risk_model_predicts_held_out_week_without_leakage(
    spark, sample_dir, tmp_path, altered
):
    calls_df = read_table(spark, sample_dir, "call_history")
    risks_df = predict_alerts(calls_df, str(tmp_path))
    risks_pdf = risks_df.toPandas()
    assert pairwise_auc(risks_pdf["alerted"], risks_pdf["risk"]) >= 0.68
    assert risks_pdf["risk"].mean() == pytest.approx(
        risks_pdf["alerted"].mean(), abs=0.1
    )
    rescored_df = predict_next_week_risk(
        calls_df.where(col("called_at") < LAST_WEEK), str(tmp_path)
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        risks_df, "user_id", "risk"
    )

    perturbed_df = next_week_alert_risk(
        spark, altered(call_history=compress_last_week_timestamps())
    )
    assert collect_sorted_rows(perturbed_df, "user_id", "risk") == collect_sorted_rows(
        risks_df, "user_id", "risk"
    )


def test_predicts_roles_without_label_leakage(spark, sample_dir, tmp_path, altered):
    calls_df = read_table(spark, sample_dir, "call_history")
    roles_pdf = fit_roles(calls_df, str(tmp_path)).toPandas().dropna()
    recall_by_role = (
        roles_pdf.eval("recorded_role == predicted_role")
        .groupby(roles_pdf["recorded_role"])
        .mean()
    )
    assert recall_by_role.mean() >= 0.6
    assert read_quality_metrics(tmp_path)["share_correct"] == pytest.approx(
        recall_by_role.to_dict()
    )

    user = roles_pdf.query("recorded_role == 'User'").iloc[0]
    is_target_user = col("user_id") == user["user_id"]
    role_override = {
        "user_role": when(is_target_user, "SuperUser").otherwise(col("user_role"))
    }
    refit_row = (
        role_fit(spark, altered(call_history=role_override))
        .where(is_target_user)
        .first()
    )
    assert (refit_row.recorded_role, refit_row.predicted_role) == (
        "SuperUser",
        user["predicted_role"],
    )


def test_segments_are_compact_and_model_is_saved(spark, sample_dir, tmp_path):
    users_pdf = segment_users(
        read_table(spark, sample_dir, "call_history"), str(tmp_path)
    ).toPandas()
    features = np.column_stack([np.log(users_pdf.iloc[:, 1:4]), users_pdf.iloc[:, 4:6]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = users_pdf["segment"].to_numpy()
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2
    assert (
        len(PipelineModel.load(str(tmp_path / "model")).stages[1].clusterCenters()) == 6
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, tmp_path, altered
):
    forecast_df = forecast_last_week(
        read_table(spark, sample_dir, "call_history"), str(tmp_path)
    )
    rescored_df = forecast_hours(forecast_df.drop("forecast_count"), str(tmp_path))
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(forecast_df)
    hours, actual, naive, predicted = map(
        np.array, zip(*collect_sorted_rows(forecast_df))
    )
    assert (hours[0], len(hours)) == (LAST_WEEK, 168)
    assert np.abs(predicted - actual).sum() <= np.abs(naive - actual).sum()

    perturbed_df = traffic_forecast(
        spark, altered(call_history=compress_last_week_timestamps())
    )
    columns = "hour_start", "naive_count", "forecast_count"
    assert collect_sorted_rows(perturbed_df, *columns) == collect_sorted_rows(
        forecast_df, *columns
    )


def test_flags_misuse_below_rate_threshold_as_anomalous(spark, tmp_path):
    normal_calls = [
        (
            user,
            day * 86_400 + 40_000 + 300 * n,
            ["films", "lists", "search"][n % 3],
            "Get",
        )
        for user in range(20)
        for day in range(8)
        for n in range(4 + (user + day) % 4)
    ]
    misuse_calls = [
        (7, 5 * 86_400 + 60 * n, f"admin/accounts/{n}", "Put") for n in range(80)
    ]
    calls = [
        make.call(call_id, *call)
        for call_id, call in enumerate(normal_calls + misuse_calls)
    ]
    scores_df = behaviour_anomalies(
        spark, make.write_tables(tmp_path, call_history=calls)
    )
    assert scores_df.count() == 20 * 8
    [flagged] = scores_df.where("anomalous").collect()
    assert (flagged.user_id, flagged.call_date.day, flagged.rate_alerted) == (
        make.uid(7),
        8,
        False,
    )


def test_flags_routes_new_to_user_even_if_common_among_peers(spark):
    def get_path(user, day):
        is_anomalous = (user, day) == (7, 5)
        return ["films", "lists"][(user + is_anomalous) % 2]

    calls = [
        make.call(0, user, day * 86_400 + 40_000 + 300 * n, get_path(user, day))
        for user in range(20)
        for day in range(8)
        for n in range(6)
    ]
    scores_df = score_daily_anomalies(make.dataframe(spark, "recent_calls", calls))
    [flagged] = scores_df.where("anomalous").collect()
    assert (flagged.user_id, flagged.call_date.day) == (make.uid(7), 8)
    assert flagged.main_trait == "new_routes"


def test_days_labelled_as_misuse_have_higher_anomaly_scores(spark, sample_dir):
    history_df, recent_df, reviews_df = (
        read_table(spark, sample_dir, name)
        for name in ("call_history", "recent_calls", "day_reviews")
    )
    labels_df = (
        reviews_df.dropna(subset="misused")
        .groupBy("user_id", utc_date("day_start").alias("call_date"))
        .agg(max_by("misused", struct("reviewed_at", "review_id")).alias("misused"))
    )
    scores_pdf = (
        score_daily_anomalies(history_df.union(recent_df))
        .join(labels_df, ["user_id", "call_date"])
        .toPandas()
    )
    assert pairwise_auc(scores_pdf.misused, scores_pdf.anomaly_score) >= 0.8


@pytest.mark.parametrize(
    ("query", "column", "rows"),
    [
        (abuse_scores, "score", 1),
        (next_week_alert_risk, "risk", 1),
        (role_fit, "mismatch", 1),
        (user_segments, "segment", 1),
        (traffic_forecast, "forecast_count", 168),
        (behaviour_anomalies, "anomaly_score", 2),
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, query, column, rows):
    calls = [make.call(1, 1, 0), make.call(2, 1, 8 * 86_400)]
    values = collect_sorted_rows(
        query(spark, make.write_tables(tmp_path, call_history=calls)), column
    )
    assert len(values) == rows
    assert all(math.isfinite(value) and value >= 0 for (value,) in values)
