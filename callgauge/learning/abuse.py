"""Predict each caller's probability of abuse, using moderator verdicts as training labels."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from callgauge.learning.classifier import (
    area_under_roc,
    train_classifier,
    with_probabilities,
)
from callgauge.learning.features import build_behaviour_features
from callgauge.learning.model_folder import ModelDirectory
from callgauge.operators.verdicts import get_latest_verdicts
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize, new_scratch_path


def score_abuse(
    calls: DataFrame, reviews: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on verdicts before ``cutoff``, evaluate on the rest and score every caller."""
    artifacts = ModelDirectory(calls.sparkSession, model_dir)
    split = (
        when(col("abusive").isNull(), "unlabelled")
        .when(col("reviewed_at") < cutoff, "train")
        .otherwise("test")
    )
    user_features = build_behaviour_features(calls).join(
        get_latest_verdicts(reviews), "user_id", "left"
    )
    user_features = materialize(
        user_features.withColumn("split", split), "abuse-features"
    )

    label = when(col("split") == "train", col("abusive").cast("int"))
    examples = user_features.select(
        "features", label.alias("label"), lit(1.0).alias("weight")
    )
    predictions = with_probabilities(
        user_features, train_classifier(examples, 2, artifacts.model_path())
    )
    scores = predictions.select(
        "user_id", col("abusive").alias("label"), "split", _abuse_score()
    )
    test_scores = scores.filter(col("split") == "test")
    artifacts.report_quality(
        area_under_roc=area_under_roc(test_scores, "label", "score")
    )
    return scores


def score_callers(calls: DataFrame, model_dir: str) -> DataFrame:
    """Return ``user_id, score`` for new calls, using the model saved by :func:`score_abuse`."""
    artifacts = ModelDirectory(calls.sparkSession, model_dir)
    model = LogisticRegressionModel.load(artifacts.model_path())
    return with_probabilities(build_behaviour_features(calls), model).select(
        "user_id", _abuse_score()
    )


def _abuse_score() -> Column:
    return col("probabilities")[1].alias("score")


def abuse_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 10, tzinfo=UTC),
) -> DataFrame:
    """Return each caller's abuse probability from a model trained on moderator verdicts."""
    calls = read_table(spark, data_dir, "call_history")
    reviews = read_table(spark, data_dir, "abuse_reviews")
    return score_abuse(calls, reviews, cutoff, new_scratch_path(spark, "abuse-model"))
