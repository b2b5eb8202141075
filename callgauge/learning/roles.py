"""Predict user roles from API usage and flag accounts whose recorded role does not match."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from callgauge.learning.classifier import train_classifier, with_probabilities
from callgauge.learning.features import build_behaviour_features
from callgauge.learning.model_folder import ModelDirectory
from callgauge.schemas import ROLES
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize, new_scratch_path


def get_latest_roles(calls: DataFrame) -> DataFrame:
    """Return the latest valid role recorded in each user's calls."""
    latest_call = F.max(struct("called_at", "call_id", "user_role"))
    calls_with_role = calls.filter(col("user_role").isin(*ROLES))
    return calls_with_role.groupBy("user_id").agg(
        latest_call["user_role"].alias("recorded_role")
    )


def fit_roles(calls: DataFrame, model_dir: str, num_folds: int = 3) -> DataFrame:
    """Return each caller's recorded role and out-of-fold predicted role.

    Users are assigned to folds by a hash of their ID. Each fold is scored by a model trained on
    the other folds to avoid label leakage.
    """
    artifacts = ModelDirectory(calls.sparkSession, model_dir)
    roles = lit(list(ROLES))
    user_features = (
        build_behaviour_features(calls)
        .join(get_latest_roles(calls), "user_id", "left")
        .withColumn("label", array_position(roles, col("recorded_role")) - 1)
        .withColumn("fold", pmod(xxhash64("user_id"), lit(num_folds)))
    )
    user_features = materialize(user_features, "role-features")

    @inheritable_thread_target(calls.sparkSession)
    def fit_predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        examples = _with_class_weights(
            user_features.withColumn("label", when(~is_held_out, col("label")))
        )
        path = artifacts.model_path(f"fold-{fold}")
        model = train_classifier(examples, len(ROLES), path, penalty=0.1)
        return with_probabilities(user_features.filter(is_held_out), model)

    with ThreadPoolExecutor(num_folds) as pool:
        predictions = reduce(
            DataFrame.union, pool.map(fit_predict_fold, range(num_folds))
        )
    predicted_role = get(roles, col("prediction"))
    is_mismatch = coalesce(col("recorded_role") != predicted_role, lit(False))
    role_predictions = predictions.select(
        "user_id",
        "recorded_role",
        predicted_role.alias("predicted_role"),
        is_mismatch.alias("mismatch"),
    )
    recall_by_role = (
        role_predictions.dropna()
        .groupBy("recorded_role")
        .agg(avg((~col("mismatch")).cast("int")))
    )
    artifacts.report_quality(share_correct=dict(recall_by_role.collect()))
    return role_predictions


def _with_class_weights(examples: DataFrame) -> DataFrame:
    """Add an inverse-frequency ``weight`` column to correct for class imbalance."""
    class_counts = examples.select(
        *(count_if(col("label") == label) for label in range(len(ROLES)))
    ).first()
    weights = [
        sum(class_counts) / len(class_counts) / max(count, 1) for count in class_counts
    ]
    return examples.withColumn("weight", get(lit(weights), col("label").cast("int")))


def role_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict roles for all callers, including unknown ones, and flag role mismatches."""
    calls = read_table(spark, data_dir, "call_history")
    return fit_roles(calls, new_scratch_path(spark, "role-models"))
