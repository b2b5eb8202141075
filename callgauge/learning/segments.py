"""Cluster users by call volume, burstiness and usage type, as a basis for per-segment limits."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log

from callgauge.learning.features import (
    aggregate_daily_activity,
    column_ratio,
    aggregate_user_activity,
)
from callgauge.learning.model_folder import ModelDirectory
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize, new_scratch_path

_COUNT_FEATURES = ("call_count", "active_days", "peak_count")
_RATIO_FEATURES = ("write_share", "v2_share")


def segment_users(calls: DataFrame, model_dir: str, n_segments: int = 6) -> DataFrame:
    """Return each user's profile and segment, and save the fitted scaler and k-means pipeline."""
    profiles = aggregate_user_activity(aggregate_daily_activity(calls)).select(
        "user_id",
        col("calls").alias("call_count"),
        col("days").alias("active_days"),
        col("peak").alias("peak_count"),
        column_ratio("writes").alias("write_share"),
        column_ratio("v2_calls").alias("v2_share"),
    )
    profiles = materialize(profiles, "profiles")
    has_variance = (
        F.min(name) < F.max(name) for name in (*_COUNT_FEATURES, *_RATIO_FEATURES)
    )
    if not any(profiles.select(*has_variance).first()):
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn(
        "point", array_to_vector(array(*map(log, _COUNT_FEATURES), *_RATIO_FEATURES))
    )
    scaler = StandardScaler(inputCol="point", outputCol="scaled", withMean=True)
    kmeans = KMeans(featuresCol="scaled", predictionCol="segment", k=n_segments, seed=1)
    model = Pipeline(stages=[scaler, kmeans.setMaxIter(60).setTol(0.01)]).fit(features)
    model.save(ModelDirectory(calls.sparkSession, model_dir).model_path())
    return model.transform(features).select(*profiles.columns, "segment")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by call volume, burstiness and usage type."""
    calls = read_table(spark, data_dir, "call_history")
    return segment_users(calls, new_scratch_path(spark, "segment-model"))
