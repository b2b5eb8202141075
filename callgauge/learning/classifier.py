"""Train, save, apply and evaluate classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, size, transform, try_divide

from callgauge.operators.ordering import SlicedOrder

# Round probabilities because their least significant digits vary with task completion order.
_DIGITS = 6
_SCORE_BINS = 1000
_PRIOR_WEIGHT = 0.01


def train_classifier(
    examples: DataFrame, num_classes: int, model_path: str, penalty: float = 0.02
) -> LogisticRegressionModel:
    """Fit a logistic regression, save it to a new directory and return the reloaded model.

    ``examples`` must have a ``features`` array, a zero-based ``label`` and a ``weight``. Rows with
    a null label are excluded from training.
    """
    # Add a low-weight, all-zero example per class so the fit is defined when a class is missing.
    [num_features] = examples.select(size("features")).first() or [1]
    prior = examples.sparkSession.range(num_classes, numPartitions=1).toDF("label")
    prior = prior.withColumns(
        {"features": lit([0.0] * num_features), "weight": lit(_PRIOR_WEIGHT)}
    )
    train_df = (
        examples.filter(col("label").isNotNull())
        .select(prior.columns)
        .unionByName(prior)
        .withColumn("features", array_to_vector("features"))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4
    )
    estimator.fit(train_df).save(model_path)
    return LogisticRegressionModel.load(model_path)


def with_probabilities(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with class ``probabilities`` and the predicted class, ``prediction``."""
    predictions = model.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    probabilities = transform(
        vector_to_array("probability"), lambda p: F.round(p, _DIGITS)
    )
    return predictions.select(
        *df.drop("features").columns,
        probabilities.alias("probabilities"),
        col("prediction").cast("int"),
    )


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive outranks a negative, counting ties as 0.5."""
    counts = df.groupBy(score_col).agg(
        count_if(col(label_col)).alias("positive"),
        count_if(~col(label_col)).alias("negative"),
    )
    score_order = SlicedOrder([], [score_col], [floor(col(score_col) * _SCORE_BINS)])
    cumulative_counts = score_order.with_running_sums(counts, not_above=col("negative"))
    u_statistic = F.sum(col("positive") * (col("not_above") - col("negative") / 2))
    total_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return cumulative_counts.select(try_divide(u_statistic, total_pairs)).first()[0]
