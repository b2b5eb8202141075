"""Predict which known callers will exceed the rate limit in the next week."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    date_add,
    datediff,
    least,
    lit,
    log,
    log1p,
    signum,
    when,
)

from callgauge.learning.classifier import (
    area_under_roc,
    train_classifier,
    with_probabilities,
)
from callgauge.learning.features import (
    aggregate_daily_activity,
    column_ratio,
    aggregate_user_activity,
)
from callgauge.learning.model_folder import ModelDirectory
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize, new_scratch_path

# Past activity decays exponentially with this half-life, which keeps features from a longer
# history comparable to those from the shorter history used for training.
_HALF_LIFE_DAYS = 5
_MAX_INACTIVE_DAYS = 14


def build_weekly_examples(daily_activity: DataFrame, weeks_back: int) -> DataFrame:
    """Build per-user ``features`` from before a target week and an ``alerted`` label from within it.

    The target week starts ``weeks_back`` weeks before the end of the last date in
    ``daily_activity``. Only users active before that week are included.
    """
    week_start = date_add(
        daily_activity.select(F.max("call_date")).scalar(), 1 - 7 * weeks_back
    )
    daily_activity = daily_activity.withColumn("age", datediff(week_start, "call_date"))
    decay = F.pow(lit(0.5), col("age") / _HALF_LIFE_DAYS)
    metrics = col("calls"), col("alerts"), signum("alerts"), lit(1)
    decayed_features = array(
        *(log1p(F.sum(metric * decay)) for metric in metrics)
    ).alias("recent")
    usage_features = array(
        log(least("absence", lit(_MAX_INACTIVE_DAYS))),
        log("peak"),
        log(column_ratio("calls", "windows")),
        column_ratio("alerts", "windows"),
        column_ratio("writes"),
    )
    history = aggregate_user_activity(
        daily_activity.filter(col("age") > 0),
        decayed_features,
        F.min("age").alias("absence"),
    )
    alerted_users = (
        daily_activity.filter(col("age").between(-6, 0) & (col("alerts") > 0))
        .select("user_id", lit(True).alias("alerted"))
        .distinct()
    )
    return (
        history.select("user_id", concat("recent", usage_features).alias("features"))
        .join(alerted_users, "user_id", "left")
        .fillna({"alerted": False})
    )


def predict_alerts(
    calls: DataFrame, model_dir: str, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Return each caller's predicted alert risk and actual outcome for the archive's last week.

    The model is trained on the preceding week's labels, holding out the last week as the test set.
    """
    artifacts = ModelDirectory(calls.sparkSession, model_dir)
    daily_activity = materialize(aggregate_daily_activity(calls, rule), "days")
    train_df, test_df = (
        build_weekly_examples(daily_activity, weeks_back).withColumn(
            "tested", lit(weeks_back == 1)
        )
        for weeks_back in (2, 1)
    )
    user_features = materialize(train_df.union(test_df), "risk-features")

    label = when(~col("tested"), col("alerted").cast("int"))
    examples = user_features.select(
        "features", label.alias("label"), lit(1.0).alias("weight")
    )
    model = train_classifier(examples, 2, artifacts.model_path())
    scores = with_probabilities(user_features.filter("tested"), model).select(
        "user_id", "alerted", _risk_score()
    )

    mean_risk, alert_rate = scores.select(
        avg("risk"), avg(col("alerted").cast("int"))
    ).first()
    auc = area_under_roc(scores, "alerted", "risk")
    artifacts.report_quality(
        area_under_roc=auc, mean_risk=mean_risk, share_alerted=alert_rate
    )
    return scores


def predict_next_week_risk(
    calls: DataFrame, model_dir: str, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``user_id, risk`` for the week after ``calls``, using the :func:`predict_alerts` model."""
    model = LogisticRegressionModel.load(
        ModelDirectory(calls.sparkSession, model_dir).model_path()
    )
    user_features = build_weekly_examples(
        materialize(aggregate_daily_activity(calls, rule), "days"), weeks_back=0
    )
    return with_probabilities(user_features, model).select("user_id", _risk_score())


def _risk_score() -> Column:
    return col("probabilities")[1].alias("risk")


def next_week_alert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known caller's week-ahead alert risk, backtested on the archive's last week."""
    calls = read_table(spark, data_dir, "call_history")
    return predict_alerts(calls, new_scratch_path(spark, "risk-model"))
