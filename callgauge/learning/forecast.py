"""Forecast a week of hourly API load for capacity planning."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    median,
    pmod,
    sequence,
    timestamp_micros,
    weekday,
    zeroifnull,
)

from callgauge.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    to_micros,
    period_index,
    utc_date,
    utc_hour,
)
from callgauge.learning.model_folder import ModelDirectory
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize, new_scratch_path

_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_WEEK = WEEK // HOUR


def aggregate_hourly_load(calls: DataFrame) -> DataFrame:
    """Return ``hour_start, actual_count, hours_left``, zero-filled to at least seven whole days."""
    hour = period_index("called_at", HOUR).alias("hour")
    counts = materialize(
        calls.groupBy(hour).agg(count("*").alias("actual_count")), "hours"
    )
    first_hour = F.min("hour")
    last_hour = F.max("hour")
    end = last_hour - pmod(last_hour, _HOURS_PER_DAY) + _HOURS_PER_DAY
    start = least(first_hour - pmod(first_hour, _HOURS_PER_DAY), end - _HOURS_PER_WEEK)
    return (
        counts.select(explode(sequence(start, end - 1)).alias("hour"), end.alias("end"))
        .join(counts, "hour", "left")
        .select(
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
            zeroifnull("actual_count").alias("actual_count"),
            (col("end") - col("hour")).alias("hours_left"),
        )
    )


def calendar_features() -> Column:
    """Return a feature vector with the one-hot encoded hour of day and a weekend indicator."""
    hour_indicators = (utc_hour("hour_start") == hour for hour in range(_HOURS_PER_DAY))
    is_weekend = weekday(utc_date("hour_start")) >= 5
    return array_to_vector(array(*hour_indicators, is_weekend).cast("array<double>"))


def train_forecast(hourly_load: DataFrame, model_path: str) -> LinearRegressionModel:
    """Regress log-transformed load on calendar features, then save and reload the model.

    A second fit downweights hours with large residuals, so past spikes and outages do not bias
    the forecast.
    """
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    examples = hourly_load.withColumns(
        {"label": log1p("actual_count"), "weight": lit(1.0)}
    )
    abs_residual = F.abs(col("label") - col("prediction"))
    fitted = estimator.fit(examples).transform(examples)
    threshold = 2 * fitted.select(median(abs_residual)).first()[0] + 1e-6
    reweighted = fitted.withColumn(
        "weight", threshold / greatest(abs_residual, lit(threshold))
    )
    estimator.fit(reweighted.drop("prediction")).save(model_path)
    return LinearRegressionModel.load(model_path)


def forecast_last_week(calls: DataFrame, model_dir: str) -> DataFrame:
    """Return actual, previous-week and forecast load for each hour of the archive's last week."""
    artifacts = ModelDirectory(calls.sparkSession, model_dir)
    hour_of_week_window = Window.partitionBy(
        col("hours_left") % _HOURS_PER_WEEK
    ).orderBy("hour_start")
    hourly_load = (
        aggregate_hourly_load(calls)
        .withColumn("naive_count", lag("actual_count", 1, 0).over(hour_of_week_window))
        .withColumn("features", calendar_features())
    )
    hourly_load = materialize(hourly_load, "hourly-load")
    in_last_week = col("hours_left") <= _HOURS_PER_WEEK
    train_df = hourly_load.filter(~in_last_week)
    test_df = hourly_load.filter(in_last_week)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", lit(0.0))
    else:
        test_df = train_forecast(train_df, artifacts.model_path()).transform(test_df)
    forecast = test_df.select(
        "hour_start", "actual_count", "naive_count", _forecast_count()
    )

    error_metrics = (
        F.sum(F.abs(col(f"{method}_count") - col("actual_count"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "naive")
    )
    artifacts.report_quality(**forecast.select(*error_metrics).first().asDict())
    return forecast


def forecast_hours(hours: DataFrame, model_dir: str) -> DataFrame:
    """Add ``forecast_count`` per ``hour_start``, using the model from :func:`forecast_last_week`."""
    model = LinearRegressionModel.load(
        ModelDirectory(hours.sparkSession, model_dir).model_path()
    )
    predictions = model.transform(hours.withColumn("features", calendar_features()))
    return predictions.select(*hours.columns, _forecast_count())


def _forecast_count() -> Column:
    return greatest(expm1("prediction"), lit(0.0)).alias("forecast_count")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week hourly load forecast on the archive's last week."""
    calls = read_table(spark, data_dir, "call_history")
    return forecast_last_week(calls, new_scratch_path(spark, "forecast-model"))
