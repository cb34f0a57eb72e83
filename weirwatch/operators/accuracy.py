"""Forecast accuracy metrics, for both predicted values and predicted violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import is_finite
from weirwatch.functions.text import all_not_null
from weirwatch.functions.times import utc_month
from weirwatch.operators import rules


def rmse(forecast_col: str) -> Column:
    """Return an aggregate for the root mean squared error of ``forecast_col`` against ``value``."""
    error = F.col(forecast_col) - F.col("value")
    return F.sqrt(F.avg(error * error))


def errors_by_model(readings: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of stored forecasts, by model and month."""
    error = F.col("predicted_value") - F.col("value")
    is_comparable = (
        all_not_null("sample_time") & is_finite("value") & is_finite("predicted_value")
    )
    return (
        readings.filter(is_comparable)
        .groupBy("predicted_model", utc_month("sample_time").alias("month_start"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            rmse("predicted_value").alias("rmse"),
        )
    )


def breach_agreement(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, recall and precision for forecast violations."""
    limit = F.col("current_limit")
    hits = F.col("hits")
    actual = rules.violates_limit(F.col("value"), limit)
    predicted = rules.violates_limit(F.col("predicted_value"), limit)
    return (
        rules.checked_readings(readings.filter(is_finite("predicted_value")), limits)
        .groupBy("predicted_model")
        .agg(
            F.count_if(actual & predicted).alias("hits"),
            F.count_if(actual & ~predicted).alias("misses"),
            F.count_if(~actual & predicted).alias("false_alarms"),
            F.count_if(~actual & ~predicted).alias("quiet"),
        )
        .withColumn("hit_rate", F.try_divide(hits, hits + F.col("misses")))
        .withColumn("alarm_precision", F.try_divide(hits, hits + F.col("false_alarms")))
    )
