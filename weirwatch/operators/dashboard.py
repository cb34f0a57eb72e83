"""Dashboard panel queries. Time bounds are inclusive, and naive datetimes are treated as UTC."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import null_if_not_finite
from weirwatch.functions.times import timestamp_literal, utc_month
from weirwatch.operators.features import TARGET

# Inclusive lower threshold for each colour, highest first. Anything lower is green.
SERIES_BANDS = {"red": 20, "yellow": 15}
MEAN_BANDS = {"red": 20, "yellow": 10}
VIOLATION_BANDS = {"red": 1}


def band(col_name: str, bands: Mapping[str, float]) -> Column:
    """Map a numeric column to its colour band, preserving nulls."""
    cases = (
        F.when(F.col(col_name) >= threshold, colour)
        for colour, threshold in bands.items()
    )
    return F.coalesce(*cases, F.when(F.col(col_name).isNotNull(), "green")).alias(
        "band"
    )


def _filter_time_range(
    readings: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter readings to the time range, with partition pruning for tables partitioned by month."""
    time = F.col("sample_time")
    month = F.col("sample_month")
    is_partitioned = "sample_month" in readings.columns
    for compare, bound in ((operator.ge, start), (operator.le, end)):
        if bound:
            readings = readings.filter(compare(time, timestamp_literal(bound)))
        if bound and is_partitioned:
            readings = readings.filter(
                compare(month, utc_month(timestamp_literal(bound)))
            )
    return readings


def _top_n(df: DataFrame, count: int, *order_by: Column) -> DataFrame:
    """Return the top ``count`` rows with their ``position``, applying the limit before the window."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(count).select(position, "*")


def value_series(
    readings: DataFrame,
    start: datetime,
    end: datetime | None = None,
    determinand: str = TARGET,
) -> DataFrame:
    """Return one determinand's readings in time order, each with its colour band."""
    return _series_points(readings, start, end, determinand).orderBy(
        "sample_time", "id"
    )


def _series_points(
    readings: DataFrame, start: datetime, end: datetime | None, determinand: str
) -> DataFrame:
    points = _filter_time_range(readings, start, end).filter(
        F.col("determinand") == determinand
    )
    values = points.select(
        "id", "sample_time", null_if_not_finite("value").alias("value")
    )
    return values.select("*", band("value", SERIES_BANDS))


def series_legends(
    readings: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Compute the count, sum, mean, maximum and last value of each determinand's series."""
    value = F.col("value")
    latest_point = F.max(
        F.when(value.isNotNull(), F.struct("sample_time", "id", "value"))
    )
    return (
        _filter_time_range(readings, start, end)
        .withColumn("value", null_if_not_finite(value))
        .groupBy("determinand")
        .agg(
            F.count("*").alias("point_count"),
            F.count(value).alias("value_count"),
            F.sum(value).alias("sum_value"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
            latest_point["value"].alias("last_value"),
        )
    )


def violation_count(
    readings: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Count the readings whose stored ``violation`` flag is set, and add the colour band."""
    violations = _filter_time_range(readings, start, end).filter("violation")
    count_df = violations.agg(F.count("*").alias("violation_count"))
    return count_df.select("*", band("violation_count", VIOLATION_BANDS))


def record_count(
    readings: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Count the readings in the time range."""
    return _filter_time_range(readings, start, end).agg(
        F.count("*").alias("record_count")
    )


def hourly_series(
    hourly_stats: DataFrame, start: datetime, determinand: str = TARGET
) -> DataFrame:
    """Return one determinand's hourly aggregates for windows that begin at or after ``start``."""
    predicate = (F.col("determinand") == determinand) & (
        F.col("window_start") >= timestamp_literal(start)
    )
    points = hourly_stats.filter(predicate).select(
        "window_start", "avg_value", "min_value", "max_value"
    )
    return points.orderBy("window_start")


def top_determinands(
    readings: DataFrame, start: datetime, end: datetime | None = None, count: int = 10
) -> DataFrame:
    """Return the determinands with the highest mean value. Null means sort first."""
    mean = F.avg(null_if_not_finite("value")).alias("avg_value")
    means = _filter_time_range(readings, start, end).groupBy("determinand").agg(mean)
    top = _top_n(
        means, count, F.desc_nulls_first("avg_value"), F.asc_nulls_last("determinand")
    )
    return top.select("*", band("avg_value", MEAN_BANDS))


def recent_records(
    readings: DataFrame, start: datetime, end: datetime | None = None, count: int = 50
) -> DataFrame:
    """Return the latest readings with their forecasts, formatting ``violation`` as YES or NO."""
    formatted = _filter_time_range(readings, start, end).select(
        "id",
        "sample_time",
        "sampling_point",
        "determinand",
        "value",
        "predicted_value",
        "predicted_model",
        F.when(F.col("violation"), "YES").otherwise("NO").alias("violation"),
    )
    return _top_n(formatted, count, F.desc("sample_time"), F.asc("id"))


def totals(readings: DataFrame, start: datetime) -> DataFrame:
    """Return the record and violation counts in a single row."""
    return _filter_time_range(readings, start).agg(
        F.count("*").alias("record_count"),
        F.count_if("violation").alias("violation_count"),
    )


def readings_panels(
    readings: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Union the five readings panels into one table. ``end`` applies only to the series panel."""
    panels = {
        "dash_target_series": _series_points(readings, start, end, TARGET),
        "dash_violation_count": violation_count(readings, start),
        "dash_record_count": record_count(readings, start),
        "dash_top_determinands": top_determinands(readings, start),
        "dash_recent_records": recent_records(readings, start),
    }
    panel_dfs = (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )
    return combined.select(*schemas.PANEL_ROW.names)
