"""Aggregate readings by UTC hour, day and month. The aggregates also work unchanged on streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.text import all_not_null
from weirwatch.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hour_start,
    utc_start_of_day,
    utc_date,
    utc_month,
)
from weirwatch.operators.execution import PersistFn, is_small
from weirwatch.operators.features import usable_readings
from weirwatch.operators.merge import before_and_after

GRAINS = ("hour", "day", "month")

# 2**14 registers give a standard error of 0.8%, and small counts are nearly exact.
STATION_SKETCH_BITS = 14

# Spark's watermark starts at the Unix epoch and would drop older rows, so event times are shifted
# forward by the number of days from year 1 to 1970.
_WATERMARK_CLOCK_LEAD = 719_163 * MICROS_PER_DAY


def _value_aggregates(value: Column | str) -> list[Column]:
    return [
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _with_hour_window(readings: DataFrame) -> DataFrame:
    return usable_readings(readings).withColumn(
        "window_start", hour_start("sample_time")
    )


def _aggregate_values(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("value").alias("reading_count"), *_value_aggregates("value")
    )


def hourly_metrics(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum per determinand and hour. Windows never close."""
    return _aggregate_values(_with_hour_window(readings), *schemas.HOURLY_KEY.names)


def is_future_dated(max_clock_skew: timedelta) -> Column:
    """Return whether a message's sample time is more than ``max_clock_skew`` after its arrival."""
    skew_micros = F.unix_micros("sample_time") - F.unix_micros("received_at")
    return skew_micros > max_clock_skew // timedelta(microseconds=1)


def watermarked_hourly_metrics(stream_df: DataFrame, delay: timedelta) -> DataFrame:
    """Like :func:`hourly_metrics`, but with a watermark to bound the streaming state.

    State is evicted for windows that end ``delay`` before the latest event time. The ``newest``
    column holds each window's maximum sample time, in microseconds.
    """
    sample_micros = F.unix_micros("sample_time")
    shifted_time = F.timestamp_micros(sample_micros + _WATERMARK_CLOCK_LEAD)
    shifted_df = usable_readings(stream_df).withColumn("clock", shifted_time)
    watermarked_df = shifted_df.withWatermark(
        "clock", f"{delay // timedelta(milliseconds=1)} milliseconds"
    )
    hourly_df = watermarked_df.groupBy("determinand", F.window("clock", "1 hour")).agg(
        F.count("*").alias("reading_count"),
        *_value_aggregates("value"),
        F.max(sample_micros).alias("newest"),
    )
    window_start = F.timestamp_micros(
        F.unix_micros("window.start") - _WATERMARK_CLOCK_LEAD
    )
    return hourly_df.withColumn("window_start", window_start).select(
        *schemas.HOURLY_METRICS.names, "newest"
    )


def is_window_open(max_event_micros: int, delay: timedelta) -> Column:
    """Return whether an hourly window ends after the watermark, ``max_event_micros - delay``."""
    return F.unix_micros(
        "window_start"
    ) + MICROS_PER_HOUR > max_event_micros - delay // timedelta(microseconds=1)


def is_late(allowed_lateness: timedelta) -> Column:
    """Return whether a message arrived more than ``allowed_lateness`` after its hour ended.

    Unlike a watermark, this depends only on the message itself, so it is deterministic on replay.
    """
    lateness_micros = (
        F.unix_micros("received_at")
        - F.unix_micros(hour_start("sample_time"))
        - MICROS_PER_HOUR
    )
    return lateness_micros > allowed_lateness // timedelta(microseconds=1)


def closing_hourly_metrics(
    messages: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Compute hourly metrics over on-time messages and count late messages separately."""
    late = is_late(allowed_lateness)
    return (
        _with_hour_window(messages)
        .groupBy(*schemas.HOURLY_KEY.names)
        .agg(
            F.count_if(~late).alias("reading_count"),
            F.count_if(late).alias("late_count"),
            *_value_aggregates(F.when(~late, F.col("value"))),
        )
    )


def rollup(readings: DataFrame) -> DataFrame:
    """Compute metrics at every grain in one scan, rolling hourly sums up into days and months."""
    hourly_df = (
        _with_hour_window(readings)
        .groupBy(*schemas.HOURLY_KEY.names)
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            *_value_aggregates("value"),
        )
    )
    hour = F.col("window_start")
    period_starts = (
        hour,
        utc_start_of_day(utc_date(hour)),
        utc_start_of_day(utc_month(hour)),
    )
    start_by_grain = F.map_from_arrays(F.lit(list(GRAINS)), F.array(*period_starts))
    return (
        hourly_df.select("*", F.explode(start_by_grain).alias("grain", "period_start"))
        .groupBy("grain", "determinand", "period_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("total") / F.sum("readings")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def recompute_changed_hours(
    target_df: DataFrame, writes: DataFrame, keep: PersistFn
) -> DataFrame:
    """Recompute metrics for each hour in which ``writes`` add, remove or update a reading.

    Hours left empty get a count of 0. If the affected hours are few enough to broadcast, other
    hours are filtered out before the aggregation. Otherwise they are filtered out afterwards,
    because shuffling readings by hour would send all rows of a skewed hour to one task.
    """
    columns = ["determinand", "sample_time", "value"]
    hourly_keys = schemas.HOURLY_KEY.names
    before_after_df = before_and_after(target_df, writes, columns)
    changes = keep(before_after_df.filter(~F.col("before").eqNullSafe(F.col("after"))))
    before_df = changes.select("before.*")
    after_df = changes.select("after.*")
    affected_hours = keep(
        _with_hour_window(before_df.union(after_df)).select(*hourly_keys).distinct()
    )
    if is_small(affected_hours):
        target_df = _with_hour_window(target_df).join(
            F.broadcast(affected_hours), hourly_keys, "left_semi"
        )
    unchanged_df = target_df.join(changes, "id", "left_anti").select(*columns)
    hourly_df = hourly_metrics(unchanged_df.union(after_df))
    return affected_hours.join(hourly_df, hourly_keys, "left").fillna(
        {"reading_count": 0}
    )


def active_stations(messages: DataFrame) -> DataFrame:
    """Count messages and approximate distinct stations per producer region and day."""
    valid_df = messages.filter(all_not_null("sample_time", "sampling_point"))
    # Hash the station name first, because the HLL sketch ignores empty strings.
    station_sketch = F.hll_sketch_agg(F.xxhash64("sampling_point"), STATION_SKETCH_BITS)
    return valid_df.groupBy(
        "producer_region", utc_date("sample_time").alias("sample_day")
    ).agg(
        F.count("*").alias("message_count"),
        F.hll_sketch_estimate(station_sketch).alias("station_count"),
    )
