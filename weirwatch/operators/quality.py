"""Data quality checks for missing values, duplicates, late arrivals and inconsistent coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import (
    GRID_EXTENT_METRES,
    is_finite,
    parse_coordinate,
    parse_number,
)
from weirwatch.functions.regions import producer_region
from weirwatch.functions.text import is_null_or_empty, all_not_null
from weirwatch.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, parse_time
from weirwatch.operators.geodesy import distance_km, shift_to_wgs84, with_lat_lon
from weirwatch.operators.series import RunningAggregate, Series

# Accuracy for percentile_approx; the relative rank error is 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 10_000

_GRID = ("easting", "northing")


def delivery_profile(records: DataFrame) -> DataFrame:
    """Count export records with missing or unparseable fields per producer region."""
    missing_time = is_null_or_empty("sample_date_time")
    missing_value = is_null_or_empty("result")
    checks = {
        "no_id": is_null_or_empty("source_id"),
        "no_station": is_null_or_empty("point_label")
        & is_null_or_empty("point_notation"),
        "no_time": missing_time,
        "bad_time": parse_time("sample_date_time").isNull() & ~missing_time,
        "no_value": missing_value,
        "bad_value": parse_number("result").isNull() & ~missing_value,
        "no_position": (
            parse_coordinate("easting") + parse_coordinate("northing")
        ).isNull(),
    }
    return (
        records.withColumns(
            {"producer_region": producer_region("point_notation"), **checks}
        )
        .groupBy("producer_region")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )


def find_duplicate_ids(messages: DataFrame) -> DataFrame:
    """Find ids received more than once and classify them as redelivered or corrected."""
    versions = messages.groupBy(*schemas.MEASUREMENT.names).agg(
        F.count("*").alias("copies"),
        F.min("msg_no").alias("first"),
        F.max("msg_no").alias("last"),
    )
    id_counts = versions.groupBy("id").agg(
        F.sum("copies").alias("message_count"),
        F.count("*").alias("version_count"),
        F.min("first").alias("first_msg_no"),
        F.max("last").alias("last_msg_no"),
    )
    duplicate_type = F.when(F.col("version_count") == 1, "redelivered").otherwise(
        "corrected"
    )
    return id_counts.filter(
        all_not_null("id") & (F.col("message_count") > 1)
    ).withColumn("kind", duplicate_type)


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute approximate sampling-to-arrival delay percentiles per producer region, in seconds."""
    delay = (
        F.unix_micros("received_at") - F.unix_micros("sample_time")
    ) / MICROS_PER_SECOND
    percentiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], DELAY_ACCURACY)
    return (
        messages.filter(all_not_null("sample_time"))
        .groupBy("producer_region")
        .agg(
            F.count("*").alias("message_count"),
            percentiles[0].alias("p50_delay"),
            percentiles[1].alias("p90_delay"),
            percentiles[2].alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def sampling_gaps(readings: DataFrame) -> DataFrame:
    """Compute the visit count, latest sample time and longest sampling gap per station.

    Ties are broken by the most recent gap. The gap is null for stations sampled only once.
    """
    visits = readings.select("sampling_point", "sample_time").dropna().distinct()
    series = Series.cut(visits, ["sampling_point"], ["sample_time"])
    gaps_df = series.running(
        gap_start=RunningAggregate(F.max, F.col("sample_time"))
    ).rows
    gap_hours = (
        F.unix_micros("sample_time") - F.unix_micros("gap_start")
    ) / MICROS_PER_HOUR
    longest_gap = F.max(F.struct(gap_hours.alias("hours"), "gap_start"))
    return gaps_df.groupBy("sampling_point").agg(
        F.count("*").alias("visit_count"),
        F.max("sample_time").alias("last_time"),
        longest_gap["hours"].alias("longest_gap_hours"),
        longest_gap["gap_start"].alias("longest_gap_start"),
    )


def position_offsets(readings: DataFrame) -> DataFrame:
    """Compute the distance in kilometres between stored positions and grid coordinates per station.

    Stations rarely move, so readings are aggregated by position before coordinates are converted.
    """
    in_bounds = [
        F.col(name).between(-GRID_EXTENT_METRES, GRID_EXTENT_METRES) for name in _GRID
    ]
    positions = (
        readings.filter(all_not_null("sampling_point") & in_bounds[0] & in_bounds[1])
        .filter(is_finite("latitude") & is_finite("longitude"))
        .withColumnsRenamed(
            {"latitude": "stored_latitude", "longitude": "stored_longitude"}
        )
        .groupBy("sampling_point", *_GRID, "stored_latitude", "stored_longitude")
        .count()
    )
    wgs84_df = shift_to_wgs84(with_lat_lon(positions, *map(F.col, _GRID)))
    offset_km = distance_km(
        ("latitude", "longitude"), ("stored_latitude", "stored_longitude")
    )
    return wgs84_df.groupBy("sampling_point").agg(
        F.sum("count").alias("reading_count"),
        (F.sum(offset_km * F.col("count")) / F.sum("count")).alias("mean_offset_km"),
        F.max(offset_km).alias("max_offset_km"),
    )
