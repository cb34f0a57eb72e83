"""Compliance reports on the frequency, location and duration of limit violations.

All reports evaluate a reading's value against the given limits instead of using its stored flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.numbers import null_if_not_finite, is_finite
from weirwatch.functions.regions import floor_to_grid_cell, grid_cell
from weirwatch.functions.text import ascii_lower, normalize_label, all_not_null
from weirwatch.functions.times import utc_month
from weirwatch.operators import rules
from weirwatch.operators.series import RunningAggregate, Series

LIMIT_UNIT = "mg/l"

# The equivalent of 1 mg/L in each unit. Micro may be written as the micro sign, Greek mu or u.
UNITS_PER_MG = {
    "g/l": 1e-3,
    "\u00b5g/l": 1e3,
    "\u03bcg/l": 1e3,
    "ug/l": 1e3,
    "ng/l": 1e6,
}

# The relative rank error of percentile_approx is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def is_limit_unit(unit: Column | str) -> Column:
    """Check whether ``unit`` equals ``LIMIT_UNIT``, ignoring ASCII case. Never returns null."""
    return ascii_lower(unit).eqNullSafe(LIMIT_UNIT)


def _severity_aggregates(*names: str) -> list[Column]:
    """Return aggregates over the ``severity`` column, selected by output column name."""
    level = rules.violation_level(F.col("severity"))
    aggregates = {
        "checked_count": F.count("severity"),
        "critical_count": F.count_if(level == "critical"),
        "warning_count": F.count_if(level == "warning"),
        "max_severity": F.max("severity"),
    }
    return [aggregates[name].alias(name) for name in names]


def determinand_breaches(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Aggregate violation counts and severity per determinand, including those without a limit."""
    severity = rules.severity(F.col("value"), F.col("current_limit"))
    return (
        rules.with_limits(readings, limits)
        .withColumn("severity", severity)
        .groupBy("determinand")
        .agg(
            F.count("*").alias("reading_count"),
            *_severity_aggregates("checked_count", "critical_count", "warning_count"),
            F.avg(null_if_not_finite("value")).alias("mean_value"),
            *_severity_aggregates("max_severity"),
        )
    )


def top_stations_by_violations(
    readings: DataFrame, limits: DataFrame, count: int = 10
) -> DataFrame:
    """Return the ``count`` stations with the most violations in each producer region."""
    metric_cols = ["checked_count", "critical_count", "max_severity"]
    stations = (
        rules.checked_readings(readings.filter(all_not_null("sampling_point")), limits)
        .groupBy("producer_region", "sampling_point")
        .agg(*_severity_aggregates(*metric_cols))
        .filter(F.col("critical_count") > 0)
    )
    rank_window = Window.partitionBy("producer_region").orderBy(
        F.desc("critical_count"), "sampling_point"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = stations.select(
        "producer_region", position, "sampling_point", *metric_cols
    )
    return ranked.filter(F.col("position") <= count)


def monthly_compliance(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute the fraction of compliant readings per producer region, month and determinand."""
    compliant_count = F.col("checked_count") - F.col("critical_count")
    return (
        rules.checked_readings(readings.filter(all_not_null("sample_time")), limits)
        .groupBy(
            "producer_region",
            utc_month("sample_time").alias("month_start"),
            "determinand",
        )
        .agg(*_severity_aggregates("checked_count", "critical_count", "warning_count"))
        .withColumn("compliance", compliant_count / F.col("checked_count"))
    )


def violations_by_grid_cell(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count stations, checked readings and violations per 10 km grid cell."""
    with_coordinates = readings.filter(all_not_null("easting", "northing"))
    metric_cols = ["checked_count", "critical_count", "max_severity"]
    return (
        rules.checked_readings(with_coordinates, limits)
        .groupBy(
            floor_to_grid_cell("easting").alias("east"),
            floor_to_grid_cell("northing").alias("north"),
        )
        .agg(
            F.count_distinct("sampling_point").alias("station_count"),
            *_severity_aggregates(*metric_cols),
        )
        .select(
            grid_cell("east", "north").alias("grid_cell"), "station_count", *metric_cols
        )
    )


def violation_episodes(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Group consecutive violations into episodes, per station and determinand.

    Uses gaps and islands: an episode's violations and the compliant reading that ends it all have
    the same count of preceding compliant readings, so that count identifies the episode.
    """
    series_keys = ["sampling_point", "determinand"]
    valid_readings = readings.filter(all_not_null("sampling_point", "sample_time"))
    checked = rules.checked_readings(valid_readings, limits).select(
        *series_keys, "sample_time", "id", "severity"
    )
    is_violation = F.col("severity") >= rules.CRITICAL_SEVERITY
    series = Series.cut(checked, series_keys, ["sample_time", "id"]).running(
        calm_before=RunningAggregate(F.sum, (~is_violation).cast("long"))
    )
    episodes = series.rows.groupBy(
        *series_keys, F.coalesce("calm_before", F.lit(0))
    ).agg(
        F.min(F.struct("sample_time", "id")).alias("first"),
        F.max(F.when(is_violation, F.col("sample_time"))).alias("end_time"),
        F.count_if(is_violation).alias("reading_count"),
        F.max("severity").alias("peak_severity"),
        F.bool_and(is_violation).alias("ongoing"),
    )
    return episodes.filter(F.col("reading_count") > 0).select(
        F.col("first.id").alias("first_id"),
        *series_keys,
        F.col("first.sample_time").alias("start_time"),
        "end_time",
        "reading_count",
        "peak_severity",
        "ongoing",
    )


def station_percentiles(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute the approximate p50 and p95 per station for each determinand that has a limit."""
    valid_readings = readings.filter(
        all_not_null("sampling_point") & is_finite("value")
    )
    percentiles = F.percentile_approx("value", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        rules.with_limits(valid_readings, limits, "inner")
        .groupBy("sampling_point", "determinand")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("current_limit").alias("limit_value"),
            percentiles[0].alias("p50_value"),
            percentiles[1].alias("p95_value"),
        )
    )


def count_verdict_changes(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count readings by determinand, legacy verdict and current verdict."""
    legacy_flag = rules.violates_legacy_limit(F.col("value"), F.col("legacy_limit"))
    current_flag = rules.violates_limit(F.col("value"), F.col("current_limit"))

    def to_verdict(flag: Column) -> Column:
        return F.when(flag, "violation").when(~flag, "ok").otherwise("unknown")

    return (
        rules.with_limits(readings, limits)
        .groupBy(
            "determinand",
            to_verdict(legacy_flag).alias("legacy_verdict"),
            to_verdict(current_flag).alias("current_verdict"),
        )
        .agg(F.count("*").alias("message_count"))
    )


def reevaluate_violations(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the stored flag as ``old_flag``, plus ``new_flag`` and ``severity`` based on ``limits``."""
    value = F.col("value")
    limit = F.col("current_limit")
    return rules.with_limits(readings, limits).withColumns(
        {
            "old_flag": F.col("violation"),
            "new_flag": rules.violates_limit(value, limit),
            "severity": rules.severity(value, limit),
        }
    )


def limit_coverage(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Report limit coverage per label and unit: exact matches, near matches and unit mismatches."""
    label_counts = readings.groupBy("determinand", "unit").agg(
        F.count("*").alias("reading_count")
    )
    exact_labels = limits.select("determinand", F.lit(True).alias("listed"))
    normalized_labels = limits.groupBy(
        normalize_label("determinand").alias("folded")
    ).agg(F.min("determinand").alias("spelling"))
    has_limit = all_not_null("listed")
    return (
        label_counts.withColumn("folded", normalize_label("determinand"))
        .join(exact_labels, "determinand", "left")
        .join(normalized_labels, "folded", "left")
        .select(
            "determinand",
            "unit",
            "reading_count",
            has_limit.alias("has_limit"),
            F.when(~has_limit, F.col("spelling")).alias("near_label"),
            (has_limit & ~is_limit_unit("unit")).alias("unit_suspect"),
        )
    )


def unit_conversion_impact(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count violations before and after converting other concentration units to mg/L."""
    factors = F.map_from_arrays(
        F.lit(list(UNITS_PER_MG)), F.lit(list(UNITS_PER_MG.values()))
    )
    units_per_mg = F.try_element_at(factors, ascii_lower("unit"))
    converted_flag = rules.violates_limit(
        F.col("value") / units_per_mg, F.col("current_limit")
    )
    return (
        rules.checked_readings(readings.filter(units_per_mg.isNotNull()), limits)
        .groupBy("determinand", "unit")
        .agg(
            *_severity_aggregates("checked_count", "critical_count"),
            F.count_if(converted_flag).alias("converted_critical_count"),
        )
    )
