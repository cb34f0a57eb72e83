"""Evaluate readings against regulatory limits.

Labels are matched exactly and units are not converted, so a value in micrograms per litre is
compared directly with a limit in mg/L. Use :func:`weirwatch.operators.compliance.limit_coverage`
to see where this affects results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import is_finite
from weirwatch.operators.execution import broadcast_if_small

# Inclusive warning and critical thresholds, as fractions of the limit.
WARNING_SEVERITY = 0.8
CRITICAL_SEVERITY = 1.0


def severity(value: Column, limit: Column) -> Column:
    """Return ``value / limit``, or null unless the value is finite and the limit is positive."""
    return F.when(is_finite(value) & (limit > 0), value / limit)


def violation_level(severity_ratio: Column) -> Column:
    """Classify a severity as ``critical``, ``warning`` or ``none``. Null maps to ``none``."""
    return (
        F.when(severity_ratio >= CRITICAL_SEVERITY, "critical")
        .when(severity_ratio >= WARNING_SEVERITY, "warning")
        .otherwise("none")
    )


def violates_limit(value: Column, limit: Column) -> Column:
    """Return whether the value meets or exceeds the limit (current rule); false with no limit."""
    return F.coalesce(severity(value, limit) >= CRITICAL_SEVERITY, F.lit(False))


def violates_legacy_limit(value: Column, limit: Column) -> Column:
    """Return whether the value strictly exceeds the limit (legacy rule).

    The result is null if there is no limit or no finite value.
    """
    exceeds_limit = F.coalesce(severity(value, limit) > CRITICAL_SEVERITY, F.lit(False))
    return F.when(is_finite(value) & limit.isNotNull(), exceeds_limit)


def with_limits(readings: DataFrame, limits: DataFrame, how: str = "left") -> DataFrame:
    """Add ``current_limit`` and ``legacy_limit`` by joining on an exact ``determinand`` match."""
    return readings.join(broadcast_if_small(limits), "determinand", how)


def evaluate_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Evaluate readings against the current limits.

    Adds ``limit_value``, ``severity``, ``violation_level``, ``is_violation`` and the
    ``violations`` detail map.
    """
    value = F.col("value")
    limit = F.col("current_limit")
    level = violation_level(severity(value, limit))
    return _with_violation_columns(
        with_limits(readings, limits), limit, violates_limit(value, limit), level
    )


def evaluate_legacy_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Like :func:`evaluate_limits`, using the legacy rules, which have fewer limits and no levels."""
    value = F.col("value")
    limit = F.col("legacy_limit")
    level = F.lit(None).cast("string")
    return _with_violation_columns(
        with_limits(readings, limits), limit, violates_legacy_limit(value, limit), level
    )


def _with_violation_columns(
    readings: DataFrame, limit: Column, is_violation: Column, level: Column
) -> DataFrame:
    evaluated_df = readings.withColumns(
        {
            "limit_value": F.when(is_finite("value"), limit),
            "severity": severity(F.col("value"), limit),
            "violation_level": level,
            "is_violation": is_violation,
        }
    )
    detail = F.struct(
        "value",
        F.col("limit_value").alias("limit"),
        "severity",
        "is_violation",
        F.col("violation_level").alias("level"),
    )
    violations_map = F.when(
        F.col("limit_value") != 0, F.create_map("determinand", detail)
    )
    return evaluated_df.withColumn("violations", violations_map).drop(
        "current_limit", "legacy_limit"
    )


def checked_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Filter to readings with a finite value and a positive current limit, and add ``severity``."""
    limit = F.col("current_limit")
    joined_df = with_limits(
        readings.filter(is_finite("value")), limits.filter(limit > 0), "inner"
    )
    return joined_df.withColumn("severity", F.try_divide("value", limit))
