"""Regulatory limit checks and compliance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.jobs.readings import recheck_flags
from weirwatch.operators import compliance, rules
from weirwatch.operators.events import decode_violations
from weirwatch.operators.execution import checkpointed
from weirwatch.plans.inputs import copy_stored_readings, stream_through
from weirwatch.sources.folders import create_scratch_folder
from weirwatch.sources.tables import read_table
from weirwatch.streaming.decoding import FromJsonFeed
from weirwatch.streaming.metrics import StationStatus
from weirwatch.streaming.violations import RuleCounters, Violations


def _read_with_limits(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), read_table(
        spark, data_dir, "determinand_limits"
    )


def limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each enriched message against the current limits and add a violation detail map."""
    return rules.evaluate_limits(
        *_read_with_limits(spark, data_dir, "enriched_messages")
    ).select(
        "msg_no",
        "limit_value",
        "severity",
        "violation_level",
        "is_violation",
        "violations",
    )


def limit_check_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each enriched message against the legacy rules."""
    evaluated_df = rules.evaluate_legacy_limits(
        *_read_with_limits(spark, data_dir, "enriched_messages")
    )
    return evaluated_df.select(
        "msg_no", "limit_value", "severity", F.col("is_violation").alias("violation")
    )


def violation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched feed through the rule stage and decode the published events.

    The rule results are merged into a copy of the stored readings.
    """
    work_dir = create_scratch_folder(spark, "violations")
    table = copy_stored_readings(work_dir, data_dir)
    job = Violations(work_dir, read_table(spark, data_dir, "determinand_limits"), table)
    stream_through(job, data_dir, "enriched_messages")
    return decode_violations(job.feed.read()).drop("received_at", "msg_key")


def violation_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings after merging in the JSON feed's violation flags and details."""
    work_dir = create_scratch_folder(spark, "violation-table")
    table = copy_stored_readings(work_dir, data_dir)
    job = Violations(work_dir, read_table(spark, data_dir, "determinand_limits"), table)
    stream_through(FromJsonFeed(job), data_dir, "enriched_payloads")
    violation_columns = ("violation", "violations")
    prediction_columns = schemas.PREDICTION.names
    merged_df = table.read(keep=checkpointed)
    return merged_df.select(
        *schemas.READING.names, *violation_columns, *prediction_columns, "inserted_at"
    )


def rule_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched feed and return the final rule and forecast stage counters."""
    work_dir = create_scratch_folder(spark, "rule-counters")
    job = RuleCounters(work_dir, read_table(spark, data_dir, "determinand_limits"))
    return stream_through(job, data_dir, "enriched_messages").totals()


def station_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched feed and return each station's latest values and violation levels."""
    work_dir = create_scratch_folder(spark, "station-status")
    job = StationStatus(work_dir, read_table(spark, data_dir, "determinand_limits"))
    stream_through(job, data_dir, "enriched_messages")
    return job.table.read()


def determinand_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise violation counts and severity per determinand over the stored readings."""
    return compliance.determinand_breaches(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def station_breach_ranking(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` stations with the most violations in each producer region."""
    return compliance.top_stations_by_violations(
        *_read_with_limits(spark, data_dir, "stored_readings"), count
    )


def region_monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compliance rate per producer region, month and determinand."""
    return compliance.monthly_compliance(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def grid_cell_breach_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate limit violations by 10 km grid cell."""
    return compliance.violations_by_grid_cell(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive violations at a station into episodes, with length and peak severity."""
    return compliance.violation_episodes(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 95th percentile and limit per station and regulated determinand."""
    return compliance.station_percentiles(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def rule_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by their verdicts under the legacy and current rules."""
    return compliance.count_verdict_changes(
        *_read_with_limits(spark, data_dir, "enriched_messages")
    )


def stored_flag_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored readings with flags recomputed from current limits; return the changes."""
    work_dir = create_scratch_folder(spark, "recheck")
    return recheck_flags(
        *_read_with_limits(spark, data_dir, "stored_readings"), work_dir
    )


def limit_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit readings for determinand labels with no matching limit and for unit mismatches."""
    return compliance.limit_coverage(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )


def unit_conversion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that would remain after converting ug/L and similar units to mg/L."""
    return compliance.unit_conversion_impact(
        *_read_with_limits(spark, data_dir, "stored_readings")
    )
