"""Dashboard panel queries and their default time ranges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import dashboard, metrics
from weirwatch.plans.inputs import copy_stored_readings, stream_through
from weirwatch.sources.folders import create_scratch_folder
from weirwatch.sources.keyed_table import hourly_table, readings_table
from weirwatch.sources.tables import read_table
from weirwatch.streaming.upsert import LivePanels, LiveTotals

START = datetime(2025, 1, 1)
END = datetime(2025, 3, 31, 12)
HOURLY_START = datetime(2025, 7, 15, 9, 30)
LIVE_START = datetime(2025, 6, 24)
LIVE_END = datetime(2025, 7, 8)


def dash_target_series(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return oxygen demand readings in a time range, each with its colour band."""
    return dashboard.value_series(
        read_table(spark, data_dir, "stored_readings"), start, end
    )


def dash_series_reducers(
    spark: SparkSession, data_dir: str, start: datetime = START, end: datetime = END
) -> DataFrame:
    """Return the legend's summary statistics for each determinand in a time range."""
    return dashboard.series_legends(
        read_table(spark, data_dir, "stored_readings"), start, end
    )


def dash_violation_count(
    spark: SparkSession, data_dir: str, start: datetime = START
) -> DataFrame:
    """Return the number of violations since ``start``, with its colour band."""
    return dashboard.violation_count(
        read_table(spark, data_dir, "stored_readings"), start
    )


def dash_record_count(
    spark: SparkSession, data_dir: str, start: datetime = START
) -> DataFrame:
    """Return the number of readings since ``start``."""
    return dashboard.record_count(read_table(spark, data_dir, "stored_readings"), start)


def dash_hourly_series(
    spark: SparkSession, data_dir: str, start: datetime = HOURLY_START
) -> DataFrame:
    """Write the hourly metrics table and return its oxygen demand series since ``start``."""
    hourly_df = metrics.hourly_metrics(read_table(spark, data_dir, "enriched_messages"))
    table = hourly_table(create_scratch_folder(spark, "hourly")).create(hourly_df)
    return dashboard.hourly_series(table.read(), start)


def dash_top_determinands(
    spark: SparkSession, data_dir: str, start: datetime = START
) -> DataFrame:
    """Return the top 10 determinands by mean value since ``start``, with their colour bands."""
    return dashboard.top_determinands(
        read_table(spark, data_dir, "stored_readings"), start
    )


def dash_recent_records(
    spark: SparkSession, data_dir: str, start: datetime = START
) -> DataFrame:
    """Return the latest 50 readings since ``start``, with their stored forecasts."""
    return dashboard.recent_records(
        read_table(spark, data_dir, "stored_readings"), start
    )


def dash_live_totals_stream(
    spark: SparkSession, data_dir: str, start: datetime = START
) -> DataFrame:
    """Maintain record and violation counts during streaming upserts and return the totals."""
    work_dir = create_scratch_folder(spark, "live-totals")
    table = copy_stored_readings(work_dir, data_dir)
    job = LiveTotals(work_dir, table, start)
    stream_through(job, data_dir, "pending_writes")
    return job.totals().select("record_count", "violation_count")


def dash_live_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    start: datetime = LIVE_START,
    end: datetime = LIVE_END,
) -> DataFrame:
    """Refresh the five readings panels during streaming upserts and return the last snapshot."""
    work_dir = create_scratch_folder(spark, "live-panels")
    table = readings_table(work_dir / "readings").create(
        read_table(spark, data_dir, "stored_readings")
    )
    return stream_through(
        LivePanels(work_dir, table, start, end), data_dir, "pending_writes"
    ).latest()
