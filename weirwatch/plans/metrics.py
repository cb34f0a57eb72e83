"""Hourly, daily and monthly metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirwatch.jobs.hourly import refresh_hourly_aggregates
from weirwatch.operators import metrics, quality
from weirwatch.operators.periods import find_period_start_messages
from weirwatch.plans.inputs import stream_through
from weirwatch.sources.folders import publish, create_scratch_folder
from weirwatch.sources.keyed_table import hourly_table
from weirwatch.sources.tables import read_table, replay_in_batches
from weirwatch.streaming.decoding import FromJsonFeed
from weirwatch.streaming.metrics import (
    ActiveStations,
    ClosingHourlyMetrics,
    HourlyMetrics,
    LiveAggregate,
    WatermarkedHourlyMetrics,
)

ALLOWED_DELAY = timedelta(hours=24)


def _run_and_read_table(job: LiveAggregate, data_dir: str) -> DataFrame:
    """Stream the enriched feed through a job and read its output table."""
    return stream_through(job, data_dir, "enriched_messages").table.read()


def hourly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics from the enriched feed, including all late messages."""
    return _run_and_read_table(
        HourlyMetrics(create_scratch_folder(spark, "hourly")), data_dir
    )


def hourly_metrics_cutoff_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics with a 24-hour lateness cutoff, counting late messages separately."""
    job = ClosingHourlyMetrics(
        create_scratch_folder(spark, "closing-hourly"), ALLOWED_DELAY
    )
    return _run_and_read_table(job, data_dir)


def hourly_metrics_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics with a 24-hour watermark over weekly batches of the JSON feed."""
    work_dir = create_scratch_folder(spark, "watermarked-hourly")
    messages = read_table(spark, data_dir, "enriched_payloads")
    weekly_stream = replay_in_batches(
        messages, find_period_start_messages(messages, "week", {}), work_dir / "replay"
    )
    job = WatermarkedHourlyMetrics(work_dir, ALLOWED_DELAY)
    FromJsonFeed(job).run(weekly_stream, work_dir / "progress")
    return job.table.read()


def active_stations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the enriched feed and estimate distinct station counts per producer region and day."""
    return _run_and_read_table(
        ActiveStations(create_scratch_folder(spark, "active-stations")), data_dir
    )


def hourly_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored readings' hourly table, apply pending writes and return changed windows."""
    stored_df = read_table(spark, data_dir, "stored_readings")
    table = hourly_table(create_scratch_folder(spark, "hourly-refresh"))
    return refresh_hourly_aggregates(
        stored_df, read_table(spark, data_dir, "pending_writes"), table
    )


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly, daily and monthly metrics for the stored readings, partitioned by grain."""
    rollup_df = metrics.rollup(read_table(spark, data_dir, "stored_readings"))
    return publish(rollup_df, create_scratch_folder(spark, "rollup"), "grain")


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per producer region, for tuning the allowed delay."""
    return quality.arrival_delays(read_table(spark, data_dir, "enriched_messages"))
