"""End-to-end runs of the current and legacy monitors, and load tests of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirwatch.plans.inputs import stream_through
from weirwatch.sources.folders import create_scratch_folder
from weirwatch.sources.tables import read_table, replay_table, table_location
from weirwatch.streaming.legacy import LegacyMonitor, Retraining
from weirwatch.streaming.load_tests import Throughput, measure_latency
from weirwatch.streaming.monitor import Monitor

THROUGHPUT_BATCHES = 4


def monitor_end_to_end_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed through all three stages and return the resulting readings table."""
    work_dir = create_scratch_folder(spark, "monitor")
    monitor = Monitor(work_dir, read_table(spark, data_dir, "determinand_limits"))
    stream_through(monitor, data_dir, "raw_messages")
    return monitor.table.read().drop("raw_data", "violations")


def legacy_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed through the legacy single-pass monitor and return its output table."""
    work_dir = create_scratch_folder(spark, "legacy-monitor")
    monitor = LegacyMonitor(work_dir, read_table(spark, data_dir, "determinand_limits"))
    stream_through(monitor, data_dir, "raw_messages")
    excluded_columns = (
        "easting",
        "northing",
        "producer_region",
        "raw_data",
        "inserted_at",
        "violations",
    )
    return monitor.table.read().drop(*excluded_columns)


def legacy_retrain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy monitor seeded with the stored readings, retraining its random forest monthly.

    Returns each forecast with the previous value and the training run it was based on.
    """
    work_dir = create_scratch_folder(spark, "legacy-retraining")
    limits = read_table(spark, data_dir, "determinand_limits")
    monitor = LegacyMonitor(work_dir, limits, retraining=Retraining(at_gate=False))
    monitor.table.clone(table_location(spark, data_dir, "stored_readings"))
    return stream_through(monitor, data_dir, "raw_messages").forecasts.read()


def stream_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed in micro-batches, write timings to a report file and return the counts."""
    work_dir = create_scratch_folder(spark, "throughput")
    job = Throughput(work_dir)
    stream = replay_table(spark, data_dir, "raw_messages", work_dir, THROUGHPUT_BATCHES)
    job.measure(stream, work_dir / "progress")
    return job.totals()


def stream_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message latency from the raw feed to the enriched output under a steady load."""
    messages = read_table(spark, data_dir, "raw_messages")
    return measure_latency(messages, create_scratch_folder(spark, "latency"))
