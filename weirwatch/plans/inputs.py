"""Shared helpers for preparing query inputs."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators.features import is_target
from weirwatch.sources.folders import Folder
from weirwatch.sources.keyed_table import KeyedTable, readings_table
from weirwatch.sources.tables import read_table, replay_table, table_location
from weirwatch.streaming.decoding import FromJsonFeed
from weirwatch.streaming.job import StreamJob
from weirwatch.streaming.monitor import Monitor

Job = TypeVar("Job", bound=StreamJob | Monitor | FromJsonFeed)


def read_target_readings(
    spark: SparkSession, data_dir: str, table: str = "stored_readings"
) -> DataFrame:
    """Read a table's oxygen-demand readings that have a finite value and a sample time."""
    return read_table(spark, data_dir, table).filter(is_target())


def copy_stored_readings(work_dir: Folder, data_dir: str) -> KeyedTable:
    """Clone the stored readings into a new readings table under ``work_dir``."""
    source_location = table_location(work_dir.spark, data_dir, "stored_readings")
    return readings_table(work_dir / "readings").clone(source_location)


def stream_through(job: Job, data_dir: str, table: str, min_batches: int = 1) -> Job:
    """Replay a table as a stream into ``job``, and return the job once all rows are processed."""
    work_dir = job.output
    return job.run(
        replay_table(work_dir.spark, data_dir, table, work_dir, min_batches),
        work_dir / "progress",
    )
