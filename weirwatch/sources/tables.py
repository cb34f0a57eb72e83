"""Batch reads and streaming replay of the input tables."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.sources.folders import Folder

TABLES = {
    "export_lines": schemas.EXPORT_LINE,
    "lab_rows": schemas.LAB_ROW,
    "raw_messages": schemas.MESSAGE,
    "enriched_messages": schemas.ENRICHED_MESSAGE,
    "enriched_payloads": schemas.MESSAGE,
    "stored_readings": schemas.STORED_READING,
    "pending_writes": schemas.PENDING_WRITE,
    "determinand_limits": schemas.LIMIT,
}

# Raw text tables cost far more to parse than to shuffle. Below SPLIT_BYTES per core there are too
# few input splits to use every core, so the table is repartitioned with at least TASK_BYTES per task.
UNPARSED_TABLES = ("export_lines", "raw_messages", "enriched_payloads")
SPLIT_BYTES = 16 << 20
TASK_BYTES = 128 << 10

# Session config key for the bytes of Parquet read per micro-batch during a replay.
BATCH_BYTES_KEY = "spark.weirwatch.replay.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 << 20


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return a table's location, ``<name>.parquet``, which may be a file or a directory."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    source = table_location(spark, data_dir, name)
    return _repartition_small_table(
        spark.read.schema(TABLES[name]).parquet(source.path), name, source
    )


def _repartition_small_table(df: DataFrame, name: str, source: Folder) -> DataFrame:
    """Repartition a small raw text table to increase parallelism. Large tables are not shuffled."""
    if name not in UNPARSED_TABLES:
        return df
    size_bytes = source.size()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // TASK_BYTES)
    if num_partitions < 2 or size_bytes >= cores * SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0])


def write_range_partitioned(
    df: DataFrame, folder: Folder, file_count: int
) -> list[Folder]:
    """Write ``df`` range-partitioned by its first column, and return the files in order."""
    df.repartitionByRange(file_count, df.columns[0]).write.parquet(folder.path)
    names = sorted(folder.names(), key=lambda name: (len(name), name))
    return _set_sequential_mtimes([folder / name for name in names])


def _set_sequential_mtimes(files: list[Folder]) -> list[Folder]:
    now = int(time.time())
    for age_seconds, file in enumerate(reversed(files)):
        file.set_modified(1000 * (now - age_seconds))
    return files


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: Folder,
    min_batches: int = 1,
) -> DataFrame:
    """Replay an input table as a stream, with micro-batches ordered by its first column.

    A table that fits in one micro-batch is read in place. A larger one is first copied to
    range-partitioned files under ``work_dir``, because the source files may be unordered.
    """
    source = table_location(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = int(
        spark.conf.get(BATCH_BYTES_KEY, str(cores * DEFAULT_BATCH_BYTES_PER_CORE))
    )
    size_bytes = source.size()
    num_batches = max(min_batches, math.ceil(size_bytes / batch_bytes))
    reader = spark.readStream.schema(TABLES[name])
    if num_batches == 1:
        # The file stream source requires a directory or a glob, so pass a single file as a glob.
        path = f"{source.path[:-1]}[t]" if source.is_file() else source.path
        return _repartition_small_table(reader.parquet(path), name, source)
    files_per_batch = min(cores, math.ceil(size_bytes / num_batches / TASK_BYTES))
    replay_dir = work_dir / f"replay-of-{name}"
    write_range_partitioned(
        read_table(spark, data_dir, name), replay_dir, num_batches * files_per_batch
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(replay_dir.path)


def replay_in_batches(
    df: DataFrame, batch_starts: Sequence[int], folder: Folder
) -> DataFrame:
    """Replay ``df`` as a stream whose micro-batches start exactly at the given first-column values.

    The file stream source reads a fixed number of files per trigger, so batches with fewer files
    are padded with empty ones.
    """
    reached_starts = F.filter(
        F.lit(list(batch_starts)).cast("array<long>"), lambda start: start <= df[0]
    )
    batched_df = df.withColumn("_batch", F.size(reached_starts)).hint(
        "rebalance", "_batch"
    )
    batched_df.write.partitionBy("_batch").parquet((folder / "rows").path)
    df.limit(0).write.parquet((folder / "empty").path)
    empty_file = folder / "empty" / (folder / "empty").names()[0]
    batches = [
        folder / "rows" / f"_batch={batch_id}"
        for batch_id in range(1, len(batch_starts) + 1)
    ]
    max_files = max((len(batch.names()) for batch in batches), default=1)
    files = []
    for batch in batches:
        parts = [batch / name for name in batch.names()]
        files += parts + [
            empty_file.copy_to(batch / f"empty-{n}.parquet")
            for n in range(len(parts), max_files)
        ]
    _set_sequential_mtimes(files)
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    return reader.option("maxFilesPerTrigger", max_files).parquet(
        (folder / "rows").path
    )
