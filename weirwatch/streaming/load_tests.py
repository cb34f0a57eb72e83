"""Load tests that measure raw feed throughput and per-message latency."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.times import epoch_seconds
from weirwatch.operators.payloads import with_parsed_json
from weirwatch.sources.folders import Folder, NumberedEntries
from weirwatch.sources.tables import write_range_partitioned
from weirwatch.streaming.job import Batch, StreamJob, await_all
from weirwatch.streaming.preprocess import Preprocess

# Maps each counter to the payload key that the throughput test parses for it.
PARSED_KEYS = {
    "with_id": "@id",
    "with_time": "sample.sampleDateTime",
    "with_determinand": "determinand.label",
    "with_result": "result",
}

RATE_PER_CORE = 2_500
MIN_RUN_SECONDS = 3
CHUNKS_PER_SECOND = 4


class Throughput(StreamJob):
    """Parses and counts raw messages. Counting the fields keeps Spark from pruning the parse."""

    name = "throughput"
    counters = ("total_records", *PARSED_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        schema = schemas.string_struct(PARSED_KEYS.values())
        not_null_flags = (
            F.col("fields")[key].isNotNull().alias(name)
            for name, key in PARSED_KEYS.items()
        )
        return with_parsed_json(stream, "fields", F.col("payload"), schema).select(
            *not_null_flags
        )

    def process(self, batch: Batch) -> None:
        start_time = time.monotonic()
        timing = batch.memory
        batch.count(
            batch.rows,
            total_records=True,
            **{name: F.col(name) for name in PARSED_KEYS},
        )
        seconds = time.monotonic() - start_time
        timing["batches"] = timing.get("batches", 0) + 1
        timing["seconds"] = timing.get("seconds", 0.0) + seconds
        timing["least"] = min(timing.get("least", seconds), seconds)
        timing["greatest"] = max(timing.get("greatest", seconds), seconds)

    def measure(
        self,
        stream: DataFrame,
        checkpoint_dir: Folder,
        seconds: float | None = None,
        interval: str | None = None,
    ) -> dict:
        """Run for ``seconds`` at the given trigger ``interval``, or else to the end of the feed.

        The results are written to ``throughput.json`` and returned. Each run needs its own folders.
        """
        if (
            self.reports.last_number() is not None
            or (self.output / "throughput.json").exists()
        ):
            raise ValueError(f"{self.output.path} already holds a measurement")
        start_time = time.monotonic()
        await_all(self.start(stream, checkpoint_dir, interval), seconds)
        duration = time.monotonic() - start_time
        last_report = self.report()
        record_count = last_report["totals"]["total_records"]
        timing = last_report["memory"]
        results = {
            "duration_seconds": duration,
            "records": record_count,
            "batches": timing.get("batches", 0),
            "records_per_second": record_count / duration,
            "mean_batch_seconds": (
                timing["seconds"] / timing["batches"] if timing else None
            ),
            "least_batch_seconds": timing.get("least"),
            "greatest_batch_seconds": timing.get("greatest"),
        }
        (self.output / "throughput.json").write_json(results)
        return results


def summarize_latency(job: Preprocess) -> DataFrame:
    """Summarize latency, in seconds from ``received_at`` to batch completion, over all batches.

    Quarantined messages are included. The job's feed must be folder-based.
    """
    report_schema = schemas.record(batch=schemas.LONG, finished_at=schemas.DOUBLE)
    reports = job.output.spark.read.schema(report_schema).json(
        job.reports.folder.create().path
    )
    batch_id = F.regexp_extract("_metadata.file_path", r".*/batch-(\d+)/", 1).cast(
        "long"
    )
    output_paths = [
        job.feed.folder.create().path,
        job.dead_letters.folder.create().path,
    ]
    reader = job.output.spark.read.schema(schemas.MESSAGE_METADATA).option(
        "recursiveFileLookup", "true"
    )
    messages = reader.parquet(*output_paths).select(
        "received_at", batch_id.alias("batch")
    )
    latency = F.col("finished_at") - epoch_seconds("received_at")
    percentiles = F.percentile_approx(latency, [0.5, 0.95, 0.99])
    return messages.join(reports, "batch").agg(
        F.count("*").alias("message_count"),
        F.coalesce(F.max("batch") + 1, F.lit(0)).alias("batch_count"),
        F.min(latency).alias("min_seconds"),
        F.avg(latency).alias("mean_seconds"),
        percentiles[0].alias("p50_seconds"),
        percentiles[1].alias("p95_seconds"),
        percentiles[2].alias("p99_seconds"),
        F.max(latency).alias("max_seconds"),
    )


def measure_latency(
    messages: DataFrame, work_dir: Folder, rate: float | None = None
) -> DataFrame:
    """Replay ``messages`` through preprocessing at ``rate`` per second and measure their latency.

    The default rate scales with the number of cores, but is capped so that a small input still
    runs for a few seconds. Chunks are released on schedule however far the stage lags, so a
    backlog shows up as latency.
    """
    count = max(1, messages.count())
    cores = work_dir.spark.sparkContext.defaultParallelism
    rate = float(rate or min(cores * RATE_PER_CORE, count / MIN_RUN_SECONDS))
    seconds = count / rate
    chunks = write_range_partitioned(
        messages, work_dir / "waiting", math.ceil(seconds * CHUNKS_PER_SECOND)
    )
    feed = NumberedEntries((work_dir / "raw").create(), "portion")
    stream = work_dir.spark.readStream.schema(schemas.MESSAGE).parquet(feed.folder.path)
    timestamped = stream.withColumn(
        "received_at", F.col("_metadata.file_modification_time")
    )
    job = Preprocess(work_dir / "output")
    (query,) = job.start(timestamped, work_dir / "progress", "0 seconds")
    try:
        start_time = time.monotonic()
        for index, chunk in enumerate(chunks):
            time.sleep(
                max(0.0, start_time + seconds * index / len(chunks) - time.monotonic())
            )
            chunk.set_modified(int(time.time() * 1000))
            chunk.move_to(feed[index])
        query.processAllAvailable()
    finally:
        query.stop()
    return summarize_latency(job).withColumn("offered_per_second", F.lit(rate))
