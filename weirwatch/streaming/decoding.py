"""Decode the enriched JSON feed, recording invalid messages as dead letters instead of failing."""

from __future__ import annotations

from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch import schemas
from weirwatch.operators.events import decode_readings, decode_and_validate_readings
from weirwatch.sources.feeds import Stream
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.streaming.job import Batch, StreamJob, await_all

ERROR_REASONS = ("empty", "malformed", "not_object", "bad_field")


def _reason_counters() -> dict[str, Column]:
    return {reason: F.col("reason") == reason for reason in ERROR_REASONS}


class DecodeErrorQuarantine(StreamJob):
    """Counts invalid enriched messages and dead-letters each with its error reason and payload."""

    name = "faults"
    counters = ("read", *ERROR_REASONS)

    def __init__(self, output: Folder):
        super().__init__(output)
        schema = schemas.record(schemas.MESSAGE_METADATA, schemas.DECODE_ERROR)
        self.dead_letters = BatchLog(output / "dead_letters", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_and_validate_readings(stream)

    def process(self, batch: Batch) -> None:
        invalid_df = batch.sift(
            F.col("reason").isNotNull(), "read", **_reason_counters()
        )
        self.dead_letters.append(invalid_df, batch.number)


class Decode(DecodeErrorQuarantine):
    """Extends :class:`DecodeErrorQuarantine` to also write every message as a typed row."""

    name = "decode"

    def __init__(self, output: Folder):
        super().__init__(output)
        schema = schemas.record(schemas.ENRICHED_MESSAGE, schemas.DECODE_ERROR)
        self.readings = BatchLog(output / "decoded", schema)

    def process(self, batch: Batch) -> None:
        decoded_df = self.readings.append(batch.rows, batch.number)
        batch.count(decoded_df, read=True, **_reason_counters())
        self.dead_letters.append(
            decoded_df.filter(F.col("reason").isNotNull()), batch.number
        )


class _WithErrorQuarantine(StreamJob):
    """Runs a job that only adds columns in the same query as its :class:`DecodeErrorQuarantine`.

    Each batch is parsed and cached once. The query uses the wrapped job's name, so progress and
    reports are recorded under that job.
    """

    def __init__(self, job: StreamJob, quarantine: DecodeErrorQuarantine):
        self.name, self.counters = job.name, job.counters
        super().__init__(job.output)
        self.job, self.faults = job, quarantine

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.job.transform(decode_and_validate_readings(stream, marked=True))

    def process(self, batch: Batch) -> None:
        messages_df = batch.keep(batch.rows)
        quarantine_input_df = messages_df.select(*self.faults.dead_letters.schema.names)
        self.faults._run_batch(quarantine_input_df, batch.number)
        readings_df = decode_readings(messages_df)

        def persist(df: DataFrame) -> DataFrame:
            return df if df is readings_df else batch.keep(df)

        self.job.process(replace(batch, rows=readings_df, keep=persist))


class FromJsonFeed:
    """Adapts a job that expects typed readings to the enriched JSON feed.

    The job receives every message that is a JSON object, with unparseable fields set to null.
    :class:`DecodeErrorQuarantine` records the errors under ``faults/<job name>`` in the job's
    output. The two share one query if the job only adds columns, unless the run was originally
    started with separate queries.
    """

    def __init__(self, job: StreamJob):
        self.job, self.output = job, job.output
        self.faults = DecodeErrorQuarantine(job.output / "faults" / job.name)

    def start(
        self, stream: Stream, progress: Folder, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job and quarantine. Without ``interval``, they stop once caught up."""
        job = self.job
        quarantine_progress = progress / f"{self.job.name}_feed"
        if (
            not (quarantine_progress.exists() or job.companions)
            and job.only_adds_columns()
        ):
            return _WithErrorQuarantine(job, self.faults).start(
                stream, progress, interval
            )
        queries = job.start(stream.transform(decode_readings), progress, interval)
        return queries + self.faults.start(stream, quarantine_progress, interval)

    def run(self, stream: Stream, progress: Folder) -> Self:
        """Process all currently available messages, then stop."""
        await_all(self.start(stream, progress))
        return self
