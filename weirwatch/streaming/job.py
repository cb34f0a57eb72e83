"""Base class for streaming jobs: query startup, counters and checkpoint recovery.

Spark replays a micro-batch that was interrupted. To keep writes idempotent, every output is
committed under the batch ID and skipped if it already exists. The batch report is committed last.
It holds the running totals and any small state, so those are also updated exactly once.
"""

from __future__ import annotations

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirwatch import schemas
from weirwatch.operators.execution import PersistFn, caching, run_concurrently
from weirwatch.sources.feeds import BatchedStream, Stream
from weirwatch.sources.folders import Folder, NumberedEntries

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch, with the previous batch's ``totals`` and small JSON state (``memory``)."""

    rows: DataFrame
    writer: str
    number: int
    keep: PersistFn
    totals: dict[str, int]
    memory: dict

    @property
    def origin(self) -> tuple[str, int]:
        """The idempotency key of this batch in a feed or table with multiple writers."""
        return self.writer, self.number

    def add(self, counts: Mapping[str, int]) -> None:
        """Add ``counts`` to the running totals."""
        for name, count in counts.items():
            self.totals[name] += count

    def count(self, rows: DataFrame, **conditions: Column | bool) -> dict[str, int]:
        """Count the rows matching each condition in one pass and add the counts to the totals."""
        count_exprs = (
            F.count_if(F.lit(cond)).alias(name) for name, cond in conditions.items()
        )
        counts = rows.agg(*count_exprs).first().asDict()
        self.add(counts)
        return counts

    def sift(
        self, predicate: Column, counter: str, **conditions: Column | bool
    ) -> DataFrame:
        """Filter by ``predicate``, then cache and :meth:`count` the matching rows.

        The same pass adds the unfiltered row count to ``counter``.
        """
        observation = Observation()
        df = self.keep(
            self.rows.observe(observation, F.count("*").alias(counter)).filter(
                predicate
            )
        )
        self.count(df, **conditions)
        self.add(observation.get)
        return df

    def write(self, *writes: Callable[[], object]) -> None:
        """Run independent writes concurrently."""
        run_concurrently(self.rows.sparkSession, *writes)


class StreamJob(ABC):
    """A streaming query that writes its outputs and a per-batch report to ``output``.

    ``companions`` are additional jobs that run concurrently on the same stream.
    """

    name: str
    companions: Sequence[StreamJob] = ()
    counters: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, output: Folder):
        self.output = output
        self.reports = NumberedEntries(output / "reports" / self.name, "batch")
        self._load: Callable[[DataFrame, dict], DataFrame] = lambda rows, state: rows

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    def only_adds_columns(self) -> bool:
        """Return whether :meth:`transform` emits each row exactly once, with all its columns."""
        return False

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write the outputs of one micro-batch of the transformed stream."""

    def start(
        self, stream: Stream, progress: Folder, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job. Without a trigger ``interval``, it stops once caught up."""
        checkpoint = progress / self.name
        self._check_pairing(checkpoint)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        source = stream.transform(self.transform)
        if isinstance(source, BatchedStream):
            source, self._load = source.trigger, source.load
        writer = source.writeStream.outputMode(self.output_mode).trigger(**trigger)
        queries = [
            writer.foreachBatch(self._run_batch).start(
                checkpointLocation=checkpoint.path
            )
        ]
        for job in self.companions:
            queries += job.start(stream, progress, interval)
        return queries

    def run(self, stream: Stream, progress: Folder) -> Self:
        """Process all currently available data, then stop."""
        await_all(self.start(stream, progress))
        return self

    def report(self, batch: int | None = None) -> dict:
        """Return a batch's report (the latest by default), or zero totals before any batch."""
        batch = self.reports.last_number() if batch is None else batch
        if batch is None or batch < 0:
            return {"totals": dict.fromkeys(self.counters, 0), "memory": {}}
        return self.reports[batch].read_json()

    def totals(self) -> DataFrame:
        """Return the last committed running totals as a single-row DataFrame."""
        spark = self.output.spark
        last_batch_id = self.reports.last_number()
        totals_schema = schemas.record(**dict.fromkeys(self.counters, schemas.LONG))
        if last_batch_id is None:
            return spark.createDataFrame([[0] * len(totals_schema)], totals_schema)
        reader = spark.read.schema(schemas.record(totals=totals_schema))
        return reader.json(self.reports[last_batch_id].path).select("totals.*")

    def settled(self, batch: Batch, compute: Callable[[], dict]) -> dict:
        """Persist and return the result of ``compute``, so a replayed batch gets the same value."""
        result_file = NumberedEntries(self.output / "settled" / self.name, "batch")[
            batch.number
        ]
        if not result_file.exists():
            result_file.write_json(compute())
        return result_file.read_json()

    @cached_property
    def _writer_name(self) -> str:
        """A writer ID that is stable across restarts and unique to this run of the job."""
        writer_file = self.reports.folder / "_writer"
        writer_file.write_json({"name": f"{self.name}-{uuid.uuid4().hex[:12]}"})
        return writer_file.read_json()["name"]

    def _check_pairing(self, checkpoint: Folder) -> None:
        """Raise if there are reports without a checkpoint, or checkpoint commits without reports.

        Batch IDs are only meaningful for the checkpoint that assigned them.
        """
        has_reports = self.reports.last_number() is not None
        output_without_checkpoint = has_reports and not checkpoint.exists()
        checkpoint_without_output = not has_reports and (checkpoint / "commits").names()
        if output_without_checkpoint or checkpoint_without_output:
            raise ValueError(
                f"{self.output.path} and {checkpoint.path} do not come from the same run; "
                "resume with both, or start afresh with two new folders"
            )

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.reports[batch_id].exists():
            # The outputs are complete, but a state store commits only if its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return
        previous = self.report(batch_id - 1)
        rows = self._load(rows, previous["memory"])
        with caching() as persist:
            batch = Batch(
                rows,
                self._writer_name,
                batch_id,
                persist,
                previous["totals"],
                previous["memory"],
            )
            self.process(batch)
        report = {"totals": batch.totals, "memory": batch.memory}
        self.reports[batch_id].write_json(
            {"batch": batch_id, "finished_at": time.time(), **report}
        )
        log.info("%s after batch %d: %s", self.name, batch_id, batch.totals)


def await_all(
    queries: Sequence[StreamingQuery], timeout_seconds: float | None = None
) -> None:
    """Wait until all queries finish, one fails or the timeout expires, then stop them all."""
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while not all([query.awaitTermination(0.2) for query in queries]):
            if deadline is not None and time.monotonic() >= deadline:
                break
    finally:
        for query in queries:
            query.stop()
