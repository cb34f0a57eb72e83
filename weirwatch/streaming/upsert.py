"""Streaming jobs that upsert into the readings table and refresh its dashboard aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.operators import dashboard
from weirwatch.operators.merge import Merge, queued_writes, with_id, filter_missing_id
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.sources.keyed_table import KeyedTable, Table
from weirwatch.streaming.job import Batch, StreamJob

REJECTED_WRITE = schemas.record(
    schemas.record(write_no=schemas.LONG), schemas.DETAILED_READING
)


class TableWriter:
    """Upserts one job's writes into the readings table and quarantines those without an id."""

    def __init__(self, table: Table, job: StreamJob):
        self.table = table
        self.quarantine = BatchLog(job.output / "quarantine" / job.name, REJECTED_WRITE)

    def write(self, writes: DataFrame, batch: Batch, **options: bool | int) -> None:
        """Upsert a batch's cached writes, passing ``options`` through to the table."""
        batch.write(
            lambda: self.table.upsert(
                with_id(writes), *batch.origin, cached=True, **options
            ),
            lambda: self.quarantine.append(
                filter_missing_id(writes).to(REJECTED_WRITE), batch.number
            ),
        )


class Upsert(StreamJob):
    """Merges a queue of partial writes into the readings table, atomically per batch."""

    name = "upsert"
    counters = ("writes", "quarantined")

    def __init__(self, output: Folder, table: Table):
        super().__init__(output)
        self.writer = TableWriter(table, self)

    def transform(self, stream: DataFrame) -> DataFrame:
        return queued_writes(stream)

    def process(self, batch: Batch) -> None:
        writes = batch.keep(batch.rows)
        batch.count(writes, writes=True, quarantined=F.col("id").isNull())
        self.apply(writes, batch)

    def apply(self, writes: DataFrame, batch: Batch) -> None:
        """Apply the batch's cached writes to the table."""
        self.writer.write(writes, batch)


class LiveTotals(Upsert):
    """An :class:`Upsert` that reports the table's record and violation totals after every batch.

    The table is counted once. Totals are then updated incrementally by comparing only the upserted
    ids before and after each batch, so this job must be the table's only writer.
    """

    name = "live_totals"
    counters = (*Upsert.counters, "record_count", "violation_count")

    def __init__(self, output: Folder, table: KeyedTable, start: datetime):
        super().__init__(output, table)
        self._start = start
        schema = schemas.record(
            id=schemas.TEXT, sample_time=schemas.TIME, violation=schemas.FLAG
        )
        self._merge = Merge(schema, ("id",), table.merge.on_conflict)

    def apply(self, writes: DataFrame, batch: Batch) -> None:
        # Persist the deltas before the upsert: afterwards, a replay would see no difference.
        batch.add(self.settled(batch, lambda: self._movement(with_id(writes), batch)))
        super().apply(writes, batch)

    def _movement(self, writes: DataFrame, batch: Batch) -> dict[str, int]:
        table, merge_spec = self.writer.table, self._merge
        before = batch.keep(merge_spec.conform(table.lookup(writes)))
        after = merge_spec.combine(before.union(merge_spec.stamp(writes)))
        if batch.number == 0:
            after = after.unionByName(
                merge_spec.conform(table.read_between(self._start))
            )
        totals_after, totals_before = (
            dashboard.totals(df, self._start).first().asDict() for df in (after, before)
        )
        return {name: totals_after[name] - totals_before[name] for name in totals_after}


class LivePanels(Upsert):
    """An :class:`Upsert` that refreshes the five readings panels from the table after every batch.

    All panels begin at ``start``, and the time series ends at ``end``. Upserted ids are looked up
    once, at write time, so a refresh scans only the months being displayed.
    """

    name = "live_panels"

    def __init__(
        self, output: Folder, table: KeyedTable, start: datetime, end: datetime | None
    ):
        super().__init__(output, table)
        self._start, self._end = start, end
        self.refreshes = BatchLog(output / "panels", schemas.PANEL_ROW)

    def apply(self, writes: DataFrame, batch: Batch) -> None:
        self.writer.write(writes, batch, whole_rows=True)
        readings = batch.keep(self._shown())
        # Materialize the cache now, or each of the five panels would launch its own job to fill it.
        readings.write.format("noop").mode("append").save()
        self.refreshes.append(self._panels(readings), batch.number)

    def latest(self) -> DataFrame:
        """Return the last refresh's panel rows, or compute them from the table if there is none."""
        batch_id = self.refreshes.batches.last_number()
        return (
            self._panels(self._shown())
            if batch_id is None
            else self.refreshes.read([batch_id])
        )

    def _shown(self) -> DataFrame:
        columns = [*schemas.MEASUREMENT.names, *schemas.PREDICTION.names, "violation"]
        return self.writer.table.read_between(self._start).select(*columns)

    def _panels(self, readings: DataFrame) -> DataFrame:
        return dashboard.readings_panels(readings, self._start, self._end)
