"""Streaming aggregates, each stored in its own table and published as it changes.

These use Spark's state store in update mode. Partial aggregation reduces a hot key to one row per
task before it reaches the store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.text import all_not_null
from weirwatch.operators import metrics, rules
from weirwatch.operators.events import encode_updates
from weirwatch.operators.features import usable_readings
from weirwatch.operators.merge import Merge
from weirwatch.operators.previous import latest_per_group
from weirwatch.sources.feeds import Feed, FolderFeed
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.sources.keyed_table import KeyedTable, Table, hourly_table
from weirwatch.streaming.job import Batch, StreamJob

STATION_STATUS = schemas.record(
    sampling_point=schemas.TEXT,
    determinand=schemas.TEXT,
    msg_no=schemas.LONG,
    sample_time=schemas.TIME,
    value=schemas.DOUBLE,
    severity=schemas.DOUBLE,
    violation_level=schemas.TEXT,
)
ACTIVE_STATIONS = schemas.record(
    producer_region=schemas.TEXT,
    sample_day=schemas.DATE,
    message_count=schemas.LONG,
    station_count=schemas.LONG,
)


class LiveAggregate(StreamJob):
    """Upserts the changed rows of an aggregate into ``table`` and publishes them as JSON."""

    counters = ("updates",)
    output_mode = "update"

    def __init__(self, output: Folder, table: Table, feed: Feed | None):
        super().__init__(output)
        self.table = table
        self.feed = feed or FolderFeed(output / f"{self.name}_feed")

    def changed_rows(self, batch: Batch) -> DataFrame:
        """Cache and return the aggregate rows updated by this batch."""
        return batch.keep(batch.rows.repartition(*self.table.merge.keys))

    def process(self, batch: Batch) -> None:
        changed = self.changed_rows(batch)
        batch.count(changed, updates=True)
        messages = encode_updates(changed, self.table.merge.keys[0], batch.number)
        batch.write(
            lambda: self.table.upsert(changed, *batch.origin),
            lambda: self.feed.publish(messages, *batch.origin),
        )


class ExcludedMessageQuarantine(StreamJob):
    """Quarantines otherwise usable messages excluded from an aggregate by ``condition``."""

    counters = ("set_aside",)

    def __init__(self, output: Folder, name: str, condition: Column):
        self.name, self._condition = name, condition
        super().__init__(output)
        self.messages = BatchLog(output / name, schemas.ENRICHED_MESSAGE)

    def transform(self, stream: DataFrame) -> DataFrame:
        return usable_readings(stream).filter(self._condition)

    def process(self, batch: Batch) -> None:
        batch.count(self.messages.append(batch.rows, batch.number), set_aside=True)


class HourlyMetrics(LiveAggregate):
    """Count, mean, minimum and maximum per determinand and hour.

    Late data is never dropped, at the cost of unbounded state: one small row per determinand and
    hour.
    """

    name = "hourly_metrics"

    def __init__(
        self, output: Folder, feed: Feed | None = None, table: Table | None = None
    ):
        super().__init__(output, table or hourly_table(output / self.name), feed)

    def transform(self, stream: DataFrame) -> DataFrame:
        return metrics.hourly_metrics(stream)


class WatermarkedHourlyMetrics(HourlyMetrics):
    """Hourly metrics with state bounded by a watermark.

    A window closes once an earlier batch contains a sample time ``delay`` past the window's end,
    and later messages for it are dropped. Messages dated more than ``allowed_lead`` after their
    arrival time are quarantined, because one mistyped year would close every current window.
    """

    def __init__(
        self,
        output: Folder,
        delay: timedelta,
        feed: Feed | None = None,
        table: Table | None = None,
        allowed_lead: timedelta = timedelta(hours=1),
    ):
        super().__init__(output, feed, table)
        self.delay = delay
        self._is_ahead = metrics.is_future_dated(allowed_lead)
        self.ahead = ExcludedMessageQuarantine(
            output, "messages_dated_ahead", self._is_ahead
        )
        self.companions = [self.ahead]

    def transform(self, stream: DataFrame) -> DataFrame:
        return metrics.watermarked_hourly_metrics(
            stream.filter(~self._is_ahead), self.delay
        )

    def changed_rows(self, batch: Batch) -> DataFrame:
        # Spark still accepts late messages for a window during the batch that evicts its state.
        windows = super().changed_rows(batch)
        prev_max_time = batch.memory.get("newest")
        batch.memory["newest"] = windows.agg(
            F.greatest(F.max("newest"), F.lit(prev_max_time))
        ).first()[0]
        open_windows = (
            windows
            if prev_max_time is None
            else windows.filter(metrics.is_window_open(prev_max_time, self.delay))
        )
        return open_windows.drop("newest")


class ClosingHourlyMetrics(LiveAggregate):
    """Hourly metrics that close ``allowed_delay`` after the hour. Late messages are quarantined."""

    name = "closing_hourly_metrics"

    def __init__(
        self, output: Folder, allowed_delay: timedelta, feed: Feed | None = None
    ):
        merge_spec = Merge(
            schemas.CLOSING_HOURLY_METRICS, tuple(schemas.HOURLY_KEY.names)
        )
        super().__init__(output, KeyedTable(output / self.name, merge_spec), feed)
        self.allowed_delay = allowed_delay
        self.late = ExcludedMessageQuarantine(
            output, "late_messages", metrics.is_late(allowed_delay)
        )
        self.companions = [self.late]

    def transform(self, stream: DataFrame) -> DataFrame:
        return metrics.closing_hourly_metrics(stream, self.allowed_delay)


class StationStatus(LiveAggregate):
    """Each station's latest value and severity level, for every determinand that has a limit."""

    name = "station_status"

    def __init__(self, output: Folder, limits: DataFrame, feed: Feed | None = None):
        merge_spec = Merge(STATION_STATUS, ("sampling_point", "determinand"))
        super().__init__(output, KeyedTable(output / self.name, merge_spec), feed)
        self.limits = limits

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_readings = stream.filter(all_not_null("sampling_point", "sample_time"))
        checked = rules.checked_readings(valid_readings, self.limits)
        latest = latest_per_group(
            checked, list(self.table.merge.keys), "msg_no", "value", "severity"
        )
        return latest.withColumn(
            "violation_level", rules.violation_level(F.col("severity"))
        )


class ActiveStations(LiveAggregate):
    """Approximate distinct count of sampled stations per producer region and day."""

    name = "active_stations"

    def __init__(self, output: Folder, feed: Feed | None = None):
        merge_spec = Merge(
            ACTIVE_STATIONS, ("producer_region", "sample_day"), null_keys=True
        )
        super().__init__(output, KeyedTable(output / self.name, merge_spec), feed)

    def transform(self, stream: DataFrame) -> DataFrame:
        return metrics.active_stations(stream)
