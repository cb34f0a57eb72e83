"""Stateful streaming jobs over per-station time series.

State is kept in tables rather than Spark's state store because of key skew: the state store assigns
each key to a single task, and one station can produce a third of all messages.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import is_finite
from weirwatch.functions.times import utc_date
from weirwatch.operators import features, online
from weirwatch.operators.merge import Merge
from weirwatch.operators.previous import latest_per_group, previous_value_as_of_arrival
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.sources.keyed_table import CompactionPolicy, KeyedTable
from weirwatch.streaming.job import Batch, StreamJob

_MESSAGE = schemas.record(msg_no=schemas.LONG, sampling_point=schemas.TEXT)
PREVIOUS_VALUE = schemas.record(
    _MESSAGE, prev_value=schemas.DOUBLE, prev_time=schemas.TIME
)
STATION_FORECAST = schemas.record(
    _MESSAGE,
    step=schemas.LONG,
    forecast_value=schemas.DOUBLE,
    fitted_value=schemas.DOUBLE,
)
STATION_MODEL = schemas.record(sampling_point=schemas.TEXT, state=online.STATE)
PAST_VALUE = schemas.record(
    closes_day=schemas.FLAG,
    day=schemas.DATE,
    place=schemas.TEXT,
    sample_time=schemas.TIME,
    msg_no=schemas.LONG,
    value=schemas.DOUBLE,
)

# A batch with more distinct days than this scans the full history instead of filtering by day.
MAX_PICKED_DAYS = 1_000
MERGED_BATCHES = 64


def _first_covered_batch(batch: int) -> int:
    """Return the ID of the first batch stored in the history folder of ``batch``."""
    span = 1
    while (batch + 1) % (span * MERGED_BATCHES) == 0:
        span *= MERGED_BATCHES
    return batch + 1 - span


def _covering_batches(first: int, end: int) -> Iterator[int]:
    """Yield the IDs of the history folders that cover the batches in ``[first, end)``."""
    while end > first:
        yield end - 1
        end = _first_covered_batch(end - 1)


class ValueHistory:
    """The full value history per ``place``, so that late messages can find their previous value.

    Each batch also stores the latest value per place and day. A lookup then needs all values only
    for the days it queries, and Parquet statistics let it skip the rest. Compaction is tiered:
    every 64th batch also includes the previous 63, every 4096th the previous 4095 and so on, so a
    lookup reads few folders however long the stream has run.
    """

    def __init__(self, folder: Folder):
        self.log = BatchLog(folder, PAST_VALUE)

    def previous(self, messages: DataFrame, batch: Batch) -> DataFrame:
        """Return ``msg_no``, ``place``, ``prev_value`` and ``prev_time`` per timestamped message."""
        return previous_value_as_of_arrival(
            messages, self._relevant(messages, batch.number), batch.keep
        )

    def extend(self, messages: DataFrame, batch: Batch) -> None:
        """Append the finite values of timestamped ``messages``. Must be called for every batch."""
        to_compact = self.log.read(
            _covering_batches(_first_covered_batch(batch.number), batch.number)
        )
        columns = [
            "place",
            "sample_time",
            "msg_no",
            "value",
            utc_date("sample_time").alias("day"),
        ]
        new_values = messages.filter(is_finite("value")).select(*columns)
        values = new_values.union(
            to_compact.filter(~F.col("closes_day")).select(*columns)
        )
        daily_latest = latest_per_group(values, ["place", "day"], "msg_no", "value")
        entries = daily_latest.withColumn("closes_day", F.lit(True)).unionByName(
            values.withColumn("closes_day", F.lit(False))
        )
        self.log.append(entries.sortWithinPartitions("day"), batch.number)

    def _relevant(self, messages: DataFrame, batch: int) -> DataFrame:
        history = self.log.read(_covering_batches(0, batch))
        is_daily_latest = F.col("closes_day")
        if batch == 0:
            return history
        days = (
            messages.select(utc_date("sample_time"))
            .distinct()
            .take(MAX_PICKED_DAYS + 1)
        )
        if len(days) > MAX_PICKED_DAYS:
            return history.filter(~is_daily_latest)
        is_queried_day = F.col("day").isin([day for (day,) in days])
        return history.filter(~is_daily_latest & is_queried_day).union(
            history.filter(is_daily_latest & ~is_queried_day)
        )


class PreviousValues(StreamJob):
    """Looks up the station's previous value for each target message, as of its arrival."""

    name = "previous_values"
    counters = ("answered",)

    def __init__(self, output: Folder, determinand: str = features.TARGET):
        super().__init__(output)
        self.determinand = determinand
        self.history = ValueHistory(output / "history")
        self.answers = BatchLog(output / "previous_values", PREVIOUS_VALUE)

    def transform(self, stream: DataFrame) -> DataFrame:
        station = F.col("sampling_point")
        targets = stream.filter(
            features.is_timed_target(self.determinand) & (station != "")
        )
        return targets.select("msg_no", station.alias("place"), "sample_time", "value")

    def process(self, batch: Batch) -> None:
        messages = batch.keep(batch.rows)
        batch.count(messages, answered=True)
        previous_values = self.history.previous(messages, batch)
        results = previous_values.withColumnRenamed("place", "sampling_point")
        batch.write(
            lambda: self.answers.append(results, batch.number),
            lambda: self.history.extend(messages, batch),
        )


class StationForecasts(StreamJob):
    """Keeps one online model per station, which forecasts each value and then trains on it."""

    name = "station_forecasts"
    counters = ("forecasts",)

    def __init__(self, output: Folder, determinand: str = features.TARGET):
        super().__init__(output)
        self.determinand = determinand
        self.forecasts = BatchLog(output / "station_forecasts", STATION_FORECAST)
        merge_spec = Merge(STATION_MODEL, ("sampling_point",))
        self.models = KeyedTable(
            output / "station_models", merge_spec, compaction=CompactionPolicy(16)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = (
            features.is_target(self.determinand) & F.col("sampling_point").isNotNull()
        )
        return stream.filter(is_valid).select(
            "msg_no", "sampling_point", "sample_time", "value"
        )

    def process(self, batch: Batch) -> None:
        messages = batch.keep(batch.rows)
        batch.count(messages, forecasts=True)
        stations = messages.select("sampling_point").distinct()
        states = self.models.read().join(stations, "sampling_point", "left_semi")
        series = features.arrival_series(messages, "sampling_point")
        forecasts = batch.keep(online.learn(series, "value", batch.keep, states))
        # Write forecasts first: a replay cannot reproduce them once the model state is updated.
        self.forecasts.append(
            forecasts.withColumn("step", F.col("state.moments.n")), batch.number
        )
        updated_states = forecasts.groupBy("sampling_point").agg(online.last_state())
        writes = updated_states.withColumn("write_no", F.lit(batch.number))
        self.models.upsert(writes, *batch.origin)
