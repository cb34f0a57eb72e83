"""Skew-resistant running aggregates over ordered series of any length.

A standard window sends each series to one task, and a single determinand or station can account
for a third of all rows. Rows are therefore range-partitioned on ``(series, order)`` into slices of
roughly equal size. Each slice is windowed independently, and a series that crosses a boundary
carries one partial aggregate row into the next slice. The result matches the standard window
exactly.

Slice boundaries are sampled once and embedded in the plan as a literal. Slice assignment therefore
depends only on the row, and a retried task sees the same rows.
"""

from __future__ import annotations

import json
import math
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampType

from weirwatch.operators.execution import compute_once

SLICE = "_slice"
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 24

# Approximate maximum rows sorted per task, sized to fit in memory even if rows are full messages.
ROWS_PER_SLICE = 500_000

# Inputs up to this size stay in one slice: a single-task sort is faster than sampling boundaries.
UNCUT_ROWS = 50_000

_SLICES_PER_CORE = 2
_CARRIED = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate that can be computed by merging its own partial results.

    ``summary`` is the partial aggregate of a single row, and ``combine`` merges a column of them.
    ``combine_over`` is only needed when ``combine(...).over(window)`` is not sufficient.
    """

    combine: Callable[[Column], Column]
    summary: Column
    includes_own_row: bool = False
    combine_over: Callable[[Column, WindowSpec], Column] | None = None

    def over(self, name: str, window: WindowSpec, includes_own_row: bool) -> Column:
        """Merge the partial aggregates in column ``name`` cumulatively over ``window``."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if includes_own_row else -1
        )
        if self.combine_over:
            return self.combine_over(F.col(name), frame)
        return self.combine(F.col(name)).over(frame)


@dataclass(frozen=True)
class DerivedColumns:
    """Columns that ``finish`` derives from running aggregates. Instances can share one pass."""

    aggregates: Mapping[str, RunningAggregate]
    finish: Callable[[DataFrame], DataFrame]


def row_number() -> RunningAggregate:
    """Return an aggregate that numbers the rows of each series, starting at 1."""
    return RunningAggregate(F.sum, F.lit(1).cast("long"), includes_own_row=True)


@dataclass(frozen=True)
class Series:
    """Rows tagged with a slice ID, forming one series per value of the ``by`` columns.

    ``cuts`` holds the slice boundaries: the sort key of the last row in each slice. ``place`` is
    the sort key's schema, and ``row_count`` is the number of rows at the time of slicing.
    """

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    cuts: list[dict]
    place: StructType
    row_count: int

    @classmethod
    def cut(cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> Series:
        """Range-partition ``rows`` into slices. The input must be deterministic across reads.

        ``order`` sorts each series ascending with nulls first. Rows with equal keys share a slice.
        """
        keys_df = rows.select(_place(rows, [*by, *order]).alias("place"))
        row_count = rows.count()
        boundaries = (
            _sample_slice_boundaries(keys_df, row_count)
            if row_count > UNCUT_ROWS
            else []
        )
        key_schema = keys_df.schema["place"].dataType
        series = cls(rows, tuple(by), tuple(order), boundaries, key_schema, row_count)
        return series.transform(series._sliced)

    def _literal(self, boundaries: list[dict], field_names: Sequence[str]) -> Column:
        """Return the selected fields of ``boundaries`` as a literal array of structs."""
        array_type = ArrayType(StructType([self.place[name] for name in field_names]))
        projected = [
            {name: boundary.get(name) for name in field_names}
            for boundary in boundaries
        ]
        return F.from_json(F.lit(json.dumps(projected)), array_type)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over the boundaries, resolving one bit per step."""
        sort_key = _place(rows, self.place.names)
        search_df = rows.withColumns({"_place": sort_key, "_node": F.lit(0)})
        node = F.col("_node")
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._literal(
                self.cuts[(1 << bit) - 1 :: 2 << bit], self.place.names
            )
            above_pivot = F.when(F.get(pivots, node) < F.col("_place"), 1).otherwise(0)
            search_df = search_df.withColumn("_node", 2 * node + above_pivot)
        return compute_once(search_df, SLICE, node).drop("_place", "_node")

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``step``, which must preserve all rows and the series, order and slice columns."""
        return replace(self, rows=step(self.rows))

    def union(self, other_df: DataFrame) -> Series:
        """Append rows using the existing boundaries. Columns missing on either side are null."""
        other_df = (
            self.rows.drop(SLICE)
            .limit(0)
            .unionByName(other_df, allowMissingColumns=True)
        )
        return replace(self, rows=self.rows.unionByName(self._sliced(other_df), True))

    def slice_end(self, name: str) -> Column:
        """Return an order column's value at the slice's upper bound (times in microseconds)."""
        return F.get(self._literal(self.cuts, [name])[name], SLICE)

    @property
    def runs_on(self) -> Column:
        """Whether the row belongs to the one series that may continue into the next slice."""
        if not self.cuts:
            return F.lit(False)
        if not self.by:
            return F.col(SLICE) < len(self.cuts)
        last_series_key = F.get(self._literal(self.cuts, self.by), SLICE)
        return last_series_key.eqNullSafe(_place(self.rows, self.by))

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window partitioned by slice and series key."""
        return Window.partitionBy(SLICE, *self.by).orderBy(*self.order)

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add one column per aggregate, computed cumulatively over the whole series."""
        df = self.rows.withColumns(
            {name: agg.summary for name, agg in aggregates.items()}
        )
        partials_df = (
            df.filter(self.runs_on)
            .groupBy(SLICE, *self.by)
            .agg(
                *(
                    agg.combine(F.col(name)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # This window has one row per slice, so at most MAX_SLICES rows in total.
        carry_window = Window.partitionBy(*self.by).orderBy(SLICE)
        carry_df = partials_df.select(
            *self.by,
            *(
                agg.over(name, carry_window, True).alias(name)
                for name, agg in aggregates.items()
            ),
            (F.col(SLICE) + 1).alias(SLICE),
            F.lit(True).alias(_CARRIED),
        )
        window = self.within_slice.orderBy(
            F.col(_CARRIED).asc_nulls_last(), *self.order
        )
        running_cols = {
            name: agg.over(name, window, agg.includes_own_row)
            for name, agg in aggregates.items()
        }
        combined_df = self._one_slice_per_task(
            df.unionByName(carry_df, allowMissingColumns=True)
        )
        result_df = combined_df.withColumns(running_cols).filter(
            F.col(_CARRIED).isNull()
        )
        return replace(self, rows=result_df.drop(_CARRIED))

    def derive(self, *steps: DerivedColumns) -> Series:
        """Add the derived columns of all steps in one pass over the series."""
        series = self.running(**ChainMap(*(step.aggregates for step in steps)))
        for step in steps:
            series = series.transform(step.finish)
        return series

    def _one_slice_per_task(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice ID, unless there are few slices and one task could sort them all.

        The default shuffle has a fixed partition count and can hash several slices to one task.
        """
        num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if (
            self.row_count <= ROWS_PER_SLICE
            and len(self.cuts) <= _SLICES_PER_CORE * num_tasks
        ):
            return rows
        return rows.repartitionById(len(self.cuts) + 1, SLICE)

    def last_slices(self, min_rows: int) -> tuple[Series, int]:
        """Return the fewest slices covering the last ``min_rows`` rows, and their row count."""
        first_slice, total_rows = 0, 0
        for first_slice, size in sorted(
            self.rows.groupBy(SLICE).count().collect(), reverse=True
        ):
            total_rows += size
            if total_rows >= min_rows:
                break
        return (
            replace(self, rows=self.rows.filter(F.col(SLICE) >= first_slice)),
            total_rows,
        )


def _sample_slice_boundaries(keys_df: DataFrame, row_count: int) -> list[dict]:
    """Pick evenly spaced sort keys from a sample whose size depends only on the slice count."""
    cores = keys_df.sparkSession.sparkContext.defaultParallelism
    slices = min(
        MAX_SLICES, max(_SLICES_PER_CORE * cores, math.ceil(row_count / ROWS_PER_SLICE))
    )
    sample_size = min(row_count, slices * SAMPLES_PER_SLICE)
    stride = math.ceil(sample_size / slices)
    (boundaries_json,) = (
        keys_df.sample(sample_size / row_count, seed=0)
        .agg(F.sort_array(F.collect_set("place")).alias("sample"))
        .selectExpr(
            f"to_json(filter(sample, (place, i) -> i % {stride} = {stride - 1}))"
        )
        .first()
    )
    return json.loads(boundaries_json)


def _to_sort_key(rows: DataFrame, name: str) -> Column:
    """Convert a column to a type that preserves its sort order and round-trips through JSON."""
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    return (
        F.col(name).cast("binary") if isinstance(data_type, StringType) else F.col(name)
    )


def _place(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.struct(*(_to_sort_key(rows, name).alias(name) for name in key_cols))
