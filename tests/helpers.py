"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from weirwatch.sources.database import Database

NAN, INF = math.nan, math.inf
JULY = datetime(2025, 7, 1, tzinfo=timezone.utc)


def at(**offset):
    """Return the timestamp at the given offset from 2025-07-01 00:00 UTC."""
    return JULY + timedelta(**offset)


def create_in_memory_database(spark):
    """Create an empty in-memory Derby database in the Spark session's JVM."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema):
    pq.write_table(create_arrow_table(rows, schema), str(path))


def _normalize_value(value):
    if not isinstance(value, datetime):
        return value
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def collect_rows(result):
    """Convert a DataFrame, Arrow table or list to a list of dicts with UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist(maps_as_pydicts="strict")
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in result
    ]


def index_by_key(result, key):
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _values_equal(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, ignoring row order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual + expected
        for name in row
        if isinstance(row[name], float)
    }

    def sort_key(row):
        return [
            repr(row[name])
            for name in sorted(row, key=lambda name: (name in float_cols, name))
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"
