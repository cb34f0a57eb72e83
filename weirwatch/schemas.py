"""Explicit schemas for all job inputs and outputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def record(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parts`` followed by ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def string_struct(names: Iterable[str]) -> StructType:
    """Build a struct with a string field for each name."""
    return record(**dict.fromkeys(names, TEXT))


# Maps the laboratory export's CSV headers to column names, in file order.
EXPORT_COLUMN_MAPPING = {
    "@id": "source_id",
    "sample.samplingPoint": "point_ref",
    "sample.samplingPoint.notation": "point_notation",
    "sample.samplingPoint.label": "point_label",
    "sample.sampleDateTime": "sample_date_time",
    "determinand.label": "determinand_label",
    "result": "result",
    "determinand.unit.label": "unit_label",
    "sample.samplingPoint.easting": "easting",
    "sample.samplingPoint.northing": "northing",
    "remark": "remark",
}

EXPORT_LINE = record(line_no=LONG, line=TEXT)
EXPORT_CELLS = string_struct(EXPORT_COLUMN_MAPPING.values())
LAB_ROW = record(record(row_no=LONG), EXPORT_CELLS)

MESSAGE_METADATA = record(msg_no=LONG, received_at=TIME)
MESSAGE = record(MESSAGE_METADATA, msg_key=TEXT, payload=TEXT)
DEAD_LETTER = record(MESSAGE_METADATA, reason=TEXT, payload=TEXT)

MEASUREMENT = record(
    id=TEXT, sampling_point=TEXT, sample_time=TIME, determinand=TEXT, value=DOUBLE
)
READING = record(
    MEASUREMENT,
    unit=TEXT,
    easting=INT,
    northing=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    region=TEXT,
    producer_region=TEXT,
    raw_data=TEXT,
)
ENRICHED_MESSAGE = record(MESSAGE_METADATA, READING)
DECODE_ERROR = record(reason=TEXT, bad_fields=ArrayType(TEXT), payload=TEXT)

PREDICTION = record(predicted_value=DOUBLE, predicted_model=TEXT)
ASSESSED_READING = record(READING, record(violation=FLAG), PREDICTION)
STORED_READING = record(ASSESSED_READING, inserted_at=TIME)
PENDING_WRITE = record(
    record(write_no=LONG, queued_at=TIME, writer=TEXT), ASSESSED_READING
)

VIOLATION_DETAIL = record(
    value=DOUBLE, limit=DOUBLE, severity=DOUBLE, is_violation=FLAG, level=TEXT
)
DETAILED_READING = record(STORED_READING, violations=MapType(TEXT, VIOLATION_DETAIL))

VIOLATION_EVENT = record(
    MEASUREMENT,
    unit=TEXT,
    limit=DOUBLE,
    severity=DOUBLE,
    is_violation=FLAG,
    violation_level=TEXT,
    region=TEXT,
    producer_region=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
FEATURES = record(
    unix_time=DOUBLE, prev_value=DOUBLE, hour=INT, day_of_week=INT, month=INT
)
PREDICTION_EVENT = record(MEASUREMENT, PREDICTION, features=FEATURES)
VERSIONED_PREDICTION_EVENT = record(
    PREDICTION_EVENT, model_version=INT, train_rows=LONG
)

LIMIT = record(determinand=TEXT, current_limit=DOUBLE, legacy_limit=DOUBLE)

PANEL_ROW = record(
    panel=TEXT,
    position=INT,
    id=TEXT,
    sample_time=TIME,
    sampling_point=TEXT,
    determinand=TEXT,
    value=DOUBLE,
    predicted_value=DOUBLE,
    predicted_model=TEXT,
    violation=TEXT,
    avg_value=DOUBLE,
    record_count=LONG,
    violation_count=LONG,
    band=TEXT,
)

HOURLY_KEY = record(determinand=TEXT, window_start=TIME)
VALUE_STATS = record(avg_value=DOUBLE, min_value=DOUBLE, max_value=DOUBLE)
HOURLY_METRICS = record(HOURLY_KEY, record(reading_count=LONG), VALUE_STATS)
CLOSING_HOURLY_METRICS = record(
    HOURLY_KEY, record(reading_count=LONG, late_count=LONG), VALUE_STATS
)
