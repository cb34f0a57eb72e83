"""Parse raw messages and export records into cleaned, geolocated readings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.numbers import (
    parse_coordinate,
    parse_number,
    parse_whole_number,
)
from weirwatch.functions.regions import grid_cell, producer_region
from weirwatch.functions.text import first_non_empty
from weirwatch.functions.times import parse_time
from weirwatch.operators.execution import compute_once
from weirwatch.operators.export import record_payload
from weirwatch.operators.geodesy import with_lat_lon
from weirwatch.operators.payloads import with_json_fields, with_rejection_reason

# The JSON keys that producers use for each field, in order of precedence.
FIELD_KEYS = {
    "id": ("@id", "id"),
    "sampling_point": (
        "sample.samplingPoint.label",
        "sample.samplingPoint.notation",
        "sampling_point",
    ),
    "time_text": ("sample.sampleDateTime", "sampleDateTime", "sample_time"),
    "determinand": ("determinand.label", "determinand"),
    "result_text": ("result",),
    "unit": ("determinand.unit.label", "unit"),
    "easting_text": ("sample.samplingPoint.easting", "easting"),
    "northing_text": ("sample.samplingPoint.northing", "northing"),
    "producer_region": ("_producer_region",),
}


@dataclass(frozen=True)
class MessageFormat:
    """The JSON keys and date formats that a monitor accepts."""

    field_keys: Mapping[str, tuple[str, ...]]
    unpadded_dates: bool


CURRENT_FORMAT = MessageFormat(FIELD_KEYS, unpadded_dates=True)
LEGACY_FORMAT = MessageFormat(
    {
        **FIELD_KEYS,
        "id": ("@id",),
        "sampling_point": ("sample.samplingPoint.label", "sampling_point"),
        "time_text": ("sample.sampleDateTime", "sampleDateTime"),
    },
    unpadded_dates=False,
)


def resolve_fields(
    messages: DataFrame, message_format: MessageFormat = CURRENT_FORMAT
) -> DataFrame:
    """Extract each field as a string from its first non-empty key, and add ``is_object``."""
    keys = [key for aliases in message_format.field_keys.values() for key in aliases]
    members = F.col("members")
    fields = [
        first_non_empty(*(members[key] for key in aliases)).alias(field)
        for field, aliases in message_format.field_keys.items()
    ]
    return with_json_fields(messages, "members", F.col("payload"), keys).select(
        "msg_no",
        "received_at",
        "payload",
        members.isNotNull().alias("is_object"),
        *fields,
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be loaded into the readings table, with rejection reasons."""
    return with_rejection_reason(resolve_fields(messages).filter(F.col("id").isNull()))


def enrich_messages(
    messages: DataFrame, message_format: MessageFormat = CURRENT_FORMAT
) -> DataFrame:
    """Parse each message into one reading.

    Unparseable fields are null, and ``raw_data`` holds the original payload. If ``is_object`` is
    false, the payload was not a JSON object and the row should be quarantined.
    """
    fields = resolve_fields(messages, message_format)
    return _build_readings(
        fields, ["msg_no", "received_at", "is_object"], message_format.unpadded_dates
    )


def enrich_records(records: DataFrame) -> DataFrame:
    """Convert each export record to one reading, as if it had been ingested from the raw feed."""
    fields = records.select(
        "line_no",
        F.col("source_id").alias("id"),
        _record_station().alias("sampling_point"),
        F.col("sample_date_time").alias("time_text"),
        F.col("determinand_label").alias("determinand"),
        F.col("result").alias("result_text"),
        F.col("unit_label").alias("unit"),
        F.col("easting").alias("easting_text"),
        F.col("northing").alias("northing_text"),
        producer_region("point_notation").alias("producer_region"),
        record_payload().alias("payload"),
    )
    return _build_readings(fields, ["line_no"], CURRENT_FORMAT.unpadded_dates)


def locate_records(records: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to export records with a valid easting and northing."""
    return with_lat_lon(
        records, parse_coordinate("easting"), parse_coordinate("northing")
    )


def assign_regions(records: DataFrame) -> DataFrame:
    """Add each export record's station, grid cell and region (station, falling back to grid cell)."""
    cell = grid_cell(parse_coordinate("easting"), parse_coordinate("northing"))
    with_location = records.withColumns(
        {"sampling_point": _record_station(), "grid_cell": cell}
    )
    return with_location.withColumn("region", F.coalesce("sampling_point", "grid_cell"))


def _record_station() -> Column:
    return first_non_empty("point_label", "point_notation")


def _build_readings(
    fields: DataFrame, passthrough_cols: list[str], unpadded_dates: bool
) -> DataFrame:
    # Parse in separate stages: a single projection would generate a method too large to JIT-compile.
    with_time = compute_once(
        fields, "sample_time", parse_time("time_text", unpadded_dates)
    )
    numeric_fields = F.struct(
        parse_number("result_text").alias("value"),
        parse_whole_number("easting_text").alias("easting"),
        parse_whole_number("northing_text").alias("northing"),
    )
    with_coordinates = compute_once(with_time, "numbers", numeric_fields).withColumns(
        {
            "east": parse_coordinate("easting_text"),
            "north": parse_coordinate("northing_text"),
        }
    )
    return with_lat_lon(with_coordinates, F.col("east"), F.col("north")).select(
        *passthrough_cols,
        "id",
        "sampling_point",
        "sample_time",
        "determinand",
        "numbers.value",
        "unit",
        "numbers.easting",
        "numbers.northing",
        "latitude",
        "longitude",
        F.coalesce("sampling_point", grid_cell("east", "north")).alias("region"),
        "producer_region",
        F.col("payload").alias("raw_data"),
    )
