"""JSON encoding and decoding for the enriched, violation, prediction and metrics feeds."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from weirwatch import schemas
from weirwatch.functions.json_text import (
    json_object,
    append_json_member,
    extract_raw_values,
)
from weirwatch.functions.numbers import null_if_not_finite
from weirwatch.functions.text import first_non_empty
from weirwatch.functions.times import iso_text, parse_time
from weirwatch.operators.execution import compute_once
from weirwatch.operators.payloads import (
    raw_field_text,
    with_parsed_json,
    with_parse_error,
)

_IS_OBJECT = "_is_object"


def _members(schema: StructType) -> dict[str, Column]:
    return {
        field.name: (
            iso_text(field.name)
            if field.dataType == schemas.TIME
            else F.col(field.name)
        )
        for field in schema
    }


def _build_messages(df: DataFrame, key: Column, payload: Column) -> DataFrame:
    return df.select(
        "msg_no", "received_at", key.alias("msg_key"), payload.alias("payload")
    )


def _decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add a column for each field in ``schema``, all null if the payload cannot be parsed."""
    time_cols = [field.name for field in schema if field.dataType == schemas.TIME]
    wire_types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        time_cols, schemas.TEXT
    )
    event_schema = schemas.record(**wire_types)
    parsed_df = with_parsed_json(
        messages, "event", F.col("payload"), event_schema, non_finite=True
    )
    flattened_df = parsed_df.select(
        *messages.columns, *(f"event.{name}" for name in schema.names)
    )
    return flattened_df.withColumns({name: parse_time(name) for name in time_cols})


def nullify_invalid_raw_data(readings: DataFrame) -> DataFrame:
    """Set ``raw_data`` to null unless it is a JSON object that can be embedded in a message."""
    parsed_df = with_parsed_json(
        readings, "_source", F.col("raw_data"), schemas.string_struct(["@id"])
    )
    valid_raw_data = F.when(F.col("_source").isNotNull(), F.col("raw_data"))
    return parsed_df.withColumn("raw_data", valid_raw_data).drop("_source")


def reading_key() -> Column:
    """Return the key for an enriched message: the station, falling back to the reading id."""
    return first_non_empty("sampling_point", "id")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as enriched messages. ``raw_data`` must be a JSON object or null."""
    fields = _members(schemas.READING)
    raw_data = fields.pop("raw_data")
    fields.update(
        {name: null_if_not_finite(name) for name in ("value", "latitude", "longitude")}
    )
    payload = append_json_member(json_object(fields), "raw_data", raw_data)
    return _build_messages(readings, reading_key(), payload)


def _parse_field(field: StructField, parsed_value: Column, raw_value: Column) -> Column:
    """Convert a field of an enriched message to its schema type, or null if it is invalid."""
    number = null_if_not_finite(raw_value.try_cast("double"))
    if field.dataType == schemas.DOUBLE:
        return number
    if field.dataType == schemas.INT:
        return F.when(number == F.rint(number), number.try_cast("int"))
    if field.dataType == schemas.TIME:
        return parse_time(parsed_value)
    if field.name == "raw_data":
        return F.when(raw_value.startswith("{"), raw_value)
    return raw_field_text(parsed_value, raw_value)


def decode_and_validate_readings(
    messages: DataFrame, marked: bool = False
) -> DataFrame:
    """Decode every enriched message into reading fields and validation errors.

    ``reason`` explains why a payload is not a JSON object, or is ``bad_field`` if the fields in
    ``bad_fields`` fail to parse; only those are then set to null. ``payload`` is retained only for
    invalid rows. ``marked`` adds a flag that lets :func:`decode_readings` skip parsing again.
    """
    field_names = schemas.READING.names
    is_object = F.col("_read").isNotNull()
    parsed_df = with_parse_error(_with_reading(messages), ~is_object)
    bad_field_exprs = (
        F.when(
            F.col("_read")[name].isNotNull() & F.col("_reading")[name].isNull(), name
        )
        for name in sorted(field_names)
    )
    checked_df = compute_once(
        parsed_df, "bad_fields", F.array_compact(F.array(*bad_field_exprs))
    )
    reason = F.coalesce("refusal", F.when(F.size("bad_fields") > 0, "bad_field"))
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    passthrough_cols = messages.drop("payload").columns
    validated_df = compute_once(checked_df, "reason", reason)
    flag_cols = [is_object.alias(_IS_OBJECT)] if marked else []
    return validated_df.select(
        *passthrough_cols, "_reading.*", "reason", "bad_fields", payload, *flag_cols
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode readings from enriched messages that are JSON objects. Invalid fields are null."""
    if _IS_OBJECT in messages.columns:
        return messages.filter(_IS_OBJECT).drop(_IS_OBJECT, *schemas.DECODE_ERROR.names)
    parsed_df = _with_reading(messages).filter(F.col("_read").isNotNull())
    return parsed_df.select(*messages.drop("payload").columns, "_reading.*")


def _with_reading(messages: DataFrame) -> DataFrame:
    """Add ``_read`` (string fields, null for non-object payloads) and the typed ``_reading``."""
    schema, (text_expr, reading_expr) = (
        schemas.string_struct(schemas.READING.names),
        _reading_parse_exprs(),
    )
    parsed_df = with_parsed_json(messages, "_parsed", F.col("payload"), schema)
    return compute_once(
        parsed_df.select(*messages.columns, text_expr), "_reading", reading_expr
    )


@cache
def _reading_parse_exprs() -> tuple[Column, Column]:
    """Build the expressions that extract and cast field text. Cached for reuse across batches."""
    raw_values = extract_raw_values(F.col("payload"), schemas.READING.names)
    parsed_and_raw = F.struct(
        "_parsed", F.when(F.col("_parsed").isNotNull(), raw_values)
    )
    parsed, raw = F.col("_read"), F.col("_written")
    fields = (
        _parse_field(field, parsed[field.name], raw[field.name]).alias(field.name)
        for field in schemas.READING
    )
    return F.inline(F.array(parsed_and_raw)).alias("_read", "_written"), F.struct(
        *fields
    )


def encode_violations(graded_df: DataFrame) -> DataFrame:
    """Encode one event per graded reading with a limit, violated or not, keyed by station."""
    fields = {**_members(schemas.VIOLATION_EVENT), "limit": F.col("limit_value")}
    with_limit_df = graded_df.filter(F.col("limit_value").isNotNull())
    return _build_messages(with_limit_df, F.col("sampling_point"), json_object(fields))


def decode_violations(messages: DataFrame) -> DataFrame:
    """Decode violation events into graded readings."""
    events_df = _decode_messages(messages, schemas.VIOLATION_EVENT)
    return events_df.withColumnRenamed("limit", "limit_value").drop("payload")


def encode_predictions(
    forecasts: DataFrame, schema: StructType = schemas.PREDICTION_EVENT
) -> DataFrame:
    """Encode one event per forecast with its features nested, keyed by station."""
    fields = {**_members(schema), "features": F.struct(*schemas.FEATURES.names)}
    return _build_messages(forecasts, F.col("sampling_point"), json_object(fields))


def decode_predictions(
    messages: DataFrame, schema: StructType = schemas.PREDICTION_EVENT
) -> DataFrame:
    """Decode prediction events into forecasts, with one column per feature."""
    events_df = _decode_messages(messages, schema)
    return events_df.select("*", "features.*").drop("features", "payload")


def encode_updates(df: DataFrame, key_col: str, revision: int) -> DataFrame:
    """Encode changed table rows as messages. The highest ``msg_no`` is a row's current version."""
    metadata_cols = {
        "msg_no": F.lit(revision).cast("long"),
        "received_at": F.current_timestamp(),
    }
    return _build_messages(
        df.withColumns(metadata_cols), F.col(key_col), json_object(_members(df.schema))
    )
