"""Strict JSON payload parsing: anything other than exactly one well-formed value yields null."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from weirwatch import schemas
from weirwatch.functions.json_text import has_unquoted_values, extract_raw_values
from weirwatch.operators.execution import compute_once

# Used as the envelope's key and end marker. It is never exposed, so payloads cannot forge either.
_SENTINEL = f"_{secrets.token_hex(12)}"


def _parse_with_envelope(
    json_col: Column, data_type: DataType, non_finite: bool
) -> Column:
    """Parse the text as the first element of a two-element array that ends with the sentinel.

    ``from_json`` stops after one value and ignores trailing content. Inside the envelope, anything
    other than exactly one value causes a syntax error or displaces the sentinel.
    """
    sentinel_json = f'"{_SENTINEL}"'
    if isinstance(data_type, StructType):
        sentinel_json = f"{{{sentinel_json}:true}}"
        data_type = schemas.record(data_type, **{_SENTINEL: schemas.FLAG})
    options = {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": non_finite,
        "columnNameOfCorruptRecord": "_broken",
    }
    envelope_schema = schemas.record(
        **{_SENTINEL: ArrayType(data_type)}, _broken=schemas.TEXT
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f",{sentinel_json}]}}")
    )
    return F.from_json(envelope, envelope_schema, options)


def _unwrap_envelope(envelope: Column, data_type: DataType) -> Column:
    value, sentinel = (F.get(envelope[_SENTINEL], index) for index in (0, 1))
    if isinstance(data_type, StructType):
        return F.when(envelope["_broken"].isNull() & sentinel[_SENTINEL], value)
    return F.when(envelope["_broken"].isNull() & (sentinel == _SENTINEL), value)


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    json_col: Column,
    data_type: DataType,
    non_finite: bool = False,
) -> DataFrame:
    """Parse JSON into ``output_col``, yielding null unless it is exactly one ``data_type`` value.

    ``data_type`` is either a string type, which accepts any value, or a struct, which gains an
    extra sentinel field. If ``non_finite`` is set, NaN and infinities are accepted as numbers.
    """
    parsed_df = compute_once(
        df, output_col, _parse_with_envelope(json_col, data_type, non_finite)
    )
    return parsed_df.withColumn(
        output_col, _unwrap_envelope(F.col(output_col), data_type)
    )


def raw_field_text(parsed: Column, raw: Column) -> Column:
    """Return a field's text: decoded for strings, null for JSON null, and verbatim otherwise."""
    return F.when(parsed.isNotNull() & ~raw.startswith('"'), raw).otherwise(parsed)


def with_json_fields(
    df: DataFrame, output_col: str, json_col: Column, keys: Sequence[str]
) -> DataFrame:
    """Extract top-level ``keys`` into ``output_col``, a struct of strings (null for non-objects).

    Dots in keys are literal, and the last occurrence of a duplicate key wins. Each value follows
    the rules of :func:`raw_field_text`.
    """
    parsed, raw = F.col(output_col), F.col("_written")
    needs_raw_values = parsed.isNotNull() & has_unquoted_values(json_col)
    parsed_df = with_parsed_json(df, output_col, json_col, schemas.string_struct(keys))
    with_raw_df = compute_once(
        parsed_df,
        "_written",
        F.when(needs_raw_values, extract_raw_values(json_col, keys)),
    )
    fields = F.struct(
        *(raw_field_text(parsed[key], raw[key]).alias(key) for key in keys)
    )
    fields_df = compute_once(
        with_raw_df, "_members", F.when(parsed.isNotNull(), fields)
    )
    return fields_df.drop(output_col, "_written").withColumnRenamed(
        "_members", output_col
    )


def with_parse_error(messages: DataFrame, should_validate: Column) -> DataFrame:
    """Add ``refusal``, the reason a payload is not a JSON object, for ``should_validate`` rows.

    The column is null for valid objects and for rows that are not validated.
    """
    payload = F.col("payload")
    is_json_null = payload.rlike(r"\A[ \t\r\n]*+null[ \t\r\n]*+\z")
    parse_error = (
        F.when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(F.col("_value").isNull() & ~is_json_null, "malformed")
        .when(~payload.rlike(r"\A\s*+\{"), "not_object")
    )
    parsed_df = with_parsed_json(
        messages, "_value", F.when(should_validate, payload), schemas.TEXT
    )
    return parsed_df.withColumn("refusal", F.when(should_validate, parse_error)).drop(
        "_value"
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Return why each message is rejected from the readings table. Expects messages with no id."""
    reason = F.coalesce("refusal", F.lit("no_id")).alias("reason")
    return with_parse_error(messages, F.lit(True)).select(
        "msg_no", "received_at", reason, "payload"
    )


def source_fields(readings: DataFrame) -> DataFrame:
    """Extract the id and station code from the raw source message stored with each reading."""
    notation_key = "sample.samplingPoint.notation"
    parsed_df = with_json_fields(
        readings, "source", F.col("raw_data"), ["@id", notation_key]
    )
    source_id = F.coalesce(F.col("source")["@id"], "id")
    return parsed_df.select(
        "id",
        source_id.alias("source_id"),
        F.col("source")[notation_key].alias("notation"),
        (source_id != F.col("id")).alias("id_differs"),
    )
