"""JSON serialization and raw value extraction.

``from_json`` normalizes non-string values: ``1.50`` becomes ``1.5`` and ``1e3`` becomes
``1000.0``. That would collapse distinct IDs and alter retained source messages, so this module
uses regular expressions to extract raw values from JSON that is already known to be well-formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum nesting depth for the regex fast path. Deeper objects use a slower, equivalent fallback.
_MAX_PATTERN_DEPTH = 6

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|{inner})*+[\]}}]',
    range(_MAX_PATTERN_DEPTH),
    "(?!)",
)
_KEY_OR_VALUE = rf"\G\s*+(?:[{{,:]\s*+({_STRING}|{_NESTED}|[-+.\w]++)|\{{?\s*+\}})"
_TOKEN = rf'(?:[^\[\]{{}}",:]++|{_STRING})*+.'


def json_object(members: Mapping[str, Column]) -> Column:
    """Serialize ``members`` as a JSON object, including null values."""
    fields = F.struct(*(value.alias(key) for key, value in members.items()))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def append_json_member(json: Column, key: str, raw_value: Column) -> Column:
    """Append ``key`` to a non-empty JSON object, with the JSON text ``raw_value`` as its value."""
    unclosed = F.left(json, F.length(json) - 1)
    return F.concat(
        unclosed, F.lit(f',"{key}":'), F.coalesce(raw_value, F.lit("null")), F.lit("}")
    )


def has_unquoted_values(json: Column) -> Column:
    """Return whether an object may contain a value that ``from_json`` would normalize."""
    return json.rlike(r'"\s*+:\s*+[-0-9\[{]')


def extract_raw_values(json: Column, keys: Iterable[str]) -> Column:
    """Return a struct of the raw JSON values for the given top-level keys of a well-formed object.

    Strings keep their quotes. Duplicate keys resolve to the last value, and missing keys to null.
    """

    def build_struct(parts: Column) -> Column:
        quoted_keys = F.filter(parts, lambda part, i: (i % 2 == 0) & (part != ""))
        keys_json = F.concat(F.lit("["), F.array_join(quoted_keys, ","), F.lit("]"))

        def get_value(key: str, key_array: Column) -> Column:
            position_from_end = F.array_position(key_array, key).cast("int")
            return F.get(parts, F.array_size(parts) - 2 * position_from_end).alias(key)

        reversed_keys = F.reverse(F.from_json(keys_json, "array<string>"))
        return _evaluate_once(
            reversed_keys,
            lambda key_array: F.struct(*(get_value(key, key_array) for key in keys)),
        )

    def apply_fallback(parts: Column) -> Column:
        is_incomplete = F.try_element_at(parts, F.lit(-1)) != ""
        return F.when(is_incomplete, _split_top_level(json)).otherwise(parts)

    return _evaluate_once(
        _evaluate_once(
            F.regexp_extract_all(json, F.lit(_KEY_OR_VALUE), 1), apply_fallback
        ),
        build_struct,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _split_top_level(json: Column) -> Column:
    """Split an object into alternating top-level keys and values, followed by an empty string.

    Each token ends in a bracket, comma or colon. Nesting depth is tracked so that only top-level
    delimiters become split points.
    """

    def update_state(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        end = state["end"] + F.length(token)
        depth_delta = (
            F.when(delimiter.isin("[", "{"), 1)
            .when(delimiter.isin("]", "}"), -1)
            .otherwise(0)
        )
        is_top_level = state["depth"] + F.greatest(depth_delta, F.lit(0)) == 1
        split_points = F.when(
            is_top_level, F.concat(state["cuts"], F.array(end))
        ).otherwise(state["cuts"])
        depth = (state["depth"] + depth_delta).alias("depth")
        return F.struct(depth, end.alias("end"), split_points.alias("cuts"))

    def extract_parts(state: Column) -> Column:
        def extract_part(split_point: Column, i: Column) -> Column:
            length = F.coalesce(F.get(state["cuts"], i + 1) - split_point - 1, F.lit(0))
            return F.btrim(F.substring(json, split_point + 1, length), F.lit(" \t\r\n"))

        return F.transform(state["cuts"], extract_part)

    initial_state = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS ARRAY<INT>))"
    )
    return F.aggregate(
        F.regexp_extract_all(json, F.lit(_TOKEN), 0),
        initial_state,
        update_state,
        extract_parts,
    )
