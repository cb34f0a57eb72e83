"""Numeric parsing for laboratory text fields."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirwatch.functions.text import to_column, filled

# Spark's built-in cast also accepts "1d", "0x1p3" and "NaN", which are not valid measurements.
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = rf"\A\p{{IsWhite_Space}}*+({_DECIMAL})\p{{IsWhite_Space}}*+\z"

GRID_EXTENT_METRES = 2_000_000


def is_finite(number: Column | str) -> Column:
    """Return whether a number is finite, or null for null input. Spark sorts NaN above infinity."""
    number = to_column(number)
    return (number > -math.inf) & (number < math.inf)


def null_if_not_finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, to_column(number))


def _parse_decimal(text: Column | str) -> Column:
    return filled(F.regexp_extract(text, _PADDED_DECIMAL, 1)).try_cast("double")


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal, ignoring commas and surrounding whitespace; return null if invalid."""
    return null_if_not_finite(_parse_decimal(F.replace(to_column(text), F.lit(","))))


def parse_whole_number(text: Column | str) -> Column:
    """Parse with :func:`parse_number` and truncate toward zero; return null on 32-bit overflow."""
    return parse_number(text).try_cast("int")


def parse_coordinate(text: Column | str) -> Column:
    """Parse and validate a grid coordinate in metres.

    Stricter than :func:`parse_number`: a comma may be a decimal separator, and misreading it would
    misplace the station. Values that contain a comma or lie far outside the grid return null.
    """
    metres = _parse_decimal(text)
    return F.when(F.abs(metres) <= GRID_EXTENT_METRES, metres)
