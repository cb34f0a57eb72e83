"""Null and empty string handling, fallback values and label normalization."""

from __future__ import annotations

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def filled(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace is not trimmed and counts as non-empty."""
    return F.nullif(to_column(text), F.lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Return whether the string is null or empty."""
    return filled(text).isNull()


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return F.coalesce(*map(filled, columns))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(label: Column | str) -> Column:
    """Keep only ASCII letters and digits and lowercase them, so that label variants match."""
    return ascii_lower(F.regexp_replace(label, "[^A-Za-z0-9]", ""))
