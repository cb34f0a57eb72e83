"""Split a CSV record into fields.

``from_csv`` silently repairs malformed quoting and ends a record at a line break. An export
truncated mid-field must be rejected instead, so fields are parsed with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _unquote_field(cell: Column) -> Column:
    content = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), content).otherwise(cell)


def split_csv_fields(line: Column) -> Column:
    """Return the record's fields, or null if a quoted field is unclosed or has trailing text."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote_field),
    )
