"""Positional fields of tab-separated export lines.

Export lines are unquoted: a quote is an ordinary character and nothing is
trimmed, so a trailing carriage return stays part of the last field.
The field layout of the exports is: 0 name, 1 id, 2 host_id,
3 neighbourhood, 4 host_since, 5 host_location, 6 room_type, 7 price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME, HOST_SINCE, HOST_LOCATION = 0, 4, 5
HEADER_FIRST_FIELD = "name"
EXPORT_FIELDS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """All fields of a line, empty ones included ('' gives one empty field)."""
    return F.split(_col(line), "\t", -1)


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.get(_col(fields), position)


def first_field(line: Column | str) -> Column:
    """Text before the first tab, or the whole line; cheaper than a full split."""
    return F.substring_index(_col(line), "\t", 1)


def is_header(first: Column | str) -> Column:
    """A header line is any line whose first field is exactly ``name``."""
    return _col(first).eqNullSafe(F.lit(HEADER_FIRST_FIELD))


def present(value: Column | str) -> Column:
    """Field exists and has at least one character (no trimming)."""
    v = _col(value)
    return v.isNotNull() & (F.length(v) > 0)


def fields_without_trailing_empties(line: Column | str) -> Column:
    """Number of fields once empty fields at the end of the line are removed.

    ``\\z`` is the absolute end of the text, so a final carriage return is a
    real, non-empty field.
    """
    stripped = F.regexp_replace(_col(line), "\t+\\z", "")
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, "\t", -1)))
