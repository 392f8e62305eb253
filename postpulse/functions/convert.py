"""Conversions from the collector's text fields to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer counter as text: an optional sign followed by ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# A number as decimal text; the casts alone would also take '12d' and '0x1p3'.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Epoch milliseconds whose microseconds still fit in a BIGINT.
_MAX_MILLIS = 9.2e15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text) -> Column:
    return _col(text).rlike(INTEGER_TEXT)


def decimal_text_to_double(text) -> Column:
    """DOUBLE of decimal text; NULL for anything else."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def integer_text_to_long(text) -> Column:
    """BIGINT of an optional sign and digits; NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def millis_text_to_timestamp(text) -> Column:
    """Decimal epoch milliseconds as text to a UTC timestamp.

    The value is rounded half away from zero; text that is not a finite
    number ('nan', 'None', '') gives NULL.
    """
    d = decimal_text_to_double(text)
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(_MAX_MILLIS))
    return F.when(finite, F.timestamp_millis(F.round(d, 0).cast("long")))


def millis_to_timestamp(millis) -> Column:
    """BIGINT epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(_col(millis))


def is_readable_millis(text) -> Column:
    d = decimal_text_to_double(text)
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(_MAX_MILLIS))


def to_text(column: Column, data_type) -> Column:
    """Text form of a post field: NULL stays NULL, numbers in decimal,
    booleans 'true'/'false', lists and structs as compact JSON."""
    from pyspark.sql import types as T
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    return column.cast("string")
