"""Date and time-bound expressions of search requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A literal date column from a date, an ISO text or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def previous_day_text(run_date) -> Column:
    """The day before the run date as 'YYYY-MM-DD'."""
    return F.date_format(F.date_sub(as_date(run_date), 1), "yyyy-MM-dd")


def day_start(day_text) -> Column:
    return F.to_timestamp(F.concat(_col(day_text), F.lit(" 00:00:00")), "yyyy-MM-dd HH:mm:ss")


def day_end(day_text) -> Column:
    return F.to_timestamp(F.concat(_col(day_text), F.lit(" 23:59:59")), "yyyy-MM-dd HH:mm:ss")


def is_real_day(text) -> Column:
    """'YYYY-MM-DD' naming a real calendar day."""
    t = _col(text)
    return t.rlike(DAY_TEXT) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull()


def is_real_datetime(text) -> Column:
    """'YYYY-MM-DD HH:MM:SS' naming a real time."""
    t = _col(text)
    return (t.rlike(DATETIME_TEXT)
            & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def parse_datetime(text) -> Column:
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd HH:mm:ss"))
