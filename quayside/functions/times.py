"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = timedelta(hours=1) // MICROSECOND
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND

_MAX_SPAN_DAYS = date.max.toordinal()


def moment(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``.

    Avoids ``timestampdiff``, which shifts timestamps in a DST gap of the session time zone.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the 24-hour days from ``start`` to ``end``, floored: minus one hour gives -1."""
    # Integer division truncates toward zero, so shift the duration to be positive first.
    shifted_micros = elapsed_micros(start, end) + _MAX_SPAN_DAYS * MICROS_PER_DAY
    return (
        F.call_function("div", shifted_micros, F.lit(MICROS_PER_DAY)) - _MAX_SPAN_DAYS
    )


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_number(timestamp: Column | str) -> Column:
    """Return whole weeks since 1970-01-01, as a bucket for partitioning and range joins."""
    return F.floor(F.unix_date(F.to_date(timestamp)) / 7)
