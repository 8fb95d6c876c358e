"""Timestamp and date expressions.

Timestamps carry no zone (``timestamp_ntz``), so nothing here depends on the
session time zone.  Durations are taken in whole microseconds as longs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_HOUR = 3_600_000_000
MINUTES_TYPE = T.DecimalType(12, 2)

# Accepted timestamp text: a date, optionally followed by a space or T and a
# time with seconds and up to six fractional digits.
STRICT_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast(T.TimestampNTZType())


def elapsed_micros(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds; NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def rounded_minutes(micros: Column) -> Column:
    """Minutes rounded half away from zero to two places, as decimal(12,2);
    NULL for a NULL or negative duration.  Rounding is done on integers so
    that no binary fraction decides a tie."""
    hundredths = F.floor(
        (micros + F.lit(300_000)).cast(T.DecimalType(20, 0))
        / F.lit(600_000).cast(T.DecimalType(20, 0))
    )
    value = (hundredths * F.lit(Decimal("0.01"))).cast(MINUTES_TYPE)
    return F.when(micros >= 0, value)


def age_hours(created: Column, as_of: Column) -> Column:
    """Fractional hours from ``created`` to ``as_of``."""
    return elapsed_micros(created, as_of) / F.lit(float(MICROS_PER_HOUR))


def to_day(c: Column) -> Column:
    """Calendar date of a timestamp or date text; invalid input gives NULL."""
    return c.try_cast(T.DateType())


def calendar_parts(d: Column) -> dict[str, Column]:
    """English day name, month number and year of a date."""
    return {
        "day_of_week": F.date_format(d, "EEEE"),
        "month_num": F.month(d).cast("int"),
        "year_num": F.year(d).cast("int"),
    }


def parse_strict_timestamp(c: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]``, the same with ``T``, or a bare
    date (midnight) into ``timestamp_ntz``.  Any other text, and impossible
    dates or times, give NULL."""
    shaped = F.when(c.rlike(STRICT_TIMESTAMP), c)
    return shaped.try_cast(T.TimestampNTZType())
