"""Time helpers that do not depend on the session time zone.

Day and hour buckets are computed from epoch microseconds, so they are UTC whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_start(day) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * MICROS_PER_DAY)


def millis_between(later, earlier) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1000).cast("long")


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_HOUR))


def ts_literal(value) -> Column:
    """A UTC timestamp literal from a datetime or an ISO string such as ``2026-05-01 00:00:00``."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    text = str(value).strip().replace(" ", "T")
    if not (text.endswith("Z") or "+" in text[10:]):
        text += "Z"
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return ts_literal(parsed)


def days_back(as_of, days: float) -> Column:
    """``as_of`` minus a number of 24-hour days."""
    return F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(int(days * MICROS_PER_DAY)))


def hours_back(as_of, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts_literal(as_of)) - F.lit(int(hours * MICROS_PER_HOUR)))
