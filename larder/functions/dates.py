"""Calendar expressions that do not depend on the session time zone.

Timestamps are instants; days, months and hours are taken in UTC by integer
arithmetic on epoch microseconds, so a job gives the same buckets whatever
``spark.sql.session.timeZone`` the caller runs with, and the expressions stay
inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Open end of a validity interval.
OPEN_END = dt.date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """Date of an integer ``yyyyMMdd`` key."""
    key = _col(key)
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def utc_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime for use as a literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_timestamp(value)).cast("timestamp")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def fiscal_year(d: Column | str, start_month: int = 2) -> Column:
    """Fiscal year named after the calendar year in which it starts."""
    return F.year(F.add_months(_col(d), 1 - start_month)).cast("int")


def fiscal_quarter(d: Column | str, start_month: int = 2) -> Column:
    """Quarter of the fiscal year that starts in ``start_month``."""
    return F.quarter(F.add_months(_col(d), 1 - start_month)).cast("int")
