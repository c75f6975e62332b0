"""The date dimension: one row per day with calendar, ISO, fiscal and holiday columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import (MICROS_PER_DAY, date_key, fiscal_quarter, fiscal_year,
                                    iso_weekday)

# Default calendar span of the warehouse.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2032, 12, 31)

# Fixed-date holidays flagged in the calendar: (month, day, name).  Dates are
# not moved off weekends.
HOLIDAYS = (
    (1, 1, "New Year's Day"),
    (7, 4, "Independence Day"),
    (12, 25, "Christmas Day"),
)

# The fiscal year starts on 1 February and is named after its starting year.
FISCAL_START_MONTH = 2


# Calendar columns that a stored calendar may lack and that are derived from ``full_date``.
BACKFILLED_COLUMNS = ("month_short", "quarter_name", "year_month", "day_of_year", "week_of_year",
                      "fiscal_year", "fiscal_quarter", "is_holiday")


def calendar_columns(d, fiscal_start_month: int = FISCAL_START_MONTH,
                     holidays=HOLIDAYS) -> dict:
    """Every calendar column as an expression of the date column ``d``."""
    holiday = F.lit(None).cast("string")
    for month, day, name in reversed(holidays):
        holiday = F.when((F.month(d) == month) & (F.dayofmonth(d) == day), F.lit(name)).otherwise(holiday)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "year_month": F.date_format(d, "yyyy-MM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": iso_weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": iso_weekday(d) >= 6,
        "fiscal_year": fiscal_year(d, fiscal_start_month),
        "fiscal_quarter": fiscal_quarter(d, fiscal_start_month),
        "is_holiday": holiday.isNotNull(),
        "holiday_name": holiday,
    }


def date_dimension(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                   fiscal_start_month: int = FISCAL_START_MONTH,
                   holidays=HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    base = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    cols = calendar_columns(F.col("full_date"), fiscal_start_month, holidays)
    return base.select(*[expr.alias(name) for name, expr in cols.items()])


def calendar_span(orders: DataFrame, start: dt.date = DEFAULT_START,
                  end: dt.date = DEFAULT_END) -> tuple[dt.date, dt.date]:
    """The default span, widened to whole years covering every order's UTC date.

    Only the minimum and maximum order timestamp are read (Parquet footers can
    answer them).
    """
    row = orders.agg(F.unix_micros(F.min("order_ts")), F.unix_micros(F.max("order_ts"))).first()
    epoch = dt.date(1970, 1, 1)
    lo = None if row[0] is None else epoch + dt.timedelta(days=row[0] // MICROS_PER_DAY)
    hi = None if row[1] is None else epoch + dt.timedelta(days=row[1] // MICROS_PER_DAY)
    if lo is not None and lo < start:
        start = dt.date(lo.year, 1, 1)
    if hi is not None and hi > end:
        end = dt.date(hi.year, 12, 31)
    return start, end
