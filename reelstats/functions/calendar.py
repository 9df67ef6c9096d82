"""UTC calendar parts computed from epoch seconds.

Dates come from whole days since 1970-01-01 and clock parts from the seconds
within the day, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400


def utc_date(epoch_s: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(DAY_S)).cast("int"))


def seconds_of_day(epoch_s: Column) -> Column:
    return F.pmod(epoch_s, F.lit(DAY_S))


def utc_hour(epoch_s: Column) -> Column:
    return F.floor(seconds_of_day(epoch_s) / 3600).cast("int")


def utc_minute(epoch_s: Column) -> Column:
    return F.floor(F.pmod(epoch_s, F.lit(3600)) / 60).cast("int")


def utc_second(epoch_s: Column) -> Column:
    return F.pmod(epoch_s, F.lit(60)).cast("int")


def day_of_quarter(date: Column) -> Column:
    return (F.datediff(date, F.trunc(date, "quarter")) + 1).cast("int")


def iso_weekday(date: Column) -> Column:
    """Monday 1 … Sunday 7."""
    return (F.weekday(date) + 1).cast("int")


def month_name(date: Column) -> Column:
    return F.date_format(date, "MMMM")


def weekday_name(date: Column) -> Column:
    return F.date_format(date, "EEEE")


def calendar_columns(epoch_s: Column) -> dict[str, Column]:
    """All calendar and clock parts of a UTC instant given in epoch seconds."""
    d = utc_date(epoch_s)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "day_of_quarter": day_of_quarter(d),
        "weekday": iso_weekday(d),
        "weekday_name": weekday_name(d),
        "hour": utc_hour(epoch_s),
        "minute": utc_minute(epoch_s),
        "second": utc_second(epoch_s),
        "date": d,
    }
