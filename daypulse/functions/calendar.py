"""Calendar expressions over event times and days.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation. A *day* is the calendar date written
in an event time: for ``TIMESTAMP_NTZ`` and ``DATE`` values it does not depend
on the session time zone; for zoned ``TIMESTAMP`` values it is the day in the
session time zone; ISO strings are parsed with ``try_cast`` so a malformed value
gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Output names of the calendar fields, in the order the feature tables use.
CALENDAR_FIELDS = ("year", "month", "day", "DoW", "date")


def day_of(df: DataFrame, column: str) -> Column:
    """The calendar day of ``df[column]`` as a DATE column.

    The conversion depends on the stored type, which is read from the schema.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.to_date(c)
    if isinstance(dtype, T.StringType):
        return F.to_date(c.try_cast(T.TimestampNTZType()))
    raise TypeError(f"column {column!r} has type {dtype.simpleString()}, not a time")


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01; the ordering key for calendar windows."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day)


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, such as ``Thursday``."""
    return F.date_format(day, "EEEE")


def iso_date(day: Column | str) -> Column:
    """The day as a ``yyyy-MM-dd`` string."""
    return F.date_format(day, "yyyy-MM-dd")


def calendar_columns(day: Column | str) -> list[Column]:
    """``year, month, day, DoW, date`` of a DATE column, NULL for NULL."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_name(d).alias("DoW"),
        iso_date(d).alias("date"),
    ]


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(end, start)


def days_before(day: Column | str, k: int) -> Column:
    """The date ``k`` days before ``day``."""
    return F.date_sub(day, k)


def same_day(text_day: Column, day: Column) -> Column:
    """Compare a day held as text with a DATE without an implicit cast."""
    return F.to_date(text_day.try_cast(T.DateType())) == day
