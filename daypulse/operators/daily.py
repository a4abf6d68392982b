"""Daily event series: counts per shop and day, activity spans and filters.

The daily series is the base of every feature job. Raw events are reduced to
``(shop, day)`` counts first; Spark's partial aggregation collapses them inside
each scan task, so a shop holding a large share of all events still ships only
one row per day and task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.calendar import calendar_columns, day_of, day_number, days_between

KEY = "shop_id"


def daily_counts(events: DataFrame, key: str = KEY, time: str = "timestamp") -> DataFrame:
    """Events per key and calendar day: ``key, event_date, nevents``.

    Every row counts, repeats included. NULL keys and NULL times form their
    own groups, as a plain ``GROUP BY`` would make them.
    """
    return (
        events.select(F.col(key), day_of(events, time).alias("event_date"))
        .groupBy(key, "event_date")
        .agg(F.count(F.lit(1)).alias("nevents"))
    )


def daily_counts_with_calendar(
    events: DataFrame, key: str = KEY, time: str = "timestamp"
) -> DataFrame:
    """Daily counts laid out as ``key, year, month, day, DoW, date, nevents``.

    Grouping is by key and day only; the calendar strings are formatted once
    per output row rather than once per event.
    """
    return daily_counts(events, key, time).select(
        key, *calendar_columns("event_date"), "nevents"
    )


def counted_days(events: DataFrame, key: str = KEY, time: str = "timestamp") -> DataFrame:
    """Event rows reduced to ``key, date``, skipping NULL keys and times."""
    day = day_of(events, time)
    return events.where(F.col(key).isNotNull() & day.isNotNull()).select(
        F.col(key), day.alias("date")
    )


def pay_series(pay: DataFrame, key: str = KEY, time: str = "timestamp") -> DataFrame:
    """Payments per shop and day: ``key, date, nevents``; no NULL groups."""
    return (
        counted_days(pay, key, time)
        .groupBy(key, "date")
        .agg(F.count(F.lit(1)).alias("nevents"))
    )


def count_tagged(events: DataFrame, *keys: str) -> DataFrame:
    """Payments and views per ``keys`` of rows tagged ``is_pay``; NULL where there are none."""
    return events.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_pay"), F.lit(1))).alias("pay_events"),
        F.sum(F.when(~F.col("is_pay"), F.lit(1))).alias("view_events"),
    )


def daily_rollup(
    pay: DataFrame, view: DataFrame, key: str = KEY, time: str = "timestamp"
) -> DataFrame:
    """Combined daily series ``key, date, pay_events, view_events``.

    One row per key and day with payments or views; a series without events
    that day is NULL, never 0. Both logs are tagged, unioned and counted in a
    single aggregation, so the pair costs one shuffle instead of two plus a
    full outer join.
    """
    tagged = (
        counted_days(pay, key, time)
        .withColumn("is_pay", F.lit(True))
        .unionByName(counted_days(view, key, time).withColumn("is_pay", F.lit(False)))
    )
    return count_tagged(tagged, key, "date")


def activity_span(series: DataFrame, key: str = KEY, value: str = "pay_events") -> DataFrame:
    """First and last day with ``value`` present per key, and the days between.

    ``series`` is a daily series with one row per key and day.
    """
    present = F.when(F.col(value).isNotNull(), F.col("date"))
    return (
        series.groupBy(key)
        .agg(F.min(present).alias("first_date"), F.max(present).alias("last_date"))
        .where(F.col("first_date").isNotNull())
        .withColumn("span_days", days_between("last_date", "first_date"))
    )


def with_activity_span(series: DataFrame, key: str = KEY, value: str = "pay_events") -> DataFrame:
    """Attach each key's first and last ``value`` day to every series row.

    Computed as a window over the key, so it reuses the partitioning that the
    calendar lags need instead of joining an aggregate back.
    """
    w = (
        Window.partitionBy(key)
        .orderBy(day_number("date"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    present = F.when(F.col(value).isNotNull(), F.col("date"))
    return series.withColumn("first_date", F.min(present).over(w)).withColumn(
        "last_date", F.max(present).over(w)
    )


def min_span(days: int) -> F.Column:
    """Shops whose last and first payment days are more than ``days`` apart."""
    return days_between("last_date", "first_date") > days


def past_warmup(days: int) -> F.Column:
    """Days more than ``days`` after the shop's first payment day."""
    return days_between("date", "first_date") > days


def filter_min_span(spans: DataFrame, days: int) -> DataFrame:
    """Keep rows of shops whose activity span exceeds ``days`` (strictly)."""
    return spans.where(min_span(days))


def filter_warmup(series: DataFrame, days: int) -> DataFrame:
    """Keep days more than ``days`` after the shop's first payment (strictly)."""
    return series.where(past_warmup(days))


def rename_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; every source column must exist."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(names)


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there.

    Later jobs read the saved rows instead of recomputing the lineage, and a
    lost executor costs a re-read, not a recomputation. ``partitions`` caps the
    partition count first (``coalesce``, no shuffle).
    """
    if partitions is not None:
        df = df.coalesce(partitions)
    return df.checkpoint(eager=True)
