"""Data-quality checks on the event logs and the shop directory.

These explain rows that the feature tables drop or count twice: invalid
events, events of shops missing from the directory, shops listed twice, rows
delivered more than once, and how late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.sources.tables import EVENT_SCHEMA, SHOP_ATTRIBUTES, require_columns

KEY = "shop_id"
EVENT_FIELDS = tuple(f.name for f in EVENT_SCHEMA.fields)
MICROS_PER_SECOND = 1_000_000


def tagged_logs(pay: DataFrame, view: DataFrame, columns=EVENT_FIELDS) -> DataFrame:
    """Both logs in one frame with ``source`` = ``'pay'`` or ``'view'``."""
    return (
        pay.select(F.lit("pay").alias("source"), *columns)
        .unionByName(view.select(F.lit("view").alias("source"), *columns))
    )


def rejection_reason(start: str, end: str) -> Column:
    """Why an event row is invalid, or NULL when it is valid.

    The first failing test wins: missing shop, missing time, time outside the
    inclusive period ``[start, end]``.
    """
    ts = F.col("timestamp")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (
        F.when(F.col(KEY).isNull(), F.lit("null_shop"))
        .when(ts.isNull(), F.lit("null_time"))
        .when((ts < lo) | (ts > hi), F.lit("out_of_range"))
    )


def classify_events(pay: DataFrame, view: DataFrame, start: str, end: str) -> DataFrame:
    """Every row of both logs with ``source`` and its ``reason`` (NULL if good)."""
    require_columns(pay, "pay", EVENT_FIELDS)
    require_columns(view, "view", EVENT_FIELDS)
    return tagged_logs(pay, view).withColumn("reason", rejection_reason(start, end))


def orphan_shops(pay: DataFrame, view: DataFrame, shops: DataFrame) -> DataFrame:
    """Shops with events but no directory row, with their row counts per log."""
    counts = (
        tagged_logs(pay, view, (KEY,))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.when(F.col("source") == "pay", 1)).alias("pay_rows"),
            F.count(F.when(F.col("source") == "view", 1)).alias("view_rows"),
        )
    )
    return counts.join(shops.select(KEY).where(F.col(KEY).isNotNull()), KEY, "left_anti")


def duplicate_shops(shops: DataFrame) -> DataFrame:
    """Shops with several directory rows, and how many distinct versions.

    Grouping by all columns treats NULLs as equal, so versions compare rows
    exactly; two aggregations, the second over distinct rows only.
    """
    columns = (KEY,) + SHOP_ATTRIBUTES
    versions = shops.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(KEY)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def repeated_rows(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Groups of identical rows (NULLs equal) occurring at least twice per log."""
    return (
        tagged_logs(pay, view)
        .groupBy("source", *EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def delay_micros() -> Column:
    """``received_at - timestamp`` in microseconds; negative if the clock ran ahead."""
    return F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))


def late_arrival_profile(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Per log and event day: rows, rows over 1 hour and 2 days late, largest delay."""
    delay = delay_micros()
    return (
        tagged_logs(pay, view, ("timestamp", "received_at"))
        .where(F.col("timestamp").isNotNull())
        .select("source", F.to_date("timestamp").alias("date"), delay.alias("delay"))
        .groupBy("source", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > 3600 * MICROS_PER_SECOND, 1)).alias("late_1h"),
            F.count(F.when(F.col("delay") > 172800 * MICROS_PER_SECOND, 1)).alias("late_2d"),
            F.floor(F.max("delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_s"),
        )
    )
