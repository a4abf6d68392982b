"""Per-shop views of the daily series: weekday and weekly profiles, history
completeness, dense and rolling series, and simple day-level ratios.

All operators take the combined daily rollup (``shop_id, date, pay_events,
view_events``) or the payment series, never raw events, so their shuffles carry
one row per shop and day. Windows are keyed by shop and ordered by day number
with calendar range frames, which stay exact across missing days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_number, weekday_name
from daypulse.operators.lags import timeline

KEY = "shop_id"


def pay_days(rollup: DataFrame) -> DataFrame:
    """Rows of the rollup with payments."""
    return rollup.where(F.col("pay_events").isNotNull())


def weekday_profile(rollup: DataFrame) -> DataFrame:
    """Per shop and weekday: active days, total and mean payments per active day."""
    return (
        pay_days(rollup)
        .groupBy(KEY, weekday_name("date").alias("DoW"))
        .agg(F.count(F.lit(1)).alias("active_days"), F.sum("pay_events").alias("pay_total"))
        .withColumn("pay_mean", F.col("pay_total") / F.col("active_days"))
    )


def weekly_pay_counts(rollup: DataFrame) -> DataFrame:
    """Payments and active days per shop and ISO-8601 week."""
    days = pay_days(rollup)
    return (
        days.groupBy(
            KEY,
            F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
            F.weekofyear("date").alias("iso_week"),
        )
        .agg(F.sum("pay_events").alias("pay_events"), F.count(F.lit(1)).cast("int").alias("active_days"))
    )


def history_summary(rollup: DataFrame) -> DataFrame:
    """How complete each shop's payment history is.

    ``first_date, last_date, active_days, missing_days`` plus the longest run
    of days without payments inside the span and the longest run of
    consecutive payment days. Runs are found as islands: consecutive days share
    ``day_number - row_number``. The second aggregation reuses the shop
    partitioning of the window, so it adds no shuffle.
    """
    dn = day_number("date")
    w = Window.partitionBy(KEY).orderBy(dn)
    marked = pay_days(rollup).select(
        KEY,
        "date",
        (dn - F.lag(dn).over(w) - 1).alias("gap_before"),
        (dn - F.row_number().over(w)).alias("island"),
    )
    runs = marked.groupBy(KEY, "island").agg(
        F.count(F.lit(1)).alias("run"),
        F.min("date").alias("run_first"),
        F.max("date").alias("run_last"),
        F.max("gap_before").alias("gap"),
    )
    return runs.groupBy(KEY).agg(
        F.min("run_first").alias("first_date"),
        F.max("run_last").alias("last_date"),
        F.sum("run").alias("active_days"),
        (F.datediff(F.max("run_last"), F.min("run_first")) + 1 - F.sum("run")).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.max("run").cast("int").alias("longest_streak"),
    )


def dense_daily_series(rollup: DataFrame, values: Sequence[str] = ("pay_events", "view_events")) -> DataFrame:
    """Every calendar day from each shop's first to last payment day, 0 for no events.

    Each row of the series also stands for the days up to the next one, which
    one window per shop finds, so the series is read once. Views outside the
    span are left out.
    """
    days = timeline(KEY)
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    present = F.when(F.col("pay_events").isNotNull(), F.col("date"))
    placed = rollup.select(
        KEY,
        F.col("date").alias("from"),
        *values,
        F.min(present).over(whole).alias("first"),
        F.max(present).over(whole).alias("last"),
        F.lead("date").over(days).alias("next"),
    ).where(F.col("from").between(F.col("first"), F.col("last")))
    until = F.when(F.col("from") == F.col("last"), F.col("from")).otherwise(F.date_sub("next", 1))
    filled = placed.withColumn("date", F.explode(F.sequence("from", until)))
    own = F.col("date") == F.col("from")
    zero = F.lit(0).cast("bigint")
    return filled.select(KEY, "date", *[F.coalesce(F.when(own, F.col(v)), zero).alias(v) for v in values])


def rolling_totals(rollup: DataFrame, days: int = 7) -> DataFrame:
    """Payments and views over the ``days`` calendar days ending on each payment day."""
    frame = timeline(KEY).rangeBetween(-(days - 1), 0)
    zero = F.lit(0).cast("bigint")
    return (
        rollup.select(
            KEY,
            "date",
            "pay_events",
            F.coalesce(F.sum("pay_events").over(frame), zero).alias(f"pay_{days}d"),
            F.coalesce(F.sum("view_events").over(frame), zero).alias(f"view_{days}d"),
        )
        .where(F.col("pay_events").isNotNull())
        .drop("pay_events")
    )


def week_over_week(rollup: DataFrame) -> DataFrame:
    """Each payment day next to the same weekday one week earlier."""
    week_ago = F.max("pay_events").over(timeline(KEY).rangeBetween(-7, -7))
    return (
        rollup.select(KEY, "date", "pay_events", week_ago.alias("pay_week_ago"))
        .where(F.col("pay_events").isNotNull())
        .withColumn("pay_change", F.col("pay_events") - F.col("pay_week_ago"))
    )


def view_only_days(rollup: DataFrame) -> DataFrame:
    """Days with views but no payments."""
    return rollup.where(F.col("pay_events").isNull() & F.col("view_events").isNotNull()).select(
        KEY, "date", "view_events"
    )


def view_to_pay_ratio(rollup: DataFrame) -> DataFrame:
    """Payments per view on days with both."""
    return rollup.where(F.col("pay_events").isNotNull() & F.col("view_events").isNotNull()).select(
        KEY,
        "date",
        "pay_events",
        "view_events",
        (F.col("pay_events").cast("double") / F.col("view_events")).alias("pay_per_view"),
    )


def platform_totals(rollup: DataFrame) -> DataFrame:
    """Platform-wide payments, views, paying shops and viewed shops per day."""
    zero = F.lit(0).cast("bigint")
    return rollup.groupBy("date").agg(
        F.coalesce(F.sum("pay_events"), zero).alias("pay_events"),
        F.coalesce(F.sum("view_events"), zero).alias("view_events"),
        F.count("pay_events").alias("paying_shops"),
        F.count("view_events").alias("viewed_shops"),
    )


def distinct_payers(pay_rows: DataFrame) -> DataFrame:
    """Payments and distinct paying users per shop and day.

    ``pay_rows`` holds ``shop_id, date, user_id`` for counted payments.
    """
    return pay_rows.groupBy(KEY, "date").agg(
        F.count(F.lit(1)).alias("pay_events"), F.countDistinct("user_id").alias("payers")
    )


def weekday_anomalies(rollup: DataFrame, weeks: int = 4, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Payment days far from the same weekday's level over the previous weeks.

    The baseline of day ``d`` is the mean payments on ``d - 7``, ``d - 14``,
    ... ``d - 7 * weeks``, days without payments counting as 0. Days whose
    baseline is positive and whose ratio to it is at least ``high`` or at most
    ``low`` are returned, from ``weeks`` weeks after the shop's first payment
    day on; earlier there is no level to compare with. The window is keyed by shop and weekday, so every
    row of its range frame is a same-weekday day.
    """
    dn = day_number("date")
    same_weekday = Window.partitionBy(KEY, F.dayofweek("date")).orderBy(dn).rangeBetween(-7 * weeks, -7)
    baseline = F.coalesce(F.sum("pay_events").over(same_weekday), F.lit(0)) / F.lit(float(weeks))
    first_day = F.min(dn).over(Window.partitionBy(KEY))
    scored = (
        pay_days(rollup)
        .select(KEY, "date", "pay_events", baseline.alias("weekday_baseline"), (dn - first_day).alias("age"))
        .where((F.col("weekday_baseline") > 0) & (F.col("age") >= 7 * weeks))
        .drop("age")
        .withColumn("ratio", F.col("pay_events") / F.col("weekday_baseline"))
    )
    return scored.where((F.col("ratio") >= high) | (F.col("ratio") <= low))


def repeat_payers(pay_rows: DataFrame) -> DataFrame:
    """Per shop and month: paying users, those paying on two or more days, and their share.

    ``pay_rows`` holds ``shop_id, date, user_id``; NULL users are not counted.
    The first aggregation is keyed by user as well, so a busy shop's month is
    spread over many tasks before the per-month totals.
    """
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    per_user = (
        pay_rows.where(F.col("user_id").isNotNull())
        .groupBy(KEY, *month, "user_id")
        .agg(F.countDistinct("date").alias("days"))
    )
    return (
        per_user.groupBy(KEY, "year", "month")
        .agg(F.count(F.lit(1)).alias("payers"), F.count(F.when(F.col("days") >= 2, 1)).alias("repeat_payers"))
        .withColumn("repeat_share", F.col("repeat_payers") / F.col("payers"))
    )
