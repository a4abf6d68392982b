"""Payments rolled up over shop segments: cities and categories.

Payments are first reduced per shop (and day or month), then joined to a
segment map with one row per shop and segment value, so the join carries
aggregated rows only (see ``daypulse.operators.dimension``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.text import normalized_name

KEY = "shop_id"


def shop_cities(shops: DataFrame) -> DataFrame:
    """One row per shop and distinct comparable city name (NFC, trimmed, lower case)."""
    return (
        shops.where(F.col(KEY).isNotNull())
        .select(KEY, normalized_name("city_name").alias("city"))
        .distinct()
    )


def shop_categories(shops: DataFrame) -> DataFrame:
    """One row per shop and distinct ``(category1, category2)`` pair, as stored."""
    return shops.where(F.col(KEY).isNotNull()).select(KEY, "category1", "category2").distinct()


def monthly_city_pay(pay_series: DataFrame, shops: DataFrame) -> DataFrame:
    """Payments and paying shops per city and calendar month.

    ``pay_series`` is ``shop_id, date, nevents``.
    """
    monthly = pay_series.groupBy(KEY, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("nevents").alias("pay_events")
    )
    return (
        monthly.join(shop_cities(shops), KEY)
        .groupBy("city", "year", "month")
        .agg(F.sum("pay_events").alias("pay_events"), F.count(F.lit(1)).alias("shops"))
    )


def category_daily_pay(pay_series: DataFrame, shops: DataFrame) -> DataFrame:
    """Payments and paying shops per ``(category1, category2)`` and day."""
    return (
        pay_series.join(shop_categories(shops), KEY)
        .groupBy("category1", "category2", "date")
        .agg(F.sum("nevents").alias("pay_events"), F.count(F.lit(1)).alias("shops"))
    )


def top_shops_per_city(pay_series: DataFrame, shops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` shops with the most payments per city; ties go to the smaller id.

    The ``row_number() <= k`` filter lets Spark insert a partial per-city limit
    before the shuffle, so a city holding most shops sends only ``k`` rows per
    task to the final ranking.
    """
    totals = pay_series.groupBy(KEY).agg(F.sum("nevents").alias("pay_events"))
    ranked = totals.join(shop_cities(shops), KEY).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("city").orderBy(F.desc("pay_events"), F.asc(KEY))),
    )
    return ranked.where(F.col("rank") <= k).select("city", "rank", KEY, "pay_events")
