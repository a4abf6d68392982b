"""Approximate aggregates for large logs.

* distinct payers per shop-day with HyperLogLog sketches (mergeable, so daily
  sketches can later be unioned into weekly or monthly estimates);
* daily payment quantiles per shop with Spark's Greenwald-Khanna aggregate;
* heavy-hitter shops in one pass with Spark's mergeable frequent-items summaries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "shop_id"

# log2 of the HyperLogLog bucket count: relative standard error about 1.6%.
HLL_LG_K = 12


def approx_distinct_per_day(pay_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact payments and estimated distinct payers per shop and day.

    ``pay_rows`` holds ``shop_id, date, user_id``; NULL users are not counted.
    """
    return pay_rows.groupBy(KEY, "date").agg(
        F.count(F.lit(1)).alias("pay_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("payers_est"),
    )


def daily_payer_sketches(pay_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of paying users per shop and day, plus exact payments.

    Stored sketches can be unioned later into estimates for any set of days
    without reading the log again.
    """
    return pay_rows.groupBy(KEY, "date").agg(
        F.count(F.lit(1)).alias("pay_events"), F.hll_sketch_agg("user_id", lg_k).alias("payers_sketch")
    )


def weekly_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Payments and estimated distinct payers per shop and ISO week, from daily sketches."""
    return (
        sketches.groupBy(
            KEY,
            F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
            F.weekofyear("date").alias("iso_week"),
        )
        .agg(F.sum("pay_events").alias("pay_events"), F.hll_union_agg("payers_sketch").alias("_sketch"))
        .withColumn("payers_est", F.hll_sketch_estimate("_sketch"))
        .drop("_sketch")
    )


def daily_pay_quantiles(pay_series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Active days and approximate median and 90th percentile of daily payments per shop."""
    q = F.percentile_approx("nevents", [0.5, 0.9], accuracy)
    return (
        pay_series.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("pay_days"), q.alias("_q"))
        .select(KEY, "pay_days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_hitters(keys: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of all non-NULL keys, with estimated counts.

    ``keys`` has one column ``key``. Every key with count ``>= share * N`` is
    reported, none below ``(share - error) * N``, and estimates are within
    ``error * N`` of the true count. One pass: each task keeps a summary of
    bounded size, and only the summaries are merged.
    """
    # At most so many keys can reach the share. A summary with room for n keys
    # is off by at most 3.5 / n of all rows.
    most = math.ceil(1 / (share - error))
    tracked = math.ceil(3.5 / error)
    top = F.expr(f"approx_top_k(key, {most}, {tracked})")
    return (
        keys.where(F.col("key").isNotNull())
        .agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
        .select("total", F.inline("top").alias("key", "estimate"))
        .where(F.col("estimate") >= F.lit(share) * F.col("total"))
        .select("key", "estimate")
    )
