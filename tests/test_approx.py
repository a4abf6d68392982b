"""Approximate operators against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from compare import data_dir
from daypulse import jobs
from daypulse.operators.approx import heavy_hitters


def test_heavy_hitters_meet_their_bounds(spark):
    # Made-up key stream: a few heavy keys, many light ones, NULLs ignored.
    keys = [1] * 3000 + [2] * 1200 + [3] * 105 + [4] * 95 + list(range(100, 5100)) + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "key bigint").repartition(7)
    exact = Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    got = {r.key: r.estimate for r in heavy_hitters(df, 0.01, 0.001).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_approx_top_shops_on_sample(spark):
    base = data_dir("odd")
    got = {r.shop_id: r.pay_est for r in jobs.approx_top_shops(spark, base).collect()}
    pay = spark.read.parquet(f"{base}/user_pay.parquet").where(F.col("shop_id").isNotNull())
    n = pay.count()
    exact = {r.shop_id: r["count"] for r in pay.groupBy("shop_id").count().collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(e - exact[s]) <= 0.001 * n for s, e in got.items())


def test_distinct_payer_estimates_within_bounds(spark):
    base = data_dir("sf0.01")
    est = jobs.approx_daily_distinct_payers(spark, base)
    exact = jobs.daily_distinct_payers(spark, base)
    rows = est.join(exact, ["shop_id", "date"], "full_outer").collect()
    assert all(r.payers_est is not None and r.payers is not None for r in rows)
    close = sum(abs(r.payers_est - r.payers) <= 0.05 * r.payers for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(abs(r.payers_est - r.payers) <= max(0.15 * r.payers, 2) for r in rows)


def test_quantiles_are_sample_values_near_exact_ranks(spark):
    base = data_dir("odd")
    got = {r.shop_id: r for r in jobs.approx_daily_pay_quantiles(spark, base).collect()}
    series = jobs._pay_series(spark, base).collect()
    per_shop: dict[int, list[int]] = {}
    for r in series:
        per_shop.setdefault(r.shop_id, []).append(r.nevents)
    assert set(got) == set(per_shop)
    for shop, values in per_shop.items():
        values.sort()
        n = len(values)
        row = got[shop]
        assert row.pay_days == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sample_is_reproducible_and_near_its_fraction(spark):
    base = data_dir("sf0.01")
    source = jobs.features_strict(spark, base)
    first = Counter(tuple(r) for r in jobs.sample_features_strict(spark, base).collect())
    again = Counter(tuple(r) for r in jobs.sample_features_strict(spark, base).collect())
    rows = Counter(tuple(r) for r in source.collect())
    n, m = sum(rows.values()), sum(first.values())
    assert first == again
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert all(rows[r] >= c for r, c in first.items())


def test_weekly_payers_from_unioned_daily_sketches(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    est = jobs.weekly_distinct_payers(spark, base)
    rows = jobs._pay_rows(spark, base)
    exact = rows.groupBy(
        "shop_id",
        F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
        F.weekofyear("date").alias("iso_week"),
    ).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("payers"))
    joined = est.join(exact, ["shop_id", "iso_year", "iso_week"], "full_outer").collect()
    assert all(r.payers_est is not None and r.payers is not None and r.pay_events == r.n for r in joined)
    close = sum(abs(r.payers_est - r.payers) <= 0.05 * r.payers for r in joined)
    assert close >= 0.95 * len(joined)
    assert all(abs(r.payers_est - r.payers) <= max(0.15 * r.payers, 2) for r in joined)
