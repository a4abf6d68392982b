"""Calendar lags on random sparse series equal a brute-force lookup."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from daypulse.operators.lags import calendar_lags

DAY0 = dt.date(2024, 1, 1)

series_strategy = st.dictionaries(
    keys=st.tuples(st.integers(1, 3), st.integers(0, 25)),
    values=st.tuples(st.one_of(st.none(), st.integers(1, 9)), st.one_of(st.none(), st.integers(1, 9))),
    max_size=70,
).map(lambda d: {k: v for k, v in d.items() if v != (None, None)})


def brute(series, lags, missing):
    out = set()
    for (shop, t), (p, v) in series.items():
        if p is None:
            continue
        values = []
        for name in (0, 1):
            for k in lags:
                hit = series.get((shop, t - k))
                values.append(None if hit is None else hit[name])
        if missing == "drop" and any(x is None for x in values):
            continue
        if missing == "zero":
            values = [0 if x is None else x for x in values]
        out.add((shop, DAY0 + dt.timedelta(days=t), p, *values))
    return out


@settings(max_examples=30, deadline=None)
@given(
    series=series_strategy,
    missing=st.sampled_from(["drop", "zero", "keep"]),
    lags=st.sampled_from([(1, 2, 3, 5, 7), (1, 2, 3), (1, 2, 3, 4, 5, 6, 7)]),
)
def test_window_lags_match_brute_force(spark, series, missing, lags):
    rows = [(s, DAY0 + dt.timedelta(days=t), p, v) for (s, t), (p, v) in series.items()]
    df = spark.createDataFrame(rows, "shop_id bigint, date date, pay_events bigint, view_events bigint")
    got = {tuple(r) for r in calendar_lags(df, lags=lags, missing=missing).collect()}
    assert got == brute(series, lags, missing)


def test_results_ignore_input_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    from compare import data_dir, spark_rows
    from daypulse.operators.daily import daily_rollup
    from daypulse.plans.features import STRICT, ZERO_FILL, build_features
    from daypulse.sources.tables import load_inputs

    inputs = load_inputs(spark, data_dir("odd"))
    shuffled = [df.repartition(13).orderBy(F.rand(3)) for df in (inputs.pay, inputs.view)]
    for spec, shops in ((STRICT, inputs.shops), (ZERO_FILL, None)):
        plain = build_features(daily_rollup(inputs.pay, inputs.view), shops, spec)
        moved = build_features(daily_rollup(*shuffled), None if shops is None else shops.repartition(5), spec)
        assert spark_rows(plain) == spark_rows(moved)


def test_feature_tables_are_not_empty_on_samples(spark):
    from compare import data_dir
    from daypulse import jobs

    for scale in ("sf0.001", "sf0.01"):
        base = data_dir(scale)
        assert jobs.features_strict(spark, base).count() > 0
        assert jobs.features_zero_fill(spark, base).count() > 0
        assert jobs.request_features(spark, base).where("complete").count() > 0
