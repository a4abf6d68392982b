"""Feature tables on hand-built logs with known answers."""

from __future__ import annotations

from collections import Counter

from fixtures import STRICT_EXPECTED, STRICT_PAY, STRICT_SHOPS, STRICT_VIEW, ZERO_PAY, ZERO_VIEW, day, frames
from daypulse.operators.daily import daily_rollup
from daypulse.plans.features import STRICT, ZERO_FILL, build_features


def strict_table(spark, labels="true"):
    pay, view, shops = frames(spark, STRICT_PAY, STRICT_VIEW, STRICT_SHOPS, null_time_shop=1)
    return build_features(daily_rollup(pay, view), shops, STRICT, labels=labels)


def test_strict_rows_follow_thresholds_gaps_and_directory(spark):
    rows = strict_table(spark).collect()
    got = Counter((r.shop_id, r.date) for r in rows)
    want = Counter((s, day(t).isoformat()) for s, ts in STRICT_EXPECTED.items() for t in ts)
    assert got == want


def test_strict_values_cross_the_leap_day(spark):
    row = [r for r in strict_table(spark).collect() if r.shop_id == 1 and r.date == "2024-03-07"][0]
    assert (row.year, row.month, row.day, row.DoW) == (2024, 3, 7, "Thursday")
    assert row.pay_events == 17
    for k in range(1, 15):
        assert row[f"pay_events_{k}"] == 17 - k
        assert row[f"view_events_{k}"] == 117 - k
    assert row.category3 is None and row.city_name == "Town"


def test_legacy_labels_shift_suffixes_six_to_nine(spark):
    row = [r for r in strict_table(spark, "legacy").collect() if r.shop_id == 1 and r.date == "2024-03-07"][0]
    assert [row[f"pay_events_{k}"] for k in (6, 7, 8, 9)] == [10, 9, 8, 11]
    assert [row[f"view_events_{k}"] for k in (6, 7, 8, 9)] == [110, 109, 108, 111]
    assert row.pay_events_5 == 12 and row.pay_events_10 == 7


def test_strict_layout_has_44_typed_columns(spark):
    df = strict_table(spark)
    assert len(df.columns) == 44
    types = dict(df.dtypes)
    assert types["shop_id"] == "bigint" and types["year"] == "int" and types["date"] == "string"
    assert types["pay_events"] == "bigint" and types["view_events_14"] == "bigint"


def test_zero_fill_rows_and_values(spark):
    pay, view, _ = frames(spark, ZERO_PAY, ZERO_VIEW)
    rows = {r.date: r for r in build_features(daily_rollup(pay, view), None, ZERO_FILL).collect()}
    assert sorted(rows) == [day(91).isoformat(), day(121).isoformat()]
    first, second = rows[day(91).isoformat()], rows[day(121).isoformat()]
    assert (first.shop_id, first.nevents, first.pay_events_1, first.view_events_1) == (21, 92, 91, 191)
    assert (second.nevents, second.view_events_1) == (122, 221)
    zero_lags = [first[f"{s}_events_{k}"] for s in ("pay", "view") for k in range(2, 15)]
    assert zero_lags == [0] * 26
    assert second.pay_events_1 == 0


def test_strict_rows_equal_zero_fill_rows_without_zeros(spark):
    """With equal thresholds and no directory, strict rows are the zero-fill rows without a zero lag."""
    pay, view, _ = frames(spark, STRICT_PAY, STRICT_VIEW)
    rollup = daily_rollup(pay, view)
    both = STRICT.__class__(min_span=15, warmup=15, missing="zero")
    strict = {tuple(r) for r in build_features(rollup, None, STRICT).collect()}
    filled = {tuple(r) for r in build_features(rollup, None, both).collect() if 0 not in tuple(r)[7:]}
    assert strict == filled
