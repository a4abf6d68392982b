"""Model rows, forecasts and drift on small made-up logs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from daypulse.operators.arrivals import history_as_known
from daypulse.operators.attribution import payments_after_views
from daypulse.operators.drift import monthly_drift
from daypulse.plans.forecast import backtest
from daypulse.sources.tables import EVENT_SCHEMA, REQUEST_SCHEMA


def at(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def test_history_knows_only_what_had_arrived(spark):
    pay = [(1, 7, at(1), at(1)), (1, 7, at(1), at(4)), (1, 7, at(2), at(5)), (1, 7, at(3), at(9)), (1, 7, None, at(1)), (None, 7, at(2), at(2))]
    view = [(1, 7, at(2), at(2, 12, 1)), (1, 7, at(2), at(2, 12, 1))]
    requests = [(1, 1, dt.date(2024, 3, 3), at(2)), (2, 1, dt.date(2024, 3, 3), at(4)), (3, 1, dt.date(2024, 3, 3), at(5)), (4, None, dt.date(2024, 3, 3), at(5)), (5, 1, dt.date(2024, 3, 3), at(5))]
    logs = [spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (pay, view)]
    asked = spark.createDataFrame(requests, REQUEST_SCHEMA)
    got = {r["request_id"]: tuple(r)[4:] for r in history_as_known(asked, *logs, lags=(1, 2)).collect()}
    # The day's payments, those of one and two days before, and the same for views.
    assert got == {
        1: (1, None, 1, None, None), 2: (1, None, 2, 2, None), 3: (1, 1, 2, 2, None), 4: (None,) * 5, 5: (1, 1, 2, 2, None)
    }


def test_a_payment_follows_the_latest_view_within_a_week(spark):
    view = [(1, 7, at(1), None), (1, 7, at(1), None), (1, 7, at(9, 11), None), (1, 8, at(9), None), (2, 7, at(8), None), (1, None, at(8), None)]
    pay = [(1, 7, at(8), None), (1, 7, at(8, 12, 1), None), (1, 7, at(9), None), (1, 7, at(9), None), (1, 8, at(9), None), (1, None, at(9), None)]
    logs = [spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (pay, view)]
    got = {tuple(r) for r in payments_after_views(*logs).collect()}
    # On the 9th the waits are twice an hour and once nothing.
    assert got == {(1, dt.date(2024, 3, 8), 2, 1, 604800.0), (1, dt.date(2024, 3, 9), 3, 3, 2400.0)}


def test_drift_is_the_largest_difference_of_shares(spark):
    rows = [(2024, 1, True, v, 5) for v in (1, 2, 3, 4)] + [(2024, 2, False, v, 5) for v in (3, 4, 9, 9)]
    df = spark.createDataFrame(rows, "year int, month int, training boolean, moved long, steady long")
    got = {tuple(r) for r in monthly_drift(df, ["moved", "steady"]).collect()}
    assert got == {
        (2024, 1, "moved", 4, 2.5, 2.5, 0.0), (2024, 2, "moved", 4, 6.25, 2.5, 0.5),
        (2024, 1, "steady", 4, 5.0, 5.0, 0.0), (2024, 2, "steady", 4, 5.0, 5.0, 0.0),
    }
    untrained = monthly_drift(df.withColumn("training", F.lit(False)), ["moved"]).collect()
    assert {(r["train_mean"], r["shift"]) for r in untrained} == {(None, None)}
    assert monthly_drift(df.limit(0), ["moved"]).collect() == []


def test_later_days_never_change_a_forecast(spark):
    start = dt.date(2024, 1, 1)
    series = [(1, start + dt.timedelta(i), 10 + i % 7) for i in range(90)] + [(2, dt.date(2024, 2, 28), 4), (3, dt.date(2024, 2, 1), 9)]
    df = spark.createDataFrame(series, "shop_id long, date date, pay_events long")
    got = {(r["shop_id"], r["horizon"]): r for r in backtest(df, ["2024-02-29"]).collect()}
    assert set(got) == {(s, k) for s in (1, 2) for k in range(1, 15)}
    assert all(got[1, k]["predicted"] == got[1, k]["last_week"] == got[1, k]["actual"] for k in range(1, 15))
    # Shop 2 opened on the day before the last one: only its own weekday has a value of its own.
    assert [got[2, k]["predicted"] for k in range(1, 8)] == [2.0, 2.0, 2.0, 2.0, 2.0, 4.0, 0.0]
    changed = df.withColumn("pay_events", F.when(F.col("date") > "2024-02-29", 1000).otherwise(F.col("pay_events")))
    kept = ["origin", "shop_id", "date", "last_week", "predicted"]
    assert spark_rows(backtest(changed, ["2024-02-29"]).select(*kept)) == spark_rows(backtest(df, ["2024-02-29"]).select(*kept))
