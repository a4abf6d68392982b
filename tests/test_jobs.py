"""Job-level behaviour: input checks, time zones, backfill, forecasts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from daypulse import jobs
from daypulse.operators import profiles, quality
from daypulse.plans import export, forecast
from daypulse.sources import tables
from daypulse.sources.workspace import fresh_path


def test_missing_input_column_names_table_and_column(spark):
    pay = spark.read.parquet(tables.table_path(data_dir("sf0.001"), "user_pay")).drop("user_id")
    with pytest.raises(ValueError, match="user_pay.*user_id"):
        tables.require_columns(pay, "user_pay", tables.EVENT_COLUMNS)


def test_quarantine_needs_all_four_columns(spark):
    base = data_dir("sf0.001")
    pay = spark.read.parquet(tables.table_path(base, "user_pay"))
    view = spark.read.parquet(tables.table_path(base, "user_view")).drop("received_at")
    with pytest.raises(ValueError, match="received_at"):
        quality.classify_events(pay, view, *jobs.EVENT_PERIOD)


def test_every_row_lands_in_exactly_one_place(spark):
    base = data_dir("odd")
    pay, view = (tables.read_declared(spark, base, name) for name in (tables.PAY, tables.VIEW))
    parts = jobs.quality_split(spark, pay, view, fresh_path(spark, "split"))
    total = pay.count() + view.count()
    assert parts["quarantine"].count() + parts["clean_pay"].count() + parts["clean_view"].count() == total
    assert parts["clean_pay"].where(F.col("shop_id").isNull() | F.col("timestamp").isNull()).count() == 0


def test_times_do_not_shift_with_the_session_zone(spark):
    base = data_dir("sf0.001")
    before = spark_rows(jobs.calendar_fields(spark, base)), spark_rows(jobs.read_pay_events(spark, base))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = spark_rows(jobs.calendar_fields(spark, base)), spark_rows(jobs.read_pay_events(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_leap_day_is_a_thursday(spark):
    row = spark.range(1).select(*jobs.calendar_columns(F.lit("2024-02-29").cast("date"))).first()
    assert (row.DoW, row.date, row.day) == ("Thursday", "2024-02-29", 29)


def test_unknown_sink_format_is_rejected_before_any_work(spark):
    with pytest.raises(ValueError):
        jobs.sink_dispatch(spark, data_dir("sf0.001"), "Parquet")


def test_backfill_replaces_only_its_month(spark):
    base = data_dir("sf0.01")
    table = fresh_path(spark, "by_month")
    local = table.replace("file:", "")
    export.save_by_month(spark, jobs.features_strict(spark, base), table)

    def listing():
        return {
            root: sorted((f, os.path.getmtime(os.path.join(root, f))) for f in files)
            for root, _, files in os.walk(local)
            if "month=3" not in root or "year=2024" not in root
        }

    before = listing()
    rows = export.backfill_month(spark, tables.load_inputs(spark, base), table, "2024-03")
    assert listing() == before
    expected = jobs.features_strict(spark, base).where("year = 2024 AND month = 3")
    assert spark_rows(rows) == spark_rows(expected)
    whole = export.read_table_back(spark, table, "parquet", export.STRICT_SCHEMA)
    assert spark_rows(whole) == spark_rows(jobs.features_strict(spark, base))


def test_regression_beats_last_week_naive_forecast(spark):
    base = data_dir("sf0.01")
    scored = jobs.pay_forecast_regression(spark, base)
    model = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("pay_events")))).first()[0]
    test_rows = jobs.features_strict(spark, base).where(F.col("date") >= jobs.FORECAST_SPLIT)
    naive = test_rows.agg(F.avg(F.abs(F.col("pay_events_7") - F.col("pay_events")))).first()[0]
    assert scored.count() == test_rows.count()
    assert model <= naive


def test_recursive_forecast_matches_a_python_recursion(spark):
    base = data_dir("sf0.001")
    rollup = jobs._rollup(spark, base)
    intercept, coef = forecast.fit_autoregression(rollup)
    got = jobs.multi_step_forecast(spark, base).collect()
    pay = {(r.shop_id, r.date): r.pay_events for r in rollup.where("pay_events IS NOT NULL").collect()}
    last = {}
    for (shop, day) in pay:
        last[shop] = max(last.get(shop, day), day)
    assert {r.shop_id for r in got} == set(last)
    for shop, end in last.items():
        history = [float(pay.get((shop, end - dt.timedelta(days=j)), 0)) for j in range(13, -1, -1)]
        for _ in range(14):
            history.append(max(intercept + float(np.dot(coef, history[::-1][:14])), 0.0))
        rows = sorted((r for r in got if r.shop_id == shop), key=lambda r: r.step)
        assert [r.date for r in rows] == [end + dt.timedelta(days=s) for s in range(1, 15)]
        assert np.allclose([r.forecast for r in rows], history[14:], rtol=1e-9, atol=1e-9)


def test_recursive_forecast_beats_last_weeks_value_on_the_past(spark):
    series = jobs._pay_series(spark, data_dir("sf0.01")).withColumnRenamed("nevents", "pay_events").toPandas()
    cut = dt.date(2024, 5, 31)
    pay = {(r.shop_id, r.date): r.pay_events for r in series.itertuples()}
    past = spark.createDataFrame(series[series["date"] <= cut], "shop_id long, date date, pay_events long")
    model, naive = [], []
    for r in forecast.recursive_forecast(past, 14).where(F.col("date") > F.lit(cut)).collect():
        if r.date - dt.timedelta(days=r.step) < cut - dt.timedelta(days=7):
            continue
        actual = pay.get((r.shop_id, r.date), 0)
        week_ago = r.date - dt.timedelta(days=7 * -(-r.step // 7))
        model.append(abs(r.forecast - actual))
        naive.append(abs(pay.get((r.shop_id, week_ago), 0) - actual))
    assert len(model) > 20
    assert np.mean(model) < np.mean(naive)


def test_dense_series_fills_gaps_within_the_payment_span(spark):
    day = lambda d: dt.date(2024, 2, d)
    rows = [
        (1, day(1), None, 4), (1, day(3), 2, None), (1, day(5), None, 7), (1, day(8), 1, 1), (1, day(9), None, 3),
        (2, day(4), 5, None), (3, day(4), None, 6),
    ]
    rollup = spark.createDataFrame(rows, "shop_id long, date date, pay_events long, view_events long")
    got = sorted(tuple(r) for r in profiles.dense_daily_series(rollup).collect())
    assert got == [
        (1, day(3), 2, 0), (1, day(4), 0, 0), (1, day(5), 0, 7), (1, day(6), 0, 0), (1, day(7), 0, 0), (1, day(8), 1, 1),
        (2, day(4), 5, 0),
    ]


def test_day_of_accepts_every_time_type(spark):
    from daypulse.functions.calendar import day_of

    # Made-up times, one malformed string among them.
    df = spark.createDataFrame(
        [("2024-02-29 23:59:59", "2024-02-29", "not a time")],
        "ntz string, d string, bad string",
    ).select(
        F.col("ntz").cast("timestamp_ntz").alias("ntz"),
        F.col("ntz").cast("timestamp").alias("ltz"),
        F.col("d").cast("date").alias("d"),
        F.col("ntz").alias("text"),
        "bad",
    )
    row = df.select(*[day_of(df, c).alias(c) for c in df.columns]).first()
    day = dt.date(2024, 2, 29)
    assert (row.ntz, row.ltz, row.d, row.text, row.bad) == (day, day, day, day, None)
    with pytest.raises(TypeError):
        day_of(spark.range(1), "id")


def test_jobs_start_from_a_saved_rollup(spark):
    """With a saved rollup, jobs give the same rows and need no event logs."""
    base = data_dir("sf0.001")
    saved, without_logs = fresh_path(spark, "rollup"), fresh_path(spark, "inputs")
    jobs.daily_rollup(spark, base, saved)
    for name in (tables.SHOPS, tables.REQUESTS):
        spark.read.parquet(tables.table_path(base, name)).write.parquet(tables.table_path(without_logs, name))
    for job in (jobs.features_strict, jobs.features_zero_fill, jobs.request_features, jobs.dense_daily_pay):
        assert spark_rows(job(spark, without_logs, rollup=saved)) == spark_rows(job(spark, base))


def test_weekly_payers_from_saved_sketches(spark):
    base = data_dir("sf0.001")
    saved = fresh_path(spark, "sketches")
    jobs.daily_payer_sketches(spark, base, saved)
    weekly = jobs.weekly_distinct_payers(spark, fresh_path(spark, "no_inputs"), sketches=saved)
    assert spark_rows(weekly) == spark_rows(jobs.weekly_distinct_payers(spark, base))
