"""Visits, retention and payment levels with answers worked out by hand or by trying everything."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daypulse.operators import visits
from daypulse.operators.levels import level_periods, steady_periods
from daypulse.operators.retention import payer_survival
from daypulse.operators.visits import sessions
from daypulse.sources.tables import EVENT_SCHEMA

MONDAY = dt.datetime(2024, 1, 1)


def test_a_pause_of_half_an_hour_ends_a_visit(spark):
    def event(minutes, shop=1, user=7):
        return (shop, user, None if minutes is None else MONDAY + dt.timedelta(minutes=minutes), None)

    view = [event(0), event(0), event(29, None), event(1440), event(1430, 2), event(5, 1, None), event(None)]
    pay = [event(29), event(59, 3), event(88.99, 4), event(1450, 1, 8)]
    got = {tuple(r) for r in sessions(*(spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (pay, view))).collect()}
    moment = lambda m: MONDAY + dt.timedelta(minutes=m)
    assert got == {
        (7, moment(0), moment(29), 3, 1, 1), (7, moment(59), moment(88.99), 0, 2, 2),
        (7, moment(1430), moment(1440), 2, 0, 2), (8, moment(1450), moment(1450), 0, 1, 1),
    }


def test_longer_logs_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(visits, "TASK_EVENTS", 20)
    pay = spark.createDataFrame([(1, user, MONDAY, None) for user in range(1000)], EVENT_SCHEMA)
    found = sessions(pay, pay.where("user_id % 2 = 0")).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 1000 and len(sizes) > 60 and max(sizes) < 60


def test_retention_of_a_small_cohort(spark):
    # Of four users who begin in January, one stops at once, one in March, and two may go on.
    months = {1: [1], 2: [1, 3], 3: [1, 4], 4: [1, 2, 4], 5: [2]}
    rows = [(1, user, dt.datetime(2024, m, 31 if m in (1, 3) else 5), None) for user, ms in months.items() for m in ms]
    got = sorted(tuple(r) for r in payer_survival(spark.createDataFrame(rows, EVENT_SCHEMA), "2024-04-01").collect())
    january = dt.date(2024, 1, 1)
    assert got[:4] == [(january, 0, 4, 1, 0.75), (january, 1, 3, 0, 0.75), (january, 2, 3, 1, 0.5), (january, 3, 2, 0, 0.5)]
    assert got[4:] == [(dt.date(2024, 2, 1), 0, 1, 1, 0.0)]


@pytest.mark.parametrize("seed", range(12))
def test_periods_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.repeat(rng.choice([0, 3, 12, 40], 3), rng.integers(1, 4, 3)))

    def cost(cut):
        parts = [counts[a:b] for a, b in itertools.pairwise((0, *cut, len(counts)))]
        return sum(15 - (2 * p.sum() * math.log(p.sum() / len(p)) if p.sum() else 0) for p in parts)

    cuts = [c for k in range(len(counts)) for c in itertools.combinations(range(1, len(counts)), k)]
    least = min(map(cost, cuts))
    best = min((c for c in cuts if cost(c) <= least + 1e-6), key=lambda c: (*c, len(counts)))
    assert tuple(np.cumsum(steady_periods(counts, 15))[:-1]) == best


def test_planted_shifts_are_found_and_steady_series_left_alone(spark):
    days = spark.range(7 * 20 + 3).select(F.col("id").alias("day")).crossJoin(spark.createDataFrame([(1,), (2,), (3,)], "shop_id long"))
    n = F.when(F.col("shop_id") == 1, 5).when(F.col("day") < 72, 2).otherwise(8)
    # Shop 3 pays on two days only, without a whole week between them.
    kept = days.where("shop_id < 3 or day in (3, 9)").select("shop_id", F.col("day"), F.explode(F.array_repeat(F.lit(0), n)))
    start = F.lit(MONDAY - dt.timedelta(days=2)).cast("timestamp_ntz")
    pay = kept.select("shop_id", (start + F.make_dt_interval(F.col("day").cast("int"))).alias("timestamp"))
    got = sorted((tuple(r) for r in level_periods(pay).collect()), key=lambda r: r[:2])
    first, shift = dt.date(2024, 1, 1), dt.date(2024, 3, 11)
    assert got == [(1, first, 20, 35.0, None), (2, first, 10, 14.0, None), (2, shift, 10, 56.0, 14.0)]
