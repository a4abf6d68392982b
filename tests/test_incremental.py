"""Incremental upserts: batch by batch equals all at once; reruns change nothing."""

from __future__ import annotations

import os
import tempfile

from compare import spark_rows
from daypulse.operators.daily import daily_rollup
from daypulse.plans import incremental
from daypulse.plans.features import STRICT, build_features
from fixtures import STRICT_PAY, STRICT_SHOPS, STRICT_VIEW, frames


def delayed(spark, df, hours):
    """Made-up arrival times: every row arrives ``hours`` after its event."""
    from pyspark.sql import functions as F

    return df.withColumn("received_at", F.col("timestamp") + F.expr(f"INTERVAL {hours} HOURS"))


def test_rollup_and_features_after_every_batch(spark):
    pay, view, shops = frames(spark, STRICT_PAY, STRICT_VIEW, STRICT_SHOPS)
    # Views arrive three days late, so late rows create and change earlier days.
    view = delayed(spark, view, 72)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rollup_table, feature_table = os.path.join(work, "rollup"), os.path.join(work, "features")
    days = incremental.arrival_days(pay, view)
    for day in days:
        incremental.upsert_features(spark, pay, view, shops, rollup_table, feature_table, [day])
    expected_rollup = daily_rollup(pay, view)
    assert spark_rows(incremental.rollup_as_of(spark, rollup_table)) == spark_rows(expected_rollup)
    expected = build_features(expected_rollup, shops, STRICT)
    assert spark_rows(incremental.current_features(spark, feature_table)) == spark_rows(expected)
    before = spark_rows(incremental.current_features(spark, feature_table))
    incremental.upsert_features(spark, pay, view, shops, rollup_table, feature_table, [days[5]])
    assert spark_rows(incremental.current_features(spark, feature_table)) == before
    assert spark_rows(incremental.rollup_as_of(spark, rollup_table)) == spark_rows(expected_rollup)


def test_rollup_as_of_a_batch_counts_rows_received_by_then(spark):
    pay, view, _ = frames(spark, {1: [0, 1, 2]}, {1: [0]})
    view = delayed(spark, view, 48)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rollup")
    incremental.merge_arrivals(pay, view, table, incremental.arrival_days(pay, view))
    first_day = incremental.arrival_days(pay, view)[0]
    early = {(r.date.day, r.pay_events, r.view_events) for r in incremental.rollup_as_of(spark, table, first_day).collect()}
    assert early == {(20, 1, None)}


def test_snapshots_fold_batches_and_reruns_stay_harmless(spark):
    pay, view, _ = frames(spark, STRICT_PAY, STRICT_VIEW)
    view = delayed(spark, view, 72)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rollup")
    days = incremental.arrival_days(pay, view)
    middle = days[len(days) // 2]
    incremental.merge_arrivals(pay, view, table, [d for d in days if d <= middle])
    as_of_middle = spark_rows(incremental.rollup_as_of(spark, table, middle))
    incremental.compact_rollup(spark, table, middle)
    assert incremental.newest_rollup_snapshot(spark, table) == middle
    assert spark_rows(incremental.rollup_as_of(spark, table, middle)) == as_of_middle
    incremental.merge_arrivals(pay, view, table, [d for d in days if d > middle])
    incremental.merge_arrivals(pay, view, table, days[:3])
    expected = spark_rows(daily_rollup(pay, view))
    assert spark_rows(incremental.rollup_as_of(spark, table)) == expected
    incremental.compact_rollup(spark, table, days[-1])
    assert spark_rows(incremental.rollup_as_of(spark, table)) == expected
