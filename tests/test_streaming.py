"""Streaming jobs on small hand-built logs arriving as several files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from compare import spark_rows
from daypulse.operators.daily import daily_rollup
from daypulse.plans.features import STRICT, build_features
from daypulse.streaming import counts as stream_counts
from fixtures import STRICT_PAY, STRICT_SHOPS, STRICT_VIEW, events, frames


ARROW_SCHEMA = pa.schema(
    [("shop_id", pa.int64()), ("user_id", pa.int64()), ("timestamp", pa.timestamp("us")), ("received_at", pa.timestamp("us"))]
)


def land(spark, rows, folder, files, start=0):
    """Write rows as ``files`` Parquet files, in arrival order, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted(rows, key=lambda r: (r[3] is None, r[3] or dt.datetime.min))
    size = max(1, len(rows) // files + 1)
    for i in range(files):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in chunk], schema=ARROW_SCHEMA)
            pq.write_table(table, os.path.join(folder, f"part{start + i:03d}.parquet"))
    return folder


def late_rows():
    base = dt.datetime(2024, 3, 1, 10)
    return [
        (1, 7, base, base + dt.timedelta(hours=1)),
        (1, 7, base, base + dt.timedelta(hours=48)),
        (1, 7, base, base + dt.timedelta(hours=48, microseconds=1)),
        (2, 7, base, base + dt.timedelta(days=5)),
        (None, 7, base, base),
        (3, 7, None, base),
    ]


def test_counts_after_stop_and_restart_equal_batch_rollup(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_rows, view_rows = events(STRICT_PAY, 1), events(STRICT_VIEW, 101)
    pay_dir = os.path.join(work, "pay")
    view_dir = os.path.join(work, "view")
    for i in range(4):
        land(spark, pay_rows[i::4], pay_dir, 1, start=i)
        land(spark, view_rows[i::4], view_dir, 1, start=i)
    out = os.path.join(work, "out")
    (q,) = stream_counts.start_daily_counts(
        spark, pay_dir, view_dir, out, max_files_per_trigger=1, available_now=False, interval="0 seconds"
    )
    deadline = time.time() + 60
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    stream_counts.await_all(stream_counts.start_daily_counts(spark, pay_dir, view_dir, out, max_files_per_trigger=1))
    pay, view, _ = frames(spark, STRICT_PAY, STRICT_VIEW)
    assert spark_rows(stream_counts.current_counts(spark, out)) == spark_rows(daily_rollup(pay, view).select(
        "shop_id", "date", "pay_events", "view_events"))


def test_stream_features_replace_stale_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_rows, view_rows = events(STRICT_PAY, 1), events(STRICT_VIEW, 101)
    pay_dir = land(spark, pay_rows, os.path.join(work, "pay"), 3)
    view_dir = land(spark, view_rows, os.path.join(work, "view"), 3)
    pay, view, shops = frames(spark, STRICT_PAY, STRICT_VIEW, STRICT_SHOPS)
    out = os.path.join(work, "out")
    queries = stream_counts.start_daily_counts(
        spark, pay_dir, view_dir, out, max_files_per_trigger=1, shops=shops
    )
    stream_counts.await_all(queries)
    expected = build_features(daily_rollup(pay, view), shops, STRICT)
    assert spark_rows(stream_counts.current_features(spark, out)) == spark_rows(expected)


def test_on_time_counts_set_late_rows_aside(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_dir = land(spark, late_rows(), os.path.join(work, "pay"), 1)
    view_dir = land(spark, late_rows()[:1], os.path.join(work, "view"), 1)
    out = os.path.join(work, "out")
    stream_counts.await_all(stream_counts.start_daily_counts(spark, pay_dir, view_dir, out, on_time_hours=48))
    counts = {(r.shop_id, r.date): (r.pay_events, r.view_events) for r in stream_counts.current_counts(spark, out).collect()}
    assert counts == {(1, dt.date(2024, 3, 1)): (2, 1)}
    late = sorted((r.source, r.shop_id) for r in stream_counts.late_rows(spark, out).collect())
    assert late == [("pay", 1), ("pay", 2)]


def test_snapshots_keep_results_equal(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_rows, view_rows = events(STRICT_PAY, 1), events(STRICT_VIEW, 101)
    pay_dir = land(spark, pay_rows, os.path.join(work, "pay"), 5)
    view_dir = land(spark, view_rows, os.path.join(work, "view"), 5)
    pay, view, shops = frames(spark, STRICT_PAY, STRICT_VIEW, STRICT_SHOPS)
    out = os.path.join(work, "out")
    queries = stream_counts.start_daily_counts(
        spark, pay_dir, view_dir, out, max_files_per_trigger=1, shops=shops, compact_every=2
    )
    stream_counts.await_all(queries)
    assert os.path.isdir(os.path.join(out, "daily_counts_snapshots"))
    assert os.path.isdir(os.path.join(out, "feature_rows_snapshots"))
    expected = build_features(daily_rollup(pay, view), shops, STRICT)
    assert spark_rows(stream_counts.current_features(spark, out)) == spark_rows(expected)
    assert spark_rows(stream_counts.current_counts(spark, out)) == spark_rows(daily_rollup(pay, view))
