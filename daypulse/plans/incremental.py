"""Keeping the daily rollup and the strict features current as rows arrive.

Rows arrive in batches by calendar day of ``received_at``. Each batch becomes
its own delta partition ``arrival_day=<day>`` of the rollup table, holding the
batch's counts per ``(shop, day)``. A run applies every pending batch in one
Spark job with dynamic partition overwrite: running a batch again replaces
exactly its own partition, so a rerun leaves the table unchanged, and the
partitions present record which batches were applied. Counts are additive, so
the table as of any batch is the sum of the deltas up to that batch, and Spark
prunes the partitions after it.

Feature rows of a shop depend on the shop's whole history (its first payment
day and 14 days of lags), so a run recomputes the strict rows of every shop its
batches touched, from the rollup as of the run's last batch, and replaces
those shops' rows in the feature table (see ``daypulse.streaming.changelog``).
Rows are keyed by shop, day and directory row; rows that no longer qualify
disappear with the replacement.

``compact_rollup`` folds every batch up to a day into a snapshot
``<table>_snapshots/upto=<day>``; readers then add only the later delta
partitions to it. A batch already folded into a snapshot counts as applied,
so running it again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators.daily import count_tagged
from daypulse.plans.export import STRICT_SCHEMA
from daypulse.plans.features import STRICT, build_features
from daypulse.sources.sinks import hadoop_path, write_table
from daypulse.streaming.changelog import compact_groups, latest_groups, write_batch

ARRIVAL = "arrival_day"
KEY = ("shop_id", "date")


def arrival_days(pay: DataFrame, view: DataFrame) -> list[str]:
    """Distinct arrival days of both logs, in order (one entry per batch)."""
    days = (
        pay.select(F.to_date("received_at").alias("d"))
        .union(view.select(F.to_date("received_at").alias("d")))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return sorted(r.d.isoformat() for r in days.collect())


def _batch_rows(pay: DataFrame, view: DataFrame, days: Sequence[str]) -> DataFrame:
    """Counted rows of both logs received on ``days``.

    The range test on ``received_at`` reaches the Parquet scan, so logs stored
    in arrival order skip the row groups of other days.
    """
    day_list = [F.lit(d).cast("date") for d in days]
    first = F.lit(min(days)).cast("timestamp_ntz")
    after = F.date_add(F.lit(max(days)).cast("date"), 1).cast("timestamp_ntz")
    in_range = (F.col("received_at") >= first) & (F.col("received_at") < after)
    tagged = pay.select("shop_id", "timestamp", "received_at", F.lit(True).alias("is_pay")).unionByName(
        view.select("shop_id", "timestamp", "received_at", F.lit(False).alias("is_pay"))
    )
    return tagged.where(
        in_range & F.to_date("received_at").isin(day_list) & F.col("shop_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select(F.to_date("received_at").alias(ARRIVAL), "shop_id", F.to_date("timestamp").alias("date"), "is_pay")


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def newest_rollup_snapshot(spark: SparkSession, table: str, day: str | None = None) -> str | None:
    """Day of the newest complete rollup snapshot, at or before ``day`` if given."""
    fs, folder = hadoop_path(spark, _snapshots(table))
    if not fs.exists(folder):
        return None
    days = [
        st.getPath().getName().split("=", 1)[1]
        for st in fs.listStatus(folder)
        if st.getPath().getName().startswith("upto=") and fs.exists(st.getPath().suffix("/_SUCCESS"))
    ]
    # Snapshots that are still being written have a longer name.
    days = [d for d in days if len(d) == len("2024-01-01")]
    days = [d for d in days if day is None or d <= day]
    return max(days) if days else None


def merge_arrivals(pay: DataFrame, view: DataFrame, table: str, days: Sequence[str]) -> None:
    """Apply the batches of ``days`` to the rollup table at ``table``.

    Days already folded into a snapshot are applied and are skipped.
    """
    spark = pay.sparkSession
    folded = newest_rollup_snapshot(spark, table)
    days = [d for d in days if folded is None or d > folded]
    if not days:
        return
    deltas = count_tagged(_batch_rows(pay, view, days), ARRIVAL, *KEY)
    (
        deltas.hint("rebalance", ARRIVAL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ARRIVAL)
        .parquet(table)
    )


def rollup_as_of(spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
    """The daily rollup after every batch up to ``day`` (all batches if None).

    Starts from the newest snapshot at or before ``day`` and adds the later
    delta partitions, which Spark selects by partition pruning.
    """
    return _rollup_from(spark, table, newest_rollup_snapshot(spark, table, day), day)


def _rollup_from(spark: SparkSession, table: str, snapshot: str | None, day: str | None) -> DataFrame:
    counts = ["shop_id", "date", "pay_events", "view_events"]
    deltas = spark.read.parquet(table)
    if day is not None:
        deltas = deltas.where(F.col(ARRIVAL) <= F.lit(day).cast("date"))
    if snapshot is not None:
        deltas = deltas.where(F.col(ARRIVAL) > F.lit(snapshot).cast("date"))
        base = spark.read.parquet(f"{_snapshots(table)}/upto={snapshot}")
        deltas = deltas.select(*counts).unionByName(base.select(*counts))
    return deltas.groupBy(*KEY).agg(F.sum("pay_events").alias("pay_events"), F.sum("view_events").alias("view_events"))


def compact_rollup(spark: SparkSession, table: str, day: str) -> str:
    """Fold every batch up to ``day`` into a snapshot; return its folder.

    Built from the newest older snapshot and the deltas after it. It is renamed
    into place when complete, so readers use the older one until then and after
    a failure. A day that has a snapshot keeps it.
    """
    older = newest_rollup_snapshot(spark, table, day)
    folder = f"{_snapshots(table)}/upto={day}"
    if older != day:
        write_table(_rollup_from(spark, table, older, day), folder)
    return folder


def _batch_id(day: str) -> int:
    return int(dt.date.fromisoformat(day).strftime("%Y%m%d"))


def upsert_features(
    spark: SparkSession,
    pay: DataFrame,
    view: DataFrame,
    shops: DataFrame,
    rollup_table: str,
    feature_table: str,
    days: Sequence[str],
    compact: bool = False,
) -> None:
    """Apply the batches of ``days`` to the rollup, then replace touched shops' feature rows.

    ``compact`` also snapshots the feature table, so later reads start there.
    """
    merge_arrivals(pay, view, rollup_table, days)
    last = max(days)
    batch_id = _batch_id(last)
    # Kept for both uses below, so the logs are scanned once for it. Rows are
    # written before the markers that make readers use them.
    touched = _batch_rows(pay, view, days).select("shop_id").distinct().persist()
    rollup = rollup_as_of(spark, rollup_table, last).join(touched, "shop_id", "left_semi")
    write_batch(build_features(rollup, shops, STRICT), f"{feature_table}/rows", batch_id)
    write_batch(touched, f"{feature_table}/shops", batch_id)
    touched.unpersist()
    if compact:
        compact_groups(spark, f"{feature_table}/rows", f"{feature_table}/shops", "shop_id", batch_id)


def current_features(spark: SparkSession, feature_table: str) -> DataFrame:
    """The strict feature table after the last applied run."""
    rows = latest_groups(spark, f"{feature_table}/rows", f"{feature_table}/shops", "shop_id")
    return rows.select(*STRICT_SCHEMA.fieldNames())


def runs_by_period(days: Sequence[str], period: str = "month") -> list[list[str]]:
    """Group arrival days into one run per calendar ``month`` or ``quarter``, in order."""
    if period not in ("month", "quarter"):
        raise ValueError(f"period must be 'month' or 'quarter', not {period!r}")
    runs: dict[str, list[str]] = {}
    for d in sorted(days):
        label = d[:7] if period == "month" else f"{d[:4]}Q{(int(d[5:7]) - 1) // 3}"
        runs.setdefault(label, []).append(d)
    return list(runs.values())
