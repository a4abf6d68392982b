"""Visits: what a user viewed and paid without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
# Events that one task sorts and counts, about.
TASK_EVENTS = 250_000


def sessions(pay: DataFrame, view: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: ``user_id, started, ended, views, payments, shops``.

    Events of both logs less than ``gap_minutes`` apart belong to one visit,
    whatever their shops; events without a user or time are skipped. ``shops``
    counts distinct shops, leaving out NULL.

    Both logs share one timeline per user, which costs one shuffle; the visits
    are then counted where they lie. Users are dealt over as many tasks as the
    logs need, so that longer logs do not take more memory in each.
    """
    events = pay.select("user_id", "timestamp", "shop_id", F.lit(True).alias("is_pay")).unionByName(
        view.select("user_id", "timestamp", "shop_id", F.lit(False).alias("is_pay"))
    )
    events = events.where("user_id is not null and timestamp is not null")
    tasks = max(events.count() // TASK_EVENTS + 1, events.sparkSession.sparkContext.defaultParallelism)
    events = events.repartition(tasks, "user_id")
    timeline = Window.partitionBy("user_id").orderBy("timestamp")
    pause = F.timestamp_diff("MICROSECOND", F.lag("timestamp").over(timeline), F.col("timestamp"))
    starts = F.when(F.coalesce(pause >= gap_minutes * MICROS_PER_MINUTE, F.lit(True)), F.col("timestamp"))
    return (
        events.withColumn("starts", starts)
        .withColumn("started", F.last("starts", ignorenulls=True).over(timeline))
        .groupBy("user_id", "started")
        .agg(
            F.max("timestamp").alias("ended"),
            F.count_if(~F.col("is_pay")).alias("views"),
            F.count_if("is_pay").alias("payments"),
            F.count_distinct("shop_id").alias("shops"),
        )
    )
