"""Which payments followed a view of the shop by the same user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "shop_id"
MICROS_PER_SECOND = 1_000_000


def payments_after_views(pay: DataFrame, view: DataFrame, days: int = 7) -> DataFrame:
    """Per shop and day: ``payments``, those ``after_view`` and their mean wait in seconds.

    A payment follows the latest view of its shop by its user, if that is at
    most ``days`` times 24 hours old; a view at the same instant counts. Rows
    without shop, user or time are skipped.

    Views and payments of a user in a shop stand on one timeline, where each
    payment looks back to the last view. So no view is paired with a payment,
    and a busy shop is spread over its users.
    """
    known = "shop_id is not null and user_id is not null and timestamp is not null"
    views = view.where(known).select(KEY, "user_id", "timestamp", F.col("timestamp").alias("viewed_at")).distinct()
    paid = pay.where(known).select(KEY, "user_id", "timestamp")
    before = (
        Window.partitionBy(KEY, "user_id")
        .orderBy("timestamp", F.col("viewed_at").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_view = F.last("viewed_at", ignorenulls=True).over(before)
    wait = F.timestamp_diff("MICROSECOND", F.col("last_view"), F.col("timestamp"))
    payments = (
        paid.unionByName(views, allowMissingColumns=True)
        .withColumn("last_view", last_view)
        .where("viewed_at is null")
        .select(KEY, F.to_date("timestamp").alias("date"), wait.alias("wait"))
    )
    followed = F.when(F.col("wait") <= days * 86_400 * MICROS_PER_SECOND, F.col("wait"))
    return payments.groupBy(KEY, "date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(followed).alias("after_view"),
        (F.avg(followed) / MICROS_PER_SECOND).alias("mean_wait_s"),
    )
