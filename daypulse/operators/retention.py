"""How long users go on paying, by the month of their first payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def payer_survival(pay: DataFrame, stopped_before: str) -> DataFrame:
    """Per cohort and month since the first payment: ``cohort, months, at_risk, stopped, retained``.

    ``pay`` has ``user_id`` and ``timestamp``; both must be present. A user
    whose last payment is before ``stopped_before`` has stopped in its month.
    The others may pay again, so they only leave observation after it:
    ``retained`` is the Kaplan-Meier estimate of the share still paying.

    The log is reduced to one row per user inside the scan tasks, and then to
    one per cohort and month.
    """
    users = pay.groupBy("user_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    ended = users.select(
        F.trunc("first", "month").alias("cohort"),
        _months(F.col("last"), F.col("first")).alias("months"),
        (F.col("last") < F.lit(stopped_before).cast("timestamp_ntz")).alias("has_stopped"),
    )
    counts = ended.groupBy("cohort", "months").agg(F.count(F.lit(1)).alias("users"), F.count_if("has_stopped").alias("stopped"))
    every_month = counts.groupBy("cohort").agg(F.max("months").alias("most")).select("cohort", F.explode(F.sequence(F.lit(0), "most")).alias("months"))
    filled = every_month.join(counts, ["cohort", "months"], "left").fillna(0)
    cohort = Window.partitionBy("cohort").orderBy("months")
    from_here = cohort.rowsBetween(0, Window.unboundedFollowing)
    at_risk = filled.withColumn("at_risk", F.sum("users").over(from_here))
    stays = F.product(1 - F.col("stopped") / F.col("at_risk")).over(cohort.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("cohort", "months", "at_risk", "stopped", stays.alias("retained"))
