"""What was known about a shop at a given moment.

A log row counts towards the day it happened on, but it is known only from the
moment it was received. Rows for training a model must use the counts as they
stood when the model would have been asked, or they learn from the future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_of
from daypulse.operators.lags import DEFAULT_LAGS, SERIES, lag_name

KEY = "shop_id"


def arrivals(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Events per shop, day and moment of arrival: ``shop_id, date, known_at, pay_events, view_events``."""
    parts = []
    for series, log in zip(SERIES, (pay, view)):
        rows = log.where("shop_id is not null and timestamp is not null and received_at is not null")
        counts = {s: F.lit(1 if s == series else None).cast("long").alias(s) for s in SERIES}
        parts.append(rows.select(KEY, day_of(log, "timestamp").alias("date"), F.col("received_at").alias("known_at"), *counts.values()))
    return parts[0].unionByName(parts[1]).groupBy(KEY, "date", "known_at").agg(*[F.sum(s).alias(s) for s in SERIES])


def history_as_known(
    requests: DataFrame, pay: DataFrame, view: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Each request with the previous days' counts as known at ``requested_at``, and the day's final payments.

    ``requests`` has ``request_id, shop_id, day, requested_at``. Rows received
    later than a request never change its lags; ``pay_events``, the label,
    counts the payments of ``day`` whenever they were received. Counts are NULL
    where there is nothing to count, and so are all of those without a shop.

    Every distinct request asks about one day for each lag. These questions are
    put among the arrivals of their shop and day in order of time, where a
    running sum answers them; no request is paired with the rows it counts. A
    task holds the arrivals of one shop and day, however long the log is.
    """
    asked = requests.select(KEY, "day", "requested_at").where(F.col(KEY).isNotNull()).distinct()
    # The label is known at no given time, which sorts it behind all arrivals.
    questions = asked.select("*", F.explode(F.array(*map(F.lit, (0, *lags)))).alias("lag")).select(
        KEY,
        F.date_sub("day", F.col("lag")).alias("date"),
        F.when(F.col("lag") > 0, F.col("requested_at")).alias("known_at"),
        F.struct("day", "requested_at", "lag").alias("question"),
    )
    timeline = arrivals(pay, view).unionByName(questions, allowMissingColumns=True)
    so_far = (
        Window.partitionBy(KEY, "date")
        .orderBy(F.col("known_at").asc_nulls_last(), F.col("question").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    answers = timeline.select(KEY, "question", *[F.sum(s).over(so_far).alias(s) for s in SERIES]).where("question is not null")
    answers = answers.select(KEY, "question.*", *SERIES)
    columns = [("pay_events", 0, "pay_events"), *[(s, k, lag_name(s, k)) for s in SERIES for k in lags]]
    wide = answers.groupBy(KEY, "day", "requested_at").agg(*[F.max(F.when(F.col("lag") == k, F.col(s))).alias(n) for s, k, n in columns])
    return requests.join(wide, [KEY, "day", "requested_at"], "left").select(
        "request_id", KEY, "day", "requested_at", *[n for _, _, n in columns]
    )
