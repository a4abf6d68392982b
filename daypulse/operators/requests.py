"""Serving daily history for feature requests.

A request names a shop and a day. Lookups join the requests to the daily
rollup on ``(shop, day)``: the key includes the day, so a shop asked about very
often still spreads over many join partitions. History over the previous days
is computed once per distinct ``(shop, day)`` probe and joined back, so
repeated requests cost nothing extra and no request row enters a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.operators.lags import DEFAULT_LAGS, SERIES, lag_name, probe_history

KEY = "shop_id"


def _on_day(requests: DataFrame, rollup: DataFrame, day: str) -> DataFrame:
    daily = rollup.select(KEY, F.col("date").alias(day), "pay_events", "view_events")
    return requests.join(daily, [KEY, day], "left")


def history_exists(requests: DataFrame, rollup: DataFrame, day: str = "day") -> DataFrame:
    """Whether each requested shop had payments and views on the requested day.

    NULL shops match nothing, so both flags are false for them.
    """
    return _on_day(requests, rollup, day).select(
        "request_id",
        KEY,
        day,
        F.col("pay_events").isNotNull().alias("has_pay"),
        F.col("view_events").isNotNull().alias("has_view"),
    )


def history_lookup(requests: DataFrame, rollup: DataFrame, day: str = "day") -> DataFrame:
    """Payment and view counts of each requested shop and day, 0 when absent."""
    zero = F.lit(0).cast("bigint")
    return _on_day(requests, rollup, day).select(
        "request_id",
        KEY,
        day,
        F.coalesce("pay_events", zero).alias("pay_events"),
        F.coalesce("view_events", zero).alias("view_events"),
    )


def request_history(
    requests: DataFrame,
    rollup: DataFrame,
    *,
    day: str = "day",
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """The previous days' payment and view counts for each request.

    Lags are NULL where a day has no events; ``complete`` is true when none
    is NULL. The requested day itself is not used.
    """
    probes = requests.select(KEY, F.col(day).alias("date"))
    history = probe_history(rollup, probes, lags=lags).withColumnRenamed("date", day)
    names = [lag_name(s, k) for s in SERIES for k in lags]
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return (
        requests.select("request_id", KEY, day)
        .join(history, [KEY, day], "left")
        .select("request_id", KEY, day, *names, complete.alias("complete"))
    )
