"""Lasting changes of a shop's payment level.

The weekly payments of a shop are cut into periods of steady level. A period
with ``T`` payments in ``n`` weeks costs ``penalty - 2 T ln(T / n)``: twice the
negative log-likelihood of a steady Poisson rate, less what all cuts have in
common, and a price for each period. The cut with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_of

KEY = "shop_id"
# Sums this close count as equal; then the cut that shifts first wins.
TOLERANCE = 1e-6


def steady_periods(counts: np.ndarray, penalty: float) -> list[int]:
    """Lengths of the periods of one series of weekly counts."""
    n = len(counts)
    sums = np.concatenate(([0], np.cumsum(counts)))
    best, ends = np.zeros(n + 1), np.zeros(n, np.int64)
    for first in range(n - 1, -1, -1):
        total = (sums[first + 1 :] - sums[first]).astype(np.float64)
        weeks = np.arange(1, n - first + 1)
        costs = penalty - 2 * total * np.log(np.where(total > 0, total / weeks, 1)) + best[first + 1 :]
        best[first] = costs.min()
        ends[first] = first + 1 + np.flatnonzero(costs <= best[first] + TOLERANCE)[0]
    lengths, first = [], 0
    while first < n:
        lengths.append(int(ends[first] - first))
        first = ends[first]
    return lengths


def _cut(penalty: float):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [steady_periods(np.array(c), penalty) for c in batch.column("counts").to_pylist()]
            yield batch.append_column("lengths", pa.array(lengths, pa.list_(pa.int32())))

    return cut


def level_periods(pay: DataFrame, penalty: float = 15.0) -> DataFrame:
    """Periods of steady level: ``shop_id, first_week, weeks, weekly_mean, previous_mean``.

    Whole weeks from Monday to Sunday between a shop's first and last payment
    day count, those without payments as 0; shops without one have no rows.
    Rows without shop or time are skipped.

    Payments are counted per shop and week first; only then does each shop's
    series, one number a week, become one row to be cut in Python.
    """
    days = pay.where("shop_id is not null and timestamp is not null").select(KEY, day_of(pay, "timestamp").alias("date"))
    weekly = days.groupBy(KEY, F.trunc("date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    shops = weekly.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("of"),
        F.trunc(F.date_add(F.min("first"), 6), "week").alias("first_week"),
        F.date_sub(F.trunc(F.date_add(F.max("last"), 1), "week"), 7).alias("last_week"),
    )
    weeks = F.sequence("first_week", "last_week", F.expr("interval 7 days"))
    counts = F.transform(weeks, lambda w: F.coalesce(F.try_element_at("of", w), F.lit(0).cast("long")))
    series = shops.where("first_week <= last_week").select(KEY, "first_week", counts.alias("counts"))
    cut = series.mapInArrow(_cut(penalty), f"{KEY} long, first_week date, counts array<long>, lengths array<int>")

    def mean(period: F.Column) -> F.Column:
        before = F.aggregate(F.slice("lengths", F.lit(1), period), F.lit(0), lambda a, n: a + n)
        length = F.element_at("lengths", period + 1)
        return F.aggregate(F.slice("counts", before + 1, length), F.lit(0).cast("long"), lambda a, n: a + n) / length

    periods = cut.select("*", F.posexplode("lengths").alias("period", "weeks"))
    skipped = F.aggregate(F.slice("lengths", F.lit(1), F.col("period")), F.lit(0), lambda a, n: a + n)
    return periods.select(
        KEY,
        F.date_add("first_week", skipped * 7).alias("first_week"),
        "weeks",
        mean(F.col("period")).alias("weekly_mean"),
        F.when(F.col("period") > 0, mean(F.greatest(F.col("period") - 1, F.lit(0)))).alias("previous_mean"),
    )
