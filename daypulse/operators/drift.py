"""How far feature values have moved away from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = ("year", "month")


def value_counts(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per month, feature and value, and how many of them are for training.

    ``features`` has ``year``, ``month``, the boolean ``training`` and the
    columns. All of them are counted in one pass over the rows.
    """
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]
    long = features.select(*MONTH, "training", F.inline(F.array(*entries)))
    return long.groupBy(*MONTH, "feature", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("training").alias("n_train"))


def monthly_drift(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per month and feature: ``rows``, ``mean``, ``train_mean`` and ``shift``.

    ``shift`` is the Kolmogorov-Smirnov distance between the values of the
    month and those of all training rows: the largest difference between their
    shares of rows with at most some value. ``train_mean`` and ``shift`` are
    NULL without training rows.

    Only value counts are compared. Their number depends on how many different
    counts a day can have, not on how many rows there are.
    """
    counts = value_counts(features, columns).checkpoint()
    # One row per calendar month that has features.
    months = [F.struct(*[F.lit(r[c]).alias(c) for c in MONTH]) for r in counts.select(*MONTH).distinct().collect()]
    if not months:
        return counts.select(*MONTH, "feature", F.col("n").alias("rows"), *[F.lit(0.0).alias(c) for c in ("mean", "train_mean", "shift")])
    trained = counts.groupBy("feature", "value").agg(F.sum("n_train").alias("n_train"))
    grid = trained.select("*", F.inline(F.array(*months)))
    joined = grid.join(counts.drop("n_train"), ["feature", "value", *MONTH], "left").fillna(0, ["n"])
    whole = Window.partitionBy("feature", *MONTH)
    below = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: F.sum(c).over(below) / F.nullif(F.sum(c).over(whole), F.lit(0)) for c in ("n", "n_train")}
    weighed = {c: F.sum(F.col("value") * F.col(c)) / F.nullif(F.sum(c), F.lit(0)) for c in ("n", "n_train")}
    return (
        joined.withColumn("difference", F.abs(share["n"] - share["n_train"]))
        .groupBy(*MONTH, "feature")
        .agg(
            F.sum("n").alias("rows"),
            weighed["n"].alias("mean"),
            weighed["n_train"].alias("train_mean"),
            F.max("difference").alias("shift"),
        )
    )
