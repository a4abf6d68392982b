"""Forecasting daily payments from the feature tables.

* ``naive_errors`` - error of the "same as yesterday" and "same as last week"
  forecasts on the strict evaluation days: the bar any model must clear;
* ``train_and_score`` - a regression on the 14-day payment and view history,
  weekday and shop attributes, trained on earlier days and scored on later
  ones, with Spark ML (distributed training, no data on the driver);
* ``recursive_forecast`` - 14 days ahead of each shop's last payment day with
  an autoregression on the payment lags, feeding each forecast back as history.
  The recursion runs inside one SQL ``aggregate`` expression per shop, so it
  stays in the JVM; only the 14 fitted coefficients pass through the driver;
* ``backtest`` - forecasts as they would have been made on several past days,
  beside what happened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_number
from daypulse.operators.lags import calendar_lags, lag_name
from daypulse.operators.profiles import dense_daily_series
from daypulse.plans.features import STRICT, eligible_days

KEY = "shop_id"
LAGS = tuple(range(1, 15))
NUMERIC_ATTRIBUTES = ("location_id", "per_pay", "score", "comment_cnt", "shop_level")


def naive_errors(rollup: DataFrame) -> DataFrame:
    """Per shop: evaluation days and mean absolute error of two naive forecasts."""
    days = eligible_days(rollup, STRICT)
    return days.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("pay_events") - F.col("pay_events_1"))).alias("mae_yesterday"),
        F.avg(F.abs(F.col("pay_events") - F.col("pay_events_7"))).alias("mae_last_week"),
    )


def _model_inputs(features: DataFrame) -> DataFrame:
    lags = [lag_name(s, k) for s in ("pay_events", "view_events") for k in LAGS]
    attrs = [F.coalesce(F.col(a).cast("double"), F.lit(0.0)).alias(a) for a in NUMERIC_ATTRIBUTES]
    missing = [F.col(a).isNull().cast("double").alias(f"{a}_missing") for a in NUMERIC_ATTRIBUTES]
    history = [F.col(c).cast("double").alias(c) for c in lags]
    return features.select(
        KEY, "date", "DoW", F.col("pay_events").cast("double").alias("label"), *history, *attrs, *missing
    )


def regression_pipeline() -> Pipeline:
    """Weekday one-hot, attributes with missing flags, 28 lags, linear model."""
    lags = [lag_name(s, k) for s in ("pay_events", "view_events") for k in LAGS]
    inputs = lags + list(NUMERIC_ATTRIBUTES) + [f"{a}_missing" for a in NUMERIC_ATTRIBUTES] + ["dow_vec"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="DoW", outputCol="dow_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="dow_idx", outputCol="dow_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )


def train_and_score(features: DataFrame, split_date: str) -> DataFrame:
    """Fit on feature rows dated before ``split_date``, predict the others.

    ``features`` is a strict feature table (44 columns). Returns
    ``shop_id, date, pay_events, predicted`` for every row on or after the
    split; predictions are clipped at 0.
    """
    data = _model_inputs(features)
    train = data.where(F.col("date") < F.lit(split_date))
    test = data.where(F.col("date") >= F.lit(split_date))
    model = regression_pipeline().fit(train)
    return model.transform(test).select(
        KEY,
        "date",
        F.col("label").cast("bigint").alias("pay_events"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"),
    )


def fit_autoregression(rollup: DataFrame, lags: Sequence[int] = LAGS) -> tuple[float, list[float]]:
    """Intercept and coefficients of payments on their own zero-filled lags.

    Days without payments count too, or forecasts would be too high.
    """
    days = dense_daily_series(rollup, values=("pay_events",))
    rows = calendar_lags(days, values=("pay_events",), lags=lags, missing="zero")
    cols = [lag_name("pay_events", k) for k in lags]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(
        rows.select(F.col("pay_events").cast("double").alias("label"), *[F.col(c).cast("double") for c in cols])
    )
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(data)
    return float(model.intercept), [float(c) for c in model.coefficients]


def _next_value(history: Column, intercept: float, coefficients: Sequence[float]) -> Column:
    value = F.lit(intercept)
    for k, c in enumerate(coefficients, start=1):
        value = value + F.lit(c) * F.element_at(history, -k)
    return F.greatest(value, F.lit(0.0))


def recursive_forecast(rollup: DataFrame, horizon: int = 14, lags: Sequence[int] = LAGS) -> DataFrame:
    """Forecast ``horizon`` days after each shop's last payment day.

    The starting history is the shop's last ``max(lags)`` calendar days, 0 for
    days without payments. Returns ``shop_id, step, date, forecast``.
    """
    intercept, coefficients = fit_autoregression(rollup, lags)
    depth = max(lags)
    pay = rollup.where(F.col("pay_events").isNotNull())
    last = F.max("date").over(Window.partitionBy(KEY))
    recent = pay.withColumn("last_date", last).where(F.col("date") > F.date_sub("last_date", depth))
    per_shop = recent.groupBy(KEY, "last_date").agg(
        F.map_from_entries(F.collect_list(F.struct(day_number("date"), F.col("pay_events").cast("double")))).alias(
            "recent"
        )
    )
    start = F.transform(
        F.sequence(F.lit(depth - 1), F.lit(0), F.lit(-1)),
        lambda j: F.coalesce(F.element_at("recent", day_number("last_date") - j), F.lit(0.0)),
    )
    rolled = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        start,
        lambda acc, _: F.concat(acc, F.array(_next_value(acc, intercept, coefficients))),
    )
    return per_shop.select(
        KEY, "last_date", F.posexplode(F.slice(rolled, depth + 1, horizon)).alias("pos", "forecast")
    ).select(
        KEY,
        (F.col("pos") + 1).alias("step"),
        F.date_add("last_date", F.col("pos") + 1).alias("date"),
        "forecast",
    )


def backtest(series: DataFrame, origins: Sequence[str], horizon: int = 14, weeks: int = 8) -> DataFrame:
    """Forecasts from each origin for the days after it, with the actual payments.

    ``series`` has ``shop_id, date, pay_events``, one row per shop and payment
    day. Every shop with a payment on one of the 14 days up to an origin is
    forecast from it. ``predicted`` is the mean over the same weekdays of the
    ``weeks`` weeks up to the origin, from the shop's first payment among them
    on; ``last_week`` is the last known value of that weekday. Neither uses a
    day after the origin.

    A shop's days around an origin are one row of a bounded size, so all
    origins are handled in one pass with one shuffle.
    """
    dates = F.array(*[F.lit(o).cast("date") for o in sorted(set(origins))])
    offset = F.datediff("date", "origin")
    near = series.select(KEY, "date", "pay_events", F.explode(dates).alias("origin")).where(offset.between(1 - 7 * weeks, horizon))
    days = F.map_from_entries(F.collect_list(F.struct(offset, "pay_events"))).alias("days")
    shops = near.groupBy("origin", KEY).agg(days, F.max(F.when(offset <= 0, offset)).alias("last"), F.min(offset).alias("first"))

    def on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("days", day), F.lit(0).cast("long"))

    steps = shops.where(F.col("last") > -14).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    weekday = (F.col("horizon") - 7 * F.ceil(F.col("horizon") / 7)).cast("int")
    same = F.filter(F.array(*[F.col("weekday") - 7 * i for i in range(weeks)]), lambda d: (d >= F.col("first")) & (d > -7 * weeks))
    all_days = F.filter(F.map_keys("days"), lambda d: d <= 0)
    total = {n: F.aggregate(d, F.lit(0).cast("long"), lambda a, d: a + on(d)) for n, d in (("same", F.col("same")), ("all", all_days))}
    # A shop that opened within the last week has no such weekday yet.
    predicted = F.when(F.size("same") > 0, total["same"] / F.size("same")).otherwise(total["all"] / (1 - F.col("first")))
    return steps.withColumn("weekday", weekday).withColumn("same", same).select(
        "origin",
        KEY,
        F.date_add("origin", F.col("horizon")).alias("date"),
        "horizon",
        on(F.col("horizon")).alias("actual"),
        on(F.col("weekday")).alias("last_week"),
        predicted.alias("predicted"),
    )
