"""Shop-day feature tables.

A feature row describes one shop on one payment day: calendar fields, shop
attributes, that day's payments and the payment and view counts of each of the
previous days. Two presets exist:

* **strict** - shops whose payment history spans more than 15 days, days more
  than 15 days after the first payment, and complete history: every one of the
  14 previous days has payments *and* views, otherwise the row is dropped;
* **zero fill** - shops spanning more than 120 days, days after a 90-day
  warm-up, and 0 for every previous day without events.

The plan (two shuffles before the optional dimension join):

1. reduce both logs to ``(shop, day)`` and count them in one aggregation;
2. one window per shop computes first and last payment day and the counts of
   the previous days (see ``daypulse.operators.lags``);
3. keep payment days that pass the span, warm-up and history tests - only
   after the window, because filtering earlier would remove history that
   later days need;
4. join the shop directory and lay out the columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions.calendar import calendar_columns
from daypulse.operators.daily import KEY, daily_rollup, min_span, past_warmup
from daypulse.operators.dimension import attach_attributes
from daypulse.operators.lags import SERIES, calendar_lags, lag_name, timeline
from daypulse.sources.tables import SHOP_ATTRIBUTES, JobInputs


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters of a feature table."""

    lags: Sequence[int] = tuple(range(1, 15))
    min_span: int = 15
    warmup: int = 15
    missing: str = "drop"
    same_day_column: str = "pay_events"


STRICT = FeatureSpec()
ZERO_FILL = FeatureSpec(min_span=120, warmup=90, missing="zero", same_day_column="nevents")

# Offsets held by the lag suffixes 6, 7, 8 and 9 in the legacy feature layout:
# suffix 6 holds 7 days back, 7 holds 8, 8 holds 9 and 9 holds 6.
LEGACY_SUFFIX_OFFSETS = {6: 7, 7: 8, 8: 9, 9: 6}


def _span_windows(key: str = KEY) -> dict[str, F.Column]:
    whole = timeline(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    present = F.when(F.col("pay_events").isNotNull(), F.col("date"))
    return {"first_date": F.min(present).over(whole), "last_date": F.max(present).over(whole)}


def eligible_days(rollup: DataFrame, spec: FeatureSpec = STRICT, *, day_range=None) -> DataFrame:
    """Payment days of eligible shops with their lags, before any dimension.

    Columns: ``shop_id, date`` (DATE), ``pay_events``, then lags
    ``pay_events_k`` and ``view_events_k`` in true order.

    ``day_range`` = ``(first, last)`` DATE strings restricts the output to those
    days; history before ``first`` still counts, and spans still use the whole
    series. Without it, spans and lags come from one Window operator.
    """
    eligible = min_span(spec.min_span) & past_warmup(spec.warmup)
    if day_range is None:
        return calendar_lags(
            rollup, lags=spec.lags, missing=spec.missing, extra=_span_windows(), where=eligible
        )
    start, end = (F.lit(d).cast("date") for d in day_range)
    sliced = rollup.select("*", *[c.alias(n) for n, c in _span_windows().items()]).where(
        F.col("date").between(F.date_sub(start, max(spec.lags)), end)
    )
    return calendar_lags(
        sliced,
        lags=spec.lags,
        missing=spec.missing,
        where=eligible & F.col("date").between(start, end),
    )


def lag_columns(spec: FeatureSpec, labels: str = "true") -> list[F.Column]:
    """Lag columns in output order; ``labels="legacy"`` shifts suffixes 6 to 9."""
    if labels not in ("true", "legacy"):
        raise ValueError(f"labels must be 'true' or 'legacy', not {labels!r}")
    cols = []
    for series in SERIES:
        for k in spec.lags:
            source = LEGACY_SUFFIX_OFFSETS.get(k, k) if labels == "legacy" else k
            cols.append(F.col(lag_name(series, source)).alias(lag_name(series, k)))
    return cols


def feature_layout(
    features: DataFrame, spec: FeatureSpec = STRICT, *, labels: str = "true", attributes: bool = True
) -> DataFrame:
    """Order and name the output columns.

    ``shop_id, year, month, day, DoW, date``, the nine attributes if joined,
    the same-day payment count, then the payment and the view lags.
    """
    head = [F.col(KEY), *calendar_columns(F.col("date"))]
    attrs = [F.col(a) for a in SHOP_ATTRIBUTES] if attributes else []
    same_day = F.col("pay_events").alias(spec.same_day_column)
    return features.select(*head, *attrs, same_day, *lag_columns(spec, labels))


def build_features(
    rollup: DataFrame,
    shops: DataFrame | None = None,
    spec: FeatureSpec = STRICT,
    *,
    labels: str = "true",
    day_range=None,
) -> DataFrame:
    """Feature table from a daily rollup and, optionally, the shop directory."""
    days = eligible_days(rollup, spec, day_range=day_range)
    if shops is not None:
        days = attach_attributes(days, shops)
    return feature_layout(days, spec, labels=labels, attributes=shops is not None)


def features_from_inputs(
    inputs: JobInputs, spec: FeatureSpec = STRICT, *, labels: str = "true", attributes: bool = True, day_range=None
) -> DataFrame:
    """Feature table straight from the raw logs."""
    rollup = daily_rollup(inputs.pay, inputs.view)
    return build_features(rollup, inputs.shops if attributes else None, spec, labels=labels, day_range=day_range)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: Sequence[str] = (KEY, "date")) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    A row is kept when a 64-bit hash of the seed, all its values and its copy
    number falls below ``fraction``; so the same seed and input give the same
    sample whatever the partitioning. Copy numbers tell identical rows apart:
    they are numbered within ``key``, and the window reuses the partitioning
    by shop that feature rows already have.
    """
    others = [c for c in df.columns if c not in key]
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in others]))
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns], F.col("_copy")).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits / F.lit(float(1 << 53))
    return df.withColumn("_copy", copy).where(unit < F.lit(fraction)).drop("_copy")


def coverage(rollup: DataFrame, shops: DataFrame, strict: FeatureSpec = STRICT, zero_fill: FeatureSpec = ZERO_FILL) -> DataFrame:
    """Per shop, how many payment days pass each condition of both presets.

    ``pay_days``; ``warm_days`` pass the strict span and warm-up tests;
    ``strict_days`` also have complete history; ``zero_fill_days`` pass the
    zero-fill span and warm-up tests; ``dim_rows`` counts directory rows.
    One window pass and one aggregation per shop.
    """
    max_lag = max(strict.lags)
    both = F.col("pay_events").isNotNull() & F.col("view_events").isNotNull()
    complete = F.count(F.when(both, F.lit(1))).over(timeline(KEY).rangeBetween(-max_lag, -1)) == F.lit(max_lag)
    marked = rollup.select("*", *[c.alias(n) for n, c in _span_windows().items()], complete.alias("complete"))
    warm = min_span(strict.min_span) & past_warmup(strict.warmup)
    long_lived = min_span(zero_fill.min_span) & past_warmup(zero_fill.warmup)
    per_shop = (
        marked.where(F.col("pay_events").isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("pay_days"),
            F.count(F.when(warm, 1)).alias("warm_days"),
            F.count(F.when(warm & F.col("complete"), 1)).alias("strict_days"),
            F.count(F.when(long_lived, 1)).alias("zero_fill_days"),
        )
    )
    dim_rows = shops.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("dim_rows"))
    return per_shop.join(dim_rows, KEY, "left").select(
        KEY, "pay_days", "warm_days", "strict_days", "zero_fill_days",
        F.coalesce("dim_rows", F.lit(0).cast("bigint")).alias("dim_rows"),
    )
