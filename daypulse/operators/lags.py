"""Calendar-exact lags over sparse daily series.

A daily series has one row per key and day *that has events*, so lag ``k``
must be the value exactly ``k`` calendar days earlier, not ``k`` rows earlier.
All lags come from one window per key ordered by day number, so the plan has
one shuffle by key and one sort whatever the number of lags, and every window
expression of a call shares one Window operator:

* when a row needs every one of the previous ``K`` days (``missing="drop"``
  with lags ``1..K``), those days all have rows, so the row ``j`` rows back is
  the day ``j`` days back; plain offset ``lag()`` reads them, and one test
  ``lag(day, K) == day - K`` proves the alignment;
* otherwise each lag ``k`` is an aggregate over the one-day range frame
  ``[-k, -k]``, which is NULL when that day has no row.

A window partition holds one row per day of one key, so even the busiest key
stays small: skew in the raw events is absorbed by the daily aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_number

KEY = "shop_id"
DEFAULT_LAGS = tuple(range(1, 15))
SERIES = ("pay_events", "view_events")
MISSING_POLICIES = ("drop", "zero", "keep")


def lag_name(series: str, k: int) -> str:
    """Column name of lag ``k`` of ``series``, e.g. ``pay_events_3``."""
    return f"{series}_{k}"


def timeline(key: str = KEY) -> WindowSpec:
    """Window over one key's days in calendar order.

    Window expressions built on this spec and added in one ``select`` share a
    single Window operator and a single sort, whatever their frames.
    """
    return Window.partitionBy(key).orderBy(day_number("date"))


def _day_lags(key: str, values: Sequence[str], lags: Iterable[int], member: Column | None = None) -> list[Column]:
    """Lag columns from one-day range frames; NULL where the day has no row."""
    cols = []
    for v in values:
        value = F.col(v) if member is None else F.when(member, F.col(v))
        for k in lags:
            cols.append(F.max(value).over(timeline(key).rangeBetween(-k, -k)).alias(lag_name(v, k)))
    return cols


def _row_lags(key: str, values: Sequence[str], lags: Iterable[int]) -> list[Column]:
    """Lag columns ``k`` rows back; calendar-exact only on complete histories."""
    return [F.lag(v, k).over(timeline(key)).alias(lag_name(v, k)) for v in values for k in lags]


def calendar_lags(
    series: DataFrame,
    *,
    key: str = KEY,
    values: Sequence[str] = SERIES,
    lags: Sequence[int] = DEFAULT_LAGS,
    anchor: str | None = "pay_events",
    required: Sequence[str] | None = None,
    missing: str = "drop",
    keep: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add ``<value>_<k>`` = value of the same key ``k`` calendar days earlier.

    ``series`` has one row per ``key`` and ``date`` (DATE); that uniqueness is
    a precondition. Output rows are the series rows where ``anchor`` is
    present (all rows if ``anchor`` is None), with ``key, date``, the
    ``anchor`` column, ``keep`` columns and the lag columns of each value in
    ``values``. A day without a row, or with the value NULL, gives a missing
    lag. ``missing`` decides what happens then: ``"drop"`` removes rows with
    any missing lag among the ``required`` series (all ``values`` by
    default), ``"zero"`` writes 0, ``"keep"`` leaves NULL.

    ``extra`` adds named columns computed in the same projection, typically
    other windows over :func:`timeline`, so they share the Window operator;
    they may be used in ``where``, a row condition applied with the lag tests,
    and listed in ``keep``.
    """
    if missing not in MISSING_POLICIES:
        raise ValueError(f"missing must be one of {MISSING_POLICIES}, not {missing!r}")
    lags = tuple(sorted(set(lags)))
    max_lag = lags[-1]
    required = tuple(values if required is None else required)
    contiguous = lags == tuple(range(1, max_lag + 1))
    aligned = missing == "drop" and bool(required) and contiguous
    dn = day_number("date")
    lag_cols = _row_lags(key, values, lags) if aligned else _day_lags(key, values, lags)
    windows = dict(extra or {})
    if aligned:
        windows["_aligned"] = F.lag(dn, max_lag).over(timeline(key)) == dn - F.lit(max_lag)
    head = [key, "date"] + ([anchor] if anchor else []) + [c for c in keep if c != anchor]
    out = series.select("*", *lag_cols, *[c.alias(n) for n, c in windows.items()])
    condition = F.lit(True) if anchor is None else F.col(anchor).isNotNull()
    if where is not None:
        condition = condition & where
    if missing == "drop":
        if aligned:
            condition = condition & F.coalesce(F.col("_aligned"), F.lit(False))
        for v in required:
            for k in lags:
                condition = condition & F.col(lag_name(v, k)).isNotNull()
    out = out.where(condition)
    names = [lag_name(v, k) for v in values for k in lags]
    zero = F.lit(0).cast("bigint")
    return out.select(
        *head,
        *[F.coalesce(F.col(n), zero).alias(n) if missing == "zero" else F.col(n) for n in names],
    )


def probe_history(
    series: DataFrame,
    probes: DataFrame,
    *,
    key: str = KEY,
    values: Sequence[str] = SERIES,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Lags of ``series`` for arbitrary probe days, present in the series or not.

    ``probes`` holds ``key, date``; each distinct probe gets one output row with
    ``key, date`` and the lag columns, NULL where the day has no row. Probes
    are deduplicated before the window, so a key asked about many times still
    contributes at most one window row per day; they are placed on the key's
    timeline next to the series rows, which alone feed the lag frames.
    """
    lags = tuple(lags)
    probe_days = (
        probes.select(key, "date").where(F.col(key).isNotNull() & F.col("date").isNotNull()).distinct()
    )
    timeline_rows = series.select(key, "date", *values).withColumn("_probe", F.lit(False)).unionByName(
        probe_days.select(key, "date", *[F.lit(None).cast("bigint").alias(v) for v in values]).withColumn(
            "_probe", F.lit(True)
        )
    )
    return timeline_rows.select(
        key, "date", "_probe", *_day_lags(key, values, lags, ~F.col("_probe"))
    ).where(F.col("_probe")).drop("_probe")
