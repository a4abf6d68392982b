"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding ``user_pay``,
``user_view``, ``shop_info`` and ``feature_requests`` (one Parquet dataset
each) and returns a DataFrame. Jobs that write output put it in a fresh folder
under the session's ``spark.checkpoint.dir`` and return it as read back.

Jobs with an argument ``rollup`` start from the counts that ``daily_rollup``
saved at that path and leave the raw logs alone; without it they count the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.functions.calendar import (
    calendar_columns,
    day_of,
    days_before,
    days_between,
    iso_date,
    same_day,
    weekday_name,
)
from daypulse.operators import approx, arrivals, attribution, directory, drift, levels, profiles, quality, requests, retention, segments, visits
from daypulse.operators import daily
from daypulse.operators.daily import daily_counts, daily_counts_with_calendar, pay_series, with_activity_span
from daypulse.operators.dimension import attach_attributes
from daypulse.operators.lags import calendar_lags
from daypulse.plans import export, features, forecast, incremental, nightly
from daypulse.sources import tables
from daypulse.sources.sinks import check_format, read_table_back, write_table
from daypulse.sources.workspace import fresh_path
from daypulse.streaming import counts as stream_counts

# Declared schema of the saved daily payment counts.
DAILY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("nevents", T.LongType()),
    ]
)

# Default valid event period, inclusive at both ends.
EVENT_PERIOD = ("2023-01-01 00:00:00", "2024-06-30 23:59:59")


# What most jobs use of the logs, and what those on users and on arrivals do.
COUNTED = ("shop_id", "timestamp")
BY_USER = ("shop_id", "user_id", "timestamp")
BY_ARRIVAL = ("shop_id", "timestamp", "received_at")


def _pay(spark: SparkSession, base: str, columns: Sequence[str] = COUNTED) -> DataFrame:
    return tables.read_declared(spark, base, tables.PAY, columns)


def _view(spark: SparkSession, base: str, columns: Sequence[str] = COUNTED) -> DataFrame:
    return tables.read_declared(spark, base, tables.VIEW, columns)


def _whole_logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return tuple(tables.read_declared(spark, base, name) for name in (tables.PAY, tables.VIEW))


def _shops(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_declared(spark, base, tables.SHOPS)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_declared(spark, base, tables.REQUESTS)


def _rollup(spark: SparkSession, base: str, saved: str | None = None) -> DataFrame:
    if saved:
        return tables.read_rollup(spark, saved)
    return daily.daily_rollup(_pay(spark, base), _view(spark, base))


def _pay_series(spark: SparkSession, base: str) -> DataFrame:
    return pay_series(_pay(spark, base))


# --- inputs -----------------------------------------------------------------


def scan_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Bind the three job inputs, check their columns, count their rows."""
    return tables.input_row_counts(tables.load_inputs(spark, base))


def read_pay_events(spark: SparkSession, base: str) -> DataFrame:
    """The payment log with its declared types."""
    return tables.read_events(spark, tables.table_path(base, tables.PAY))


# --- daily series -------------------------------------------------------------


def calendar_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every payment event with year, month, day, weekday name and ISO date."""
    pay = _pay(spark, base, BY_USER)
    return pay.select("shop_id", "user_id", *calendar_columns(day_of(pay, "timestamp")))


def daily_pay_counts(spark: SparkSession, base: str) -> DataFrame:
    """Payments per shop and calendar day with calendar fields."""
    return daily_counts_with_calendar(_pay(spark, base))


def daily_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Views per shop and calendar day with calendar fields."""
    return daily_counts_with_calendar(_view(spark, base))


def daily_rollup(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write the combined daily series once, to ``output`` if given, and return the saved table.

    Jobs that take a ``rollup`` read this table instead of the raw logs.
    """
    out = output or fresh_path(spark, "daily_rollup")
    write_table(_rollup(spark, base), out, "parquet", single_file=False)
    return spark.read.parquet(out)


def activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last payment day per shop and the days between."""
    return daily.activity_span(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def filter_min_span(spark: SparkSession, base: str, days: int = 15) -> DataFrame:
    """Shops whose payment history spans more than ``days`` days."""
    spans = activity_span(spark, base)
    return daily.filter_min_span(spans, days).select("shop_id", "first_date", "last_date")


def filter_warmup(spark: SparkSession, base: str, days: int = 15) -> DataFrame:
    """Payment days more than ``days`` days after each shop's first payment."""
    series = with_activity_span(_pay_series(spark, base), value="nevents")
    return daily.filter_warmup(series, days).select("shop_id", "date", "nevents", "first_date")


def join_activity_span(spark: SparkSession, base: str, days: int = 15) -> DataFrame:
    """Daily payments with each shop's span, for shops spanning more than ``days``."""
    series = with_activity_span(_pay_series(spark, base), value="nevents")
    return daily.filter_min_span(series, days).select("shop_id", "date", "nevents", "first_date", "last_date")


def join_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Daily payments with the nine shop attributes, directory shops only."""
    return attach_attributes(_pay_series(spark, base), _shops(spark, base)).select(
        "shop_id", "date", "nevents", *tables.SHOP_ATTRIBUTES
    )


def filter_key_day(spark: SparkSession, base: str, shop_id: int = 1, day: str = "2024-02-29") -> DataFrame:
    """Payments of one shop on one day.

    The shop and the day's time range are tested on the raw columns, so both
    predicates reach the Parquet scan and skip row groups.
    """
    pay = _pay(spark, base)
    start = F.lit(day).cast("date")
    ts = F.col("timestamp")
    if dict(pay.dtypes)["timestamp"] in ("timestamp_ntz", "timestamp"):
        lo = start.cast(pay.schema["timestamp"].dataType)
        hi = F.date_add(start, 1).cast(pay.schema["timestamp"].dataType)
        in_day = (ts >= lo) & (ts < hi)
    else:
        in_day = day_of(pay, "timestamp") == start
    picked = pay.where((F.col("shop_id") == F.lit(shop_id)) & in_day)
    return pay_series(picked).select("shop_id", "date", "nevents")


# --- lags and features -------------------------------------------------------------


def lag_same_series(spark: SparkSession, base: str) -> DataFrame:
    """Payment days whose previous 14 days all had payments, with those counts."""
    series = _pay_series(spark, base).withColumnRenamed("nevents", "pay_events")
    return calendar_lags(series, values=("pay_events",), missing="drop")


def lag_cross_series(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Payment days whose previous 14 days all had views, with the view counts."""
    return calendar_lags(_rollup(spark, base, rollup), values=("view_events",), missing="drop")


def lag_zero_fill(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Every payment day with 14 days of payment and view history, 0 when absent."""
    return calendar_lags(_rollup(spark, base, rollup), missing="zero")


def feature_table(
    spark: SparkSession,
    base: str,
    spec: features.FeatureSpec,
    rollup: str | None = None,
    *,
    labels: str = "true",
    attributes: bool = True,
) -> DataFrame:
    """A feature table by ``spec``, with the shop attributes if asked for."""
    shops = _shops(spark, base) if attributes else None
    return features.build_features(_rollup(spark, base, rollup), shops, spec, labels=labels)


def features_strict(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """The strict 44-column shop-day feature table."""
    return feature_table(spark, base, features.STRICT, rollup)


def features_strict_legacy_labels(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """The strict table in the legacy layout, where lag suffixes 6 to 9 hold offsets 7, 8, 9 and 6."""
    return feature_table(spark, base, features.STRICT, rollup, labels="legacy")


def features_zero_fill(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """The long-history zero-filled feature table, without shop attributes."""
    return feature_table(spark, base, features.ZERO_FILL, rollup, attributes=False)


def features_zero_fill_with_attributes(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """The zero-filled feature table joined with the nine shop attributes."""
    return feature_table(spark, base, features.ZERO_FILL, rollup)


def lags_long_format(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Zero-fill lags in long form: one row per shop, day, series and offset."""
    wide = features.eligible_days(_rollup(spark, base, rollup), features.ZERO_FILL)
    entries = [
        F.struct(F.lit(s).alias("series"), F.lit(k).alias("k"), F.col(f"{s}_events_{k}").alias("value"))
        for s in ("pay", "view")
        for k in features.ZERO_FILL.lags
    ]
    return wide.select("shop_id", "date", F.inline(F.array(*entries)))


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """First ten strict feature rows in a fixed order."""
    return export.preview(features_strict(spark, base))


def sample_features_strict(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of the strict feature table."""
    return features.sample_rows(features_strict(spark, base), fraction, seed)


def feature_coverage(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per shop, how many payment days pass each feature-table condition."""
    return features.coverage(_rollup(spark, base, rollup), _shops(spark, base))


# --- output ----------------------------------------------------------------------


def feature_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole daily job: build, save as one Parquet file, preview, return as saved."""
    inputs = tables.load_inputs(spark, base)
    return export.run_feature_job(spark, inputs, fresh_path(spark, "features_strict"))


def feature_export_csv(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The strict table exported as one CSV file, to ``output`` if given, and read back with its schema."""
    out = output or fresh_path(spark, "features_strict_csv")
    return export.export_csv(spark, features_strict(spark, base), out, export.STRICT_SCHEMA)


def sink_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The zero-fill table saved as one Parquet file and read back."""
    out = fresh_path(spark, "features_zero_fill")
    return export.save_parquet(spark, features_zero_fill(spark, base), out, export.ZERO_FILL_SCHEMA)


def sink_dispatch(spark: SparkSession, base: str, fmt: str = "parquet", output: str | None = None) -> DataFrame:
    """Daily payments written in the format named by ``fmt``, to ``output`` if given, and read back."""
    check_format(fmt)
    table = daily_counts(_pay(spark, base)).select("shop_id", F.col("event_date").alias("date"), "nevents")
    out = output or fresh_path(spark, f"daily_pay_{fmt}")
    write_table(table, out, fmt, single_file=True)
    return read_table_back(spark, out, fmt, DAILY_COUNT_SCHEMA)


def nightly_refresh(
    spark: SparkSession, base: str, output: str | None = None, period: tuple[str, str] = EVENT_PERIOD
) -> DataFrame:
    """Check both logs, build the rollup and both feature tables, publish them together and describe them.

    The tables go to ``output``, if given, as its next run.
    """
    inputs = tables.load_inputs(spark, base, quality.EVENT_FIELDS)
    return nightly.refresh(spark, inputs, output or fresh_path(spark, "nightly"), period)


def write_features_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The strict table saved in one folder per year and month, read back whole."""
    out = fresh_path(spark, "features_by_month")
    return export.save_by_month(spark, features_strict(spark, base), out)


def backfill_features_month(spark: SparkSession, base: str, month: str = "2024-03") -> DataFrame:
    """Save the month-partitioned table, then rebuild and replace one month."""
    table = fresh_path(spark, "features_by_month")
    export.save_by_month(spark, features_strict(spark, base), table)
    return export.backfill_month(spark, tables.load_inputs(spark, base), table, month)


# --- requests ----------------------------------------------------------------------


def history_exists(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per feature request: did the shop have payments and views that day."""
    return requests.history_exists(_requests(spark, base), _rollup(spark, base, rollup))


def history_lookup(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per feature request: the shop's payments and views that day, 0 when none."""
    return requests.history_lookup(_requests(spark, base), _rollup(spark, base, rollup))


def request_features(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per feature request: 14 days of history and whether it is complete."""
    return requests.request_history(_requests(spark, base), _rollup(spark, base, rollup))


def point_in_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Model rows without leakage: each request's history as known when it was made, and the day's final payments."""
    logs = _pay(spark, base, BY_ARRIVAL), _view(spark, base, BY_ARRIVAL)
    return arrivals.history_as_known(_requests(spark, base), *logs)


# --- profiles and segments -----------------------------------------------------------


def dense_daily_pay(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Every day of each shop's payment span, 0 for days without events."""
    return profiles.dense_daily_series(_rollup(spark, base, rollup))


def rolling_7day_pay(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Trailing seven-calendar-day payment and view totals per payment day."""
    return profiles.rolling_totals(_rollup(spark, base, rollup), 7)


def week_over_week_pay(spark: SparkSession, base: str) -> DataFrame:
    """Payments against the same weekday one week earlier."""
    return profiles.week_over_week(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per shop and weekday: active days, total and mean payments."""
    return profiles.weekday_profile(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def weekly_pay_counts(spark: SparkSession, base: str) -> DataFrame:
    """Payments and active days per shop and ISO week."""
    return profiles.weekly_pay_counts(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def shop_history_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per shop: active and missing days, longest gap, longest streak."""
    return profiles.history_summary(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def view_only_days(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Days with views but no payments."""
    return profiles.view_only_days(_rollup(spark, base, rollup))


def view_to_pay_ratio(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Payments per view on days with both."""
    return profiles.view_to_pay_ratio(_rollup(spark, base, rollup))


def platform_daily_totals(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Platform-wide daily payments, views, paying and viewed shops."""
    return profiles.platform_totals(_rollup(spark, base, rollup))


def _pay_rows(spark: SparkSession, base: str) -> DataFrame:
    pay = _pay(spark, base, BY_USER)
    return pay.where(F.col("shop_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "shop_id", day_of(pay, "timestamp").alias("date"), "user_id"
    )


def daily_distinct_payers(spark: SparkSession, base: str) -> DataFrame:
    """Payments and exact distinct paying users per shop and day."""
    return profiles.distinct_payers(_pay_rows(spark, base))


def monthly_city_pay(spark: SparkSession, base: str) -> DataFrame:
    """Monthly payments and paying shops per normalised city."""
    return segments.monthly_city_pay(_pay_series(spark, base), _shops(spark, base))


def category_daily_pay(spark: SparkSession, base: str) -> DataFrame:
    """Daily payments and paying shops per category pair."""
    return segments.category_daily_pay(_pay_series(spark, base), _shops(spark, base))


def top_shops_per_city(spark: SparkSession, base: str) -> DataFrame:
    """The three shops with the most payments in each city."""
    return segments.top_shops_per_city(_pay_series(spark, base), _shops(spark, base))


def view_to_pay_attribution(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Per shop and day, the payments that followed a view by the same user within ``days`` days."""
    return attribution.payments_after_views(_pay(spark, base, BY_USER), _view(spark, base, BY_USER), days)


def visit_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's views and payments grouped into visits, which a pause of ``gap_minutes`` ends."""
    return visits.sessions(_pay(spark, base, BY_USER), _view(spark, base, BY_USER), gap_minutes)


def _within(log: DataFrame, period: tuple[str, str]) -> DataFrame:
    return log.where(F.col("timestamp").between(*[F.lit(t).cast("timestamp_ntz") for t in period]))


def payer_retention(
    spark: SparkSession, base: str, stopped_before: str = "2024-04-01", period: tuple[str, str] = EVENT_PERIOD
) -> DataFrame:
    """Per month of first payment, the estimated share of users still paying after each further month."""
    pay = _within(_pay(spark, base, ("user_id", "timestamp")).where("user_id is not null"), period)
    return retention.payer_survival(pay, stopped_before)


def payment_level_shifts(spark: SparkSession, base: str, period: tuple[str, str] = EVENT_PERIOD) -> DataFrame:
    """Each shop's weekly payments split into periods of steady level."""
    return levels.level_periods(_within(_pay(spark, base), period))


# --- data quality ----------------------------------------------------------------


def quarantine_bad_events(spark: SparkSession, base: str, period: tuple[str, str] = EVENT_PERIOD) -> DataFrame:
    """Split both logs into clean tables and a quarantine table; return the quarantine.

    Events outside ``period``, inclusive at both ends, are quarantined.
    """
    out = fresh_path(spark, "validated_events")
    return quality_split(spark, *_whole_logs(spark, base), out, period)["quarantine"]


def quality_split(
    spark: SparkSession, pay: DataFrame, view: DataFrame, out: str, period: tuple[str, str] = EVENT_PERIOD
) -> dict[str, DataFrame]:
    """Write clean and quarantined rows under ``out`` in one pass over each log, without a shuffle.

    Rows land in ``out/outcome=clean/source=pay|view`` or
    ``out/outcome=quarantine/source=...`` with their reason; the returned
    frames read the three tables back.
    """
    classified = quality.classify_events(pay, view, *period).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_table(classified, out, "parquet", single_file=False, partition_by=("outcome", "source"), rebalance=False)
    saved = spark.read.parquet(out)
    fields = list(quality.EVENT_FIELDS)
    return {
        "quarantine": saved.where(F.col("outcome") == "quarantine").select("source", *fields, "reason"),
        "clean_pay": saved.where((F.col("outcome") == "clean") & (F.col("source") == "pay")).select(*fields),
        "clean_view": saved.where((F.col("outcome") == "clean") & (F.col("source") == "view")).select(*fields),
    }


def orphan_shop_events(spark: SparkSession, base: str) -> DataFrame:
    """Shops with events but no directory row, with their row counts."""
    return quality.orphan_shops(_pay(spark, base), _view(spark, base), _shops(spark, base))


def clean_shop_directory(spark: SparkSession, base: str, replaced: str | None = None) -> DataFrame:
    """The master directory: one row per shop and one spelling per city.

    The rows that gave way are written to ``replaced``, or else to a fresh
    folder, with their number of copies.
    """
    shops = _shops(spark, base)
    kept, rest = directory.split_directory(shops)
    write_table(rest, replaced or fresh_path(spark, "replaced_shop_rows"), "parquet", single_file=False)
    return directory.with_common_spelling(kept, directory.common_spellings(shops))


def duplicate_shop_rows(spark: SparkSession, base: str) -> DataFrame:
    """Shops listed more than once in the directory and their distinct versions."""
    return quality.duplicate_shops(_shops(spark, base))


def repeated_event_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows delivered more than once per log, with their number of copies."""
    return quality.repeated_rows(*_whole_logs(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per log and event day, how late rows arrive."""
    return quality.late_arrival_profile(_pay(spark, base, BY_ARRIVAL), _view(spark, base, BY_ARRIVAL))


# --- approximate -------------------------------------------------------------------


def approx_daily_distinct_payers(spark: SparkSession, base: str) -> DataFrame:
    """Payments and sketch-estimated distinct payers per shop and day."""
    return approx.approx_distinct_per_day(_pay_rows(spark, base))


def approx_daily_pay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of each shop's daily payments."""
    return approx.daily_pay_quantiles(_pay_series(spark, base))


def approx_top_shops(spark: SparkSession, base: str) -> DataFrame:
    """Shops taking at least 1% of all payments, with estimated counts."""
    keys = _pay(spark, base).select(F.col("shop_id").alias("key"))
    return approx.heavy_hitters(keys, 0.01, 0.001).select(
        F.col("key").alias("shop_id"), F.col("estimate").alias("pay_est")
    )


# --- forecasting -------------------------------------------------------------------

# First day scored by the payment regression; earlier days train it.
FORECAST_SPLIT = "2024-05-01"


def naive_forecast_error(spark: SparkSession, base: str, rollup: str | None = None) -> DataFrame:
    """Per shop, the error of yesterday's and last week's payments as forecasts."""
    return forecast.naive_errors(_rollup(spark, base, rollup))


def pay_forecast_regression(spark: SparkSession, base: str) -> DataFrame:
    """Predicted payments for strict feature rows from the split day on.

    The features are saved once; fitting and scoring read them from there.
    """
    return forecast.train_and_score(daily.materialize(features_strict(spark, base)), FORECAST_SPLIT)


def multi_step_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each shop's payments for the 14 days after its last payment day.

    The payment series is saved once; fitting and forecasting read it from there.
    """
    series = _pay_series(spark, base).withColumnRenamed("nevents", "pay_events")
    return forecast.recursive_forecast(daily.materialize(series), 14)


# Days that the forecasts are tested from.
BACKTEST_ORIGINS = ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31")


def forecast_backtest(spark: SparkSession, base: str, origins: Sequence[str] = BACKTEST_ORIGINS) -> DataFrame:
    """Payments forecast from several past days, beside the actual ones and last week's."""
    return forecast.backtest(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"), origins)


def feature_drift(spark: SparkSession, base: str, rollup: str | None = None, split: str = FORECAST_SPLIT) -> DataFrame:
    """Per month, how far each lag column of the strict table has moved from the rows dated before ``split``."""
    table = features_strict(spark, base, rollup)
    lags = [c for c in table.columns if c.startswith(("pay_events_", "view_events_"))]
    return drift.monthly_drift(table.withColumn("training", F.col("date") < split), lags)


# --- streaming ---------------------------------------------------------------------


def stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts kept by a streaming job over both logs, read after it caught up."""
    out = fresh_path(spark, "stream_daily_counts")
    pay, view = tables.table_path(base, tables.PAY), tables.table_path(base, tables.VIEW)
    stream_counts.await_all(stream_counts.start_daily_counts(spark, pay, view, out))
    return stream_counts.current_counts(spark, out)


def stream_counts_on_time(spark: SparkSession, base: str, hours: float = 48) -> DataFrame:
    """Streaming daily counts of rows received within ``hours`` of their event time."""
    out = fresh_path(spark, "stream_counts_on_time")
    pay, view = tables.table_path(base, tables.PAY), tables.table_path(base, tables.VIEW)
    stream_counts.await_all(stream_counts.start_daily_counts(spark, pay, view, out, on_time_hours=hours))
    return stream_counts.current_counts(spark, out)


def stream_features_strict(spark: SparkSession, base: str) -> DataFrame:
    """Strict features kept current by a streaming job, read after it caught up."""
    out = fresh_path(spark, "stream_features_strict")
    pay, view = tables.table_path(base, tables.PAY), tables.table_path(base, tables.VIEW)
    queries = stream_counts.start_daily_counts(spark, pay, view, out, shops=_shops(spark, base))
    stream_counts.await_all(queries)
    return stream_counts.current_features(spark, out)


# --- incremental -------------------------------------------------------------------


def incremental_rollup_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Replay every arrival day as a batch into the rollup table, one run per quarter."""
    pay, view = _pay(spark, base, BY_ARRIVAL), _view(spark, base, BY_ARRIVAL)
    table = fresh_path(spark, "rollup_deltas")
    for run in incremental.runs_by_period(incremental.arrival_days(pay, view), "quarter"):
        incremental.merge_arrivals(pay, view, table, run)
    return incremental.rollup_as_of(spark, table)


def incremental_features_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Replay every arrival day as a batch, upserting strict feature rows per quarter of arrivals."""
    pay, view, shops = _pay(spark, base, BY_ARRIVAL), _view(spark, base, BY_ARRIVAL), _shops(spark, base)
    rollup_table = fresh_path(spark, "rollup_deltas")
    feature_table = fresh_path(spark, "feature_upserts")
    for run in incremental.runs_by_period(incremental.arrival_days(pay, view), "quarter"):
        incremental.upsert_features(spark, pay, view, shops, rollup_table, feature_table, run)
    return incremental.current_features(spark, feature_table)


def compact_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Replay every arrival day as a batch, fold them into a snapshot part way and at the end, and return it."""
    pay, view = _pay(spark, base, BY_ARRIVAL), _view(spark, base, BY_ARRIVAL)
    table = fresh_path(spark, "rollup_deltas")
    days = incremental.arrival_days(pay, view)
    for run in (days[: len(days) // 2], days[len(days) // 2 :]):
        if run:
            incremental.merge_arrivals(pay, view, table, run)
            snapshot = incremental.compact_rollup(spark, table, run[-1])
    return tables.read_rollup(spark, snapshot) if days else spark.createDataFrame([], tables.ROLLUP_SCHEMA)


# --- building blocks as jobs ---------------------------------------------------------


def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The payment log as stored, with the schema its files declare."""
    return tables.read_table(spark, base, tables.PAY)


def sink_csv(spark: SparkSession, base: str) -> DataFrame:
    """Daily payment counts written as one CSV file with a header and read back."""
    return sink_dispatch(spark, base, "csv")


def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    """Activity spans whose aggregate columns get names instead of Spark's defaults."""
    spans = _pay_series(spark, base).groupBy("shop_id").agg(F.min("date"), F.max("date"))
    return daily.rename_columns(spans, {"min(date)": "first_date", "max(date)": "last_date"})


def feature_layout(spark: SparkSession, base: str) -> DataFrame:
    """The strict table laid out in the legacy column order of lags 6 to 9."""
    return features_strict_legacy_labels(spark, base)


def materialize_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The daily rollup saved to the checkpoint folder, for reuse by several jobs."""
    return daily.materialize(_rollup(spark, base))


def _pay_times(spark: SparkSession, base: str, name: str, value) -> DataFrame:
    pay = _pay(spark, base)
    return pay.select("shop_id", "timestamp", value(day_of(pay, "timestamp")).alias(name))


def fn_month(spark: SparkSession, base: str) -> DataFrame:
    """Month (1 to 12) of every payment's day."""
    return _pay_times(spark, base, "month", F.month)


def fn_dayofmonth(spark: SparkSession, base: str) -> DataFrame:
    """Day of month of every payment's day."""
    return _pay_times(spark, base, "day", F.dayofmonth)


def fn_year(spark: SparkSession, base: str) -> DataFrame:
    """Calendar year of every payment's day."""
    return _pay_times(spark, base, "year", F.year)


def fn_weekday_name(spark: SparkSession, base: str) -> DataFrame:
    """Full English weekday name of every payment's day."""
    return _pay_times(spark, base, "DoW", weekday_name)


def fn_iso_date(spark: SparkSession, base: str) -> DataFrame:
    """Every payment's day as a yyyy-MM-dd string."""
    return _pay_times(spark, base, "date", iso_date)


def fn_datediff(spark: SparkSession, base: str) -> DataFrame:
    """Whole days between each shop's first and last payment day."""
    spans = rename_columns(spark, base)
    return spans.withColumn("days", days_between("last_date", "first_date"))


def fn_date_sub(spark: SparkSession, base: str) -> DataFrame:
    """Each payment day with the days 1, 7 and 14 days before it."""
    return _pay_series(spark, base).select(
        "shop_id",
        "date",
        days_before("date", 1).alias("day_before"),
        days_before("date", 7).alias("week_before"),
        days_before("date", 14).alias("two_weeks_before"),
    )


def fn_date_string_compare(spark: SparkSession, base: str) -> DataFrame:
    """Per request: does a daily payment row, dated by ISO string, fall on the requested day."""
    counts = daily_counts_with_calendar(_pay(spark, base)).where(F.col("shop_id").isNotNull()).select(
        "shop_id", F.col("date").alias("iso_day")
    )
    hits = (
        _requests(spark, base)
        .alias("q")
        .join(counts.alias("c"), (F.col("q.shop_id") == F.col("c.shop_id")) & same_day(F.col("c.iso_day"), F.col("q.day")), "left_semi")
        .select("request_id", F.lit(True).alias("matched"))
    )
    return (
        _requests(spark, base)
        .join(hits, "request_id", "left")
        .select("request_id", "shop_id", "day", F.coalesce("matched", F.lit(False)).alias("matched"))
    )


# --- added reports ---------------------------------------------------------------------


def daily_payer_sketches(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Save one sketch of the paying users per shop and day at ``output``."""
    write_table(approx.daily_payer_sketches(_pay_rows(spark, base)), output)
    return spark.read.parquet(output)


def weekly_distinct_payers(spark: SparkSession, base: str, sketches: str | None = None) -> DataFrame:
    """Payments and estimated distinct payers per shop and ISO week.

    They come from the daily sketches saved at ``sketches``, without the log;
    if no path is given, the sketches are saved first.
    """
    if sketches:
        return approx.weekly_distinct_payers(spark.read.parquet(sketches))
    return approx.weekly_distinct_payers(daily_payer_sketches(spark, base, fresh_path(spark, "payer_sketches")))


def shop_day_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Payment days at least double or at most half their four-week same-weekday level."""
    return profiles.weekday_anomalies(_pay_series(spark, base).withColumnRenamed("nevents", "pay_events"))


def repeat_payer_share(spark: SparkSession, base: str) -> DataFrame:
    """Per shop and month, the share of paying users who paid on two or more days."""
    return profiles.repeat_payers(_pay_rows(spark, base))
