"""Saving feature tables: the daily job, CSV export, month folders, backfill.

Every writer refuses to replace existing output unless it is asked to replace
one month, and returns what it wrote read back from storage, so callers see
exactly what downstream readers will see.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.plans.features import STRICT, ZERO_FILL, features_from_inputs
from daypulse.sources.sinks import read_table_back, replace_folder, write_table
from daypulse.sources.tables import SHOP_SCHEMA, JobInputs

MONTH_COLUMNS = ("year", "month")


def feature_schema(spec=STRICT, attributes: bool = True) -> T.StructType:
    """Declared schema of a feature table."""
    fields = [
        T.StructField("shop_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("DoW", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
    if attributes:
        fields += [f for f in SHOP_SCHEMA.fields if f.name != "shop_id"]
    fields.append(T.StructField(spec.same_day_column, T.LongType()))
    for series in ("pay_events", "view_events"):
        fields += [T.StructField(f"{series}_{k}", T.LongType()) for k in spec.lags]
    return T.StructType(fields)


STRICT_SCHEMA = feature_schema(STRICT)
ZERO_FILL_SCHEMA = feature_schema(ZERO_FILL, attributes=False)


def preview(features: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by shop, date and then every other column.

    Ascending with NULLs first, so the preview is the same on every run.
    Spark plans this as a top-``n`` per task followed by one merge.
    """
    order = ["shop_id", "date"] + [c for c in features.columns if c not in ("shop_id", "date")]
    return features.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def run_feature_job(
    spark: SparkSession, inputs: JobInputs, output: str, *, single_file: bool = True, show: bool = True
) -> DataFrame:
    """Build the strict feature table, save it as Parquet, preview it, return it.

    The preview is read from the saved output, so the joins run once. The
    returned frame is the saved table read back.
    """
    features = features_from_inputs(inputs, STRICT)
    write_table(features, output, "parquet", single_file=single_file)
    saved = read_table_back(spark, output, "parquet", STRICT_SCHEMA)
    if show:
        preview(saved).show(10, truncate=False)
    return saved


def export_csv(spark: SparkSession, features: DataFrame, output: str, schema: T.StructType) -> DataFrame:
    """Write one CSV file with a header and read it back with ``schema``."""
    write_table(features, output, "csv", single_file=True)
    return read_table_back(spark, output, "csv", schema)


def save_parquet(spark: SparkSession, table: DataFrame, output: str, schema: T.StructType) -> DataFrame:
    """Write one Parquet file and read it back with ``schema``."""
    write_table(table, output, "parquet", single_file=True)
    return read_table_back(spark, output, "parquet", schema)


def save_by_month(spark: SparkSession, features: DataFrame, output: str) -> DataFrame:
    """Write Parquet with one folder per ``(year, month)`` and read it all back.

    Tasks write in parallel; rows are rebalanced by month first, so a busy
    month is split over several tasks and a quiet one does not leave a file
    per task.
    """
    write_table(features, output, "parquet", single_file=False, partition_by=MONTH_COLUMNS)
    return read_table_back(spark, output, "parquet", STRICT_SCHEMA)


def month_folder(table: str, year: int, month: int) -> str:
    """Folder of one month in a table written by :func:`save_by_month`."""
    return f"{table.rstrip('/')}/year={year}/month={month}"


def backfill_month(spark: SparkSession, inputs: JobInputs, table: str, month: str) -> DataFrame:
    """Recompute the strict rows of ``month`` (``YYYY-MM``) and replace that folder.

    History before the month counts; every other month's files stay untouched.
    The new rows are written beside the table first, so a failed run leaves the
    old month in place. The folder they replace is kept beside the table, in
    one named after it with ``._replaced``. Returns the month's rows as saved.
    """
    year, mon = (int(x) for x in month.split("-"))
    start = f"{year:04d}-{mon:02d}-01"
    end = f"{year:04d}-{mon:02d}-{calendar.monthrange(year, mon)[1]:02d}"
    rows = features_from_inputs(inputs, STRICT, day_range=(start, end))
    folder = month_folder(table, year, mon)
    replace_folder(rows.drop(*MONTH_COLUMNS), folder, f"{table.rstrip('/')}._replaced")
    saved = spark.read.option("basePath", table).schema(STRICT_SCHEMA).parquet(folder)
    return saved.select(*STRICT_SCHEMA.fieldNames())
