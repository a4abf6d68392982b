"""Reading the job inputs.

Inputs are Parquet datasets named ``<name>.parquet`` under one base directory:
the payment log ``user_pay``, the view log ``user_view``, the shop directory
``shop_info`` and the feature requests ``feature_requests``. Columns are bound
by name; extra columns are ignored and only the needed ones reach the scan, so
Parquet column pruning applies.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAY = "user_pay"
VIEW = "user_view"
SHOPS = "shop_info"
REQUESTS = "feature_requests"

# Columns each event log must carry for the feature job.
EVENT_COLUMNS = ("shop_id", "user_id", "timestamp")

# The nine shop attributes copied into feature rows, in output order.
SHOP_ATTRIBUTES = (
    "city_name",
    "location_id",
    "per_pay",
    "score",
    "comment_cnt",
    "shop_level",
    "category1",
    "category2",
    "category3",
)

# Declared types of the event logs as stored.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Declared types of the shop directory.
SHOP_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("per_pay", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("comment_cnt", T.IntegerType()),
        T.StructField("shop_level", T.IntegerType()),
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
        T.StructField("category3", T.StringType()),
    ]
)


# Declared types of the feature requests.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Declared types of a saved daily rollup.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("pay_events", T.LongType()),
        T.StructField("view_events", T.LongType()),
    ]
)

# Declared schema of each input table.
DECLARED = {PAY: EVENT_SCHEMA, VIEW: EVENT_SCHEMA, SHOPS: SHOP_SCHEMA, REQUESTS: REQUEST_SCHEMA}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table by name; the schema comes from the files."""
    return spark.read.parquet(table_path(base, name))


def read_declared(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read columns of one input table, all declared ones by default, with their declared types.

    Types are fixed whatever the files say. A wanted column that the files
    lack fails, naming the table and the column; Spark would read it as NULL.
    """
    columns = columns or DECLARED[name].fieldNames()
    require_columns(read_table(spark, base, name), name, columns)
    return spark.read.schema(DECLARED[name]).parquet(table_path(base, name)).select(*columns)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The daily payment and view counts saved at ``path``."""
    require_columns(spark.read.parquet(path), path, ROLLUP_SCHEMA.fieldNames())
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path)


def require_columns(df: DataFrame, table: str, columns) -> DataFrame:
    """Fail with a message naming the table and column if one is missing."""
    present = set(df.columns)
    for column in columns:
        if column not in present:
            raise ValueError(f"table {table!r} lacks needed column {column!r}")
    return df


@dataclass(frozen=True)
class JobInputs:
    """The three inputs of the feature job, bound by name."""

    pay: DataFrame
    view: DataFrame
    shops: DataFrame


def load_inputs(spark: SparkSession, base: str, event_columns: Sequence[str] = EVENT_COLUMNS) -> JobInputs:
    """Bind the payment, view and shop tables; a missing column fails by name."""
    logs = [read_declared(spark, base, name, event_columns) for name in (PAY, VIEW)]
    return JobInputs(*logs, read_declared(spark, base, SHOPS))


def input_row_counts(inputs: JobInputs) -> DataFrame:
    """One row per input with its row count, NULLs and repeats included.

    Each count is a global aggregate, which Parquet answers from file footers.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"), "row_count"
        )
        for name, df in ((PAY, inputs.pay), (VIEW, inputs.view), (SHOPS, inputs.shops))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log with its declared column types.

    Times are ``TIMESTAMP_NTZ``: wall-clock values that never shift with the
    session time zone.
    """
    require_columns(spark.read.parquet(path), path, EVENT_SCHEMA.fieldNames())
    df = spark.read.schema(EVENT_SCHEMA).parquet(path)
    return df.select(*(F.col(f.name) for f in EVENT_SCHEMA.fields))
