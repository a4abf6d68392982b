"""The nightly run: check the logs, build all tables, publish them together.

A run writes its tables into a folder of its own. Only when all of them are
complete is that folder renamed to ``run=<number>``, the next free number, so
readers see either the tables of the previous run or all new ones, and a run
that fails at any step leaves the published ones as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.functions.calendar import day_of
from daypulse.operators.daily import count_tagged
from daypulse.operators.quality import classify_events
from daypulse.plans.features import STRICT, ZERO_FILL, build_features
from daypulse.sources.sinks import hadoop_path, write_table
from daypulse.sources.tables import JobInputs, read_rollup

# Each table with the column that holds the payments of a row's own day.
OUTPUTS = {"quarantine": "is_pay", "daily_rollup": "pay_events", "features_strict": "pay_events", "features_zero_fill": "nevents"}


def published_runs(spark: SparkSession, output: str) -> list[int]:
    """Numbers of the complete runs under ``output``, in order."""
    fs, folder = hadoop_path(spark, output)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n[4:]) for n in names if n.startswith("run="))


def published_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """A table of the newest complete run; ``report`` describes the others."""
    runs = published_runs(spark, output)
    if not runs:
        raise FileNotFoundError(f"nothing has been published under {output}")
    return spark.read.parquet(f"{output}/run={runs[-1]}/{name}")


def _described(name: str, table: DataFrame) -> DataFrame:
    if name == "quarantine":
        table = table.withColumn("is_pay", (F.col("source") == "pay").cast("long"))
    return table.agg(
        F.lit(name).alias("output"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shop_id").alias("shops"),
        F.coalesce(F.sum(OUTPUTS[name]), F.lit(0).cast("long")).alias("pay_events"),
    )


def build_tables(spark: SparkSession, inputs: JobInputs, folder: str, period: tuple[str, str]) -> None:
    """Write the four tables and their ``report`` into ``folder``."""
    events = classify_events(inputs.pay, inputs.view, *period)
    write_table(events.where("reason is not null"), f"{folder}/quarantine")
    good = events.where("reason is null").select("shop_id", day_of(events, "timestamp").alias("date"), (F.col("source") == "pay").alias("is_pay"))
    write_table(count_tagged(good, "shop_id", "date"), f"{folder}/daily_rollup")
    rollup = read_rollup(spark, f"{folder}/daily_rollup")
    write_table(build_features(rollup, inputs.shops, STRICT), f"{folder}/features_strict")
    write_table(build_features(rollup, None, ZERO_FILL), f"{folder}/features_zero_fill")
    report = None
    for name in OUTPUTS:
        described = _described(name, spark.read.parquet(f"{folder}/{name}"))
        report = described if report is None else report.unionByName(described)
    write_table(report, f"{folder}/report")


def refresh(spark: SparkSession, inputs: JobInputs, output: str, period: tuple[str, str]) -> DataFrame:
    """Build all tables from the logs, publish them as the next run, and return its report.

    Events outside ``period``, inclusive at both ends, or without shop or time
    go to the quarantine. Tables of earlier runs stay until someone removes them.
    """
    staging = f"{output}/_staging-{uuid.uuid4().hex}"
    fs, staged = hadoop_path(spark, staging)
    try:
        build_tables(spark, inputs, staging, period)
        number = max(published_runs(spark, output), default=0) + 1
        target = hadoop_path(spark, f"{output}/run={number}")[1]
        if fs.exists(target) or not fs.rename(staged, target):
            raise FileExistsError(f"run {number} was published meanwhile")
    except Exception:
        # The staging folder was created by this call.
        if fs.exists(staged):
            fs.delete(staged, True)
        raise
    return spark.read.parquet(f"{output}/run={number}/report")
