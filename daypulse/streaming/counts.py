"""Streaming daily counts and strict features over arriving event logs.

Both logs are read as file streams with their declared schema and tagged. Each
micro-batch counts its own rows per ``(shop, day)`` and adds these counts to a
change log (see ``daypulse.streaming.changelog``). Readers sum them, so a late
row counts for the day it belongs to however late it arrives, and the query
keeps no state. Progress is kept in the query's checkpoint, so a stopped job
restarts where it left off and a replayed batch overwrites its own earlier output.

``on_time_hours`` turns the job into one that counts only rows received at
most that many hours after their event time and writes the later rows to a
separate late-row table by a second query with its own checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daypulse.operators.daily import count_tagged
from daypulse.plans.export import STRICT_SCHEMA
from daypulse.plans.features import STRICT, build_features
from daypulse.sources.sinks import hadoop_path
from daypulse.sources.tables import EVENT_SCHEMA
from daypulse.streaming.changelog import compact_groups, compact_sums, latest_groups, summed_rows, write_batch

KEY = ("shop_id", "date")
COUNTS = ("pay_events", "view_events")
MICROS_PER_HOUR = 3_600_000_000


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An event log as a stream of Parquet files with the declared schema.

    ``path`` is a folder that receives files, or a single file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = hadoop_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _tagged(pay: DataFrame, view: DataFrame) -> DataFrame:
    cols = ["shop_id", "timestamp", "received_at"]
    return pay.select(*cols, F.lit(True).alias("is_pay")).unionByName(
        view.select(*cols, F.lit(False).alias("is_pay"))
    )


def _late(on_time_hours: float) -> F.Column:
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    return delay > F.lit(int(on_time_hours * MICROS_PER_HOUR))


def tagged_days(pay: DataFrame, view: DataFrame, on_time_hours: float | None = None) -> DataFrame:
    """Countable rows of both logs as ``shop_id, date, is_pay``."""
    rows = _tagged(pay, view).where(F.col("shop_id").isNotNull() & F.col("timestamp").isNotNull())
    if on_time_hours is not None:
        rows = rows.where(~_late(on_time_hours))
    return rows.select("shop_id", F.to_date("timestamp").alias("date"), "is_pay")


def _paths(output: str) -> dict[str, str]:
    return {
        "counts": os.path.join(output, "daily_counts"),
        "late": os.path.join(output, "late_rows"),
        "features": os.path.join(output, "feature_rows"),
        "replaced": os.path.join(output, "feature_shops"),
        "checkpoint": os.path.join(output, "_checkpoint"),
        "late_checkpoint": os.path.join(output, "_checkpoint_late"),
    }


def start_daily_counts(
    spark: SparkSession,
    pay_path: str,
    view_path: str,
    output: str,
    *,
    on_time_hours: float | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    shops: DataFrame | None = None,
    compact_every: int = 100,
    interval: str = "5 seconds",
) -> list[StreamingQuery]:
    """Start the counting job; with ``shops`` it also keeps strict features current.

    With ``available_now`` the queries process every file present and stop;
    otherwise they keep running, starting a batch every ``interval``, until
    stopped. Every
    ``compact_every`` batches the output change logs are snapshotted, so the
    work per batch does not grow with the number of batches.
    """
    paths = _paths(output)
    pay = read_log_stream(spark, pay_path, max_files_per_trigger)
    view = read_log_stream(spark, view_path, max_files_per_trigger)
    events = tagged_days(pay, view, on_time_hours)

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted = write_batch(count_tagged(batch, *KEY), paths["counts"], batch_id)
        if shops is not None:
            touched = counted.select("shop_id").distinct()
            rollup = summed_rows(spark, paths["counts"], KEY, COUNTS).join(touched, "shop_id", "left_semi")
            write_batch(build_features(rollup, shops, STRICT), paths["features"], batch_id)
            write_batch(touched, paths["replaced"], batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_sums(spark, paths["counts"], KEY, COUNTS, batch_id)
            if shops is not None:
                compact_groups(spark, paths["features"], paths["replaced"], "shop_id", batch_id)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)

    queries = [
        trigger(
            events.writeStream.foreachBatch(apply).option("checkpointLocation", paths["checkpoint"])
        ).start()
    ]
    if on_time_hours is not None:
        late = _tagged(pay, view).where(F.col("timestamp").isNotNull() & _late(on_time_hours))
        late_rows = late.select(
            F.when(F.col("is_pay"), F.lit("pay")).otherwise(F.lit("view")).alias("source"),
            "shop_id",
            "timestamp",
            "received_at",
        )
        queries.append(
            trigger(
                late_rows.writeStream.format("parquet")
                .outputMode("append")
                .option("checkpointLocation", paths["late_checkpoint"])
            ).start(paths["late"])
        )
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has stopped, raising its error if it failed."""
    for q in queries:
        q.awaitTermination()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The daily counts table as of the last committed batch."""
    return summed_rows(spark, _paths(output)["counts"], KEY, COUNTS)


def late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows set aside for arriving too late."""
    return spark.read.parquet(_paths(output)["late"])


def current_features(spark: SparkSession, output: str) -> DataFrame:
    """The strict feature table as of the last committed batch."""
    paths = _paths(output)
    rows = latest_groups(spark, paths["features"], paths["replaced"], "shop_id")
    return rows.select(*STRICT_SCHEMA.fieldNames())
