"""Output tables kept current by streaming micro-batches.

Plain Parquet has no row-level MERGE, so a streaming job keeps its output as a
change log: every micro-batch writes its changes into its own folder
``batch_id=<n>``. Writing that folder with ``overwrite`` makes a replayed batch
(after a crash, Spark re-runs the batch with the same id and the same input)
replace its earlier attempt, which gives exactly-once output together with the
query's checkpoint.

Two kinds of change are kept:

* additions - one row per key with what the batch adds to its counts (``summed_rows``);
* group replacements - all rows of a group, such as every feature row of a
  shop, plus a marker row per replaced group, so rows that disappear are
  dropped too (``latest_groups``).

A log grows with every batch, so ``compact_sums`` and ``compact_groups``
write the current table as a snapshot ``<log>_snapshots/upto=<n>``; readers
start from the newest complete snapshot and add only the later batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.sources.sinks import hadoop_path

BATCH = "batch_id"


def batch_folder(table: str, batch_id: int) -> str:
    """Folder holding one micro-batch's changes."""
    return os.path.join(table, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's changes and return them as saved; a replay of the batch overwrites them."""
    folder = batch_folder(table, batch_id)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def newest_snapshot(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """Batch id of the newest complete snapshot of ``table`` (under ``below``), if any."""
    fs, folder = hadoop_path(spark, _snapshots(table))
    if not fs.exists(folder):
        return None
    done = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    done = [d for d in done if below is None or d < below]
    return max(done) if done else None


def _changes(spark: SparkSession, table: str, since: int | None) -> DataFrame:
    changes = spark.read.parquet(table)
    return changes if since is None else changes.where(F.col(BATCH) > F.lit(since))


def _with_snapshot(spark: SparkSession, table: str, snapshot: int | None, upto: int | None) -> DataFrame:
    changes = _changes(spark, table, snapshot)
    if upto is not None:
        changes = changes.where(F.col(BATCH) <= F.lit(upto))
    if snapshot is None:
        return changes
    base = spark.read.parquet(os.path.join(_snapshots(table), f"upto={snapshot}")).withColumn(BATCH, F.lit(snapshot))
    return changes.unionByName(base)


def _limit(upto: int | None, below: int | None) -> int | None:
    limits = [x for x in (None if upto is None else upto + 1, below) if x is not None]
    return min(limits) if limits else None


def summed_rows(
    spark: SparkSession,
    table: str,
    key: Sequence[str],
    values: Sequence[str],
    upto: int | None = None,
    snapshot_below: int | None = None,
) -> DataFrame:
    """Every key with its values summed over the batches; NULL where no batch has one.

    ``upto`` reads the table as of that batch; ``snapshot_below`` limits which
    snapshots may be used (compaction never reads the snapshot it writes).
    """
    snapshot = newest_snapshot(spark, table, _limit(upto, snapshot_below))
    changes = _with_snapshot(spark, table, snapshot, upto)
    return changes.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])


def latest_groups(
    spark: SparkSession,
    rows_table: str,
    groups_table: str,
    group: str,
    upto: int | None = None,
    snapshot_below: int | None = None,
) -> DataFrame:
    """Rows of every group as written by the latest batch that replaced it.

    With a groups snapshot at batch ``s``, every group replaced up to ``s``
    takes its rows from the rows snapshot of the same batch ``s``.
    """
    snapshot = newest_snapshot(spark, groups_table, _limit(upto, snapshot_below))
    markers = _with_snapshot(spark, groups_table, snapshot, upto).groupBy(group).agg(F.max(BATCH).alias(BATCH))
    rows = _with_snapshot(spark, rows_table, snapshot, upto)
    return rows.join(markers, [group, BATCH], "left_semi").drop(BATCH)


def compact_sums(spark: SparkSession, table: str, key: Sequence[str], values: Sequence[str], upto: int) -> None:
    """Snapshot the sums as of batch ``upto``."""
    current = summed_rows(spark, table, key, values, upto, snapshot_below=upto)
    current.write.mode("overwrite").parquet(os.path.join(_snapshots(table), f"upto={upto}"))


def compact_groups(spark: SparkSession, rows_table: str, groups_table: str, group: str, upto: int) -> None:
    """Snapshot the current rows and the replaced groups as of batch ``upto``.

    Rows go first: a snapshot of groups without its rows is never read.
    """
    rows = latest_groups(spark, rows_table, groups_table, group, upto, snapshot_below=upto)
    rows.write.mode("overwrite").parquet(os.path.join(_snapshots(rows_table), f"upto={upto}"))
    snapshot = newest_snapshot(spark, groups_table, upto)
    groups = _with_snapshot(spark, groups_table, snapshot, upto).select(group).distinct()
    groups.write.mode("overwrite").parquet(os.path.join(_snapshots(groups_table), f"upto={upto}"))
