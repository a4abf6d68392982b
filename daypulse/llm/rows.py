"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.sources.workspace import fresh_path

# Buckets that split each group while its rows are ranked.
RANK_BUCKETS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared folder, so that nothing before it runs again."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> Column:
    """All columns as one struct, so that working columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(row: str, columns: Sequence[str], added: dict[str, Column] | None = None) -> list[Column]:
    """The packed columns again, then the added ones, which replace columns of the same name."""
    added = added or {}
    kept = [F.col(f"{row}.`{c}`").alias(c) for c in columns if c not in added]
    return kept + [value.alias(name) for name, value in added.items()]


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, to order rows whose keys are equal."""
    hashable = [f.name for f in df.schema.fields if not _holds_map(f.dataType)]
    return F.xxhash64(*[F.col(f"`{c}`") for c in hashable]) if hashable else F.lit(0).cast("long")


def _holds_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.ArrayType):
        return _holds_map(kind.elementType)
    if isinstance(kind, T.StructType):
        return any(_holds_map(f.dataType) for f in kind.fields)
    return isinstance(kind, (T.MapType, T.VariantType))


def ranked(df: DataFrame, group: str, order: str, rank: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``rank``, a gapless number from 0 within each ``group``.

    Rows are ordered by the low bits of the long ``order`` and then by
    ``order`` itself. Each group is split into ``buckets`` parts that are
    ranked apart and then shifted by the sizes of the parts before them, so a
    group with a third of all rows is still spread over many tasks. NULL is a
    group of its own.
    """
    part = F.pmod(F.coalesce(F.col(order), F.lit(0)), F.lit(buckets))
    return numbered(df.withColumn("__part", part), group, "__part", [order], rank).drop("__part")


def numbered(df: DataFrame, group: str, part: str, order: Sequence[str], rank: str) -> DataFrame:
    """Add ``rank``, a gapless number from 0 within each ``group``, by ``part`` and then ``order``.

    Only the rows of one part are ranked in one task, so parts should be small.
    """
    parts = df.groupBy(F.col(group).alias("__group"), F.col(part).alias("__bucket")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__group").orderBy("__bucket")
    shifts = parts.select("__group", "__bucket", (F.sum("__n").over(before) - F.col("__n")).alias("__before"))
    inside = Window.partitionBy(group, part).orderBy(*order)
    return (
        df.withColumn("__place", F.row_number().over(inside))
        .join(shifts, F.col(group).eqNullSafe(F.col("__group")) & (F.col(part) == F.col("__bucket")))
        .withColumn(rank, F.col("__before") + F.col("__place") - 1)
        .drop("__place", "__group", "__bucket", "__before")
    )
