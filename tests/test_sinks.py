"""Writers: formats, single files, refusing existing output, lossless CSV."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import types as T

from daypulse.sources.sinks import read_table_back, write_table

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("n", T.IntegerType()),
    ]
)

# Made-up strings that Spark's CSV defaults would damage.
AWKWARD = [
    (1, "  padded  ", 1),
    (2, "", 2),
    (3, None, None),
    (4, 'say "hi", then leave', -3),
    (5, "Café vs Café", 5),
    (6, "line one\nline two", 6),
    (7, "back\\slash \\\"quote", 7),
    (8, "x" * 5000, 8),
    (9, "UPPER lower", 0),
    (10, '"', 10),
]


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def data_files(path: str, suffix: str) -> list[str]:
    return [p for p in glob.glob(os.path.join(path, "*")) if p.endswith(suffix) or f"{suffix}." in p]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip_is_exact(spark, fmt):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = fresh(f"t_{fmt}")
    write_table(df, path, fmt, single_file=True)
    back = read_table_back(spark, path, fmt, SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    assert back.schema == SCHEMA
    assert len(data_files(path, f".{fmt}")) == 1


def test_csv_has_a_header_line(spark):
    path = fresh("t_header")
    write_table(spark.createDataFrame(AWKWARD[:2], SCHEMA), path, "csv", single_file=True)
    (part,) = data_files(path, ".csv")
    with open(part, encoding="utf-8") as f:
        assert f.readline().strip() == "id,text,n"


@pytest.mark.parametrize("fmt", ["CSV", "Parquet", "json", ""])
def test_unknown_format_writes_nothing(spark, fmt):
    path = fresh("t_bad")
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame(AWKWARD, SCHEMA), path, fmt)
    assert not os.path.exists(path)


def test_existing_output_is_never_replaced(spark):
    path = fresh("t_exists")
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_table(df, path, "parquet")
    before = sorted(os.listdir(path))
    with pytest.raises(FileExistsError):
        write_table(df.limit(1), path, "parquet")
    assert sorted(os.listdir(path)) == before
    assert read_table_back(spark, path, "parquet").count() == len(AWKWARD)


def test_no_staging_folder_is_left_behind(spark):
    parent = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(spark.createDataFrame(AWKWARD, SCHEMA), os.path.join(parent, "out"), "csv")
    assert os.listdir(parent) == ["out"]


def test_csv_needs_a_declared_schema(spark):
    path = fresh("t_schema")
    write_table(spark.createDataFrame(AWKWARD, SCHEMA), path, "csv")
    with pytest.raises(ValueError):
        read_table_back(spark, path, "csv")


def test_partitioned_write_reads_back_one_month(spark):
    rows = [(i, f"r{i}", m) for i, m in enumerate([1, 1, 2, 3, 3, 3])]
    path = fresh("t_parts")
    write_table(spark.createDataFrame(rows, SCHEMA), path, "parquet", single_file=False, partition_by=("n",))
    assert sorted(p for p in os.listdir(path) if p.startswith("n=")) == ["n=1", "n=2", "n=3"]
    assert spark.read.parquet(os.path.join(path, "n=3")).count() == 3


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_failed_write_leaves_no_output_and_a_rerun_succeeds(spark, fmt):
    from pyspark.sql import functions as F

    path = fresh(f"t_fail_{fmt}")
    # Rows past id 500 make the write fail part way.
    check = F.assert_true(F.col("id") < 500).cast("string")
    failing = spark.range(1000, numPartitions=4).select(
        F.col("id"), F.coalesce(check, F.lit("x")).alias("text"), F.lit(1).alias("n")
    )
    with pytest.raises(Exception):
        write_table(failing, path, fmt)
    assert not os.path.exists(path)
    assert os.listdir(os.path.dirname(path)) == []
    good = spark.createDataFrame(AWKWARD, SCHEMA)
    write_table(good, path, fmt)
    assert read_table_back(spark, path, fmt, SCHEMA).count() == len(AWKWARD)
