"""Writing tables and reading them back.

``write_table`` writes CSV or Parquet, in parallel or into one data file, and
never over existing output. Spark's file committer writes into the target folder, so
a job killed part way can leave a half-written folder behind; here the data is
written into a fresh staging folder beside the target and renamed into place
only after Spark's commit succeeded. A rerun therefore finds either no output
or one complete output. The rename goes through the Hadoop file system of the
path, so it works the same for local, HDFS and other Hadoop paths.

CSV is lossy with Spark's defaults (surrounding spaces are trimmed, NULL and
empty strings collide), so CSV is written and read with options that keep
every string as it was, and read back with an explicit schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("csv", "parquet")
MODES = ("errorifexists", "overwrite", "append")

# NULL is written as an unquoted empty field and an empty string as "", so the
# two stay apart in the file; other values are quoted only when they need it.
# On reading, the parser hands unquoted
# empty fields over as CSV_READ_NULL, a NUL character no text value contains,
# which Spark then turns into NULL; a quoted "" stays an empty string.
CSV_NULL = ""
CSV_READ_NULL = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_READ_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def check_format(fmt: str) -> str:
    """Return ``fmt`` if it names a supported format exactly, else raise."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    return fmt


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object on it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def _writer(df: DataFrame, fmt: str, single_file: bool, partition_by: Sequence[str], compression, rebalance: bool = True):
    if single_file:
        df = df.repartition(1)
    elif partition_by and rebalance:
        # AQE splits large partition values over several tasks and merges
        # small ones, so each folder gets a few well-sized files.
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    mode: str = "errorifexists",
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    rebalance: bool = True,
) -> str:
    """Write ``df`` to ``path`` as CSV or Parquet and return ``path``.

    ``fmt`` must be exactly ``"csv"`` or ``"parquet"``; anything else raises
    before any data is read or written. With ``mode="errorifexists"`` an
    existing ``path`` raises ``FileExistsError``. ``single_file`` writes one
    data file (the final stage then runs as one task, so keep it for outputs
    of bounded size). ``partition_by`` writes one folder per value;
    without ``rebalance`` each task writes its own rows, which saves a shuffle where
    there are few values.
    """
    check_format(fmt)
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {MODES}")
    spark = df.sparkSession
    exists = path_exists(spark, path)
    if exists and mode == "errorifexists":
        raise FileExistsError(f"output path already exists: {path}")
    if mode != "errorifexists" and exists:
        _writer(df, fmt, single_file, partition_by, compression, rebalance).mode(mode).save(path)
        return path
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    fs, target = hadoop_path(spark, path)
    _, staged = hadoop_path(spark, staging)
    try:
        _writer(df, fmt, single_file, partition_by, compression, rebalance).mode("errorifexists").save(staging)
    except Exception:
        # The staging folder was created by this call; drop what the failed job left.
        if fs.exists(staged):
            fs.delete(staged, True)
        raise
    if fs.exists(target) or not fs.rename(staged, target):
        fs.delete(staged, True)
        raise FileExistsError(f"output path appeared while writing: {path}")
    return path


def read_table_back(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table written by :func:`write_table`.

    CSV needs ``schema``: types are declared, never inferred. Parquet uses the
    declared schema when given and the file schema otherwise.
    """
    check_format(fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs an explicit schema")
        return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path).select(*schema.fieldNames())
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if schema is None else df.select(*schema.fieldNames())


def replace_folder(df: DataFrame, folder: str, replaced: str) -> None:
    """Write ``df`` as Parquet in place of ``folder``, whose old files go under ``replaced``.

    The old folder stays where it is until all new rows are written.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    staged = write_table(df, f"{replaced}/new-{run}")
    fs, target = hadoop_path(spark, folder)
    fs.mkdirs(target.getParent())
    old = hadoop_path(spark, f"{replaced}/old-{run}")[1]
    had_rows = fs.exists(target)
    if had_rows and not fs.rename(target, old):
        raise OSError(f"cannot move {folder} aside")
    if not fs.rename(hadoop_path(spark, staged)[1], target):
        if had_rows:
            fs.rename(old, target)
        raise OSError(f"cannot move the new rows to {folder}")
