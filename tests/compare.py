"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("user_pay", "user_view", "shop_info", "feature_requests")


def data_dir(scale: str) -> str:
    """Folder of one sample scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canonical(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, base: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    # A bad plan should fail, not fill the disk.
    con.execute("SET memory_limit = '4GB'")
    con.execute("SET max_temp_directory_size = '1GB'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = Counter(tuple(canonical(v) for v in row) for row in rel.fetchall())
    con.close()
    return names, rows


def diff(spark_df, sql: str, base: str, limit: int = 5) -> str:
    """Empty string when equal as multisets with equal column names, else a report."""
    names, expected = duckdb_rows(sql, base)
    got = spark_rows(spark_df)
    report = []
    if names != spark_df.columns:
        report.append(f"columns differ: spark={spark_df.columns} sql={names}")
    if got != expected:
        missing = list((expected - got).elements())[:limit]
        extra = list((got - expected).elements())[:limit]
        report.append(
            f"rows differ: spark={sum(got.values())} sql={sum(expected.values())} "
            f"missing={missing} extra={extra}"
        )
    return "\n".join(report)
