"""Jobs fail on missing columns, and writes never lose saved rows."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from daypulse import jobs
from daypulse.plans import export
from daypulse.sources import tables
from daypulse.sources.sinks import replace_folder
from daypulse.sources.workspace import fresh_path


def without(spark, column):
    """A copy of the inputs whose payment log lacks a column."""
    folder = fresh_path(spark, "inputs")
    for name in tables.DECLARED:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        df.drop(*([column] if name == tables.PAY else [])).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("column", ["shop_id", "timestamp", "received_at", "user_id"])
def test_a_missing_column_is_named(spark, column):
    folder = without(spark, column)
    using = {
        "shop_id": (jobs.features_strict, jobs.scan_inputs, jobs.nightly_refresh),
        "timestamp": (jobs.features_strict, jobs.view_to_pay_attribution),
        "received_at": (jobs.quarantine_bad_events, jobs.read_pay_events, jobs.point_in_time_features, jobs.compact_change_log),
        "user_id": (jobs.scan_inputs, jobs.daily_distinct_payers, jobs.view_to_pay_attribution),
    }
    for job in using[column]:
        with pytest.raises(ValueError, match=f"user_pay.*{column}"):
            job(spark, folder)


def test_columns_that_a_job_does_not_use_may_be_missing(spark):
    base = data_dir("sf0.001")
    folder = without(spark, "received_at")
    for job in (jobs.scan_inputs, jobs.features_strict, jobs.feature_job, jobs.view_to_pay_attribution):
        assert spark_rows(job(spark, folder)) == spark_rows(job(spark, base))


def test_a_failed_replacement_keeps_the_old_rows(spark):
    table = fresh_path(spark, "table")
    folder, aside = export.month_folder(table, 2024, 3), f"{table}._replaced"
    replace_folder(spark.range(5), folder, aside)
    with pytest.raises(Exception, match="stop"):
        replace_folder(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), folder, aside)
    assert spark.read.parquet(table).count() == 5
    replace_folder(spark.range(7), folder, aside)
    assert spark.read.parquet(table).count() == 7
