"""The nightly run publishes all its tables or none."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from daypulse import jobs
from daypulse.operators.quality import EVENT_FIELDS
from daypulse.plans import nightly
from daypulse.sources.sinks import hadoop_path
from daypulse.sources.tables import load_inputs
from daypulse.sources.workspace import fresh_path


def test_a_failed_run_leaves_the_published_tables(spark):
    base, out = data_dir("sf0.001"), fresh_path(spark, "nightly")
    inputs = load_inputs(spark, base, EVENT_FIELDS)
    with pytest.raises(FileNotFoundError):
        nightly.published_table(spark, out, "daily_rollup")
    nightly.refresh(spark, inputs, out, jobs.EVENT_PERIOD)
    before = {name: spark_rows(nightly.published_table(spark, out, name)) for name in (*nightly.OUTPUTS, "report")}

    # The directory is read last, when the quarantine and the rollup are already written.
    broken = inputs.shops.withColumn("city_name", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        nightly.refresh(spark, dataclasses.replace(inputs, shops=broken), out, jobs.EVENT_PERIOD)
    assert nightly.published_runs(spark, out) == [1]
    assert {name: spark_rows(nightly.published_table(spark, out, name)) for name in before} == before
    fs, folder = hadoop_path(spark, out)
    assert [s.getPath().getName() for s in fs.listStatus(folder)] == ["run=1"]

    nightly.refresh(spark, dataclasses.replace(inputs, pay=inputs.pay.limit(0)), out, jobs.EVENT_PERIOD)
    assert nightly.published_runs(spark, out) == [1, 2]
    report = {r["output"]: (r["rows"], r["pay_events"]) for r in nightly.published_table(spark, out, "report").collect()}
    assert report["features_strict"] == report["features_zero_fill"] == (0, 0)


def test_published_tables_equal_the_jobs_on_clean_logs(spark):
    base, out = data_dir("sf0.001"), fresh_path(spark, "nightly")
    period = ("0001-01-01 00:00:00", "9999-12-31 23:59:59")
    jobs.nightly_refresh(spark, base, out, period)
    for job in (jobs.features_strict, jobs.features_zero_fill):
        assert spark_rows(nightly.published_table(spark, out, job.__name__)) == spark_rows(job(spark, base))
