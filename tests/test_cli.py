"""The command-line job writes the table it is asked for."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import data_dir, spark_rows
from daypulse import jobs
from daypulse.__main__ import main
from daypulse.plans.export import STRICT_SCHEMA
from daypulse.sources.sinks import read_table_back


def test_cli_writes_the_strict_table_and_refuses_to_overwrite(spark):
    base = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    main(["--input", base, "--output", out])
    saved = read_table_back(spark, out, "parquet", STRICT_SCHEMA)
    assert spark_rows(saved) == spark_rows(jobs.features_strict(spark, base))
    with pytest.raises(FileExistsError):
        main(["--input", base, "--output", out])


def test_cli_writes_month_folders_as_csv(spark):
    base = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features_csv")
    main(["--input", base, "--output", out, "--format", "csv", "--by-month"])
    assert any(name.startswith("year=") for name in os.listdir(out))
