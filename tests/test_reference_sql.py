"""Every job with reference SQL returns exactly what the SQL returns.

Compared as multisets of rows, with equal column names, on the smallest sample
and on the sample with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import data_dir, diff
from daypulse import jobs
from daypulse.oracles import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    result = getattr(jobs, name)(spark, base)
    assert diff(result, SQL[name], base) == ""
