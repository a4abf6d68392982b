"""Per-shop reports on one small daily series, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from daypulse.operators import profiles
from daypulse.sources.tables import ROLLUP_SCHEMA

# 26 February 2024 is the Monday of ISO week 9; the series crosses the leap day.
MON, TUE, WED, THU = (dt.date(2024, 2, d) for d in (26, 27, 28, 29))
FRI, SAT, SUN, NEXT_MON = (dt.date(2024, 3, d) for d in (1, 2, 3, 4))
SERIES = [(1, MON, 4, 2), (1, TUE, 2, None), (1, THU, None, 5), (1, NEXT_MON, 6, 3)]

EXPECTED = {
    profiles.weekday_profile: [(1, "Monday", 2, 10, 5.0), (1, "Tuesday", 1, 2, 2.0)],
    profiles.weekly_pay_counts: [(1, 2024, 9, 6, 2), (1, 2024, 10, 6, 1)],
    profiles.history_summary: [(1, MON, NEXT_MON, 3, 5, 5, 2)],
    profiles.rolling_totals: [(1, MON, 4, 2), (1, TUE, 6, 2), (1, NEXT_MON, 8, 8)],
    profiles.week_over_week: [(1, MON, 4, None, None), (1, TUE, 2, None, None), (1, NEXT_MON, 6, 4, 2)],
    profiles.view_only_days: [(1, THU, 5)],
    profiles.view_to_pay_ratio: [(1, MON, 4, 2, 2.0), (1, NEXT_MON, 6, 3, 2.0)],
    profiles.dense_daily_series: [
        (1, MON, 4, 2), (1, TUE, 2, 0), (1, WED, 0, 0), (1, THU, 0, 5),
        (1, FRI, 0, 0), (1, SAT, 0, 0), (1, SUN, 0, 0), (1, NEXT_MON, 6, 3),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_gives_the_worked_rows(spark, report):
    rows = report(spark.createDataFrame(SERIES, ROLLUP_SCHEMA)).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:3]) == EXPECTED[report]
