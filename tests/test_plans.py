"""Physical plans: no Python in the feature path, shuffles independent of lag count."""

from __future__ import annotations

import contextlib
import io

from compare import data_dir
from daypulse import jobs
from daypulse.operators.daily import daily_rollup
from daypulse.operators.lags import calendar_lags
from daypulse.sources.tables import load_inputs
from daypulse.plans.features import STRICT, features_from_inputs


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_plan_is_jvm_only_with_one_window(spark):
    plan = plan_text(features_from_inputs(load_inputs(spark, data_dir("sf0.001")), STRICT))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Window [") == 1


def test_exchanges_do_not_grow_with_lags(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    rollup = daily_rollup(inputs.pay, inputs.view)
    counts = []
    for lags in (range(1, 3), range(1, 15), range(1, 29)):
        plan = plan_text(calendar_lags(rollup, lags=tuple(lags), missing="zero"))
        counts.append(plan.count("Exchange"))
    assert counts[0] == counts[1] == counts[2] == 2


def test_scans_read_only_needed_columns(spark):
    inputs = load_inputs(spark, data_dir("sf0.001"))
    plan = plan_text(daily_rollup(inputs.pay, inputs.view))
    assert "user_id" not in plan and "received_at" not in plan
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(shop_id)]" in plan


def test_top_shops_are_found_without_python(spark):
    plan = plan_text(jobs.approx_top_shops(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "MapIn" not in plan
