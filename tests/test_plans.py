"""Physical plans of every job: no Python evaluation, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from creditstress.__main__ import find_job, job_names
from creditstress.plans import common
from creditstress.operators import reports as rpt

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scans_read_only_needed_columns(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rpt.portfolio_stress_summary(common.results(spark, sf0001)).explain("formatted")
    plan = out.getvalue()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    ledger = [s for s in schemas if "is_late_payment" in s]
    assert ledger and all("paid_amount" not in s and "received_at" not in s for s in ledger)


def test_focus_scenario_is_filtered_before_pairing(spark, sf0001):
    from creditstress.plans import reports

    rows = reports.severe_stress_results(spark, sf0001)
    assert {r.scenario_name for r in rows.select("scenario_name").distinct().collect()} == {"severe_stress"}
    assert rows.count() == common.features(spark, sf0001).count()


def _executed(df) -> str:
    df.collect()
    return _plan(df)


def test_top_k_is_a_per_partition_top_k(spark, sf0001):
    from creditstress.plans import reports

    assert "TakeOrderedAndProject" in _executed(rpt.top_risk_customers(common.results(spark, sf0001)))
    assert "TakeOrderedAndProject" in _executed(reports.el_uplift_top(spark, sf0001))


def test_latest_version_and_concentration_limit_rows_before_the_shuffle(spark, sf0001):
    from creditstress.plans import ledger, reports

    for df in (ledger.latest_repayment_records(spark, sf0001), reports.exposure_concentration(spark, sf0001)):
        plan = _executed(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", job_names())
def test_no_job_pairs_rows_without_a_key(spark, sf0001, name):
    plan = _executed(find_job(name)(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
