"""Every job against its reference SQL over the sf0.01 tables.

Rows are compared as multisets (floats to 6 places); jobs whose result order
is part of their definition are also compared in order on their sort keys.
"""

from __future__ import annotations

import pytest

from creditstress.plans import analysis, jobs, ledger, models, portfolio, reports, views
from creditstress.streaming import ledger as streams
from creditstress.plans.oracle import oracle_queries
from tests.compare import duckdb_rows, first_difference, normalise, same_multiset

MODULES = (reports, ledger, analysis, jobs, streams, models, portfolio, views)

# Jobs whose row order is defined, with the columns that define it.
ORDERED = {
    "portfolio_stress_summary": ("scenario_name", "total_expected_loss"),
    "credit_stress_end_to_end": ("scenario_name", "total_expected_loss"),
    "scenario_comparison": ("total_expected_loss",),
    "risk_action_summary": ("scenario_name", "expected_loss"),
    "loss_by_scenario": ("total_expected_loss",),
    "loss_by_segment": ("scenario_name", "total_expected_loss"),
    "top_risk_customers": ("expected_loss", "customer_id"),
    "top_severe_customers": ("expected_loss", "customer_id"),
    "vw_severe_stress_top_exposure": ("expected_loss", "customer_id"),
    "el_uplift_top": ("el_uplift", "customer_id"),
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def check(spark, root, name):
    df = job(name)(spark, root)
    got = df.collect()
    cols, want = duckdb_rows(root, oracle_queries()[name])
    assert list(df.columns) == cols
    assert same_multiset(got, want), first_difference(got, want)
    if name in ORDERED:
        idx = [cols.index(c) for c in ORDERED[name]]
        assert [tuple(r[i] for i in idx) for r in normalise(got)] == [
            tuple(r[i] for i in idx) for r in normalise(want)
        ]


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, name)
