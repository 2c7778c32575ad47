"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditstress.operators import reports as rpt
from creditstress.operators.features import customer_credit_features
from creditstress.operators.stress import stress_test_results
from creditstress.plans import common


def _run(spark, root, partitions):
    apps = common.table(spark, root, "applications").repartition(partitions)
    ledger = common.table(spark, root, "repayments").repartition(partitions)
    scen = common.table(spark, root, "scenarios")
    res = stress_test_results(customer_credit_features(apps, ledger), scen)
    return (
        rpt.portfolio_stress_summary(res).collect(),
        rpt.top_risk_customers(res).collect(),
        rpt.vw_scenario_comparison(res).orderBy("scenario_name").collect(),
    )


def test_same_results_on_1_and_17_partitions(spark, odd):
    one = _run(spark, odd, 1)
    many = _run(spark, odd, 17)
    assert one[0] == many[0]
    assert one[2] == many[2]
    # Top-k: equal up to interchangeable rows tied on loss and customer id.
    key = lambda rows: [(r.expected_loss, r.customer_id) for r in rows]
    assert key(one[1]) == key(many[1])


def test_skewed_borrower_is_not_one_task(spark, sf001):
    ledger = common.table(spark, sf001, "repayments")
    plan = customer_credit_features(common.table(spark, sf001, "applications"), ledger)
    text = plan._jdf.queryExecution().executedPlan().toString()
    # The roll-up aggregates inside each map task before its shuffle.
    assert "partial_count" in text or "partial_sum" in text
    assert "PythonUDF" not in text
    top = ledger.groupBy("customer_id").count().orderBy(F.desc("count")).first()
    assert top["count"] > 0.05 * ledger.count()


def test_reports_from_summary_cube_equal_reports_from_rows(spark, odd):
    res = stress_test_results(
        customer_credit_features(common.table(spark, odd, "applications"), common.table(spark, odd, "repayments")),
        common.table(spark, odd, "scenarios"),
    )
    cube = rpt.summary_cube(res)
    for report in (rpt.portfolio_stress_summary, rpt.scenario_comparison, rpt.risk_action_summary,
                   rpt.vw_portfolio_risk_summary, rpt.vw_risk_segment_summary, rpt.vw_scenario_comparison,
                   rpt.vw_risk_action_summary, rpt.loss_by_scenario, rpt.loss_by_segment):
        assert sorted(report(cube).collect()) == sorted(report(res).collect()), report.__name__
