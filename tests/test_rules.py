"""Rule boundaries on rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditstress.functions import ledger as L
from creditstress.operators.features import customer_credit_features, score
from creditstress.operators.history import repayment_history
from creditstress.operators.stress import apply_stress, expand_scenarios, stress_test_results
from creditstress.schemas import APPLICATIONS, REPAYMENTS, SCENARIOS


def apps(spark, rows):
    return spark.createDataFrame(rows, APPLICATIONS)


def ledger(spark, rows):
    return spark.createDataFrame(rows, REPAYMENTS)


def scenarios(spark, rows):
    return spark.createDataFrame(rows, SCENARIOS)


SCORING_CASES = [
    # risk_label, late ratio, max dpd, amount -> base_pd, segment
    ("bad", 0.9, 120, 20000, 0.18, "High Risk"),
    ("good", 0.3001, 120, 20000, 0.14, "Medium Risk"),
    ("good", 0.30, 60, 20000, 0.12, "Medium Risk"),
    ("good", 0.30, 59, 10001, 0.10, "Medium Risk"),
    ("good", 0.30, 59, 10000, 0.04, "Low Risk"),
    (None, 0.0, 0, None, 0.04, "Low Risk"),
    ("Bad", 0.0, 0, 100, 0.04, "Low Risk"),
]


@pytest.mark.parametrize("label,ratio,dpd,amount,pd,segment", SCORING_CASES)
def test_base_pd_and_segment(spark, label, ratio, dpd, amount, pd, segment):
    df = spark.createDataFrame(
        [(label, ratio, dpd, amount, "own")],
        "risk_label string, late_payment_ratio double, max_days_past_due int, credit_amount int, housing string",
    )
    row = score(df).first()
    assert (row.base_pd, row.risk_segment) == (pd, segment)


@pytest.mark.parametrize(
    "housing,lgd",
    [("own", 0.35), ("rent", 0.50), ("free", 0.45), ("A152", 0.45), ("Own", 0.45), ("OWN ", 0.45), (None, 0.45)],
)
def test_lgd_is_exact_and_case_sensitive(spark, housing, lgd):
    df = spark.createDataFrame([("good", 0.0, 0, 100, housing)],
                               "risk_label string, late_payment_ratio double, max_days_past_due int, "
                               "credit_amount int, housing string")
    assert score(df).first().lgd == lgd


STRESS_CASES = [
    # base_pd, lgd, ead, scenario, multiplier -> stressed_pd, stressed_lgd, el, action
    (0.10, 0.50, 40000, "baseline", 1.0, 0.10, 0.50, 2000.00, "Review Immediately"),
    (0.10, 0.50, 39999, "baseline", 1.0, 0.10, 0.50, 1999.95, "Monitor Closely"),
    (0.10, 0.50, 15000, "baseline", 1.0, 0.10, 0.50, 750.00, "Monitor Closely"),
    (0.10, 0.50, 14999, "baseline", 1.0, 0.10, 0.50, 749.95, "Standard Monitoring"),
    (0.18, 0.45, 1000, "mild_stress", 1.25, 0.225, 0.50, 112.50, "Standard Monitoring"),
    (0.18, 0.45, 1000, "custom", 10.0, 1.0, 0.45, 450.00, "Standard Monitoring"),
    (0.18, 0.45, 1000, "custom", None, None, 0.45, None, "Standard Monitoring"),
    # Double arithmetic: exact decimals would give 8.79.
    (0.10, 0.35, 251, "baseline", 1.0, 0.10, 0.35, 8.78, "Standard Monitoring"),
]


@pytest.mark.parametrize("pd,lgd,ead,name,mult,spd,slgd,el,action", STRESS_CASES)
def test_stress_rules(spark, pd, lgd, ead, name, mult, spd, slgd, el, action):
    feats = spark.createDataFrame([(1, pd, lgd, ead)], "customer_id long, base_pd double, lgd double, ead int")
    scen = scenarios(spark, [(name, None, None, None, mult)])
    row = apply_stress(expand_scenarios(feats, scen)).first()
    assert (row.stressed_pd, row.stressed_lgd, row.expected_loss, row.risk_action) == (spd, slgd, el, action)


PUBLISHED = [
    # customer, label, housing code, amount -> severe stressed pd, lgd, el, action
    (916, "bad", "A152", 18424, 0.315, 0.55, 3191.96, "Review Immediately"),
    (96, "bad", "A151", 15945, 0.315, 0.55, 2762.47, "Review Immediately"),
    (819, "good", "A152", 15857, 0.175, 0.55, 1526.24, "Monitor Closely"),
    (638, "good", "A152", 15653, 0.175, 0.55, 1506.60, "Monitor Closely"),
]


@pytest.mark.parametrize("cid,label,housing,amount,spd,slgd,el,action", PUBLISHED)
def test_published_single_borrower_values(spark, cid, label, housing, amount, spd, slgd, el, action):
    a = apps(spark, [(cid, 30, amount, 12, "A40", "A93", housing, "A173", "A61", "A11", label)])
    scen = scenarios(spark, [("severe_stress", 0.1, 0.065, 0.065, 1.75)])
    row = stress_test_results(customer_credit_features(a, ledger(spark, [])), scen).first()
    assert (row.stressed_pd, row.stressed_lgd, row.expected_loss, row.risk_action) == (spd, slgd, el, action)


def test_history_defaults_and_orphans(spark):
    ts = dt.datetime(2022, 1, 5)
    a = apps(spark, [(1, 30, 1000, 12, "A40", "A93", "own", "A173", "A61", "A11", "good"),
                     (2, 30, 1000, 12, "A40", "A93", "own", "A173", "A61", "A11", "good"),
                     (2, 30, 1000, 12, "A40", "A93", "own", "A173", "A61", "A11", "good")])
    r = ledger(spark, [
        (10, 2, "L00002_1", 1, dt.date(2022, 1, 1), dt.date(2022, 1, 3), 0, 0, None, 0, 1, ts),
        (11, 2, "L00002_1", 2, dt.date(2022, 2, 1), None, 0, 0, None, 0, 1, ts),
        # A repayment whose borrower has no application is ignored.
        (12, 99, "L00099_1", 1, dt.date(2022, 1, 1), dt.date(2022, 1, 1), 500, 500, 0, 0, 0, ts),
    ])
    rows = {r.customer_id: r for r in customer_credit_features(a, r).collect()}
    assert set(rows) == {1, 2}
    clean = rows[1]
    assert (clean.total_installments, clean.late_payment_count, clean.avg_days_past_due,
            clean.max_days_past_due, clean.late_payment_ratio, clean.repayment_completion_ratio) == (0, 0, 0.0, 0, 0.0, 1.0)
    # Scheduled amounts add up to 0: completion ratio null, then 1; null delays give day statistics 0.
    zero = rows[2]
    assert (zero.repayment_completion_ratio, zero.avg_days_past_due, zero.max_days_past_due) == (1.0, 0.0, 0)
    assert customer_credit_features(a, r).count() == 3


def test_history_ratio_rounding(spark):
    ts = dt.datetime(2022, 1, 5)
    rows = [(i, 1, "L00001_1", i, dt.date(2022, 1, 1), dt.date(2022, 1, 1), 800, 57 if i == 1 else 0,
             20 if i <= 57 else 0, 1 if i <= 57 else 0, 0, ts) for i in range(1, 801)]
    h = repayment_history(ledger(spark, rows)).first()
    assert h.late_payment_ratio == 0.0713  # 57/800, half-up from its decimal form
    assert h.total_installments == 800


@pytest.mark.parametrize(
    "due,paid,amount,dpd,late,default",
    [
        (dt.date(2022, 1, 1), dt.date(2022, 1, 16), 10, 15, 0, 0),
        (dt.date(2022, 1, 1), dt.date(2022, 1, 17), 10, 16, 1, 0),
        (dt.date(2022, 1, 1), dt.date(2022, 3, 31), 10, 89, 1, 0),
        (dt.date(2022, 1, 1), dt.date(2022, 4, 1), 10, 90, 1, 1),
        (dt.date(2022, 1, 1), dt.date(2022, 1, 1), 0, 0, 0, 1),
        (dt.date(2022, 1, 10), dt.date(2022, 1, 1), 10, 0, 0, 0),
        (dt.date(2022, 1, 10), None, 0, None, 0, 1),
    ],
)
def test_delinquency_rules(spark, due, paid, amount, dpd, late, default):
    df = spark.createDataFrame([(due, paid, amount)], "due_date date, paid_date date, paid_amount int")
    row = df.select(L.days_past_due().alias("d"), "paid_amount").select(
        "d", L.late_flag("d").alias("late"), L.default_flag("d", "paid_amount").alias("default")
    ).first()
    assert (row.d, row.late, row.default) == (dpd, late, default)


def test_loan_key_pads_without_truncating(spark):
    df = spark.createDataFrame([(7, 1), (123456, 1), (None, 2)], "customer_id long, loan_index int")
    assert [r[0] for r in df.select(L.loan_key()).collect()] == ["L00007_1", "L123456_1", None]


def test_no_scenarios_gives_no_rows(spark):
    a = apps(spark, [(1, 30, 1000, 12, "A40", "A93", "own", "A173", "A61", "A11", "good")])
    res = stress_test_results(customer_credit_features(a, ledger(spark, [])), scenarios(spark, []))
    assert res.count() == 0
    assert len(res.columns) == 28


def test_large_scenario_table_uses_grid_join(spark):
    a = apps(spark, [(i, 30, 1000 + i, 12, "A40", "A93", "own", "A173", "A61", "A11", "good") for i in range(1, 30)])
    scen = scenarios(spark, [(f"s{i}", None, None, None, 1.0 + i / 10) for i in range(12)])
    feats = customer_credit_features(a, ledger(spark, []))
    inline = stress_test_results(feats, scen).orderBy("customer_id", "scenario_name").collect()
    grid = stress_test_results(feats, scen, max_inline=5).orderBy("customer_id", "scenario_name").collect()
    assert inline == grid
    assert len(grid) == 29 * 12


def test_stress_plan_has_no_join_or_python(spark):
    scen = scenarios(spark, [("baseline", 0.1, 0.1, 0.1, 1.0), ("severe_stress", 0.1, 0.1, 0.1, 1.75)])
    feats = spark.createDataFrame([(1, 0.1, 0.45, 100)], "customer_id long, base_pd double, lgd double, ead int")
    plan = apply_stress(expand_scenarios(feats, scen))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "Generate" in plan


def test_rows_equal_product_of_borrowers_and_scenarios(spark, sf0001):
    from creditstress.plans import common

    feats = common.features(spark, sf0001)
    scen = common.table(spark, sf0001, "scenarios")
    res = stress_test_results(feats, scen)
    assert res.count() == feats.count() * scen.count()
    assert res.where(F.col("stressed_pd") > 1).count() == 0


def test_zero_exposure_group_has_null_rate(spark):
    from creditstress.operators import reports as rpt

    zero = ("s", "Low Risk", "Standard Monitoring", 0, 0.1, 0.45, 0.0)
    res = spark.createDataFrame(
        [zero, zero],
        "scenario_name string, risk_segment string, risk_action string, ead int, stressed_pd double, "
        "stressed_lgd double, expected_loss double",
    )
    row = rpt.vw_portfolio_risk_summary(res).first()
    assert row.total_exposure == 0 and row.expected_loss_rate is None and row.total_expected_loss == 0.0


def test_top_fifty_ties_take_lowest_ids(spark):
    from creditstress.operators import reports as rpt

    rows = [(cid, "severe_stress", "High Risk", 1000, 0.315, 0.55, 1000, 173.25, "Standard Monitoring")
            for cid in range(51, 0, -1)]
    res = spark.createDataFrame(
        rows,
        "customer_id long, scenario_name string, risk_segment string, credit_amount int, stressed_pd double, "
        "stressed_lgd double, ead int, expected_loss double, risk_action string",
    ).repartition(7)
    top = rpt.top_risk_customers(res).collect()
    assert [r.customer_id for r in top] == list(range(1, 51))
