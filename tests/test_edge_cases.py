"""Hand-computed answers for rows that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditstress.operators import analysis, approx, ledger, models, portfolio, quality
from creditstress.plans import reports
from creditstress.schemas import APPLICATIONS, REPAYMENTS, SCENARIOS

RECEIVED = dt.datetime(2024, 1, 1)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the input tables with one application and the given scenarios; returns the folder."""

    def write(scenarios):
        borrower = (1, 30, 1000, 12, "A40", "A93", "own", "A173", "A61", "A11", "good")
        for name, schema, rows in (("applications", APPLICATIONS, [borrower]), ("repayments", REPAYMENTS, []), ("scenarios", SCENARIOS, scenarios)):
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_repeated_scenarios_add_up_in_the_pivot_and_are_named_elsewhere(spark, folder):
    baseline, severe = ("baseline", 0.04, 0.025, 0.03, 1.0), ("severe_stress", 0.1, 0.065, 0.065, 1.75)
    root = folder([baseline, baseline, severe])
    # PD 0.04, LGD 0.35 and 1,000 at risk: 14 per baseline row; 0.07 x 0.45 x 1,000 under severe stress.
    assert [tuple(r) for r in reports.customer_scenario_pivot(spark, root).collect()] == [(1, 28.0, None, 31.5)]
    for job in (reports.risk_action_migration, reports.el_uplift_top, reports.el_monotonicity_violations):
        with pytest.raises(ValueError, match="more than once: baseline"):
            job(spark, root)


def test_no_scenarios_give_no_pivot_rows(spark, folder):
    assert reports.customer_scenario_pivot(spark, folder([])).count() == 0


def installments(spark, rows):
    """Ledger rows of one loan from (number, due date, days past due, amount paid)."""
    full = [(i, 1, "L00001_1", no, due, due, 100, paid, dpd, int(dpd > 15), int(dpd >= 90), RECEIVED) for i, (no, due, dpd, paid) in enumerate(rows)]
    return spark.createDataFrame(full, REPAYMENTS)


def test_an_installment_without_due_date_still_follows_the_one_before(spark):
    day = dt.date(2024, 3, 5)
    rows = spark.createDataFrame(
        [(i, 1, "L00001_1", i, due, day, 100, 100, dpd, 0, 0, RECEIVED) for i, due, dpd in ((1, day, 40), (2, None, 60), (3, day, 0))], REPAYMENTS)
    assert [tuple(r) for r in ledger.cure_rates(rows).collect()] == [(dt.date(2024, 3, 1), 1, 0, 0.0)]


def test_missing_installments_end_a_pair(spark):
    day = dt.date(2024, 3, 5)
    rows = installments(spark, [(1, day, 40, 100), (3, day, 0, 100), (4, day, 20, 100)])
    assert ledger.cure_rates(rows).count() == 0
    assert [tuple(r) for r in ledger.delinquency_roll_rates(rows).collect()] == [("current", "16-30", 1, 1.0)]


def test_repeated_loans_share_their_numbers(spark):
    one, other = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    loans = spark.createDataFrame([(1, 1, one, 2), (1, 1, other, 1), (1, 1, other, 1), (1, 2, None, 1), (1, 3, one, 0), (2, 1, one, None)],
                                  "customer_id long, loan_index int, start_date date, installments int")
    days = lambda start, n: start + dt.timedelta(30 * n)
    found = [tuple(r) for r in ledger.installment_schedule(loans).orderBy("repayment_id").collect()]
    assert found == [(1, 1, "L00001_1", 1, days(one, 1)), (2, 1, "L00001_1", 1, days(other, 1)), (3, 1, "L00001_1", 1, days(other, 1)),
                     (4, 1, "L00001_1", 2, days(one, 2)), (5, 1, "L00001_2", 1, None)]


def test_a_mistyped_column_is_counted_and_does_not_stop_the_check(spark):
    rows = installments(spark, [(1, dt.date(2024, 3, 5), 0, 100)] * 3)
    texts = rows.withColumn("scheduled_amount", F.element_at(F.array(F.lit("much"), F.lit("50"), F.lit("100")), F.col("repayment_id").cast("int") + 1))
    found = {(r.check_name, r.column_name): r.violations for r in quality.contract_check(texts, REPAYMENTS).collect()}
    assert found["schema", "*"] == 1 and found["range", "scheduled_amount"] == 1 and found["null", "scheduled_amount"] == 0


def test_the_largest_exposures_need_not_make_the_largest_losses(spark):
    rows = [("draft", i, None, i) for i in range(1, 21)] + [("stress", i, 100.0 - i, i) for i in range(1, 21)]
    results = spark.createDataFrame(rows, "scenario_name string, customer_id long, expected_loss double, ead int")
    found = {r.scenario_name: r for r in portfolio.exposure_concentration(results).collect()}
    top = round(sum(range(11, 21)) / 210, 4)
    assert found["draft"].top10_exposure_share == found["stress"].top10_exposure_share == top
    assert found["draft"].top10_loss_share is None


def test_calibration_takes_exact_ties(spark):
    # Means of 0.1 and 0.3 scaled by 2.5 are 0.25 and 0.75: just the half of bad labels.
    rows = [(0.1, "good"), (0.3, "bad")] * 3
    found = analysis.pd_calibration_multiplier(spark.createDataFrame(rows, "base_pd double, risk_label string")).first()
    assert tuple(found) == (2.5, 0.5, 0.5)


def test_unknown_labels_do_not_count_as_good(spark):
    rows = [(0, 0.1, label, 0.0, 0, 100) for label in ("bad", "good", "Bad", "unknown", None)]
    assigned = spark.createDataFrame(rows, "cluster int, base_pd double, risk_label string, late_payment_ratio double, max_days_past_due int, credit_amount int")
    assert models.cluster_profiles(assigned).first().bad_share == 0.5


def test_distinct_counts_shuffle_sketches_only(spark, sf001):
    rows = spark.read.parquet(sf001 + "/repayments.parquet")
    estimates = approx.distinct_ledger_counts(rows)
    assert "Expand" not in estimates._jdf.queryExecution().executedPlan().toString()
    exact = approx.distinct_ledger_counts(rows, exact=True).first()
    assert all(abs(a - b) <= 0.02 * b for a, b in zip(estimates.first(), exact))
    assert tuple(approx.distinct_ledger_counts(rows.limit(0)).first()) == (0, 0, 0)
