"""Survival curves against a curve worked out by hand."""

import pytest

from creditstress.operators.survival import survival_curves


def test_unfinished_loans_count_while_they_last(spark):
    # Five loans: defaults at 2, 3 and 5; one last seen at 3, one at 4.
    rows = [("Low Risk", 2, True), ("Low Risk", 3, True), ("Low Risk", 3, False), ("Low Risk", 4, False), ("Low Risk", 5, True), ("High Risk", 1, False)]
    loans = spark.createDataFrame(rows, "risk_segment string, installment_no int, defaulted boolean")
    found = {(r.risk_segment, r.installment_no): (r.at_risk, r.default_count, r.survival_rate) for r in survival_curves(loans).collect()}
    expected = {2: (5, 1, 4 / 5), 3: (4, 1, 4 / 5 * 3 / 4), 4: (2, 0, 3 / 5), 5: (1, 1, 0.0)}
    assert found.pop(("High Risk", 1)) == (1, 0, 1.0)
    assert found == {("Low Risk", time): (at_risk, defaults, pytest.approx(rate)) for time, (at_risk, defaults, rate) in expected.items()}
    assert survival_curves(loans.limit(0)).count() == 0
