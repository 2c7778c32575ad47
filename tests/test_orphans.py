"""The roll-up of ledger borrowers without an application."""

from creditstress.operators.ledger import orphan_repayments


def test_only_borrowers_without_an_application_are_rolled_up(spark):
    ledger = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (2, "a", 7), (2, "a", None), (2, None, 1), (3, None, None), (None, "c", 2)],
        "customer_id long, loan_id string, scheduled_amount int",
    )
    found = orphan_repayments(ledger, spark.createDataFrame([(1,), (1,), (None,)], "customer_id long"))
    assert {tuple(r) for r in found.collect()} == {(2, 3, 1, 8), (3, 1, 0, None), (None, 1, 1, 2)}
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
