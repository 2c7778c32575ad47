"""Loans found for ledger records that came without a loan id."""

import datetime as dt

from pyspark.sql import functions as F

from creditstress.operators.ledger import missing_installments
from creditstress.operators.matching import recovered_loan_ids

START = dt.date(2024, 1, 1)
LEDGER = "repayment_id long, customer_id long, loan_id string, installment_no int, due_date date"


def due(number: int, late: int = 0) -> dt.date:
    return START + dt.timedelta(30 * number + late)


def book(spark):
    rows = [(1, 1, START, 3), (1, 1, START, 3), (2, 1, START, 2), (2, 2, START, 2), (3, 1, None, 2), (None, 1, START, 2)]
    return spark.createDataFrame(rows, "customer_id long, loan_index int, start_date date, installments int")


def test_only_records_that_lack_a_loan_id_are_looked_up(spark):
    ledger = spark.createDataFrame(
        [
            (10, 1, "L00001_1", 1, due(1)),
            (11, 1, None, 2, due(2, 3)), (11, 1, None, 2, due(2, 3)),
            (12, 1, None, 3, due(3)), (12, None, "L00001_1", None, None),
            (13, 2, None, 1, due(1)),
            (14, 2, None, 2, due(2, 16)),
            (15, 3, None, 1, due(1)),
            (16, 1, None, 1, due(1)),
            (17, None, None, 1, due(1)),
            (18, 1, None, 2, None),
            (None, 2, None, 2, due(2)), (None, 2, "L00002_9", 1, due(1)),
        ],
        LEDGER,
    )
    found = recovered_loan_ids(book(spark), ledger)
    assert {r["repayment_id"]: (r["recovered_loan_id"], r["status"]) for r in found.collect()} == {
        11: ("L00001_1", "matched"),
        12: ("L00001_1", "redelivered"),
        13: (None, "ambiguous"),
        14: (None, "unmatched"),
        15: (None, "unmatched"),
        16: (None, "unmatched"),
        17: (None, "unmatched"),
        18: (None, "unmatched"),
        None: ("L00002_9", "redelivered"),
    }
    assert found.count() == 9
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert recovered_loan_ids(book(spark), ledger.limit(0)).isEmpty()


def test_the_ledger_is_limited_to_the_borrowers_in_question_before_it_is_moved(spark):
    # The ledger may name another borrower, or none, for an installment that arrived.
    ledger = spark.createDataFrame([(1, 9, "L00001_1", 1, due(1)), (2, None, "L00001_1", 2, due(2)), (3, 2, "L00002_2", 1, due(1))], LEDGER)
    places = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (None, 1)], "customer_id long, installment_no int")
    found = missing_installments(book(spark), ledger, F.broadcast(places))
    assert {tuple(r) for r in found.collect()} == {(1, "L00001_1", 3, due(3)), (2, "L00002_1", 1, due(1))}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("Join LeftSemi")
