"""How long loans last before they default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.operators.loan_book import borrower_scores
from creditstress.operators.payments import latest_values


def survival_curves(loans: DataFrame) -> DataFrame:
    """Product-limit curves of loans (risk_segment, installment_no, defaulted), one row per segment and time of some loan.

    ``installment_no`` is when a loan defaulted or, if it didn't, was last seen.
    A loan counts as at risk up to and including that time, and no longer.
    """
    ended = loans.groupBy("risk_segment", "installment_no").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("defaulted").alias("default_count")
    )
    # As many rows as there are installment numbers: small, however many loans.
    times = Window.partitionBy("risk_segment").orderBy("installment_no")
    at_risk = F.sum("ended").over(times.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survived = ended.withColumn("at_risk", at_risk).withColumn("survived", 1 - F.col("default_count") / F.col("at_risk"))
    return survived.select(
        "risk_segment", "installment_no", "at_risk", "default_count",
        F.product("survived").over(times.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival_rate"),
    )


def time_to_default_curves(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Share of loans that get past each installment without a default, per risk segment of the borrower."""
    records = latest_values(repayments.select("repayment_id", "received_at", "customer_id", "loan_id", "installment_no", "is_default_event"))
    first_default = F.min(F.when(F.col("is_default_event") == 1, F.col("installment_no")))
    loans = records.where(F.col("loan_id").isNotNull()).groupBy("customer_id", "loan_id").agg(
        F.coalesce(first_default, F.max("installment_no")).alias("installment_no"), first_default.isNotNull().alias("defaulted")
    )
    scores = borrower_scores(applications, loans.select("customer_id"), repayments)
    return survival_curves(loans.join(scores, "customer_id").withColumn("risk_segment", scoring.risk_segment()))
