"""Finding the loans of ledger records that came without a loan id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.llm.common import stored
from creditstress.operators.ledger import missing_installments


def recovered_loan_ids(loans: DataFrame, repayments: DataFrame, within_days: int = 15) -> DataFrame:
    """The loan behind each record of which some delivery lacks the loan id, and how it was found.

    ``redelivered``: another delivery names it. ``matched``: of the borrower's
    installments with this number that never arrived, the nearest by due date is of one
    loan, and no other record could be that installment. ``ambiguous``: several loans or
    records come into question. ``unmatched``: nothing is due within ``within_days``.

    Records meet due dates, not installments: those of a borrower with very many loans
    are summed per date first. Dates are compared only in the same or the next stretch of time.

    Most of the ledger has loan ids. What lacks one is stored first, so that Spark knows how
    little it is: it then groups only those records, and looks up only installments they could be.
    """
    columns = ("customer_id", "installment_no", "due_date", "loan_id")
    lacking = stored(repayments.where(F.col("loan_id").isNull()).select(F.col("repayment_id").alias("_lacking")).distinct(), "lacking-loan-ids")
    deliveries = repayments.join(lacking, F.col("repayment_id").eqNullSafe(F.col("_lacking")), "left_semi")
    records = stored(deliveries.groupBy("repayment_id").agg(*(F.max(c).alias(c) for c in columns)), "records-in-question")
    place = ["customer_id", "installment_no"]
    asked = records.where(F.col("loan_id").isNull() & F.col("due_date").isNotNull()).groupBy(*place, "due_date").agg(F.count(F.lit(1)).alias("records"))
    missing = missing_installments(loans, repayments, places=asked.select(*place).distinct()).where(F.col("due_date").isNotNull())
    missing = stored(missing.distinct(), "missing-installments")

    stretch = F.floor(F.unix_date("due_date") / (within_days + 1))
    dates = missing.groupBy(*place, "due_date").agg(F.min("loan_id").alias("least"), F.max("loan_id").alias("greatest"))
    dates = dates.withColumn("stretch", stretch).withColumnRenamed("due_date", "candidate_date")
    near = asked.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).join(dates, [*place, "stretch"])
    apart = F.abs(F.datediff("candidate_date", "due_date"))
    nearest = near.where(apart <= within_days).withColumn("_rank", F.rank().over(Window.partitionBy(*place, "due_date").orderBy(apart))).where("_rank = 1")

    # How often each installment is named; one with two due dates may be named twice by one record.
    named = nearest.groupBy(*place, F.col("candidate_date").alias("due_date")).agg(F.sum("records").alias("named"))
    claims = missing.join(named, [*place, "due_date"]).groupBy(*place, "loan_id").agg(F.sum("named").alias("claims"))
    found = nearest.groupBy(*place, "due_date").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.count(F.lit(1)).alias("dates"))
    single = found.withColumn("candidate", F.when(F.col("least") == F.col("greatest"), F.col("least")))
    judged = single.join(claims.withColumnRenamed("loan_id", "candidate"), [*place, "candidate"], "left").select(
        *place, "due_date", F.when(F.col("claims") == F.col("dates"), F.col("candidate")).alias("match"), F.lit(True).alias("near")
    )
    status = F.when(F.col("loan_id").isNotNull(), "redelivered").when(F.col("match").isNotNull(), "matched").when(F.col("near"), "ambiguous").otherwise("unmatched")
    return records.join(judged, [*place, "due_date"], "left").select(
        "repayment_id", *place, "due_date", F.coalesce("loan_id", "match").alias("recovered_loan_id"), status.alias("status")
    )
