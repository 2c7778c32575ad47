"""What was known of a borrower, and what a borrower owed, on given days.

Events are summed per borrower and day first. Then a borrower has at most as
many rows as there are days, however many loans and payments, and a running window over
them is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions.ledger import loan_key
from creditstress.operators.features import attach_history
from creditstress.operators.history import with_history_ratios
from creditstress.operators.ledger import utc_date


def history_as_of(repayments: DataFrame, days: DataFrame) -> DataFrame:
    """Each borrower's repayment behaviour as known at the start of each of ``days`` (customer_id, start_date).

    Only ledger rows received on earlier days (UTC) count. Days before a
    borrower's first row have null sums.
    """
    counted = {
        "total_installments": F.count(F.lit(1)), "late_payment_count": F.sum("is_late_payment"), "default_event_count": F.sum("is_default_event"),
        "_days": F.sum("days_past_due"), "_delays": F.count("days_past_due"), "max_days_past_due": F.max("days_past_due"),
        "total_scheduled_amount": F.sum("scheduled_amount"), "total_paid_amount": F.sum("paid_amount"),
    }
    daily = repayments.groupBy("customer_id", utc_date("received_at").alias("day")).agg(*(value.alias(name) for name, value in counted.items()))
    asked = days.select("customer_id", F.col("start_date").alias("day"), F.lit(True).alias("_asked")).distinct()
    earlier = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = daily.unionByName(asked, allowMissingColumns=True).select(
        "customer_id", "day", "_asked", *((F.max if name == "max_days_past_due" else F.sum)(name).over(earlier).alias(name) for name in counted)
    )
    known = known.where("_asked").withColumn("avg_days_past_due", F.try_divide("_days", "_delays"))
    return with_history_ratios(known).withColumnRenamed("day", "start_date")


def origination_training_set(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each loan with its borrower's repayment behaviour as known on its start date, and whether it later defaulted.

    Nothing received on or after the start date shows in the behaviour. Loans
    without ledger rows have a null outcome; loans without a start date are left out.
    """
    keys = ["customer_id", "start_date"]
    started = loans.where(F.col("start_date").isNotNull()).distinct()
    outcomes = repayments.where(F.col("loan_id").isNotNull()).groupBy("customer_id", "loan_id").agg(F.max("is_default_event").alias("defaulted"))
    known = attach_history(started, history_as_of(repayments, started), on=keys)
    joined = known.withColumn("loan_id", loan_key()).join(outcomes, ["customer_id", "loan_id"], "left")
    return joined.select(
        "customer_id", "loan_index", "start_date", "installments", "total_installments", "late_payment_count", "default_event_count",
        "avg_days_past_due", "max_days_past_due", "late_payment_ratio", "repayment_completion_ratio", F.col("defaulted").cast("int").alias("defaulted"),
    )


def peak_open_loans(loans: DataFrame, principals: DataFrame) -> DataFrame:
    """The most loans, and the most principal, that each borrower had open on one day, and the first such day.

    A loan is open from its start to its last due date. Loans are swept as
    events: each adds to its first day and takes away from the day after its last.
    """
    keys = ["customer_id", "loan_index"]
    lent = principals.groupBy(*keys).agg(F.max("principal").alias("principal"))
    book = loans.where(F.col("start_date").isNotNull() & (F.col("installments") >= 1)).distinct().join(lent, keys, "left")
    principal = F.coalesce("principal", F.lit(0)).cast("long")
    events = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("loans"), principal.alias("principal")),
        F.struct(F.date_add("start_date", F.col("installments") * 30 + 1).alias("day"), F.lit(-1).alias("loans"), (-principal).alias("principal")),
    )
    changes = book.select("customer_id", F.inline(events)).groupBy("customer_id", "day").agg(F.sum("loans").alias("loans"), F.sum("principal").alias("principal"))
    upto = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    open_ = changes.select("customer_id", "day", *(F.sum(c).over(upto).alias(c) for c in ("loans", "principal"))).where("loans > 0")
    first = {c: F.max(F.struct(F.col(c).alias("most"), (-F.unix_date("day")).alias("day"))).alias(c) for c in ("loans", "principal")}
    return open_.groupBy("customer_id").agg(*first.values()).select(
        "customer_id",
        F.col("loans.most").alias("peak_loans"), F.date_from_unix_date(-F.col("loans.day")).alias("peak_loans_date"),
        F.col("principal.most").alias("peak_principal"), F.date_from_unix_date(-F.col("principal.day")).alias("peak_principal_date"),
    )
