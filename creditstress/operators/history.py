"""Repayment behaviour rolled up per borrower or per loan.

The roll-up is a plain ``groupBy().agg()``: Spark aggregates each input
partition before the shuffle (partial aggregation), so a borrower holding a
large share of the ledger sends one row per map task, not all its rows, to a
single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditstress.functions.numeric import ratio


def history_measures() -> list[Column]:
    """Aggregates shared by the per-borrower and per-loan roll-ups."""
    return [
        F.count(F.lit(1)).alias("total_installments"),
        F.sum("is_late_payment").cast("long").alias("late_payment_count"),
        F.sum("is_default_event").cast("long").alias("default_event_count"),
        F.avg("days_past_due").alias("avg_days_past_due"),
        F.max("days_past_due").alias("max_days_past_due"),
        F.sum("scheduled_amount").cast("long").alias("total_scheduled_amount"),
        F.sum("paid_amount").cast("long").alias("total_paid_amount"),
    ]


def with_history_ratios(df: DataFrame) -> DataFrame:
    """Add the late-payment and completion ratios (rounded to 4 places).

    The completion ratio is not capped at 1 and is null for a null or zero
    scheduled total.
    """
    return df.withColumns(
        {
            "late_payment_ratio": F.round(ratio("late_payment_count", "total_installments"), 4),
            "repayment_completion_ratio": F.round(ratio("total_paid_amount", "total_scheduled_amount"), 4),
        }
    )


def repayment_history(repayments: DataFrame) -> DataFrame:
    """One row of repayment behaviour per borrower, across all their loans.

    Every ledger row counts, repeated deliveries included.
    """
    return with_history_ratios(repayments.groupBy("customer_id").agg(*history_measures()))


def loan_repayment_history(repayments: DataFrame) -> DataFrame:
    """The same measures per loan; rows without a loan id are left out."""
    agg = (
        repayments.where(F.col("loan_id").isNotNull())
        .groupBy("customer_id", "loan_id")
        .agg(*history_measures())
    )
    return with_history_ratios(agg).select(
        "loan_id",
        "customer_id",
        "total_installments",
        "late_payment_count",
        "default_event_count",
        "avg_days_past_due",
        "max_days_past_due",
        "total_scheduled_amount",
        "total_paid_amount",
        "late_payment_ratio",
        "repayment_completion_ratio",
    )
