"""Loan keys and delinquency rules for the repayment ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditstress.policy import DEFAULT_DELINQUENCY, DelinquencyPolicy


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loan_key_prefix(customer_id: Column | str = "customer_id") -> Column:
    """``L`` + customer id zero-padded to at least five digits + ``_``.

    ``format_string`` pads without truncating, unlike ``lpad``.
    """
    cid = _col(customer_id).cast("long")
    return F.when(cid.isNotNull(), F.format_string("L%05d_", cid))


def loan_key(customer_id: Column | str = "customer_id", loan_index: Column | str = "loan_index") -> Column:
    """Loan id such as ``L00007_1``; null when either part is null."""
    return F.concat(loan_key_prefix(customer_id), _col(loan_index).cast("string"))


def days_past_due(due_date: Column | str = "due_date", paid_date: Column | str = "paid_date") -> Column:
    """Days from due date to payment, floored at 0; null when a date is missing."""
    d = F.datediff(_col(paid_date), _col(due_date))
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("int")


def late_flag(dpd: Column | str = "days_past_due", policy: DelinquencyPolicy = DEFAULT_DELINQUENCY) -> Column:
    """1 when more than ``late_after_days`` late, else 0 (a null delay gives 0)."""
    return F.when(_col(dpd) > policy.late_after_days, F.lit(1)).otherwise(F.lit(0))


def default_flag(
    dpd: Column | str = "days_past_due",
    paid_amount: Column | str = "paid_amount",
    policy: DelinquencyPolicy = DEFAULT_DELINQUENCY,
) -> Column:
    """1 when at least ``default_from_days`` late or nothing was paid, else 0."""
    cond = (_col(dpd) >= policy.default_from_days) | (_col(paid_amount) == 0)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
