"""Borrower features: application attributes, repayment history and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.operators.history import repayment_history
from creditstress.policy import DEFAULT_SCORING, ScoringPolicy
from creditstress.schemas import FEATURE_COLUMNS

# Application column -> feature column.
APPLICATION_RENAMES = (
    ("customer_id", "customer_id"),
    ("Age", "age"),
    ("CreditAmount", "credit_amount"),
    ("Duration", "duration_months"),
    ("Purpose", "loan_purpose"),
    ("Sex", "sex"),
    ("Housing", "housing"),
    ("Job", "job_type"),
    ("SavingAccounts", "saving_accounts"),
    ("CheckingAccount", "checking_account"),
    ("Risk", "risk_label"),
)

# History column -> value used when a borrower has no history or it is null.
HISTORY_DEFAULTS = (
    ("total_installments", 0, "long"),
    ("late_payment_count", 0, "long"),
    ("default_event_count", 0, "long"),
    ("avg_days_past_due", 0.0, "double"),
    ("max_days_past_due", 0, "int"),
    ("late_payment_ratio", 0.0, "double"),
    ("repayment_completion_ratio", 1.0, "double"),
)


def application_features(applications: DataFrame) -> DataFrame:
    """Rename application columns to feature names; codes stay as they are."""
    return applications.select(*[F.col(src).alias(dst) for src, dst in APPLICATION_RENAMES])


def attach_history(apps: DataFrame, history: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Left-join each application to its borrower's history and fill defaults.

    Applications without repayments keep a clean history (zero counts and a
    completion ratio of 1); repayments without an application are dropped.
    The history has one row per borrower, or per values of ``on``, so the join
    never multiplies rows.
    """
    keys = on or ["customer_id"]
    hist = history.select(*keys, *[name for name, _, _ in HISTORY_DEFAULTS])
    joined = apps.join(hist, keys, "left")
    return joined.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value).cast(dtype)) for name, value, dtype in HISTORY_DEFAULTS}
    )


def score(features: DataFrame, policy: ScoringPolicy = DEFAULT_SCORING) -> DataFrame:
    """Add base PD, LGD, EAD (the full credit amount) and risk segment."""
    scored = features.withColumns(
        {
            "base_pd": scoring.base_pd(policy=policy),
            "lgd": scoring.lgd(policy=policy),
            "ead": F.col("credit_amount"),
        }
    )
    return scored.withColumn("risk_segment", scoring.risk_segment(policy=policy))


def customer_credit_features(
    applications: DataFrame,
    repayments: DataFrame,
    policy: ScoringPolicy = DEFAULT_SCORING,
    history: DataFrame | None = None,
) -> DataFrame:
    """One scored row per application row (22 columns).

    ``history`` may be given to score against a pre-computed roll-up (for
    example one built from the deduplicated ledger).
    """
    hist = history if history is not None else repayment_history(repayments)
    joined = attach_history(application_features(applications), hist)
    return score(joined, policy).select(*FEATURE_COLUMNS)
