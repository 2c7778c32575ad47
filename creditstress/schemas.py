"""Declared schemas of the input and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_STR, _INT, _LONG, _DBL, _DATE, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPLICATIONS = _struct(
    ("customer_id", _LONG),
    ("Age", _INT),
    ("CreditAmount", _INT),
    ("Duration", _INT),
    ("Purpose", _STR),
    ("Sex", _STR),
    ("Housing", _STR),
    ("Job", _STR),
    ("SavingAccounts", _STR),
    ("CheckingAccount", _STR),
    ("Risk", _STR),
)

REPAYMENTS = _struct(
    ("repayment_id", _LONG),
    ("customer_id", _LONG),
    ("loan_id", _STR),
    ("installment_no", _INT),
    ("due_date", _DATE),
    ("paid_date", _DATE),
    ("scheduled_amount", _INT),
    ("paid_amount", _INT),
    ("days_past_due", _INT),
    ("is_late_payment", _INT),
    ("is_default_event", _INT),
    ("received_at", _TS),
)

LOANS = _struct(
    ("customer_id", _LONG),
    ("loan_index", _INT),
    ("start_date", _DATE),
    ("installments", _INT),
)

SCENARIOS = _struct(
    ("scenario_name", _STR),
    ("unemployment_rate", _DBL),
    ("inflation_rate", _DBL),
    ("interest_rate", _DBL),
    ("pd_multiplier", _DBL),
)

CREDIT_LINES = _struct(
    ("source_file", _STR),
    ("line_no", _LONG),
    ("record", _STR),
)

CATEGORY_CODES = _struct(
    ("field", _STR),
    ("code", _STR),
    ("label", _STR),
)

LOAN_PRINCIPALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("loan_index", T.IntegerType()),
        T.StructField("principal", T.IntegerType()),
    ]
)

LOAN_PAYOFFS = _struct(
    ("customer_id", _LONG),
    ("loan_index", _INT),
    ("payoff_date", _DATE),
    ("payoff_amount", _INT),
)

TABLES: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "repayments": REPAYMENTS,
    "loans": LOANS,
    "loan_principals": LOAN_PRINCIPALS,
    "loan_payoffs": LOAN_PAYOFFS,
    "scenarios": SCENARIOS,
    "credit_lines": CREDIT_LINES,
    "category_codes": CATEGORY_CODES,
}

# Field order of a raw coded application record (21 whitespace-separated tokens).
CODED_FIELDS = (
    "checking_account_status",
    "duration_months",
    "credit_history",
    "purpose",
    "credit_amount",
    "savings_account",
    "employment_since",
    "installment_rate",
    "personal_status_sex",
    "other_debtors",
    "present_residence_since",
    "property",
    "age",
    "other_installment_plans",
    "housing",
    "existing_credits",
    "job",
    "people_liable",
    "telephone",
    "foreign_worker",
    "risk_class",
)
# 1-based positions of the integer fields in a coded record.
CODED_INTEGER_POSITIONS = (2, 5, 8, 11, 13, 16, 18, 21)

FEATURE_COLUMNS = (
    "customer_id",
    "age",
    "credit_amount",
    "duration_months",
    "loan_purpose",
    "sex",
    "housing",
    "job_type",
    "saving_accounts",
    "checking_account",
    "risk_label",
    "total_installments",
    "late_payment_count",
    "default_event_count",
    "avg_days_past_due",
    "max_days_past_due",
    "late_payment_ratio",
    "repayment_completion_ratio",
    "base_pd",
    "lgd",
    "ead",
    "risk_segment",
)

SCENARIO_COLUMNS = tuple(f.name for f in SCENARIOS.fields)

STRESS_COLUMNS = tuple(
    c for c in FEATURE_COLUMNS if c not in ("sex", "saving_accounts", "checking_account")
) + SCENARIO_COLUMNS + ("stressed_pd", "stressed_lgd", "expected_loss", "risk_action")

HISTORY_MEASURES = (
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
