"""Scoring and stress rules as column expressions.

Each rule takes its first matching branch. A null input never matches a branch,
so it falls through to the last one, as in SQL ``CASE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditstress.policy import DEFAULT_SCORING, DEFAULT_STRESS, ScoringPolicy, StressPolicy


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_pd(
    risk_label: Column | str = "risk_label",
    late_payment_ratio: Column | str = "late_payment_ratio",
    max_days_past_due: Column | str = "max_days_past_due",
    credit_amount: Column | str = "credit_amount",
    policy: ScoringPolicy = DEFAULT_SCORING,
) -> Column:
    """Rule-based probability of default."""
    return (
        F.when(_col(risk_label) == policy.bad_label, F.lit(policy.bad_label_pd))
        .when(_col(late_payment_ratio) > policy.late_ratio_threshold, F.lit(policy.late_ratio_pd))
        .when(_col(max_days_past_due) >= policy.days_past_due_threshold, F.lit(policy.days_past_due_pd))
        .when(_col(credit_amount) > policy.large_amount_threshold, F.lit(policy.large_amount_pd))
        .otherwise(F.lit(policy.default_pd))
    )


def lgd(housing: Column | str = "housing", policy: ScoringPolicy = DEFAULT_SCORING) -> Column:
    """Loss given default from the exact housing value (case-sensitive)."""
    expr = None
    for value, rate in policy.housing_lgd:
        cond = _col(housing) == value
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    default = F.lit(policy.default_lgd)
    return default if expr is None else expr.otherwise(default)


def risk_segment(pd: Column | str = "base_pd", policy: ScoringPolicy = DEFAULT_SCORING) -> Column:
    """Risk segment from base PD."""
    return (
        F.when(_col(pd) >= policy.high_risk_pd, F.lit("High Risk"))
        .when(_col(pd) >= policy.medium_risk_pd, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def stressed_pd(
    pd: Column | str = "base_pd",
    multiplier: Column | str = "pd_multiplier",
    policy: StressPolicy = DEFAULT_STRESS,
) -> Column:
    """``r4(pd * multiplier)`` capped at the PD cap; null when either is null.

    Written as a ``CASE`` rather than ``least`` because ``least`` skips nulls
    and would turn a null product into the cap.
    """
    product = _col(pd) * _col(multiplier)
    return F.round(F.when(product > policy.pd_cap, F.lit(policy.pd_cap)).otherwise(product), 4)


def lgd_addon(scenario_name: Column | str = "scenario_name", policy: StressPolicy = DEFAULT_STRESS) -> Column:
    """LGD add-on of a scenario by exact name; 0 for names without one."""
    expr = None
    for name, addon in policy.lgd_addons:
        cond = _col(scenario_name) == name
        expr = F.when(cond, F.lit(float(addon))) if expr is None else expr.when(cond, F.lit(float(addon)))
    return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))


def stressed_lgd(
    lgd_col: Column | str = "lgd",
    scenario_name: Column | str = "scenario_name",
    policy: StressPolicy = DEFAULT_STRESS,
) -> Column:
    """``r4(lgd + add-on)``; never capped."""
    return F.round(_col(lgd_col) + lgd_addon(scenario_name, policy), 4)


def expected_loss(
    pd: Column | str = "stressed_pd",
    lgd_col: Column | str = "stressed_lgd",
    ead: Column | str = "ead",
) -> Column:
    """``r2((pd * lgd) * ead)`` in double arithmetic, in that operand order."""
    return F.round((_col(pd) * _col(lgd_col)) * _col(ead).cast("double"), 2)


def risk_action(el: Column | str = "expected_loss", policy: StressPolicy = DEFAULT_STRESS) -> Column:
    """Recommended action from expected loss; a null loss gets standard monitoring."""
    return (
        F.when(_col(el) >= policy.review_threshold, F.lit("Review Immediately"))
        .when(_col(el) >= policy.monitor_threshold, F.lit("Monitor Closely"))
        .otherwise(F.lit("Standard Monitoring"))
    )
