"""Scoring, stress and delinquency parameters.

The defaults are the rule constants of the credit-risk model; every operator
takes a policy object so a team can run the same job with other thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringPolicy:
    """Rule-based base PD, LGD and risk segment.

    Base PD takes the first matching rule, in this order.
    """

    bad_label: str = "bad"
    bad_label_pd: float = 0.18
    late_ratio_threshold: float = 0.30
    late_ratio_pd: float = 0.14
    days_past_due_threshold: int = 60
    days_past_due_pd: float = 0.12
    large_amount_threshold: int = 10000
    large_amount_pd: float = 0.10
    default_pd: float = 0.04
    # LGD by exact housing value; anything else gets default_lgd.
    housing_lgd: tuple[tuple[str, float], ...] = (("own", 0.35), ("rent", 0.50))
    default_lgd: float = 0.45
    # Risk segment by base PD, highest bound first.
    high_risk_pd: float = 0.15
    medium_risk_pd: float = 0.08


@dataclass(frozen=True)
class StressPolicy:
    """Scenario stress: PD cap, LGD add-ons by scenario name and risk actions."""

    pd_cap: float = 1.0
    lgd_addons: tuple[tuple[str, float], ...] = (("severe_stress", 0.10), ("mild_stress", 0.05))
    review_threshold: float = 2000.0
    monitor_threshold: float = 750.0

    @staticmethod
    def with_addons(addons: dict[str, float]) -> "StressPolicy":
        return StressPolicy(lgd_addons=tuple(addons.items()))


@dataclass(frozen=True)
class DelinquencyPolicy:
    """Late and default flags derived from days past due and the amount paid."""

    late_after_days: int = 15
    default_from_days: int = 90


@dataclass(frozen=True)
class ReportPolicy:
    """Report parameters."""

    focus_scenario: str = "severe_stress"
    top_k: int = 50
    action_watchlist: tuple[str, ...] = ("Review Immediately", "Monitor Closely")
    reference_scenarios: tuple[str, ...] = ("baseline", "mild_stress", "severe_stress")


DEFAULT_SCORING = ScoringPolicy()
DEFAULT_STRESS = StressPolicy()
DEFAULT_DELINQUENCY = DelinquencyPolicy()
DEFAULT_REPORTS = ReportPolicy()
