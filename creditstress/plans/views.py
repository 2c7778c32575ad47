"""Lasting reporting views over one saved table of stress results.

The views are SQL definitions in the catalog. They hold no rows, so whatever a
new run writes into the results table shows in all of them at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.operators.stress import stress_test_results
from creditstress.plans.common import features, materialize, table
from creditstress.policy import DEFAULT_REPORTS
from creditstress.workspace import job_dir

RESULTS = "stress_test_results"


def _sum(column: str, places: int) -> str:
    """Sum of values with so many decimals, exact in any order."""
    return f"sum(cast(round({column} * 1e{places}D) AS BIGINT)) / 1e{places}D"


CUSTOMERS, EXPOSURE = "count(*)", "cast(sum(ead) AS BIGINT)"
LOSS = f"round({_sum('expected_loss', 2)}, 2)"
LOSS_RATE = f"round(try_divide({_sum('expected_loss', 2)}, cast(sum(ead) AS DOUBLE)), 4)"
MEAN_PD, MEAN_LGD = (f"round(try_divide({_sum(c, 4)}, count({c})), 4)" for c in ("stressed_pd", "stressed_lgd"))

#: Each view's columns with what they are, and what follows the results table in its definition.
VIEWS = {
    "vw_portfolio_risk_summary": (
        {"scenario_name": "scenario_name", "total_customers": CUSTOMERS, "total_exposure": EXPOSURE,
         "average_probability_of_default": MEAN_PD, "average_loss_given_default": MEAN_LGD, "total_expected_loss": LOSS,
         "expected_loss_rate": LOSS_RATE},
        "GROUP BY scenario_name",
    ),
    "vw_risk_segment_summary": (
        {"scenario_name": "scenario_name", "risk_segment": "risk_segment", "customer_count": CUSTOMERS, "total_exposure": EXPOSURE,
         "average_stressed_pd": MEAN_PD, "average_stressed_lgd": MEAN_LGD, "total_expected_loss": LOSS, "expected_loss_rate": LOSS_RATE},
        "GROUP BY scenario_name, risk_segment",
    ),
    "vw_high_risk_customers": (
        {c: c for c in ("customer_id", "scenario_name", "age", "loan_purpose", "housing", "job_type", "risk_label", "risk_segment",
                        "credit_amount", "ead", "base_pd", "stressed_pd", "stressed_lgd", "expected_loss", "risk_action",
                        "late_payment_count", "default_event_count", "avg_days_past_due", "max_days_past_due",
                        "late_payment_ratio", "repayment_completion_ratio")},
        "WHERE risk_action IN ('Review Immediately', 'Monitor Closely')",
    ),
    "vw_severe_stress_top_exposure": (
        {c: c for c in ("customer_id", "scenario_name", "risk_segment", "credit_amount", "ead", "stressed_pd", "stressed_lgd",
                        "expected_loss", "risk_action")},
        "WHERE scenario_name = 'severe_stress' ORDER BY expected_loss DESC NULLS LAST, customer_id",
    ),
    "vw_scenario_comparison": (
        {"scenario_name": "scenario_name", "total_customers": CUSTOMERS, "total_ead": EXPOSURE, "total_expected_loss": LOSS,
         "average_pd": MEAN_PD, "average_lgd": MEAN_LGD, "max_customer_expected_loss": "round(max(expected_loss), 2)"},
        "GROUP BY scenario_name",
    ),
    "vw_risk_action_summary": (
        {"scenario_name": "scenario_name", "risk_action": "risk_action", "customer_count": CUSTOMERS, "total_exposure": EXPOSURE,
         "total_expected_loss": LOSS},
        "GROUP BY scenario_name, risk_action",
    ),
}


def save_results(results: DataFrame, path: str, database: str = "default") -> str:
    """Save stress results under ``path`` as the catalog table of that name, in place of earlier ones."""
    name = f"`{database}`.{RESULTS}"
    results.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    results.write.mode("overwrite").option("path", path).saveAsTable(name)
    return name


def define_views(spark: SparkSession, database: str = "default") -> list[str]:
    """Define the six reporting views over the saved results; needed once for a database."""
    for view, (columns, rest) in VIEWS.items():
        selected = ", ".join(f"{what} AS {name}" for name, what in columns.items())
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{view} AS SELECT {selected} FROM `{database}`.{RESULTS} {rest}")
    return [f"`{database}`.{view}" for view in VIEWS]


def refreshed_reporting_views(
    spark: SparkSession, root: str, output_dir: str | None = None, database: str = "credit_reports"
) -> DataFrame:
    """Publish the views on the reference scenarios, then run all scenarios; report what each name shows after both runs."""
    out = output_dir or job_dir(spark, "refreshed_reporting_views", root)
    feats, scenarios = materialize(features(spark, root)), table(spark, root, "scenarios")
    reference = scenarios.where(F.col("scenario_name").isin(*DEFAULT_REPORTS.reference_scenarios))

    def shown(column: str) -> DataFrame:
        counts = [spark.table(f"`{database}`.{name}").agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("view_name"), column)
                  for name in (RESULTS, *VIEWS)]
        return materialize(reduce(DataFrame.unionByName, counts))

    save_results(stress_test_results(feats, reference), f"{out}/{RESULTS}", database)
    define_views(spark, database)
    first = shown("first_row_count")
    save_results(stress_test_results(feats, scenarios), f"{out}/{RESULTS}", database)
    return first.join(shown("row_count"), "view_name")
