"""Jobs for the stress pipeline and its reports.

Each function takes ``(spark, root)``, where ``root`` holds the input tables,
and returns a DataFrame. Jobs that publish files write them under
``workspace.job_dir`` unless ``output_dir`` is given, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.functions.numeric import exact_sum
from creditstress.operators import reports as rpt
from creditstress.operators.features import customer_credit_features as score_features
from creditstress.operators.ledger import latest_records
from creditstress.operators.portfolio import exposure_concentration as concentration
from creditstress.operators.history import loan_repayment_history as _loan_history
from creditstress.operators.history import repayment_history as _history
from creditstress.operators.stress import scenario_losses
from creditstress.plans.common import features, materialize, results, table
from creditstress.policy import DEFAULT_REPORTS, DEFAULT_STRESS, StressPolicy
from creditstress.sources.sinks import write_csv, write_parquet
from creditstress.workspace import job_dir


def _out(spark: SparkSession, job: str, root: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, root)


def repayment_history(spark: SparkSession, root: str) -> DataFrame:
    """Repayment behaviour per borrower over the whole ledger."""
    return _history(table(spark, root, "repayments"))


def loan_repayment_history(spark: SparkSession, root: str) -> DataFrame:
    """Repayment behaviour per loan."""
    return _loan_history(table(spark, root, "repayments"))


def customer_credit_features(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Score every application and write the processed features table."""
    path = _out(spark, "customer_credit_features", root, output_dir) + "/customer_credit_features"
    write_parquet(features(spark, root), path)
    return spark.read.parquet(path)


def customer_features_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Score every application against the current version of each repayment record.

    Re-deliveries and superseded corrections are dropped first, so a record
    delivered twice counts once in the borrower's history.
    """
    current = latest_records(table(spark, root, "repayments"))
    return score_features(table(spark, root, "applications"), current)


def stress_test_results(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stress every scored borrower under every scenario.

    Writes the processed results table once, then exports the customer-level
    CSV from it, so the stress plan runs a single time.
    """
    out = _out(spark, "stress_test_results", root, output_dir)
    write_parquet(results(spark, root), out + "/stress_test_results")
    stored = spark.read.parquet(out + "/stress_test_results")
    write_csv(stored, out + "/customer_level_stress_results")
    return stored


def _csv_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    report = materialize(df.coalesce(1))
    write_csv(report, path)
    return report


def portfolio_stress_summary(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Loss summary by scenario and risk segment, also written as CSV."""
    out = _out(spark, "portfolio_stress_summary", root, output_dir)
    return _csv_report(spark, rpt.portfolio_stress_summary(results(spark, root)), out + "/portfolio_stress_summary")


def scenario_comparison(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Scenario comparison, largest loss first, also written as CSV."""
    out = _out(spark, "scenario_comparison", root, output_dir)
    return _csv_report(spark, rpt.scenario_comparison(results(spark, root)), out + "/scenario_comparison")


def risk_action_summary(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Rows and loss by scenario and risk action, also written as CSV."""
    out = _out(spark, "risk_action_summary", root, output_dir)
    return _csv_report(spark, rpt.risk_action_summary(results(spark, root)), out + "/risk_action_summary")


def _focus_results(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Stress only the focus scenario: the filter is applied to the scenario
    # table before borrowers are paired with it, so other scenarios are never
    # computed.
    scen = table(spark, root, "scenarios").where(F.col("scenario_name") == F.lit(name))
    return results(spark, root, scenarios=scen)


def top_risk_customers(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The fifty largest severe-stress losses, also written as CSV."""
    out = _out(spark, "top_risk_customers", root, output_dir)
    top = rpt.top_risk_customers(_focus_results(spark, root, DEFAULT_REPORTS.focus_scenario))
    return _csv_report(spark, top, out + "/top_risk_customers")


def top_severe_customers(spark: SparkSession, root: str) -> DataFrame:
    """The severe-stress top fifty without the scenario column."""
    return rpt.top_severe_customers(_focus_results(spark, root, DEFAULT_REPORTS.focus_scenario))


def vw_severe_stress_top_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Every severe-stress row, largest loss first."""
    return rpt.vw_severe_stress_top_exposure(_focus_results(spark, root, DEFAULT_REPORTS.focus_scenario))


def severe_stress_results(spark: SparkSession, root: str, scenario_name: str = "severe_stress") -> DataFrame:
    """All 28 result columns of one named scenario."""
    return rpt.scenario_filter(_focus_results(spark, root, scenario_name), scenario_name)


def vw_high_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    """Rows in any scenario whose action is review or close monitoring, with their drivers."""
    return rpt.vw_high_risk_customers(results(spark, root))


def vw_portfolio_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio totals per scenario with average PD and LGD and the loss rate."""
    return rpt.vw_portfolio_risk_summary(results(spark, root))


def vw_risk_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals per scenario and risk segment with averages and loss rate."""
    return rpt.vw_risk_segment_summary(results(spark, root))


def vw_scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Scenario comparison including the largest single borrower loss."""
    return rpt.vw_scenario_comparison(results(spark, root))


def vw_risk_action_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, exposure and loss per scenario and risk action."""
    return rpt.vw_risk_action_summary(results(spark, root))


def loss_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Loss and loss rate per scenario, largest loss first."""
    return rpt.loss_by_scenario(results(spark, root))


def loss_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Loss with average PD and LGD per scenario and segment."""
    return rpt.loss_by_segment(results(spark, root))


def loss_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Loss, exposure and loss rate per scenario and raw loan purpose code."""
    return rpt.loss_by_purpose(results(spark, root))


def loss_by_housing(spark: SparkSession, root: str) -> DataFrame:
    """Loss and mean stressed LGD per scenario and housing value exactly as stored."""
    return rpt.loss_by_housing(results(spark, root))


def stress_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario, whether segment and action subtotals add up to the scenario total."""
    return rpt.stress_totals_reconciliation(results(spark, root))


def stress_with_addon_map(
    spark: SparkSession,
    root: str,
    addons: dict[str, float] | None = None,
) -> DataFrame:
    """Stress results with the LGD add-on looked up per scenario name."""
    mapping = addons if addons is not None else {
        "mild_stress": 0.05,
        "severe_stress": 0.10,
        "rate_shock": 0.05,
        "tail_event": 0.20,
    }
    return results(spark, root, stress=StressPolicy.with_addons(mapping))


def _reference_losses(spark: SparkSession, root: str, policy: StressPolicy = DEFAULT_STRESS) -> DataFrame:
    names = DEFAULT_REPORTS.reference_scenarios
    return scenario_losses(features(spark, root), table(spark, root, "scenarios"), names, policy)


def customer_scenario_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's expected loss under baseline, mild and severe stress side by side.

    Summed over the stress results, so repeated applications and repeated
    scenario rows add up, and borrowers appear only if there is a scenario.
    """
    names = DEFAULT_REPORTS.reference_scenarios
    losses = results(spark, root).select(
        "customer_id", *[F.when(F.col("scenario_name") == n, F.col("expected_loss")).alias(f"{n}_el") for n in names]
    )
    return losses.groupBy("customer_id").agg(*[F.round(exact_sum(f"{n}_el", 2), 2).alias(f"{n}_el") for n in names])


def risk_action_migration(spark: SparkSession, root: str) -> DataFrame:
    """How feature rows move between risk actions from baseline to severe stress."""
    losses = _reference_losses(spark, root)
    return losses.groupBy(
        F.col("baseline_action").alias("baseline_action"), F.col("severe_stress_action").alias("severe_action")
    ).agg(F.count(F.lit(1)).alias("customer_count"))


def el_uplift_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` feature rows whose expected loss rises most from baseline to severe stress."""
    losses = _reference_losses(spark, root).where(
        F.col("baseline_el").isNotNull() & F.col("severe_stress_el").isNotNull()
    )
    ranked = losses.select(
        "customer_id",
        F.col("baseline_el"),
        F.col("severe_stress_el").alias("severe_el"),
        F.round(F.col("severe_stress_el") - F.col("baseline_el"), 2).alias("el_uplift"),
    )
    return ranked.orderBy(F.desc("el_uplift"), F.asc("customer_id")).limit(k)


def el_monotonicity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows whose expected loss falls from baseline to mild to severe stress."""
    losses = _reference_losses(spark, root)
    b, m, s = F.col("baseline_el"), F.col("mild_stress_el"), F.col("severe_stress_el")
    falls = F.coalesce(m < b, F.lit(False)) | F.coalesce(s < b, F.lit(False)) | F.coalesce(s < m, F.lit(False))
    return losses.where(falls).select(
        "customer_id", b.alias("baseline_el"), m.alias("mild_stress_el"), s.alias("severe_stress_el")
    )


def exposure_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of exposure and expected loss held by the largest borrowers per scenario."""
    return concentration(results(spark, root))


def loss_by_duration_band(spark: SparkSession, root: str) -> DataFrame:
    """Loss, exposure and loss rate per scenario and loan term band."""
    return rpt.loss_by_duration_band(results(spark, root))
