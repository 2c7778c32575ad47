"""Whole-job plans: staging, coded intake, the end-to-end stress run,
reporting views and partitioned result tables.

Every stage writes with overwrite semantics through Spark's commit protocol,
and every input is deterministic, so a rerun after a stop replaces partial
output with complete, identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.functions.text import tokens
from creditstress.operators import reports as rpt
from creditstress.operators.decode import decode_categories as _decode
from creditstress.operators.features import customer_credit_features
from creditstress.operators.keys import consecutive_ids
from creditstress.operators.quality import quality_report
from creditstress.operators.stress import stress_test_results
from creditstress.plans.common import materialize, table
from creditstress.plans.ledger import STAGING_KEYS
from creditstress.schemas import APPLICATIONS
from creditstress.sources.coded import parse_coded_lines, reject_reason
from creditstress.sources.sinks import write_csv, write_parquet, write_partitioned
from creditstress.workspace import job_dir

STAGED_TABLES = ("applications", "repayments", "scenarios")


def _out(spark: SparkSession, job: str, root: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, root)


def _row_counts(tables: list[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
              for n, df in tables]
    return reduce(DataFrame.unionByName, counts)


def stage_tables(spark: SparkSession, root: str, staging_dir: str) -> dict[str, DataFrame]:
    """Read the three inputs with their declared schemas (failing on a missing or
    mistyped column) and write them unchanged as staging tables."""
    staged = {}
    for name in STAGED_TABLES:
        path = f"{staging_dir}/{name}"
        write_parquet(table(spark, root, name), path)
        staged[name] = spark.read.parquet(path)
    return staged


def stage_inputs(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stage applications, repayments and scenarios; report staged row counts."""
    out = _out(spark, "stage_inputs", root, output_dir)
    staged = stage_tables(spark, root, out + "/staging")
    return _row_counts(list(staged.items()), "table_name")


def coded_applications(lines: DataFrame) -> DataFrame:
    """Parse coded lines and number the kept ones 1, 2, 3, ... by source file then line number."""
    parsed = parse_coded_lines(lines.select("source_file", "line_no", "record"))
    numbered = consecutive_ids(parsed, ["source_file", "line_no"], "customer_id")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in APPLICATIONS.fields])


def stage_coded_applications(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Parse the raw coded intake into the staged applications table."""
    out = _out(spark, "stage_coded_applications", root, output_dir)
    write_parquet(coded_applications(table(spark, root, "credit_lines")), out + "/stg_credit_applications")
    return spark.read.parquet(out + "/stg_credit_applications")


def coded_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank coded lines that do not fit the 21-field layout, with the reason."""
    lines = table(spark, root, "credit_lines")
    checked = lines.select(
        "source_file",
        "line_no",
        F.size(tokens("record")).cast("int").alias("token_count"),
        reject_reason("record").alias("reason"),
    )
    return checked.where((F.col("token_count") > 0) & F.col("reason").isNotNull())


def _summary_run(
    spark: SparkSession,
    applications: DataFrame,
    root: str,
    out: str,
) -> DataFrame:
    """Features and results tables, then the scenario-segment summary as CSV."""
    feats = customer_credit_features(applications, table(spark, root, "repayments"))
    write_parquet(feats, out + "/customer_credit_features")
    feats = spark.read.parquet(out + "/customer_credit_features")
    write_parquet(stress_test_results(feats, table(spark, root, "scenarios")), out + "/stress_test_results")
    res = spark.read.parquet(out + "/stress_test_results")
    summary = materialize(rpt.portfolio_stress_summary(res).coalesce(1))
    write_csv(summary, out + "/portfolio_stress_summary")
    return summary


def coded_intake_stress_summary(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Score the raw coded intake end to end and summarise by scenario and segment."""
    out = _out(spark, "coded_intake_stress_summary", root, output_dir)
    write_parquet(coded_applications(table(spark, root, "credit_lines")), out + "/stg_credit_applications")
    apps = spark.read.parquet(out + "/stg_credit_applications")
    return _summary_run(spark, apps, root, out)


def decode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Applications with category codes replaced by codebook labels."""
    return _decode(table(spark, root, "applications"), table(spark, root, "category_codes"))


def decoded_stress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scenario-segment summary after decoding codes, so coded housing reaches the LGD rule."""
    apps = _decode(table(spark, root, "applications"), table(spark, root, "category_codes"))
    feats = customer_credit_features(apps, table(spark, root, "repayments"))
    return rpt.portfolio_stress_summary(stress_test_results(feats, table(spark, root, "scenarios")))


def credit_stress_end_to_end(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Run every stage from landed inputs to the scenario-segment summary.

    Stages, in order: staging with declared schemas; the quality report (which
    never stops the run); the features and stress results tables; the
    customer-level results CSV and four CSV reports. Reports read the stored
    results table, so the stress plan runs once, and the grouped reports are
    rolled up from one small summary of it.
    """
    out = _out(spark, "credit_stress_end_to_end", root, output_dir)
    staged = stage_tables(spark, root, out + "/staging")
    report = quality_report([(name, staged[name], keys) for name, keys in STAGING_KEYS])
    write_csv(report.coalesce(1), out + "/data_quality_report")
    feats = customer_credit_features(staged["applications"], staged["repayments"])
    write_parquet(feats, out + "/customer_credit_features")
    feats = spark.read.parquet(out + "/customer_credit_features")
    write_parquet(stress_test_results(feats, staged["scenarios"]), out + "/stress_test_results")
    res = spark.read.parquet(out + "/stress_test_results")
    write_csv(res, out + "/customer_level_stress_results")
    write_csv(rpt.top_risk_customers(res).coalesce(1), out + "/top_risk_customers")
    # One pass over the results feeds every grouped report.
    cube = materialize(rpt.summary_cube(res))
    write_csv(rpt.scenario_comparison(cube).coalesce(1), out + "/scenario_comparison")
    write_csv(rpt.risk_action_summary(cube).coalesce(1), out + "/risk_action_summary")
    summary = materialize(rpt.portfolio_stress_summary(cube).coalesce(1))
    write_csv(summary, out + "/portfolio_stress_summary")
    return summary


VIEWS = (
    ("vw_portfolio_risk_summary", rpt.vw_portfolio_risk_summary),
    ("vw_risk_segment_summary", rpt.vw_risk_segment_summary),
    ("vw_high_risk_customers", rpt.vw_high_risk_customers),
    ("vw_severe_stress_top_exposure", rpt.vw_severe_stress_top_exposure),
    ("vw_scenario_comparison", rpt.vw_scenario_comparison),
    ("vw_risk_action_summary", rpt.vw_risk_action_summary),
)


def register_views(results: DataFrame) -> list[str]:
    """Register the results as ``stress_test_results`` and the six reporting views as temp views."""
    results.createOrReplaceTempView("stress_test_results")
    stored = results.sparkSession.table("stress_test_results")
    for name, build in VIEWS:
        build(stored).createOrReplaceTempView(name)
    return ["stress_test_results", *[name for name, _ in VIEWS]]


def reporting_views(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Publish the stress results and six views for SQL users; report their sizes."""
    out = _out(spark, "reporting_views", root, output_dir)
    feats = customer_credit_features(table(spark, root, "applications"), table(spark, root, "repayments"))
    write_parquet(stress_test_results(feats, table(spark, root, "scenarios")), out + "/stress_test_results")
    names = register_views(spark.read.parquet(out + "/stress_test_results"))
    return _row_counts([(n, spark.table(n)) for n in names], "view_name")


def write_results_by_scenario(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write stress results partitioned by scenario; report rows per partition written.

    A rerun replaces exactly the partitions it writes; reading one scenario
    prunes to its folder.
    """
    out = _out(spark, "write_results_by_scenario", root, output_dir)
    scen = table(spark, root, "scenarios")
    feats = customer_credit_features(table(spark, root, "applications"), table(spark, root, "repayments"))
    path = out + "/stress_test_results_by_scenario"
    stressed = stress_test_results(feats, scen)
    write_partitioned(stressed, path, "scenario_name")
    # The declared schema keeps scenario names as strings (no partition type inference).
    written = spark.read.schema(stressed.schema).parquet(path)
    current = written.join(scen.select("scenario_name").distinct(), "scenario_name", "left_semi")
    return current.groupBy("scenario_name").agg(F.count(F.lit(1)).alias("row_count"))
