"""Sources and sinks: round trips through a fresh folder and schema checks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from creditstress.operators.stress import reference_scenarios
from creditstress.plans import jobs
from creditstress.sources import tables
from creditstress.sources.sinks import write_csv, write_parquet, write_partitioned
from creditstress.schemas import APPLICATIONS, SCENARIOS
from tests.compare import same_multiset


def test_csv_round_trip_with_declared_schema(spark, odd):
    apps = tables.read_table(spark, odd, "applications")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/apps_csv"
    write_csv(apps, out)
    back = tables.read_csv_table(spark, out, "applications")
    assert back.schema == APPLICATIONS
    assert same_multiset(back.collect(), apps.collect())


def test_csv_with_reordered_header_fails(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/scen_csv"
    scen = reference_scenarios(spark)
    write_csv(scen.select("pd_multiplier", *[c for c in scen.columns if c != "pd_multiplier"]), out)
    with pytest.raises(Exception):
        tables.read_csv_table(spark, out, "scenarios").collect()


def test_parquet_round_trip_and_overwrite(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    ledger = tables.read_table(spark, sf0001, "repayments")
    write_parquet(ledger, out)
    write_parquet(ledger, out)
    assert same_multiset(spark.read.parquet(out).collect(), ledger.collect())


def test_read_table_rejects_mistyped_column(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = reference_scenarios(spark).withColumn("pd_multiplier", F.col("pd_multiplier").cast("string"))
    bad.write.parquet(tables.table_path(root, "scenarios"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, root, "scenarios")
    missing = reference_scenarios(spark).drop("interest_rate")
    missing.write.mode("overwrite").parquet(tables.table_path(root, "scenarios"))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, root, "scenarios")


def test_partitioned_write_replaces_only_written_partitions(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/p"
    scen = reference_scenarios(spark)
    write_partitioned(scen, out, "scenario_name")
    write_partitioned(scen.where("scenario_name = 'baseline'").withColumn("pd_multiplier", F.lit(9.0)), out,
                      "scenario_name")
    back = {r.scenario_name: r.pd_multiplier for r in spark.read.schema(SCENARIOS).parquet(out).collect()}
    assert back == {"baseline": 9.0, "mild_stress": 1.25, "severe_stress": 1.75}


def test_end_to_end_rerun_gives_identical_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/e2e"
    first = jobs.credit_stress_end_to_end(spark, sf0001, output_dir=out).collect()
    stored = spark.read.parquet(out + "/stress_test_results").collect()
    second = jobs.credit_stress_end_to_end(spark, sf0001, output_dir=out).collect()
    assert first == second
    assert same_multiset(spark.read.parquet(out + "/stress_test_results").collect(), stored)
    for report in ("portfolio_stress_summary", "top_risk_customers", "scenario_comparison", "risk_action_summary",
                   "customer_level_stress_results", "data_quality_report"):
        assert spark.read.option("header", True).csv(f"{out}/{report}").count() > 0
    summary_csv = spark.read.option("header", True).csv(out + "/portfolio_stress_summary").collect()
    assert [r.scenario_name for r in summary_csv] == [r.scenario_name for r in first]


def test_reporting_views_are_queryable(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/views"
    sizes = {r.view_name: r.row_count for r in jobs.reporting_views(spark, sf0001, output_dir=out).collect()}
    assert len(sizes) == 7
    for name, n in sizes.items():
        assert spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0] == n


def test_views_follow_the_saved_results(spark, sf0001):
    from creditstress.operators import reports as rpt
    from creditstress.plans import reports as report_jobs
    from creditstress.plans import views

    path, database = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results", "credit_views"
    results = report_jobs.stress_test_results(spark, sf0001, output_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    views.save_results(results.where("scenario_name = 'baseline'"), path, database)
    names = views.define_views(spark, database)
    for run in (results.where("scenario_name = 'baseline'"), results):
        views.save_results(run, path, database)
        for name in names:
            expected = getattr(rpt, name.rpartition(".")[2])(run)
            shown = spark.table(name)
            assert shown.columns == expected.columns and shown.dtypes == expected.dtypes
            assert same_multiset(shown.collect(), expected.collect()), name

