"""Shared steps of the jobs: reading inputs, scoring and stressing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditstress.operators.features import customer_credit_features
from creditstress.operators.stress import stress_test_results
from creditstress.policy import DEFAULT_SCORING, DEFAULT_STRESS, ScoringPolicy, StressPolicy
from creditstress.sources.tables import read_table
from creditstress.workspace import checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table read with its declared schema."""
    return read_table(spark, root, name)


def features(spark: SparkSession, root: str, policy: ScoringPolicy = DEFAULT_SCORING) -> DataFrame:
    """Scored borrower features from the applications and repayments under ``root``."""
    return customer_credit_features(table(spark, root, "applications"), table(spark, root, "repayments"), policy)


def results(
    spark: SparkSession,
    root: str,
    scoring: ScoringPolicy = DEFAULT_SCORING,
    stress: StressPolicy = DEFAULT_STRESS,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """Stress results over every scenario (or the given scenario rows)."""
    scen = scenarios if scenarios is not None else table(spark, root, "scenarios")
    return stress_test_results(features(spark, root, scoring), scen, stress)


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once into the reliable checkpoint folder and return it.

    Used when one result feeds both a file output and the returned DataFrame,
    so the plan is not executed twice; ordering is kept.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
