"""Portfolio analysis jobs over scored features and stress results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditstress.operators import analysis, approx
from creditstress.plans.common import features, results


def approx_el_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of expected loss per scenario."""
    return approx.el_quantiles(results(spark, root))


def reverse_stress_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Smallest PD multiplier at which loss reaches 1.5 times baseline."""
    return analysis.reverse_stress_multiplier(features(spark, root))


def pd_calibration_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """PD scaling that matches the mean base PD to the bad-label share."""
    return analysis.pd_calibration_multiplier(features(spark, root))


def scenario_sensitivity_grid(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio loss over a grid of PD multipliers."""
    return analysis.scenario_sensitivity_grid(features(spark, root))
