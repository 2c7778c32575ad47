"""Model jobs: learned PD, model-based stress summary and borrower clusters."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.operators import models, validation
from creditstress.operators import reports as rpt
from creditstress.operators.stress import stress_test_results
from creditstress.plans.common import features, materialize, table
from creditstress.schemas import FEATURE_COLUMNS
from creditstress.workspace import job_dir


def pd_model_scores(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Train a PD model on labelled applications and score the held-out ones.

    Rows with ``customer_id % 5 != 0`` train the model; rows with
    ``customer_id % 5 == 0`` are scored. The fitted pipeline is saved so later
    batches can be scored with the same model.
    """
    out = output_dir or job_dir(spark, "pd_model_scores", root)
    model, held = _fitted(spark, root)
    model.write().overwrite().save(out + "/pd_model")
    return models.predict_pd(model, held).select("customer_id", "risk_label", "predicted_pd")


def _fitted(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """The PD model, and the labelled feature rows that it wasn't trained on."""
    train, held = models.holdout_split(models.labelled(materialize(features(spark, root))))
    return models.fit_pd_model(train), held


def pd_discrimination_report(spark: SparkSession, root: str) -> DataFrame:
    """How well the rule-based and the modelled PD rank held-out bad credits above good ones.

    The rules are applied as if the label were unknown, since it is what they should foresee.
    """
    model, held = _fitted(spark, root)
    scored = models.predict_pd(model, held).select(
        (F.col("risk_label") == "bad").alias("bad"), scoring.base_pd(F.lit(None).cast("string")).alias("rule_pd"), "predicted_pd"
    )
    return validation.discrimination(scored, {"rule": "rule_pd", "model": "predicted_pd"})


def model_pd_stress_summary(spark: SparkSession, root: str) -> DataFrame:
    """The scenario and segment loss summary with modelled PD in place of rule-based base PD.

    The model is trained on every labelled application; every features row is
    then scored, its PD rounded to 4 places, and segmented and stressed with
    the usual rules.
    """
    feats = materialize(features(spark, root))
    model = models.fit_pd_model(models.labelled(feats))
    modelled = models.predict_pd(model, feats).withColumn("base_pd", F.round("predicted_pd", 4))
    modelled = modelled.withColumn("risk_segment", scoring.risk_segment("base_pd")).select(*FEATURE_COLUMNS)
    return rpt.portfolio_stress_summary(stress_test_results(modelled, table(spark, root, "scenarios")))


def borrower_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Behavioural cluster of each borrower row, next to its rule-based segment."""
    feats = materialize(features(spark, root))
    model = models.fit_clusters(feats, k=k)
    return models.assign_clusters(model, feats).select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "risk_segment", "base_pd"
    )


def borrower_cluster_profiles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Profile of each behavioural cluster, to compare with the fixed risk segments."""
    feats = materialize(features(spark, root))
    model = models.fit_clusters(feats, k=k)
    assigned = models.assign_clusters(model, feats).withColumn("cluster", F.col("cluster").cast("int"))
    return models.cluster_profiles(assigned)


def model_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How borrower rows move between rule-based and model-based risk segments.

    The PD model is trained on every labelled application; each features row's
    modelled PD (rounded to 4 places) is segmented with the same thresholds as
    the rule-based base PD. One row per (rule segment, model segment) pair with
    the row count and both mean PDs.
    """
    feats = materialize(features(spark, root))
    model = models.fit_pd_model(models.labelled(feats))
    scored = models.predict_pd(model, feats).withColumn("model_pd", F.round("predicted_pd", 4))
    return scored.groupBy(
        F.col("risk_segment").alias("rule_segment"), scoring.risk_segment("model_pd").alias("model_segment")
    ).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.avg("base_pd"), 4).alias("avg_rule_pd"),
        F.round(F.avg("model_pd"), 4).alias("avg_model_pd"),
    )
