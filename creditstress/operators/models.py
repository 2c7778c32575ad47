"""Learned alternatives to the rule-based scores, on Spark ML.

Training and scoring are distributed Spark ML stages: numeric features are
imputed (median) and scaled, category codes are indexed and one-hot encoded
(unknown and null codes get their own slot), and a logistic regression or
k-means model is fitted over the partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = (
    "age",
    "credit_amount",
    "duration_months",
    "total_installments",
    "late_payment_count",
    "default_event_count",
    "avg_days_past_due",
    "max_days_past_due",
    "late_payment_ratio",
    "repayment_completion_ratio",
)
CATEGORY_FEATURES = ("loan_purpose", "sex", "housing", "job_type", "saving_accounts", "checking_account")
BEHAVIOUR_FEATURES = NUMERIC_FEATURES


# Heavy-tailed columns enter clustering as log(1 + max(x, 0)), so one very
# large borrower does not claim a cluster of its own.
LOG_SCALED = ("credit_amount", "total_installments", "late_payment_count", "default_event_count",
              "max_days_past_due", "avg_days_past_due")


def _numeric(df: DataFrame, cols, log_scaled: tuple[str, ...] = ()) -> DataFrame:
    def value(c):
        x = F.col(c).cast("double")
        return F.log1p(F.greatest(x, F.lit(0.0))) if c in log_scaled else x

    return df.withColumns({f"_num_{c}": value(c) for c in cols})


def _feature_stages(numeric=NUMERIC_FEATURES, categories=CATEGORY_FEATURES) -> list:
    imputed = [f"_imp_{c}" for c in numeric]
    stages = [Imputer(inputCols=[f"_num_{c}" for c in numeric], outputCols=imputed, strategy="median")]
    encoded = [f"_ohe_{c}" for c in categories]
    if categories:
        # One indexer over all code columns: a single pass to learn every vocabulary.
        stages.append(StringIndexer(inputCols=list(categories), outputCols=[f"_idx_{c}" for c in categories],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"_idx_{c}" for c in categories], outputCols=encoded,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + encoded, outputCol="_raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True))
    return stages


def labelled(features: DataFrame, good: str = "good", bad: str = "bad") -> DataFrame:
    """Feature rows with an exact 'good' or 'bad' label, with ``_label`` 1.0 for bad."""
    rows = features.where(F.col("risk_label").isin(good, bad))
    return rows.withColumn("_label", (F.col("risk_label") == bad).cast("double"))


def _fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit with the training rows kept in executor memory (spilling to disk) for the
    several passes the stages make; recomputed from lineage if an executor is lost."""
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def fit_pd_model(train: DataFrame, reg: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Logistic regression of the bad label on application and history features."""
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=max_iter,
                            standardization=False)
    return _fit(Pipeline(stages=[*_feature_stages(), lr]), _numeric(train, NUMERIC_FEATURES))


def predict_pd(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_pd``: the modelled probability of a bad outcome, in [0, 1]."""
    scored = model.transform(_numeric(features, NUMERIC_FEATURES))
    prob = F.get(vector_to_array("probability"), 1)
    keep = [c for c in features.columns]
    return scored.select(*keep, prob.alias("predicted_pd"))


def holdout_split(features: DataFrame, modulus: int = 5):
    """Training rows (id % modulus != 0) and held-out rows (id % modulus == 0)."""
    held = F.pmod(F.col("customer_id"), F.lit(modulus)) == 0
    return features.where(~held), features.where(held)


def fit_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> PipelineModel:
    """k-means over scaled repayment behaviour and application amounts."""
    km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    stages = [*_feature_stages(BEHAVIOUR_FEATURES, ()), km]
    return _fit(Pipeline(stages=stages), _numeric(features, BEHAVIOUR_FEATURES, LOG_SCALED))


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(_numeric(features, BEHAVIOUR_FEATURES, LOG_SCALED))


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: borrower rows, mean base PD, share of bad among good and bad labels, and mean repayment behaviour."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("borrower_rows"),
        F.round(F.avg("base_pd"), 4).alias("avg_base_pd"),
        F.round(F.avg(F.when(F.col("risk_label").isin("good", "bad"), (F.col("risk_label") == "bad").cast("double"))), 4).alias("bad_share"),
        F.round(F.avg("late_payment_ratio"), 4).alias("avg_late_payment_ratio"),
        F.round(F.avg("max_days_past_due"), 2).alias("avg_max_days_past_due"),
        F.round(F.avg("credit_amount"), 2).alias("avg_credit_amount"),
    )
