"""Jobs over the loan book and the repayment ledger, and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditstress.operators import approx, ledger, quality
from creditstress.plans.common import table
from creditstress.schemas import REPAYMENTS
from creditstress.sources.sinks import write_parquet
from creditstress.sources.tables import read_raw
from creditstress.workspace import job_dir


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every application column, with the row count."""
    return quality.null_profile(table(spark, root, "applications"))


def duplicate_loan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated (customer_id, loan_index) keys in the loan book."""
    return quality.duplicate_key_count(table(spark, root, "loans"), ["customer_id", "loan_index"])


STAGING_KEYS = (("applications", ["customer_id"]), ("repayments", ["repayment_id"]), ("scenarios", ["scenario_name"]))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and duplicate-key profile of the three staging tables."""
    return quality.quality_report([(name, table(spark, root, name), keys) for name, keys in STAGING_KEYS])


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the repayment ledger's declared schema and bounds, per rule.

    Reads the ledger with the schema stored in its files, so schema drift is
    counted instead of failing the read.
    """
    return quality.contract_check(read_raw(spark, root, "repayments"), REPAYMENTS)


def quarantine_bad_repayments(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Split the landed ledger into a staged ledger of clean rows and a quarantine table.

    Returns the quarantined rows with their reason.
    """
    out = output_dir or job_dir(spark, "quarantine_bad_repayments", root)
    tagged = quality.tag_quarantine(table(spark, root, "repayments"))
    write_parquet(tagged.where("reason IS NULL").drop("reason"), out + "/staged_repayments")
    write_parquet(tagged.where("reason IS NOT NULL"), out + "/quarantined_repayments")
    return spark.read.parquet(out + "/quarantined_repayments")


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every loan's installments with consecutive schedule ids."""
    return ledger.installment_schedule(table(spark, root, "loans"))


def missing_installments(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled installments that never reached the ledger."""
    return ledger.missing_installments(table(spark, root, "loans"), table(spark, root, "repayments"))


def latest_repayment_records(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each repayment record."""
    return ledger.latest_records(table(spark, root, "repayments"))


def duplicate_repayment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Repayment ids delivered more than once."""
    return ledger.duplicate_repayment_ids(table(spark, root, "repayments"))


def delinquency_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with delay and flags recomputed from dates and amounts."""
    return ledger.delinquency_recompute(table(spark, root, "repayments"))


def dpd_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose recorded delay or flags disagree with the derived ones."""
    return ledger.dpd_consistency_check(table(spark, root, "repayments"))


def orphan_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Ledger borrowers without an application."""
    return ledger.orphan_repayments(table(spark, root, "repayments"), table(spark, root, "applications"))


def applicants_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Applicants without ledger rows."""
    return ledger.applicants_without_history(table(spark, root, "applications"), table(spark, root, "repayments"))


def delinquency_by_due_month(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency rates and amounts per month of due date."""
    return ledger.delinquency_by_due_month(table(spark, root, "repayments"))


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Landing lag of ledger records per month of arrival."""
    return ledger.late_arrivals_by_month(table(spark, root, "repayments"))


def approx_dpd_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Days-past-due percentiles per year of due date."""
    return approx.dpd_quantiles(table(spark, root, "repayments"))


def approx_distinct_ledger_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct borrowers, loans and records in the ledger."""
    return approx.distinct_ledger_counts(table(spark, root, "repayments"))


def heavy_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers holding a large share of ledger rows."""
    return approx.heavy_borrowers(table(spark, root, "repayments"))


def vintage_default_curves(spark: SparkSession, root: str) -> DataFrame:
    """Late and default rates by loan start cohort and months on book."""
    return ledger.vintage_default_curves(table(spark, root, "loans"), table(spark, root, "repayments"))


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Transitions between delinquency buckets from one installment to the next."""
    return ledger.delinquency_roll_rates(table(spark, root, "repayments"))


def cure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of seriously late installments followed by an on-time one, per due month."""
    return ledger.cure_rates(table(spark, root, "repayments"))
