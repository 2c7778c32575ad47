"""Jobs on the loan book, the raw credit file and what drives losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditstress.operators import binning, loan_book, loss_distribution as distribution, matching, payments, reports, scorecard, stress, survival, timelines
from creditstress.plans.common import features, results, table
from creditstress.sources.sinks import write_csv, write_parquet
from creditstress.workspace import job_dir


def coded_credit_file(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stage the raw credit file with all 21 fields typed."""
    out = output_dir or job_dir(spark, "coded_credit_file", root)
    write_parquet(scorecard.coded_records(table(spark, root, "credit_lines")), out + "/coded_credit_file")
    return spark.read.parquet(out + "/coded_credit_file")


def coded_field_contract(spark: SparkSession, root: str) -> DataFrame:
    """Count missing, unreadable and unknown values in every field of the raw credit file."""
    return scorecard.field_contract(table(spark, root, "credit_lines"), table(spark, root, "category_codes"))


def attribute_information_value(spark: SparkSession, root: str) -> DataFrame:
    """How well each coded attribute separates good credits from bad ones."""
    records = scorecard.coded_records(table(spark, root, "credit_lines"))
    return scorecard.information_values(records, table(spark, root, "category_codes"))


def macro_linked_multipliers(spark: SparkSession, root: str, **rates: float) -> DataFrame:
    """Portfolio loss with PD multipliers derived from each scenario's rates; ``rates`` as for ``macro_multiplier``."""
    return stress.macro_linked_losses(features(spark, root), table(spark, root, "scenarios"), stress.macro_multiplier(**rates))


def loss_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Split each scenario's change in expected loss by its causes."""
    return stress.loss_change_attribution(features(spark, root), table(spark, root, "scenarios"))


def loan_book_stress(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stress the book loan by loan; writes the loans' results and the summary."""
    out = output_dir or job_dir(spark, "loan_book_stress", root)
    inputs = (table(spark, root, name) for name in ("applications", "loans", "loan_principals", "repayments", "scenarios"))
    write_parquet(loan_book.loan_stress_results(*inputs), out + "/loan_stress_results")
    write_parquet(loan_book.loan_stress_summary(spark.read.parquet(out + "/loan_stress_results")), out + "/loan_stress_summary")
    summary = spark.read.parquet(out + "/loan_stress_summary")
    write_csv(summary, out + "/loan_stress_summary_csv")
    return summary


def arrears_aging(spark: SparkSession, root: str) -> DataFrame:
    """Loans in arrears and amounts overdue at every month end, by age."""
    return loan_book.arrears_aging(table(spark, root, "repayments"))


def pd_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Compare base PD at each quarter start with the defaults of the following year."""
    return loan_book.pd_backtest(table(spark, root, "applications"), table(spark, root, "repayments"))


def loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How large portfolio losses can get under each scenario: mean, spread, median and high quantiles."""
    return distribution.loss_distribution(results(spark, root))


def loss_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss from the scenario down to housing, with all subtotals in one table."""
    return reports.loss_rollup(results(spark, root))


def payment_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Settle each borrower's installments oldest first from all of that borrower's payments."""
    return payments.payment_waterfall(table(spark, root, "repayments"))


def origination_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Loans with what was known of their borrowers when they started, and how they turned out."""
    return timelines.origination_training_set(table(spark, root, "loans"), table(spark, root, "repayments"))


def peak_open_loans(spark: SparkSession, root: str) -> DataFrame:
    """How many loans, and how much principal, each borrower had open at the peak."""
    return timelines.peak_open_loans(table(spark, root, "loans"), table(spark, root, "loan_principals"))


def time_to_default_curves(spark: SparkSession, root: str) -> DataFrame:
    """Survival curves of loans per risk segment; loans that end undefaulted count while they last."""
    return survival.time_to_default_curves(table(spark, root, "applications"), table(spark, root, "repayments"))


def monotone_attribute_bins(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of age, credit amount and duration that tell good credits from bad ones best."""
    return binning.monotone_bins(table(spark, root, "applications"))


def recovered_loan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Loans behind the ledger records that were delivered without a loan id."""
    return matching.recovered_loan_ids(table(spark, root, "loans"), table(spark, root, "repayments"))


def loan_staging(spark: SparkSession, root: str) -> DataFrame:
    """Expected credit loss per scenario and impairment stage at the reporting date."""
    inputs = (table(spark, root, name) for name in ("applications", "loans", "loan_principals", "repayments", "scenarios"))
    return loan_book.loan_staging(loan_book.loan_stress_results(*inputs), table(spark, root, "repayments"))


def lgd_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Compare assumed loss given default with what defaulted loans failed to pay back."""
    return loan_book.lgd_backtest(table(spark, root, "applications"), table(spark, root, "repayments"))


def prepayment_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of loans that were paid off ahead of schedule, by month of their start."""
    return loan_book.prepayment_rates(table(spark, root, "loans"), table(spark, root, "loan_payoffs"))
