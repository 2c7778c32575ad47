"""Approximate statistics with mergeable sketches.

``percentile_approx`` and ``approx_count_distinct`` build per-partition
sketches that merge after the shuffle, so memory per group is bounded however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)
# Rank error of percentile_approx is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Size of the distinct-count sketches as a power of two: at 15 their relative
# standard error is about 0.5%, so three estimates stay within 2% together.
DISTINCT_LOG_SIZE = 15


def _quantile_cols(value: str, names: tuple[str, ...]):
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    return [F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)], q


def el_quantiles(results: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of non-null expected loss per scenario."""
    cols, q = _quantile_cols("expected_loss", ("p50_el", "p90_el", "p99_el"))
    grouped = results.groupBy("scenario_name").agg(q.alias("_q"), F.count("expected_loss").alias("_n"))
    return grouped.where(F.col("_n") > 0).select("scenario_name", *cols)


def dpd_quantiles(repayments: DataFrame) -> DataFrame:
    """Days-past-due percentiles per calendar year of due date."""
    cols, q = _quantile_cols("days_past_due", ("p50_days", "p90_days", "p99_days"))
    rows = repayments.where(F.col("due_date").isNotNull() & F.col("days_past_due").isNotNull())
    grouped = rows.groupBy(F.year("due_date").alias("due_year")).agg(q.alias("_q"))
    return grouped.select("due_year", *cols)


def distinct_ledger_counts(repayments: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct borrowers, loans and repayment records in the ledger.

    Each task keeps one sketch per column, and only the sketches are shuffled.
    With ``exact=True`` all distinct values are instead.
    """

    def estimate(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(DISTINCT_LOG_SIZE))), F.lit(0).cast("long"))

    count = F.count_distinct if exact else estimate
    return repayments.agg(
        count("customer_id").alias("borrowers"),
        count("loan_id").alias("loans"),
        count("repayment_id").alias("records"),
    )


def heavy_borrowers(repayments: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Borrowers holding at least ``report_share`` of ledger rows, with their row counts.

    The default threshold lies between the share that must be reported (1%)
    and the share that must not (0.5%). Counts are exact: the per-borrower
    count aggregates before the shuffle, and the ledger size is a scalar
    subquery, so no borrower's rows meet in one task.
    """
    total = repayments.select(F.count(F.lit(1))).scalar()
    counts = repayments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(report_share) * total)
