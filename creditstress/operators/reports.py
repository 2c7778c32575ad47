"""Reports over stress results.

All grouped reports are one summary (``summarize``) with named measures:

* ``rows``      -- row count (borrower rows, not distinct borrowers)
* ``exposure``  -- sum of EAD (a long)
* ``mean_pd``   -- mean of non-null stressed PD, rounded to 4 places
* ``mean_lgd``  -- mean of non-null stressed LGD, rounded to 4 places
* ``loss``      -- sum of non-null expected loss, rounded to 2 places
* ``rate``      -- loss / exposure, rounded to 4 places; null for zero exposure
* ``max_loss``  -- largest expected loss, rounded to 2 places

Sums of PD, LGD and loss are exact integer sums of the already-rounded row
values (in units of 10**-4 or cents), so a report never changes with the
number of partitions and the aggregation stays on Spark's fast hash path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditstress.functions.numeric import exact_sum, r2, r4, scaled, unscaled
from creditstress.policy import DEFAULT_REPORTS, ReportPolicy


def _measure_aggs() -> dict[str, Column]:
    return {
        "_rows": F.count(F.lit(1)),
        "_exposure": F.sum("ead").cast("long"),
        "_pd_sum": F.sum(scaled("stressed_pd", 4)),
        "_pd_n": F.count("stressed_pd"),
        "_lgd_sum": F.sum(scaled("stressed_lgd", 4)),
        "_lgd_n": F.count("stressed_lgd"),
        "_loss": F.sum(scaled("expected_loss", 2)),
        "_max_loss": F.max("expected_loss"),
    }


def _measure_exprs() -> dict[str, Column]:
    loss = unscaled("_loss", 2)
    return {
        "rows": F.col("_rows"),
        "exposure": F.col("_exposure"),
        "mean_pd": r4(F.try_divide(unscaled("_pd_sum", 4), F.col("_pd_n").cast("double"))),
        "mean_lgd": r4(F.try_divide(unscaled("_lgd_sum", 4), F.col("_lgd_n").cast("double"))),
        "loss": r2(loss),
        "rate": r4(F.try_divide(loss, F.col("_exposure").cast("double"))),
        "max_loss": r2(F.col("_max_loss")),
    }


CUBE_KEYS = ("scenario_name", "risk_segment", "risk_action")


def summary_cube(results: DataFrame, keys: tuple[str, ...] = CUBE_KEYS) -> DataFrame:
    """Additive partial measures by scenario, segment and action.

    Every report measure is a sum, count or maximum, so any report grouped by a
    subset of these keys can be rolled up from this small table instead of
    scanning the results again. Pass it to the report functions in place of
    the results.
    """
    return results.groupBy(*keys).agg(*[expr.alias(name) for name, expr in _measure_aggs().items()])


def _is_cube(df: DataFrame) -> bool:
    return "_rows" in df.columns


def _roll_up(cube: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("_rows", "_exposure", "_pd_sum", "_pd_n", "_lgd_sum", "_lgd_n", "_loss")]
    return cube.groupBy(*keys).agg(*sums, F.max("_max_loss").alias("_max_loss"))


def summarize(results: DataFrame, keys: list[str], columns: list[tuple[str, str]]) -> DataFrame:
    """Group ``results`` (or a ``summary_cube`` of them) by ``keys`` and output
    ``(alias, measure)`` columns in order.

    Only the aggregates the chosen measures need survive column pruning.
    """
    if _is_cube(results):
        grouped = _roll_up(results, keys)
    else:
        grouped = results.groupBy(*keys).agg(*[expr.alias(name) for name, expr in _measure_aggs().items()])
    exprs = _measure_exprs()
    return grouped.select(*keys, *[exprs[measure].alias(alias) for alias, measure in columns])


def portfolio_stress_summary(results: DataFrame) -> DataFrame:
    """By scenario and risk segment; scenario ascending, then loss descending."""
    out = summarize(
        results,
        ["scenario_name", "risk_segment"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("avg_stressed_pd", "mean_pd"),
            ("avg_stressed_lgd", "mean_lgd"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )
    return out.orderBy(F.asc("scenario_name"), F.desc_nulls_last("total_expected_loss"), F.asc("risk_segment"))


def scenario_comparison(results: DataFrame) -> DataFrame:
    """By scenario; largest loss first."""
    out = summarize(
        results,
        ["scenario_name"],
        [
            ("total_customers", "rows"),
            ("total_ead", "exposure"),
            ("total_expected_loss", "loss"),
            ("average_pd", "mean_pd"),
            ("average_lgd", "mean_lgd"),
        ],
    )
    return out.orderBy(F.desc_nulls_last("total_expected_loss"), F.asc("scenario_name"))


def risk_action_summary(results: DataFrame) -> DataFrame:
    """By scenario and risk action; scenario ascending, then loss descending."""
    out = summarize(
        results, ["scenario_name", "risk_action"], [("customer_count", "rows"), ("expected_loss", "loss")]
    )
    return out.orderBy(F.asc("scenario_name"), F.desc_nulls_last("expected_loss"), F.asc("risk_action"))


def vw_portfolio_risk_summary(results: DataFrame) -> DataFrame:
    """Portfolio totals per scenario (reporting view)."""
    return summarize(
        results,
        ["scenario_name"],
        [
            ("total_customers", "rows"),
            ("total_exposure", "exposure"),
            ("average_probability_of_default", "mean_pd"),
            ("average_loss_given_default", "mean_lgd"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )


def vw_risk_segment_summary(results: DataFrame) -> DataFrame:
    """Totals per scenario and risk segment (reporting view)."""
    return summarize(
        results,
        ["scenario_name", "risk_segment"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("average_stressed_pd", "mean_pd"),
            ("average_stressed_lgd", "mean_lgd"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )


def vw_scenario_comparison(results: DataFrame) -> DataFrame:
    """Scenario comparison with the largest single borrower loss (reporting view)."""
    return summarize(
        results,
        ["scenario_name"],
        [
            ("total_customers", "rows"),
            ("total_ead", "exposure"),
            ("total_expected_loss", "loss"),
            ("average_pd", "mean_pd"),
            ("average_lgd", "mean_lgd"),
            ("max_customer_expected_loss", "max_loss"),
        ],
    )


def vw_risk_action_summary(results: DataFrame) -> DataFrame:
    """Rows, exposure and loss per scenario and risk action (reporting view)."""
    return summarize(
        results,
        ["scenario_name", "risk_action"],
        [("customer_count", "rows"), ("total_exposure", "exposure"), ("total_expected_loss", "loss")],
    )


def loss_by_scenario(results: DataFrame) -> DataFrame:
    """Loss and loss rate per scenario; largest loss first."""
    out = summarize(
        results,
        ["scenario_name"],
        [
            ("total_customers", "rows"),
            ("total_exposure", "exposure"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )
    return out.orderBy(F.desc_nulls_last("total_expected_loss"), F.asc("scenario_name"))


def loss_by_segment(results: DataFrame) -> DataFrame:
    """Loss with average PD and LGD per scenario and segment."""
    out = summarize(
        results,
        ["scenario_name", "risk_segment"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("avg_pd", "mean_pd"),
            ("avg_lgd", "mean_lgd"),
            ("total_expected_loss", "loss"),
        ],
    )
    return out.orderBy(F.asc("scenario_name"), F.desc_nulls_last("total_expected_loss"), F.asc("risk_segment"))


def loss_by_purpose(results: DataFrame) -> DataFrame:
    """Loss, exposure and rate per scenario and raw loan purpose code."""
    return summarize(
        results,
        ["scenario_name", "loan_purpose"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )


def loss_by_housing(results: DataFrame) -> DataFrame:
    """Loss and mean stressed LGD per scenario and housing value exactly as stored."""
    return summarize(
        results,
        ["scenario_name", "housing"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("avg_stressed_lgd", "mean_lgd"),
            ("total_expected_loss", "loss"),
        ],
    )


# Loan term bands in months: (label, upper bound inclusive); longer terms are "over 36".
DURATION_BANDS = (("up to 12", 12), ("13-24", 24), ("25-36", 36))


def duration_band(months: str = "duration_months") -> Column:
    """Term band of a loan; a null term is its own band ("unknown")."""
    expr = F.when(F.col(months).isNull(), F.lit("unknown"))
    for label, upper in DURATION_BANDS:
        expr = expr.when(F.col(months) <= upper, F.lit(label))
    return expr.otherwise(F.lit("over 36"))


def loss_by_duration_band(results: DataFrame) -> DataFrame:
    """Loss, exposure and loss rate per scenario and loan term band."""
    return summarize(
        results.withColumn("duration_band", duration_band()),
        ["scenario_name", "duration_band"],
        [
            ("customer_count", "rows"),
            ("total_exposure", "exposure"),
            ("total_expected_loss", "loss"),
            ("expected_loss_rate", "rate"),
        ],
    )


TOP_RISK_COLUMNS = (
    "customer_id",
    "scenario_name",
    "risk_segment",
    "credit_amount",
    "stressed_pd",
    "stressed_lgd",
    "ead",
    "expected_loss",
    "risk_action",
)


def scenario_filter(results: DataFrame, scenario_name: str = DEFAULT_REPORTS.focus_scenario) -> DataFrame:
    """Rows of one scenario, matched exactly (case and spaces matter)."""
    return results.where(F.col("scenario_name") == F.lit(scenario_name))


def _loss_order() -> list[Column]:
    return [F.desc_nulls_last("expected_loss"), F.asc("customer_id")]


def top_risk_customers(results: DataFrame, policy: ReportPolicy = DEFAULT_REPORTS) -> DataFrame:
    """The ``top_k`` largest losses in the focus scenario, ties by customer id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge,
    never as a full sort.
    """
    focus = scenario_filter(results, policy.focus_scenario)
    return focus.orderBy(*_loss_order()).limit(policy.top_k).select(*TOP_RISK_COLUMNS)


def top_severe_customers(results: DataFrame, policy: ReportPolicy = DEFAULT_REPORTS) -> DataFrame:
    """The top list in the SQL query layout, without the scenario column."""
    return top_risk_customers(results, policy).select(
        "customer_id",
        "credit_amount",
        "risk_segment",
        "stressed_pd",
        "stressed_lgd",
        "ead",
        "expected_loss",
        "risk_action",
    )


def vw_severe_stress_top_exposure(results: DataFrame, policy: ReportPolicy = DEFAULT_REPORTS) -> DataFrame:
    """Every focus-scenario row, largest loss first, no row limit (a range-partitioned sort)."""
    return scenario_filter(results, policy.focus_scenario).orderBy(*_loss_order()).select(
        "customer_id",
        "scenario_name",
        "risk_segment",
        "credit_amount",
        "ead",
        "stressed_pd",
        "stressed_lgd",
        "expected_loss",
        "risk_action",
    )


HIGH_RISK_COLUMNS = (
    "customer_id",
    "scenario_name",
    "age",
    "loan_purpose",
    "housing",
    "job_type",
    "risk_label",
    "risk_segment",
    "credit_amount",
    "ead",
    "base_pd",
    "stressed_pd",
    "stressed_lgd",
    "expected_loss",
    "risk_action",
    "late_payment_count",
    "default_event_count",
    "avg_days_past_due",
    "max_days_past_due",
    "late_payment_ratio",
    "repayment_completion_ratio",
)


def vw_high_risk_customers(results: DataFrame, policy: ReportPolicy = DEFAULT_REPORTS) -> DataFrame:
    """Rows in any scenario whose action is on the watch list; the segment is not consulted."""
    return results.where(F.col("risk_action").isin(*policy.action_watchlist)).select(*HIGH_RISK_COLUMNS)


def stress_totals_reconciliation(results: DataFrame) -> DataFrame:
    """Per scenario: do segment and action subtotals add up to the scenario total?

    Segment and action subtotals are computed with grouping sets in one pass
    over the results, then rolled up per scenario. Losses agree when within
    0.01 per group; exposures must be equal. Null sums count as 0.
    """
    sub = results.groupBy("scenario_name", "risk_segment", "risk_action").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("ead").cast("long").alias("_ead"),
        F.sum(scaled("expected_loss", 2)).alias("_loss"),
    )
    seg = sub.groupBy("scenario_name", "risk_segment").agg(
        F.sum("_ead").alias("_ead"), F.sum("_loss").alias("_loss")
    )
    act = sub.groupBy("scenario_name", "risk_action").agg(
        F.sum("_ead").alias("_ead"), F.sum("_loss").alias("_loss")
    )

    def roll(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("scenario_name").agg(
            F.sum(F.coalesce(F.col("_loss"), F.lit(0))).alias(f"{prefix}_loss"),
            F.sum(F.coalesce("_ead", F.lit(0))).cast("long").alias(f"{prefix}_exposure"),
            F.count(F.lit(1)).alias(f"{prefix}_groups"),
        )

    total = sub.groupBy("scenario_name").agg(
        F.coalesce(F.sum("_loss"), F.lit(0)).alias("total_loss"),
        F.coalesce(F.sum("_ead"), F.lit(0)).cast("long").alias("total_exposure"),
    )
    out = total.join(roll(seg, "segment"), "scenario_name").join(roll(act, "action"), "scenario_name")
    tl = r2(unscaled("total_loss", 2))
    sl = r2(unscaled("segment_loss", 2))
    al = r2(unscaled("action_loss", 2))
    balanced = (
        (F.abs(tl - sl) <= 0.01 * F.col("segment_groups") + 1e-9)
        & (F.abs(tl - al) <= 0.01 * F.col("action_groups") + 1e-9)
        & (F.col("total_exposure") == F.col("segment_exposure"))
        & (F.col("total_exposure") == F.col("action_exposure"))
    )
    return out.select(
        "scenario_name",
        tl.alias("total_expected_loss"),
        sl.alias("segment_loss_sum"),
        al.alias("action_loss_sum"),
        "total_exposure",
        F.col("segment_exposure").alias("segment_exposure_sum"),
        F.col("action_exposure").alias("action_exposure_sum"),
        balanced.alias("balanced"),
    )


DRILL_DOWN = ("scenario_name", "risk_segment", "loan_purpose", "housing")


def loss_rollup(results: DataFrame) -> DataFrame:
    """Loss totals at every level of a drill-down from scenario to risk segment, loan purpose and housing.

    ``level`` says how many of these columns a row is grouped by. It tells a
    subtotal from a group whose purpose or housing is null.
    """
    loss = exact_sum("expected_loss", 2)
    grouped = results.rollup(*DRILL_DOWN).agg(
        # Each column that is rolled up sets a bit.
        (len(DRILL_DOWN) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("ead").cast("long").alias("total_exposure"),
        F.round(loss, 2).alias("total_expected_loss"),
        F.round(F.try_divide(loss, F.sum("ead").cast("double")), 4).alias("expected_loss_rate"),
    )
    return grouped.where("level > 0").select("level", *DRILL_DOWN, "customer_count", "total_exposure", "total_expected_loss", "expected_loss_rate")
