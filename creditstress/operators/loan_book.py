"""Stress, arrears and backtests on single loans and over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.functions.ledger import loan_key
from creditstress.functions.numeric import exact_avg, exact_sum, r2, r4
from creditstress.operators.features import application_features, attach_history, customer_credit_features, score
from creditstress.operators.history import with_history_ratios
from creditstress.operators.ledger import latest_records
from creditstress.operators.payments import latest_values
from creditstress.operators.stress import apply_stress, expand_scenarios

FIRST_MONTH, LAST_MONTH = dt.date(2021, 1, 31), dt.date(2026, 12, 31)
# First days of the quarters at which base PDs are tested.
CUTOFFS = tuple(dt.date(2022 + i // 4, 1 + 3 * (i % 4), 1) for i in range(12))


def borrower_scores(applications: DataFrame, borrowers: DataFrame, repayments: DataFrame) -> DataFrame:
    """The greatest base PD and LGD among the applications of each borrower.

    Those of ``borrowers`` (customer_id) without an application are scored as
    applicants of whom nothing is known but their repayments.
    """
    unknown = borrowers.select("customer_id").distinct().join(applications, "customer_id", "left_anti")
    applicants = applications.unionByName(unknown, allowMissingColumns=True)
    return customer_credit_features(applicants, repayments).groupBy("customer_id").agg(
        F.max("base_pd").alias("base_pd"), F.max("lgd").alias("lgd")
    )


def loan_stress_results(
    applications: DataFrame, loans: DataFrame, principals: DataFrame, repayments: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Every loan under every scenario, with the amount lent as its exposure and the scores of its borrower."""
    book = loans.select("customer_id", "loan_index").distinct()
    borrowers = borrower_scores(applications, book, repayments)
    lent = principals.groupBy("customer_id", "loan_index").agg(F.max("principal").alias("ead"))
    scored = book.join(lent, ["customer_id", "loan_index"], "left").join(borrowers, "customer_id", "left")
    return apply_stress(expand_scenarios(scored.withColumn("risk_segment", scoring.risk_segment()), scenarios))


def loan_stress_summary(results: DataFrame) -> DataFrame:
    """Loans, exposure and expected loss per scenario and risk segment."""
    loss = exact_sum("expected_loss", 2)
    return results.groupBy("scenario_name", "risk_segment").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("ead").isNull()).alias("loans_without_principal"),
        F.sum("ead").cast("long").alias("total_exposure"),
        r2(loss).alias("total_expected_loss"),
        r4(F.try_divide(loss, F.sum("ead").cast("double"))).alias("expected_loss_rate"),
    )


def arrears_aging(repayments: DataFrame) -> DataFrame:
    """Loans in arrears and amounts overdue at every month end, by age of the oldest unpaid installment.

    Only installments that are open at a month end are repeated for it, so the
    many that are paid in time add nothing.
    """
    due = latest_records(repayments.select("repayment_id", "received_at", "customer_id", "loan_id", "due_date", "paid_date",
                                           "scheduled_amount", "paid_amount")).where(
        F.col("loan_id").isNotNull() & F.col("due_date").isNotNull() & F.col("scheduled_amount").isNotNull()
    )
    # Once paid in full, an installment is open no more.
    settled = F.when(F.col("scheduled_amount") <= F.col("paid_amount"), F.col("paid_date"))
    last = F.least(F.lit(LAST_MONTH), F.coalesce(settled, F.lit(LAST_MONTH)))
    first = F.greatest(F.trunc(F.lit(FIRST_MONTH), "month"), F.trunc("due_date", "month"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    at = due.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month"))
    paid = F.when(F.col("paid_date") <= F.col("month_end"), F.col("paid_amount")).otherwise(0)
    overdue = at.withColumn("open", F.col("scheduled_amount") - paid).where("due_date < month_end and open > 0")
    by_loan = overdue.groupBy("month_end", "customer_id", "loan_id").agg(F.min("due_date").alias("oldest"), F.sum("open").alias("open"))
    days = F.datediff("month_end", "oldest")
    bucket = F.when(days <= 15, "1-15").when(days <= 59, "16-59").when(days <= 89, "60-89").otherwise("90+")
    return by_loan.groupBy("month_end", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("open").cast("long").alias("overdue_amount")
    )


def pd_backtest(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Base PD as it was known at each quarter start, next to the defaults of the year after.

    The ledger is summed once per borrower and quarter, of arrival for what was
    known and of due date for what came. Only these sums are repeated for the
    quarters that they count in.
    """
    dates = F.array(*[F.lit(day) for day in CUTOFFS])
    arrived = repayments.withColumn("after", F.aggregate(
        dates, F.lit(0), lambda count, day: count + (F.unix_micros("received_at") >= F.unix_date(day) * F.lit(86_400_000_000)).cast("int")))
    sums = arrived.groupBy("customer_id", "after").agg(
        F.count(F.lit(1)).alias("total_installments"), F.sum("is_late_payment").alias("late_payment_count"),
        F.sum("is_default_event").alias("default_event_count"), F.sum("days_past_due").alias("_days"), F.count("days_past_due").alias("_delays"),
        F.max("days_past_due").alias("max_days_past_due"), F.sum("scheduled_amount").alias("total_scheduled_amount"),
        F.sum("paid_amount").alias("total_paid_amount"),
    )
    # Rows that arrived after n quarter starts are known at all later ones.
    known = sums.where(F.col("after") < len(CUTOFFS)).withColumn("cutoff_date", F.explode(F.slice(dates, F.col("after") + 1, len(CUTOFFS))))
    added = [c for c in sums.columns if c not in ("customer_id", "after", "max_days_past_due")]
    history = known.groupBy("customer_id", "cutoff_date").agg(F.max("max_days_past_due").alias("max_days_past_due"), *[F.sum(c).alias(c) for c in added])
    history = with_history_ratios(history.withColumn("avg_days_past_due", F.try_divide("_days", "_delays")))
    came = repayments.where(F.col("due_date").isNotNull()).groupBy("customer_id", F.trunc("due_date", "quarter").alias("quarter")).agg(
        F.max("is_default_event").alias("defaulted")
    )
    year = F.filter(dates, lambda day: (day <= F.col("quarter")) & (F.col("quarter") < F.add_months(day, 12)))
    outcomes = came.withColumn("cutoff_date", F.explode(year)).groupBy("customer_id", "cutoff_date").agg(F.max("defaulted").alias("defaulted"))
    rows = application_features(applications).join(outcomes, "customer_id")
    scored = score(attach_history(rows, history, on=["customer_id", "cutoff_date"]))
    defaults = F.count_if(F.col("defaulted") == 1)
    return scored.groupBy("cutoff_date", "risk_segment").agg(
        F.count(F.lit(1)).alias("borrower_rows"),
        exact_avg("base_pd", 4).alias("mean_base_pd"),
        defaults.alias("default_count"),
        (defaults / F.count(F.lit(1))).alias("default_rate"),
    )


def loan_arrears(repayments: DataFrame, day: dt.date) -> DataFrame:
    """Loans with something overdue at the end of ``day``, and how many days its oldest unpaid installment is."""
    records = latest_values(repayments.select("repayment_id", "received_at", "customer_id", "loan_id", "due_date", "paid_date", "scheduled_amount", "paid_amount"))
    paid = F.when(F.col("paid_date") <= F.lit(day), F.col("paid_amount")).otherwise(0)
    overdue = records.where(F.col("loan_id").isNotNull() & (F.col("due_date") < F.lit(day)) & (F.col("scheduled_amount") > paid))
    return overdue.groupBy("customer_id", "loan_id").agg(F.datediff(F.lit(day), F.min("due_date")).alias("days_overdue"))


def loan_staging(results: DataFrame, repayments: DataFrame, day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Credit loss per scenario and impairment stage; ``results`` as from ``loan_stress_results``.

    Loans 90 days or more overdue on ``day`` have defaulted: their loss is what
    can't be recovered, however likely a default seemed. From 60 days on they are
    significantly worse; all others perform.
    """
    age = F.col("days_overdue")
    stage = F.when(age >= 90, "defaulted").when(age >= 60, "significantly worse").otherwise("performing")
    staged = results.withColumn("loan_id", loan_key()).join(loan_arrears(repayments, day), ["customer_id", "loan_id"], "left").withColumn("stage", stage)
    losses = staged.withColumn("credit_loss", F.when(F.col("stage") == "defaulted", r2(F.col("stressed_lgd") * F.col("ead"))).otherwise(F.col("expected_loss")))
    loss = exact_sum("credit_loss", 2)
    return losses.groupBy("scenario_name", "stage").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("ead").cast("long").alias("total_exposure"),
        r2(loss).alias("expected_credit_loss"),
        r4(F.try_divide(loss, F.sum("ead").cast("double"))).alias("coverage_ratio"),
    )


def lgd_backtest(applications: DataFrame, repayments: DataFrame, unknown_lgd: float = 0.45) -> DataFrame:
    """Assumed loss given default next to what defaulted loans failed to pay back, by year of default.

    A loan's exposure is what was due from its first default on. Borrowers without an
    application count with ``unknown_lgd``.
    """
    columns = ("repayment_id", "received_at", "customer_id", "loan_id", "due_date", "scheduled_amount", "paid_amount", "is_default_event")
    due = latest_values(repayments.select(*columns)).where(
        F.col("loan_id").isNotNull() & F.col("due_date").isNotNull() & F.col("scheduled_amount").isNotNull()
    )
    # Summed per due date first, the window over a loan sees few rows.
    days = due.groupBy("customer_id", "loan_id", "due_date").agg(
        F.max("is_default_event").alias("defaulted"), F.sum("scheduled_amount").alias("owed"), F.sum("paid_amount").alias("paid")
    )
    first = F.min(F.when(F.col("defaulted") == 1, F.col("due_date"))).over(Window.partitionBy("customer_id", "loan_id"))
    after = days.withColumn("default_date", first).where(F.col("due_date") >= F.col("default_date"))
    loans = after.groupBy("customer_id", "loan_id", "default_date").agg(F.sum("owed").alias("owed"), F.sum("paid").alias("paid"))
    assumed = applications.groupBy("customer_id").agg(F.max(scoring.lgd("Housing")).alias("assumed_lgd"))
    joined = loans.join(assumed, "customer_id", "left").withColumn("assumed_lgd", F.coalesce("assumed_lgd", F.lit(unknown_lgd)))
    return joined.groupBy(F.year("default_date").alias("default_year"), "assumed_lgd").agg(
        F.count(F.lit(1)).alias("defaulted_loans"),
        F.sum("owed").alias("exposure_at_default"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("recovered_amount"),
    ).withColumn("realised_lgd", 1 - F.try_divide(F.col("recovered_amount"), F.col("exposure_at_default")))


def prepayment_rates(loans: DataFrame, payoffs: DataFrame) -> DataFrame:
    """Share of the loans started in each month that were paid off between their start and their last due date.

    A loan whose row was corrected counts once for each version of its terms.
    """
    keys = ["customer_id", "loan_index"]
    book = loans.where(F.col("start_date").isNotNull() & (F.col("installments") >= 1)).distinct()
    dates = payoffs.where(F.col("payoff_date").isNotNull()).groupBy(*keys).agg(F.collect_set("payoff_date").alias("payoffs"))
    last = F.date_add("start_date", F.col("installments") * 30)
    early = F.exists("payoffs", lambda day: (day >= F.col("start_date")) & (day < last))
    prepaid = F.count_if(early)
    return book.join(dates, keys, "left").groupBy(F.trunc("start_date", "month").alias("start_month")).agg(
        F.count(F.lit(1)).alias("loan_count"), prepaid.alias("prepaid_count"), (prepaid / F.count(F.lit(1))).alias("prepayment_rate")
    )
