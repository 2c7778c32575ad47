"""Loan book and repayment ledger operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions import ledger as L
from creditstress.llm.common import stored
from creditstress.operators.keys import running_total
from creditstress.policy import DEFAULT_DELINQUENCY, DelinquencyPolicy
from creditstress.schemas import REPAYMENTS

LEDGER_COLUMNS = tuple(f.name for f in REPAYMENTS.fields)


def schedule_rows(loans: DataFrame) -> DataFrame:
    """Expand each loan into installments 1..n (no id).

    A null or non-positive count gives no rows (``sequence(1, 0)`` would count
    down, so it is filtered first). Due dates fall every 30 days after the start.
    """
    valid = loans.where(F.col("installments") >= 1)
    expanded = valid.select(
        "customer_id",
        "loan_index",
        "start_date",
        F.explode(F.sequence(F.lit(1), F.col("installments"))).alias("installment_no"),
    )
    return expanded.select(
        "customer_id",
        L.loan_key("customer_id", "loan_index").alias("loan_id"),
        "loan_index",
        F.col("installment_no").cast("int").alias("installment_no"),
        F.date_add("start_date", F.col("installment_no") * 30).alias("due_date"),
    )


def installment_schedule(loans: DataFrame) -> DataFrame:
    """Installments of every loan with consecutive ``repayment_id`` in
    (customer, loan index, installment) order.

    Only loans are sorted and numbered: each learns how many installments come
    before its own, and then expands into numbered rows where it lies. Repeated
    loan keys take turns installment by installment, ordered by due date, so ids
    are reproducible.
    """
    keys = ["customer_id", "loan_index"]
    # Versions of one loan key are numbered together: they share their installment numbers.
    versions = loans.where(F.col("installments") >= 1).groupBy(*keys, "start_date", "installments").agg(F.count(F.lit(1)).alias("times"))
    counted = versions.groupBy(*keys).agg(
        F.sum(F.col("installments") * F.col("times")).alias("amount"),
        F.sort_array(F.collect_list(F.struct("start_date", "installments", "times"))).alias("versions"),
    )
    placed = running_total(counted, keys, "amount", "before")
    own = placed.select(*keys, "before", "versions", F.posexplode("versions").alias("place", "own"))
    copies = own.select("*", F.explode(F.sequence(F.lit(0), F.col("own.times") - 1)).alias("copy"))
    rows = copies.select("*", F.explode(F.sequence(F.lit(1), F.col("own.installments"))).alias("installment_no"))

    def earlier(version: Column, at: Column) -> Column:
        """Installments of a version before this row: those with lower numbers, and this number's if the version is earlier."""
        upto = F.when(at < F.col("place"), F.col("installment_no")).otherwise(F.col("installment_no") - 1)
        return F.least(version["installments"], upto) * version["times"]

    others = F.aggregate(F.transform("versions", earlier), F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.select(
        (F.col("before") + others + F.col("copy") + 1).cast("long").alias("repayment_id"),
        "customer_id",
        L.loan_key("customer_id", "loan_index").alias("loan_id"),
        F.col("installment_no").cast("int").alias("installment_no"),
        F.date_add("own.start_date", F.col("installment_no") * 30).alias("due_date"),
    )


def missing_installments(loans: DataFrame, repayments: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Distinct scheduled installments with no ledger row of the same loan id and number.

    An anti join on (loan_id, installment_no); null loan ids match nothing.
    Repeated loan rows are reduced to the longest before they are expanded:
    the installments of a shorter one with the same start are among its own.
    Repeated deliveries are reduced inside each map task, so they never pile up
    on one join key.

    ``places`` limits the answer to installments with these ``customer_id`` and
    ``installment_no``. Loan ids begin with their borrower's key, so the ledger is
    limited to the same borrowers before it is moved, whatever ``customer_id`` its rows have.
    """
    longest = loans.groupBy("customer_id", "loan_index", "start_date").agg(F.max("installments").alias("installments"))
    sched = schedule_rows(longest).select("customer_id", "loan_id", "installment_no", "due_date")
    seen = repayments.select("loan_id", "installment_no").where(F.col("loan_id").isNotNull()).distinct()
    if places is not None:
        sched = sched.join(places, ["customer_id", "installment_no"], "left_semi")
        wanted = places.select(L.loan_key_prefix().alias("_borrower"), F.col("installment_no").alias("_number"))
        borrower = F.concat(F.substring_index("loan_id", "_", 1), F.lit("_"))
        seen = seen.join(wanted, (borrower == F.col("_borrower")) & (F.col("installment_no") == F.col("_number")), "left_semi")
    return sched.join(seen, ["loan_id", "installment_no"], "left_anti").select(
        "customer_id", "loan_id", "installment_no", "due_date"
    )


def latest_records(repayments: DataFrame) -> DataFrame:
    """The current version of each repayment record: the row with the latest ``received_at``.

    Ties on ``received_at`` are broken by the other columns so the choice is
    deterministic. ``row_number() == 1`` lets Spark keep only the first row per
    key inside each map task before the shuffle (window group limit).
    """
    others = [c for c in repayments.columns if c not in ("repayment_id", "received_at")]
    w = Window.partitionBy("repayment_id").orderBy(
        F.desc_nulls_last("received_at"), *[F.asc_nulls_first(c) for c in others]
    )
    return repayments.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def duplicate_repayment_ids(repayments: DataFrame) -> DataFrame:
    """Repayment ids delivered more than once, with copies, distinct versions and arrival span.

    Rows are placed by id once; both the distinct versions and the ids are then
    counted where they lie.
    """
    versions = repayments.repartition("repayment_id").groupBy(*repayments.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("repayment_id").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_id.where(F.col("row_count") > 1)


def recompute_delinquency(repayments: DataFrame, policy: DelinquencyPolicy = DEFAULT_DELINQUENCY) -> DataFrame:
    """Derived delay and flags of every ledger row, as ``derived_*`` columns."""
    dpd = L.days_past_due("due_date", "paid_date")
    return repayments.withColumn("derived_days_past_due", dpd).withColumns(
        {
            "derived_is_late_payment": L.late_flag("derived_days_past_due", policy),
            "derived_is_default_event": L.default_flag("derived_days_past_due", "paid_amount", policy),
        }
    )


def delinquency_recompute(repayments: DataFrame, policy: DelinquencyPolicy = DEFAULT_DELINQUENCY) -> DataFrame:
    """Every ledger row with its delay and flags recomputed from dates and amounts."""
    derived = recompute_delinquency(repayments, policy)
    replaced = {
        "days_past_due": F.col("derived_days_past_due"),
        "is_late_payment": F.col("derived_is_late_payment"),
        "is_default_event": F.col("derived_is_default_event"),
    }
    return derived.select(*[replaced.get(c, F.col(c)).alias(c) for c in repayments.columns])


def dpd_consistency_check(repayments: DataFrame, policy: DelinquencyPolicy = DEFAULT_DELINQUENCY) -> DataFrame:
    """Ledger rows whose recorded delay or flags disagree with the derived ones (null-safe)."""
    derived = recompute_delinquency(repayments, policy)
    differs = (
        ~F.col("days_past_due").eqNullSafe(F.col("derived_days_past_due"))
        | ~F.col("is_late_payment").eqNullSafe(F.col("derived_is_late_payment"))
        | ~F.col("is_default_event").eqNullSafe(F.col("derived_is_default_event"))
    )
    return derived.where(differs).select(
        "repayment_id",
        "customer_id",
        "due_date",
        "paid_date",
        "paid_amount",
        "days_past_due",
        "derived_days_past_due",
        "is_late_payment",
        "derived_is_late_payment",
        "is_default_event",
        "derived_is_default_event",
    )


def orphan_repayments(repayments: DataFrame, applications: DataFrame) -> DataFrame:
    """Ledger borrowers with no application, and what the feature join drops for them.

    Their ids are found first, so that only their own records are rolled up. The
    ids are stored: Spark then knows how many there are, and moves the ledger
    only if there are too many for a broadcast.
    """
    known = applications.select("customer_id").distinct()
    orphans = stored(repayments.select("customer_id").distinct().join(known, "customer_id", "left_anti"), "orphans")
    records = repayments.join(orphans.withColumnRenamed("customer_id", "_orphan"), F.col("customer_id").eqNullSafe(F.col("_orphan")))
    return records.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("repayment_rows"),
        F.count_distinct("loan_id").alias("loan_count"),
        F.sum("scheduled_amount").cast("long").alias("total_scheduled_amount"),
    )


def applicants_without_history(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """Application ids with no ledger rows, who therefore get the default clean history."""
    per_customer = applications.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("application_rows"),
        F.sum("CreditAmount").cast("long").alias("total_credit_amount"),
    )
    seen = repayments.select("customer_id").distinct()
    return per_customer.join(seen, "customer_id", "left_anti")


def delinquency_by_due_month(repayments: DataFrame) -> DataFrame:
    """Installments, late and default counts, rates and amounts per month of due date."""
    monthly = (
        repayments.where(F.col("due_date").isNotNull())
        .groupBy(F.trunc("due_date", "month").alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("installments"),
            F.sum("is_late_payment").cast("long").alias("late_count"),
            F.sum("is_default_event").cast("long").alias("default_count"),
            F.sum("scheduled_amount").cast("long").alias("scheduled_amount"),
            F.sum("paid_amount").cast("long").alias("paid_amount"),
        )
    )
    return monthly.select(
        "due_month",
        "installments",
        "late_count",
        "default_count",
        F.round(F.col("late_count") / F.col("installments"), 4).alias("late_rate"),
        F.round(F.col("default_count") / F.col("installments"), 4).alias("default_rate"),
        "scheduled_amount",
        "paid_amount",
    )


def utc_date(ts: str = "received_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals_by_month(repayments: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long ledger records take to land, per UTC month of arrival."""
    event = F.coalesce("paid_date", "due_date")
    lagged = repayments.where(event.isNotNull()).select(
        utc_date("received_at").alias("_received"), F.datediff(utc_date("received_at"), event).alias("_lag")
    )
    return lagged.groupBy(F.trunc("_received", "month").alias("received_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def loan_cohorts(loans: DataFrame) -> DataFrame:
    """One start month per loan id (the earliest start of repeated loan rows)."""
    keyed = loans.where(F.col("start_date").isNotNull()).select(
        L.loan_key("customer_id", "loan_index").alias("loan_id"), "start_date"
    )
    return keyed.groupBy("loan_id").agg(F.trunc(F.min("start_date"), "month").alias("cohort_month"))


def vintage_default_curves(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Late and default rates by loan start month (cohort) and months on book.

    Months on book is the installment number. The current version of each
    ledger record is used, so re-deliveries do not inflate the rates. Loans are
    rolled up to one row per loan id before the join, and the join key is the
    loan id, so a borrower with many loans does not skew it.
    """
    current = latest_records(repayments).where(F.col("loan_id").isNotNull())
    joined = current.join(loan_cohorts(loans), "loan_id")
    curves = joined.groupBy("cohort_month", F.col("installment_no").alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum("is_late_payment").cast("long").alias("late_count"),
        F.sum("is_default_event").cast("long").alias("default_count"),
    )
    return curves.select(
        "cohort_month",
        "months_on_book",
        "installments",
        "late_count",
        "default_count",
        F.round(F.col("late_count") / F.col("installments"), 4).alias("late_rate"),
        F.round(F.col("default_count") / F.col("installments"), 4).alias("default_rate"),
    )


# Days-past-due buckets, lowest first: (label, upper bound inclusive).
DPD_BUCKETS = (("current", 0), ("1-15", 15), ("16-30", 30), ("31-60", 60), ("61-90", 90))
OVER_BUCKET = "90+"
UNPAID_BUCKET = "unpaid"


def dpd_bucket(dpd: str = "days_past_due", paid_amount: str = "paid_amount"):
    """Delinquency bucket of a ledger row; nothing paid is its own bucket."""
    expr = F.when((F.col(paid_amount) == 0) | F.col(dpd).isNull(), F.lit(UNPAID_BUCKET))
    for label, upper in DPD_BUCKETS:
        expr = expr.when(F.col(dpd) <= upper, F.lit(label))
    return expr.otherwise(F.lit(OVER_BUCKET))


def delinquency_roll_rates(repayments: DataFrame) -> DataFrame:
    """How installments move between delinquency buckets from one installment to the next.

    Within each loan (current record versions, ordered by installment number),
    each installment is paired with the one numbered just before it; where that
    one never arrived there is no transition. ``roll_rate`` is the
    share of transitions out of ``from_bucket`` that land in ``to_bucket``.
    The window is partitioned by loan id, so each window holds one loan's
    installments, however many loans a borrower has.
    """
    current = latest_records(repayments).where(F.col("loan_id").isNotNull() & F.col("installment_no").isNotNull())
    w = Window.partitionBy("loan_id").orderBy("installment_no", "repayment_id")
    bucketed = current.select("loan_id", "installment_no", "repayment_id", dpd_bucket().alias("to_bucket"))
    before = F.when(F.lag("installment_no").over(w) == F.col("installment_no") - 1, F.lag("to_bucket").over(w))
    paired = bucketed.withColumn("from_bucket", before).where(F.col("from_bucket").isNotNull())
    counts = paired.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    totals = Window.partitionBy("from_bucket")
    return counts.select(
        "from_bucket",
        "to_bucket",
        "transitions",
        F.round(F.col("transitions") / F.sum("transitions").over(totals), 4).alias("roll_rate"),
    )


def cure_rates(repayments: DataFrame, delinquent_after_days: int = 30, on_time_days: int = 15) -> DataFrame:
    """Share of seriously late installments followed by an on-time one, per due month.

    An installment is seriously late when more than ``delinquent_after_days``
    days past due; it is cured when the next installment of the same loan (by
    installment number, current record versions) was paid with at most
    ``on_time_days`` of delay. Installments whose next one is not in the ledger
    are not counted. The window is per loan, so it never holds a whole borrower.
    """
    current = latest_records(repayments).where(F.col("loan_id").isNotNull() & F.col("installment_no").isNotNull())
    w = Window.partitionBy("loan_id").orderBy("installment_no", "repayment_id")
    paired = current.select(
        "due_date",
        "days_past_due",
        F.lead("days_past_due").over(w).alias("_next_dpd"),
        F.lead("paid_amount").over(w).alias("_next_paid"),
        (F.lead("installment_no").over(w) == F.col("installment_no") + 1).alias("_followed"),
    )
    late = paired.where((F.col("days_past_due") > delinquent_after_days) & F.col("_followed") & F.col("due_date").isNotNull())
    cured = (F.col("_next_dpd") <= on_time_days) & (F.col("_next_paid") > 0)
    monthly = late.groupBy(F.trunc("due_date", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("delinquent_installments"),
        F.count_if(cured).alias("cured_installments"),
    )
    return monthly.withColumn(
        "cure_rate", F.round(F.col("cured_installments") / F.col("delinquent_installments"), 4)
    )
