"""Alerts for installments that nobody pays, while ledger records stream in.

A missing payment is no event, so time has to raise the alert. Loans and payments
go through one stateful operator. Loans are dealt into groups by a hash, so that a call
handles many of them at once. Each group keeps the installments that are neither paid
nor alerted, and a timer for the earliest deadline among them. The watermark follows the
arrival of ledger records and sets the timers off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creditstress.operators.ledger import schedule_rows, utc_date
from creditstress.schemas import LOANS
from creditstress.streaming.ledger import landing_glob, ledger_stream, run_to_end
from creditstress.workspace import job_dir

ALERTS = "customer_id long, loan_id string, installment_no int, due_date date"
INSTALLMENT = ["customer_id", "loan_id", "installment_no"]
OPEN = "customers array<long>, loans array<string>, numbers array<int>, due_days array<int>"
#: Groups of loans. It can't change for a stream that has begun: its state is kept by group.
GROUPS = 4096
DAY_MS = 86_400_000


def loan_events(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Scheduled installments (with ``due_day``) and payments (with ``paid_day``, the UTC day of arrival), as days since 1970.

    All records of a day get the same event time, noon. With the watermark an hour
    behind, records of a day that is split over batches are never late, and a
    deadline at midnight is passed as soon as a record of the next day is in.
    """
    columns = ["customer_id", "loan_id", "installment_no", "due_day", "paid_day", "event_time"]
    none = F.lit(None).cast("int")
    # Loans come first and must not move the watermark.
    scheduled = schedule_rows(loans).where(F.col("due_date").isNotNull()).withColumns(
        {"due_day": F.unix_date("due_date"), "paid_day": none, "event_time": F.timestamp_seconds(F.lit(86_400))}
    )
    arrived = F.unix_date(utc_date("received_at"))
    pays = (F.col("paid_amount") > 0) & F.col("loan_id").isNotNull()
    records = ledger.withColumns({"due_day": none, "paid_day": F.when(pays, arrived), "event_time": F.timestamp_seconds(arrived.cast("long") * 86_400 + 43_200)})
    events = scheduled.select(*columns).unionByName(records.select(*columns)).withWatermark("event_time", "1 hour")
    # Unpaid records only tell how late it is. A condition without event_time would take them away before the watermark sees them.
    return events.where(F.col("due_day").isNotNull() | F.col("paid_day").isNotNull() | F.col("event_time").isNull())


def overdue_installments(events: DataFrame, days: int = 30) -> DataFrame:
    """One row per installment without any payment by the end of the day ``days`` after its due date."""

    columns = [*INSTALLMENT, "due_day"]

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * 4)))
        if not state.hasTimedOut:
            rows = pd.concat(list(batches))
            scheduled = rows.loc[rows.due_day.notna(), columns].astype({"due_day": "int64"})
            waiting = (pd.concat([waiting, scheduled]) if len(waiting) else scheduled).drop_duplicates()
            paid = rows[rows.paid_day.notna()].groupby(INSTALLMENT, as_index=False).paid_day.min()
            if len(waiting) and len(paid):
                waiting = waiting.merge(paid, "left", INSTALLMENT)
                waiting = waiting.loc[~(waiting.paid_day <= waiting.due_day + days), columns]
        late = (waiting.due_day + days + 1) * DAY_MS <= state.getCurrentWatermarkMs()
        missed, waiting = waiting[late], waiting[~late]
        if len(waiting):
            whole = waiting.astype({"customer_id": "int64", "installment_no": "int64", "due_day": "int64"})
            state.update(tuple(whole[c].tolist() for c in columns))
            state.setTimeoutTimestamp((int(whole.due_day.min()) + days + 1) * DAY_MS)
        elif state.exists:
            state.remove()
        if len(missed):
            epoch = dt.date(1970, 1, 1)
            yield missed[INSTALLMENT].assign(due_date=[epoch + dt.timedelta(days=int(due)) for due in missed.due_day])

    dealt = events.withColumn("loan_group", F.pmod(F.xxhash64("customer_id", "loan_id"), F.lit(GROUPS)))
    return dealt.groupBy("loan_group").applyInPandasWithState(follow, ALERTS, OPEN, "append", GroupStateTimeout.EventTimeTimeout)


def stream_overdue_alerts(spark: SparkSession, loans: str, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Follow the ledger files at ``source`` for the loans at ``loans``; returns all alerts so far.

    The Parquet sink takes each batch once, also if a stopped run does it again. Ledger
    files must land in the order of their arrival times.
    """
    events = loan_events(spark.readStream.schema(LOANS).parquet(loans), ledger_stream(spark, source, files_per_batch))
    sink = out + "/overdue_alerts"
    run_to_end(overdue_installments(events).writeStream.format("parquet").option("path", sink), spark, source, out)
    return spark.read.schema(ALERTS).parquet(sink)


def overdue_alerts_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Alert on every installment without a payment within 30 days of its due date."""
    out = output_dir or job_dir(spark, "overdue_alerts_stream", root)
    return stream_overdue_alerts(spark, landing_glob(root, "loans"), landing_glob(root), out)
