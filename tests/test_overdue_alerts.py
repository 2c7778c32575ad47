"""Overdue alerts over several batches and a restart, against plain SQL over the whole ledger."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from creditstress.schemas import LOANS, REPAYMENTS
from creditstress.sources.tables import read_table
from creditstress.streaming import overdue
from creditstress.streaming.overdue import stream_overdue_alerts
from tests.compare import duckdb_rows, first_difference, same_multiset

OVERDUE_SQL = """
WITH s AS (
  SELECT DISTINCT customer_id, printf('L%05d_%d', customer_id, loan_index) AS loan_id, CAST(k AS INTEGER) AS installment_no, start_date + CAST(30 * k AS INTEGER) AS due_date
  FROM (SELECT *, unnest(range(1, installments + 1)) AS k FROM loans WHERE start_date IS NOT NULL)
)
SELECT * FROM s
WHERE due_date + 31 <= (SELECT MAX(received_at) AT TIME ZONE 'UTC' FROM repayments)
  AND NOT EXISTS (
    SELECT 1 FROM repayments r WHERE r.customer_id = s.customer_id AND r.loan_id = s.loan_id AND r.installment_no = s.installment_no
      AND paid_amount > 0 AND received_at AT TIME ZONE 'UTC' < s.due_date + 31)"""


def test_alerts_come_once_over_batches_and_a_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = read_table(spark, sf0001, "repayments").withColumn("_part", F.ntile(3).over(Window.orderBy("received_at")))

    def land(part):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{root}/landing/part-{part}")

    def alerts():
        return stream_overdue_alerts(spark, f"{sf0001}/loans.parque[t]", f"{root}/landing/*/*.parquet", root + "/out", files_per_batch=1).collect()

    land(1)
    land(2)
    before = alerts()
    land(3)
    got, (_, want) = alerts(), duckdb_rows(sf0001, OVERDUE_SQL)
    assert 0 < len(before) < len(got)
    assert same_multiset(got, want), first_difference(got, want)
    assert same_multiset(alerts(), want)


def test_alerts_need_a_record_after_the_deadline(spark):
    """An installment due on 31 January 2023 may be paid until the end of 2 March."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loans = "VALUES (1L, 1, DATE '2023-01-01', 1), (1L, 1, DATE '2023-01-01', 1), (2L, 1, DATE '2023-01-01', 1), (3L, 1, NULL, 4)"
    spark.sql(f"SELECT * FROM {loans}").toDF(*LOANS.names).write.parquet(root + "/loans")

    def land(name, customer, paid, received):
        record = f"SELECT 1L repayment_id, {customer}L customer_id, 'L0000{customer}_1' loan_id, 1 installment_no, {paid} paid_amount, TIMESTAMP '{received}' received_at"
        row = spark.sql(record)
        spark.createDataFrame([], REPAYMENTS).unionByName(row, allowMissingColumns=True).coalesce(1).write.parquet(f"{root}/landing/{name}")
        found = stream_overdue_alerts(spark, root + "/loans", f"{root}/landing/*/*.parquet", root + "/out")
        return sorted((r.customer_id, str(r.due_date)) for r in found.collect())

    assert land("a", 1, 0, "2023-03-02 08:00:00") == []
    assert land("b", 2, 5, "2023-03-02 23:59:59") == []
    assert land("c", 1, 0, "2023-03-03 00:00:00") == [(1, "2023-01-31")]
    assert land("d", 1, 5, "2023-05-01 00:00:00") == [(1, "2023-01-31")]


def test_many_loans_share_a_group(spark, monkeypatch):
    """Of 60 loans those with an even number are paid in time; installments of the second month stay open."""
    monkeypatch.setattr(overdue, "GROUPS", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("SELECT id, 1, DATE '2023-01-01', 2 FROM range(60)").toDF(*LOANS.names).write.parquet(root + "/loans")
    rows = spark.sql(
        "SELECT id repayment_id, id customer_id, printf('L%05d_1', id) loan_id, 1 installment_no, int(id % 2 = 0) paid_amount, TIMESTAMP '2023-02-01' received_at FROM range(60) "
        "UNION ALL SELECT 99L, 99L, NULL, 1, 0, TIMESTAMP '2023-03-10'"
    )
    spark.createDataFrame([], REPAYMENTS).unionByName(rows, allowMissingColumns=True).coalesce(1).write.parquet(root + "/landing/a")
    found = stream_overdue_alerts(spark, root + "/loans", root + "/landing/*/*.parquet", root + "/out")
    assert sorted((r.customer_id, r.loan_id, r.installment_no) for r in found.collect()) == [(i, f"L{i:05d}_1", 1) for i in range(1, 60, 2)]
    assert 0 < spark.read.format("statestore").load(root + "/out/_checkpoint").count() <= 4
