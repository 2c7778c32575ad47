"""Streaming jobs: several micro-batches, a restart, and re-delivered rows.

The ledger is landed as several files (split by arrival time, then in
shuffled order) and processed one file per micro-batch. After a restart with
a file of re-delivered rows added, each job's table must equal the batch job
over every landed row.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditstress.operators.features import customer_credit_features
from creditstress.operators.history import repayment_history
from creditstress.operators.ledger import latest_records, utc_date
from creditstress.sources.changes import append_changes, current_rows
from creditstress.sources.tables import read_table
from creditstress.streaming import ledger as streams
from tests.compare import first_difference, same_multiset


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    ledger = read_table(spark, sf0001, "repayments")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/landing"
    # Split by arrival time, latest rows first, so late files hold earlier rows.
    order = Window.orderBy(F.desc("received_at"), "repayment_id")
    buckets = ledger.withColumn("_part", F.ntile(4).over(order))
    for i in range(1, 5):
        buckets.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{source}/part-{i}")
    return ledger, root, source


def _glob(source):
    return f"{source}/*/*.parquet"


def _redeliver(spark, ledger, source, part="part-9"):
    # A re-delivery of existing rows: every 10th repayment id arrives again unchanged.
    again = ledger.where(F.pmod("repayment_id", F.lit(10)) == 0)
    again.coalesce(1).write.mode("overwrite").parquet(f"{source}/{part}")
    return ledger.unionByName(again)


def test_history_stream_survives_restart_and_redelivery(spark, landing):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streams.stream_history(spark, _glob(source), out, files_per_batch=1).collect()
    assert same_multiset(first, repayment_history(ledger).collect())
    landed = _redeliver(spark, ledger, source)
    second = streams.stream_history(spark, _glob(source), out, files_per_batch=1).collect()
    want = repayment_history(landed).collect()
    assert same_multiset(second, want), first_difference(second, want)
    # A rerun with nothing new changes nothing.
    third = streams.stream_history(spark, _glob(source), out, files_per_batch=1).collect()
    assert same_multiset(third, want)


def test_landing_stream_keeps_every_row_once(spark, landing):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = streams.land_repayments(spark, _glob(source), out, files_per_batch=2)
    staged_again = streams.land_repayments(spark, _glob(source), out, files_per_batch=2)
    landed = spark.read.parquet(_glob(source))
    assert staged.count() == landed.count() == staged_again.count()
    assert same_multiset(staged.collect(), landed.select(*staged.columns).collect())


def test_alerts_are_distinct_flagged_rows(spark, landing):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.stream_default_alerts(spark, _glob(source), out, files_per_batch=1)
    _redeliver(spark, ledger, source, "part-7")
    got = streams.stream_default_alerts(spark, _glob(source), out, files_per_batch=1).collect()
    landed = spark.read.schema(ledger.schema).parquet(_glob(source))
    want = landed.where("is_default_event = 1").distinct().collect()
    assert same_multiset(got, want)


def test_daily_counts_match_batch(spark, landing):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.stream_daily_counts(spark, _glob(source), out, files_per_batch=1)
    _redeliver(spark, ledger, source, "part-8")
    got = streams.stream_daily_counts(spark, _glob(source), out, files_per_batch=1).collect()
    landed = spark.read.schema(ledger.schema).parquet(_glob(source))
    want = landed.groupBy(utc_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)), F.sum("is_late_payment").cast("long"), F.sum("is_default_event").cast("long")
    ).collect()
    assert same_multiset(got, want)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_upsert_equals_latest_version_for_any_split(spark, landing, files_per_batch):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.stream_upsert_repayments(spark, _glob(source), out, files_per_batch=files_per_batch).collect()
    landed = spark.read.schema(ledger.schema).parquet(_glob(source))
    want = latest_records(landed).collect()
    assert same_multiset(got, want), first_difference(got, want)
    marks = spark.read.parquet(out + "/high_marks")
    assert marks.agg(F.max("received_at_high_mark")).first()[0] == landed.agg(F.max("received_at")).first()[0]


def test_each_merged_batch_leaves_its_high_mark_in_one_pass(spark, sf0001, monkeypatch):
    ledger = read_table(spark, sf0001, "repayments")
    kept = []
    monkeypatch.setattr(type(ledger), "persist", lambda batch, *level: kept.append(batch))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = [ledger, ledger.limit(0), ledger.limit(5).withColumn("received_at", F.lit(None).cast("timestamp"))]
    for i, rows in enumerate(landed):
        rows.coalesce(1).write.parquet(f"{root}/landing/part-{i}")
        got = streams.stream_upsert_repayments(spark, _glob(f"{root}/landing"), f"{root}/out")
    assert not kept  # for a second pass
    latest = ledger.agg(F.max("received_at")).first()[0]
    marks = spark.read.parquet(f"{root}/out/high_marks").orderBy("batch_id").select("received_at_high_mark", "rows")
    assert [tuple(r) for r in marks.collect()] == [(latest, ledger.count()), (None, 0), (None, 5)]
    assert marks.dtypes == [("received_at_high_mark", "timestamp"), ("rows", "bigint")]
    assert same_multiset(got.collect(), latest_records(ledger).collect())


def test_incremental_features_equal_full_rebuild(spark, landing, sf0001):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    apps = read_table(spark, sf0001, "applications")
    got = streams.stream_customer_features(spark, apps, _glob(source), out, files_per_batch=1).collect()
    landed = spark.read.schema(ledger.schema).parquet(_glob(source))
    want = customer_credit_features(apps, landed).collect()
    assert same_multiset(got, want), first_difference(got, want)


def test_features_follow_new_corrected_and_withdrawn_applications(spark, landing, sf0001):
    ledger, root, source = landing
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    apps = read_table(spark, sf0001, "applications")
    landed = spark.read.schema(ledger.schema).parquet(_glob(source))
    early = apps.where("customer_id % 7 != 0")
    corrected = apps.where("customer_id % 5 != 0").withColumn("Housing", F.when(F.col("customer_id") % 3 == 0, "own").otherwise(F.col("Housing")))
    for table in (early, corrected):
        got = streams.stream_customer_features(spark, table, _glob(source), out).collect()
        want = customer_credit_features(table, landed).collect()
        assert same_multiset(got, want), first_difference(got, want)


def test_newest_rows_of_each_key_count(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v string")
    current = lambda: sorted(tuple(r) for r in current_rows(rows(), path, ["k"]).collect())
    assert current() == []
    append_changes(rows((1, "old"), (1, "old"), (2, "old"), (3, "old")), path, ["k"])
    assert current() == [(1, "old"), (1, "old"), (2, "old"), (3, "old")]
    for _ in range(2):  # a replayed batch changes nothing more
        append_changes(rows((1, "new"), (1, "other")), path, ["k"], changed=rows((1, ""), (2, "")))
        assert current() == [(1, "new"), (1, "other"), (3, "old")]
    append_changes(rows((2, "back")), path, ["k"])
    assert current() == [(1, "new"), (1, "other"), (2, "back"), (3, "old")]


def test_a_stopped_write_gives_way_to_its_repetition(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = spark.range(50).withColumn("v", F.lit("old"))
    append_changes(first, path, ["id"])
    stops = first.withColumn("v", F.when(F.col("id") == 40, F.raise_error(F.lit("stopped")).cast("string")).otherwise("half"))
    with pytest.raises(Exception, match="stopped"):
        append_changes(stops, path, ["id"])
    append_changes(first.withColumn("v", F.lit("new")), path, ["id"])
    assert {r.v for r in current_rows(first, path, ["id"]).collect()} == {"new"}


def test_files_rewritten_in_place_are_an_error(spark, sf0001):
    ledger = read_table(spark, sf0001, "repayments")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = base + "/landed.parque[t]"
    ledger.limit(10).toPandas().to_parquet(base + "/landed.parquet", coerce_timestamps="us")
    streams.land_repayments(spark, source, base + "/out")
    ledger.limit(500).toPandas().to_parquet(base + "/landed.parquet", coerce_timestamps="us")
    with pytest.raises(ValueError, match="changed after they had been read"):
        streams.land_repayments(spark, source, base + "/out")
