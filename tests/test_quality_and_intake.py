"""Quality checks, coded intake, consecutive ids and decoding on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditstress.operators import quality
from creditstress.operators.decode import decode_categories
from creditstress.operators.ledger import installment_schedule
from creditstress.plans.jobs import coded_applications
from creditstress.schemas import APPLICATIONS, CATEGORY_CODES, CREDIT_LINES, LOANS, REPAYMENTS
from creditstress.sources.coded import read_coded_text


def test_duplicate_keys_count_values_not_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    row = quality.duplicate_key_count(df, ["k"]).first()
    assert (row.duplicated_keys, row.surplus_rows) == (2, 3)


def test_composite_key_with_null_parts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (None, None)], "a long, b int")
    row = quality.duplicate_key_count(df, ["a", "b"]).first()
    assert (row.duplicated_keys, row.surplus_rows) == (1, 1)


def test_empty_table_profiles_to_zero(spark):
    empty = spark.createDataFrame([], APPLICATIONS)
    row = quality.null_profile(empty).first()
    assert row.total_rows == 0 and all(row[c] == 0 for c in empty.columns)
    assert quality.duplicate_key_count(empty, ["customer_id"]).first() == (0, 0)
    report = {(r.check_name, r.column_name): r.value
              for r in quality.table_quality("applications", empty, ["customer_id"]).collect()}
    assert report[("row_count", "*")] == 0 and report[("duplicate_keys", "customer_id")] == 0


def test_nan_and_blank_are_not_null(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, " "), (1.0, None)], "x double, s string")
    row = quality.null_profile(df).first()
    assert (row.total_rows, row.x, row.s) == (3, 1, 1)


def test_contract_check_counts_every_rule(spark):
    ts = dt.datetime(2022, 1, 1)
    rows = [
        (1, 1, "L00001_1", 0, dt.date(2022, 1, 1), None, 99, -1, -3, 2, 0, ts),
        (2, 1, None, 1, None, None, 901, 0, 0, 0, 1, ts),
    ]
    got = {(r.check_name, r.column_name): r.violations
           for r in quality.contract_check(spark.createDataFrame(rows, REPAYMENTS), REPAYMENTS).collect()}
    assert got[("schema", "*")] == 0
    assert got[("null", "loan_id")] == 1 and got[("null", "due_date")] == 1
    assert got[("range", "installment_no")] == 1
    assert got[("range", "scheduled_amount")] == 2
    assert got[("range", "paid_amount")] == 1
    assert got[("range", "days_past_due")] == 1
    assert got[("range", "is_late_payment")] == 1
    assert got[("row_count", "*")] == 0
    drifted = spark.createDataFrame(rows, REPAYMENTS).drop("loan_id").withColumn("extra", F.lit(1))
    got = {(r.check_name, r.column_name): r.violations
           for r in quality.contract_check(drifted, REPAYMENTS).collect()}
    assert got[("schema", "*")] == 2 and got[("null", "loan_id")] == 2


def test_quarantine_reasons_first_match(spark):
    ts = dt.datetime(2022, 1, 1)
    rows = [
        (1, 7, "L00007_1", 1, dt.date(2022, 1, 1), None, 500, 0, None, 0, 1, ts),
        (2, 7, None, 1, dt.date(2022, 1, 1), None, 50, 0, None, 0, 1, ts),
        (3, 7, "L00008_1", 0, dt.date(2022, 1, 1), None, 500, 0, None, 0, 1, ts),
        (4, 7, "L00007_1", 0, dt.date(2022, 1, 1), None, 500, 0, None, 0, 1, ts),
        (5, 123456, "L123456_2", 1, dt.date(2022, 1, 1), None, 900, 0, None, 0, 1, ts),
    ]
    got = {r.repayment_id: r.reason for r in quality.tag_quarantine(spark.createDataFrame(rows, REPAYMENTS)).collect()}
    assert got == {1: None, 2: "missing_value", 3: "loan_mismatch", 4: "out_of_range", 5: None}


def _lines(spark, rows):
    return spark.createDataFrame(rows, CREDIT_LINES)


GOOD = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 1"


def test_coded_intake_parses_and_numbers_in_file_order(spark):
    # Made-up coded lines for the test, including junk and blank lines.
    rows = [
        ("b.dat", 2, GOOD.replace(" 1169 ", " 1O ").replace(" 1", "\t1", 1)),
        ("b.dat", 1, "   "),
        ("a.dat", 3, GOOD + " extra"),
        ("a.dat", 1, GOOD.lower()),
        ("a.dat", 2, ""),
        ("B.dat", 1, "A11 6 A34"),
        ("a.dat", 4, GOOD[: -1] + "3"),
        ("a.dat", 5, GOOD.replace(" 67 ", " +99999999999 ")),
    ]
    got = coded_applications(_lines(spark, rows)).orderBy("customer_id").collect()
    assert [r.customer_id for r in got] == [1, 2, 3, 4, 5, 6]
    # Binary order: 'B.dat' sorts before 'a.dat' and 'b.dat'.
    first, lower, extra, bad_label, overflow, junk = got
    assert first.Duration == 6 and first.Purpose is None and first.Age is None and first.Risk is None
    assert lower.CheckingAccount == "a11" and lower.Risk == "good" and lower.Age == 67
    assert extra.CreditAmount == 1169 and extra.Risk == "good"
    assert bad_label.Risk is None
    assert overflow.Age is None
    assert junk.CreditAmount is None and junk.Duration == 6
    assert set(coded_applications(_lines(spark, rows)).columns) == set(APPLICATIONS.fieldNames())


def test_read_coded_text_numbers_lines(spark, tmp_path):
    path = tmp_path / "batch.dat"
    path.write_text(GOOD + "\n\n" + GOOD + "\r\n" + "junk\n")
    lines = read_coded_text(spark, str(path)).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert [r.record for r in lines][1:] == ["", GOOD, "junk"]


def test_installment_schedule_rules(spark):
    loans = spark.createDataFrame(
        [(7, 1, dt.date(2021, 1, 1), 2), (7, 2, dt.date(2021, 1, 1), 0), (3, 1, None, 1),
         (123456, 1, dt.date(2021, 1, 1), None), (3, 2, dt.date(2021, 6, 1), -1)],
        LOANS,
    )
    got = installment_schedule(loans).orderBy("repayment_id").collect()
    assert [(r.repayment_id, r.customer_id, r.loan_id, r.installment_no, r.due_date) for r in got] == [
        (1, 3, "L00003_1", 1, None),
        (2, 7, "L00007_1", 1, dt.date(2021, 1, 31)),
        (3, 7, "L00007_1", 2, dt.date(2021, 3, 2)),
    ]


def test_decode_keeps_unknown_values_and_is_idempotent(spark):
    book = spark.createDataFrame(
        [("housing", "A151", "rent"), ("housing", "A152", "own"), ("housing", "A152", "own"), ("purpose", "A40", "car")],
        CATEGORY_CODES,
    )
    apps = spark.createDataFrame(
        [(1, 30, 100, 6, "A40", "A93", "A152", "A173", "A61", "A11", "good"),
         (2, 30, 100, 6, "A41", "A93", "own", "A173", "A61", "A11", "good"),
         (3, 30, 100, 6, None, "A93", " A151", "A173", "A61", "A11", "good")],
        APPLICATIONS,
    )
    once = decode_categories(apps, book)
    rows = {r.customer_id: (r.Purpose, r.Housing) for r in once.collect()}
    assert rows == {1: ("car", "own"), 2: ("A41", "own"), 3: (None, " A151")}
    assert sorted(decode_categories(once, book).collect()) == sorted(once.collect())
    joined = {r.customer_id: (r.Purpose, r.Housing) for r in decode_categories(apps, book, max_inline=1).collect()}
    assert joined == rows


def test_coded_text_files_to_staged_applications(spark, tmp_path):
    # Made-up landing files of coded records, with a blank line and a junk line.
    (tmp_path / "b.dat").write_text(GOOD + "\n")
    (tmp_path / "a.dat").write_text(GOOD + "\n\n" + "junk\n" + GOOD.replace(" 1169 ", " 2000 ") + "\n")
    lines = read_coded_text(spark, str(tmp_path))
    staged = coded_applications(lines).orderBy("customer_id").collect()
    assert [r.customer_id for r in staged] == [1, 2, 3, 4]
    assert [r.CreditAmount for r in staged] == [1169, None, 2000, 1169]
    assert staged[1].CheckingAccount == "junk" and staged[1].Risk is None


def test_failing_on_findings_is_opt_in(spark):
    import pytest

    dup = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    report = quality.quality_report([("t", dup, ["k"])])
    assert report.count() == 3  # row count, one null count, duplicate keys: no exception
    with pytest.raises(quality.QualityFailure):
        quality.fail_on(report)
    assert quality.fail_on(report, tolerance=1) is report
    assert quality.fail_on(report, checks=("null_count",)) is report


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)]
    (tmp_path / "a.txt").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    (tmp_path / "b.txt").write_text("only\n\nlast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_coded_text(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = {(r.source_file.rsplit("/", 1)[1], r.line_no): r.record for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {("a.txt", i): line for i, line in enumerate(lines, 1)} | {("b.txt", 1): "only", ("b.txt", 2): "", ("b.txt", 3): "last"}
