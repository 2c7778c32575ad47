"""Raw coded application intake.

A coded record is one text line of 21 whitespace-separated tokens (see
``schemas.CODED_FIELDS``). Parsing is done with Spark expressions: tokens are
the runs of non-whitespace characters, a missing token is null, integer fields
accept only an optional sign and digits that fit INT, and codes are kept as
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditstress.functions.text import int_token, tokens
from creditstress.schemas import CODED_INTEGER_POSITIONS


def _tok(i: int) -> Column:
    """Token at 1-based position ``i`` (null past the end)."""
    return F.get(F.col("_tokens"), i - 1)


def risk_label(risk_class: Column) -> Column:
    """Class 1 -> 'good', 2 -> 'bad', anything else -> null."""
    return F.when(risk_class == 1, F.lit("good")).when(risk_class == 2, F.lit("bad"))


def read_coded_text(spark: SparkSession, path: str) -> DataFrame:
    """Read coded text files as (source_file, line_no, record).

    Large files are read in splits by several tasks. Lines are numbered inside
    their split, from the count of lines in the file's earlier splits on, so
    ``line_no`` is the exact 1-based position in the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", r"\r$", "").alias("record"),
    )
    split = ["source_file", "_split"]
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("_lines")).select(
        *split, F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy(*split).orderBy("_at"))
    return lines.join(before, split).select("source_file", (F.col("_before") + inside).alias("line_no"), "record")


def parse_coded_lines(lines: DataFrame, record: str = "record") -> DataFrame:
    """Parse coded records into the staged application columns.

    Blank and whitespace-only lines are dropped; every other line gives one
    row, junk included. Extra columns of ``lines`` (such as the source file and
    line number) are kept in front.
    """
    keep = [c for c in lines.columns if c != record]
    tokenised = lines.select(*keep, tokens(record).alias("_tokens")).where(F.size("_tokens") > 0)
    return tokenised.select(
        *keep,
        int_token(_tok(13)).alias("Age"),
        int_token(_tok(5)).alias("CreditAmount"),
        int_token(_tok(2)).alias("Duration"),
        _tok(4).alias("Purpose"),
        _tok(9).alias("Sex"),
        _tok(15).alias("Housing"),
        _tok(17).alias("Job"),
        _tok(6).alias("SavingAccounts"),
        _tok(1).alias("CheckingAccount"),
        risk_label(int_token(_tok(21))).alias("Risk"),
    )


def reject_reason(record: str = "record") -> Column:
    """Why a non-blank coded line does not fit the layout; null when it fits."""
    toks = tokens(record)
    n = F.size(toks)
    bad_int = None
    for pos in CODED_INTEGER_POSITIONS[:-1]:
        tok = F.get(toks, pos - 1)
        cond = int_token(tok).isNull()
        bad_int = cond if bad_int is None else (bad_int | cond)
    label = F.get(toks, 20)
    return (
        F.when(n != 21, F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
        .when(~label.isin("1", "2"), F.lit("bad_label"))
    )
