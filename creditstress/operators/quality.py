"""Data-quality profiles: row and null counts, duplicated keys, contract and
quarantine checks.

Each profile is one aggregation pass over its table. Checks return DataFrames
and never stop a run; failing on a finding is the caller's choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.functions.ledger import loan_key_prefix
from creditstress.sources.tables import schema_violations


def null_profile(df: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and, per column, the number of null values.

    NaN, empty strings and white space are values, not nulls. An empty table
    gives zeros.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    return df.agg(F.count(F.lit(1)).alias("total_rows"), *counts)


def key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count per key value; null key parts compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``duplicated_keys`` (key values on more than one row) and ``surplus_rows``."""
    groups = key_groups(df, keys)
    return groups.agg(
        F.count_if(F.col("_rows") > 1).alias("duplicated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
    )


def table_quality(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, null count per column and duplicated key values of one table.

    Rows: (table_name, check_name, column_name, value).
    """
    profile = null_profile(df)
    pairs = [F.struct(F.lit("row_count").alias("check_name"), F.lit("*").alias("column_name"),
                      F.col("total_rows").cast("long").alias("value"))]
    pairs += [
        F.struct(F.lit("null_count").alias("check_name"), F.lit(c).alias("column_name"),
                 F.col(f"`{c}`").cast("long").alias("value"))
        for c in df.columns
    ]
    nulls = profile.select(F.inline(F.array(*pairs)))
    dups = duplicate_key_count(df, keys).select(
        F.lit("duplicate_keys").alias("check_name"),
        F.lit(",".join(keys)).alias("column_name"),
        F.col("duplicated_keys").cast("long").alias("value"),
    )
    return nulls.unionByName(dups).select(F.lit(name).alias("table_name"), "check_name", "column_name", "value")


def quality_report(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Quality rows of several ``(name, table, key columns)``."""
    return reduce(DataFrame.unionByName, [table_quality(n, df, k) for n, df, k in tables])


class QualityFailure(ValueError):
    """A quality check exceeded what the caller allows."""


def fail_on(report: DataFrame, checks: tuple[str, ...] = ("duplicate_keys",), tolerance: int = 0) -> DataFrame:
    """Opt-in failure: raise when a listed check of a quality report exceeds ``tolerance``.

    Checks never stop a run by themselves; a pipeline that must not continue
    on, say, duplicated keys wraps its report with this. At most 20 offending
    rows are read back for the message. Returns the report unchanged.
    """
    offending = report.where(F.col("check_name").isin(*checks) & (F.col("value") > tolerance)).limit(20).collect()
    if offending:
        detail = "; ".join(f"{r.table_name}.{r.column_name} {r.check_name}={r.value}" for r in offending)
        raise QualityFailure(detail)
    return report


# Value bounds of the repayment ledger: column -> (low, high), None for open.
LEDGER_BOUNDS = (
    ("installment_no", 1, None),
    ("scheduled_amount", 100, 900),
    ("paid_amount", 0, None),
    ("days_past_due", 0, None),
    ("is_late_payment", 0, 1),
    ("is_default_event", 0, 1),
)
LEDGER_REQUIRED = (
    "repayment_id",
    "customer_id",
    "loan_id",
    "installment_no",
    "due_date",
    "scheduled_amount",
    "paid_amount",
)


def _outside(c: Column, low, high) -> Column:
    cond = None
    if low is not None:
        cond = c < low
    if high is not None:
        cond = (c > high) if cond is None else (cond | (c > high))
    return cond


def contract_check(
    df: DataFrame,
    declared: T.StructType,
    required: tuple[str, ...] = LEDGER_REQUIRED,
    bounds: tuple = LEDGER_BOUNDS,
) -> DataFrame:
    """Count violations of a table contract, one row per rule (zero counts included).

    Rules: ``schema`` (declared columns missing or mistyped plus undeclared
    columns), ``null`` per required column, ``range`` per bounded column and
    ``row_count`` (1 when the table is empty). All counts come from one pass.
    A required column that is missing counts every row as null. Bounds are
    checked on values cast to the declared type, so a mistyped column is
    reported without stopping the run; values that don't cast break no bound.
    """
    schema_count = len(schema_violations(df.schema, declared))
    types = {f.name: f.dataType for f in declared.fields}
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rules = [("schema", "*", F.lit(schema_count).cast("long"))]
    for c in required:
        if c in present:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
            rules.append(("null", c, F.col(f"null_{c}")))
        else:
            rules.append(("null", c, F.col("_rows")))
    for c, low, high in bounds:
        if c in present:
            aggs.append(F.count_if(_outside(F.col(c).try_cast(types.get(c, df.schema[c].dataType)), low, high)).alias(f"range_{c}"))
            rules.append(("range", c, F.col(f"range_{c}")))
        else:
            rules.append(("range", c, F.lit(0).cast("long")))
    rules.append(("row_count", "*", F.when(F.col("_rows") == 0, 1).otherwise(0).cast("long")))
    counted = df.agg(*aggs)
    return counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check_name"),
                        F.lit(col).alias("column_name"),
                        expr.cast("long").alias("violations"),
                    )
                    for check, col, expr in rules
                ]
            )
        )
    )


def quarantine_reason() -> Column:
    """Why a landed repayment row must not be staged; null for a clean row.

    First match: a missing required value, a loan id that does not belong to
    the row's borrower, or an out-of-range amount or installment number.
    """
    missing = reduce(
        lambda a, b: a | b,
        [F.col(c).isNull() for c in ("repayment_id", "customer_id", "loan_id", "installment_no", "due_date",
                                      "scheduled_amount")],
    )
    mismatch = ~F.col("loan_id").startswith(loan_key_prefix("customer_id"))
    out_of_range = (
        (F.col("paid_amount") < 0)
        | (F.col("installment_no") < 1)
        | (F.col("scheduled_amount") < 100)
        | (F.col("scheduled_amount") > 900)
    )
    return (
        F.when(missing, F.lit("missing_value"))
        .when(mismatch, F.lit("loan_mismatch"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def tag_quarantine(repayments: DataFrame) -> DataFrame:
    """The ledger rows with a ``reason`` column (null for clean rows)."""
    return repayments.withColumn("reason", quarantine_reason())
