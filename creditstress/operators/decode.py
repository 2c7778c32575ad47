"""Decoding application category codes with a codebook.

A codebook of up to ``max_inline`` entries (the standard one has 56) is read
once with a bounded read and applied as literal maps, so decoding is a
projection with no join. A larger codebook is applied with one left join per
coded column on (field, code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditstress.operators.stress import bounded_rows

# Application column -> codebook field.
CODED_COLUMNS = (
    ("Purpose", "purpose"),
    ("Sex", "personal_status_sex"),
    ("Housing", "housing"),
    ("Job", "job"),
    ("SavingAccounts", "savings_account"),
    ("CheckingAccount", "checking_account_status"),
)

MAX_INLINE_CODES = 10_000


def decode_categories(applications: DataFrame, codebook: DataFrame, max_inline: int = MAX_INLINE_CODES) -> DataFrame:
    """Replace codes with their labels (exact match); other values and nulls stay as they are."""
    entries = codebook.select("field", "code", "label").dropDuplicates(["field", "code"])
    rows = bounded_rows(entries, max_inline)
    cols = applications.columns
    if rows is not None:
        by_field: dict[str, dict[str, str]] = {}
        for r in rows:
            by_field.setdefault(r["field"], {})[r["code"]] = r["label"]
        decoded = {}
        for column, field in CODED_COLUMNS:
            mapping = by_field.get(field)
            if not mapping:
                continue
            lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
            decoded[column] = F.coalesce(F.try_element_at(lookup, F.col(column)), F.col(column))
        return applications.select(*[decoded.get(c, F.col(c)).alias(c) for c in cols])
    out = applications
    for column, field in CODED_COLUMNS:
        book = entries.where(F.col("field") == field).select(
            F.col("code").alias(f"_code_{column}"), F.col("label").alias(f"_label_{column}")
        )
        out = out.join(book, out[column] == book[f"_code_{column}"], "left")
        out = out.withColumn(column, F.coalesce(F.col(f"_label_{column}"), F.col(column))).drop(
            f"_code_{column}", f"_label_{column}"
        )
    return out.select(*cols)
