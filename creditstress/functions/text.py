"""Tokenising of whitespace-separated coded records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def tokens(record: Column | str = "record") -> Column:
    """Runs of non-whitespace characters, as an array (empty for a blank line)."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(rec, F.lit(r"\S+"), 0)


def int_token(token: Column) -> Column:
    """An optional sign and digits that fit INT, as an int; otherwise null."""
    return F.when(token.rlike(_INTEGER_TOKEN), token.try_cast("int"))
