"""Reading tables with declared schemas.

Tables are Parquet datasets named ``<root>/<name>.parquet`` (a file or a
folder). ``read_table`` compares the stored schema with the declared one before
reading and fails on a missing or mistyped column, instead of silently
returning nulls for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditstress.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def schema_violations(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns missing or of another type, plus undeclared columns."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}")
    problems.extend(f"undeclared column {name}" for name in have if name not in want)
    return problems


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read ``name`` under ``root`` with its declared schema.

    With ``strict``, a missing or mistyped declared column raises
    ``SchemaMismatch``; undeclared extra columns are ignored.
    """
    declared = schema or TABLES[name]
    path = table_path(root, name)
    if strict:
        actual = spark.read.parquet(path).schema
        problems = [p for p in schema_violations(actual, declared) if not p.startswith("undeclared")]
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a CSV folder or file with a header line.

    With a declared schema (``schema`` or the one registered for ``name``),
    header names are checked against it (``enforceSchema`` off), so a file
    whose columns come in another order fails instead of silently swapping
    values; a value that does not parse becomes null. With neither, types are
    inferred, which costs an extra pass over the data.
    """
    declared = schema or (TABLES[name] if name else None)
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if declared is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(declared).option("enforceSchema", False).csv(path)
