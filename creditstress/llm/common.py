"""Helpers shared by the operators: stored tables, clash-free names, running sums."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditstress.workspace import checkpoint_dir


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder of the session."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage: a later loss of executors repeats only the work after
    the table. Spark also knows the table's size from then on, so it can choose
    how to join it.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def many(df: DataFrame) -> DataFrame:
    """``df`` marked as a table that grows with the data: a join with it is planned for any size, never as a broadcast."""
    return df.hint("merge")


def set_aside(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with columns that would clash with ``names`` renamed to ``<name>_input``.

    Names are compared without case; underscores are appended until the new name is free.
    """
    taken = {c.lower() for c in df.columns} | {n.lower() for n in names}
    renamed = {}
    for column in df.columns:
        if column.lower() in {n.lower() for n in names}:
            new = f"{column}_input"
            while new.lower() in taken:
                new += "_"
            taken.add(new.lower())
            renamed[column] = new
    return df.withColumnsRenamed(renamed)


def cell_count(rows: int) -> int:
    """Cells to cut a uniform key into, so that cells and rows per cell both stay near the root of ``rows``."""
    return max(1, math.isqrt(max(rows, 0)))


def amount_before(rows: DataFrame, group: str | None, cell: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the ``amount`` of all rows of the same group that come earlier.

    Rows are ordered by ``cell`` and, within a cell, by ``order``. Only the rows
    of one cell of one group meet in a task; what lies before a cell comes from
    the sums per cell. So a group that holds most rows is spread like any other.
    ``group`` and ``cell`` must not hold nulls; wrap a nullable key in a struct.
    """
    keys = [cell] if group is None else [group, cell]
    earlier = Window.orderBy(cell) if group is None else Window.partitionBy(group).orderBy(cell)
    sums = rows.groupBy(*keys).agg(F.sum(amount).alias("_cell_sum"))
    offsets = sums.select(
        *keys,
        F.coalesce(F.sum("_cell_sum").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_offset")
    )


def unit_interval(*columns: Column | str) -> Column:
    """A hash of the columns as a double, uniform in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that their column ``text`` holds about ``size`` bytes: what a task makes of one stays small."""
    for batch in batches:
        start, held = 0, 0
        for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            held += length or 0
            if held >= size or i + 1 == batch.num_rows:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
