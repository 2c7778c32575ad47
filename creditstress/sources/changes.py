"""Tables of changes: plain Parquet that is only appended to, read as the newest rows of each key.

Every write gets a higher version than all before it. A batch that is written again after a
stop therefore takes the place of its first, perhaps partial, attempt. One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def appended_rows(like: DataFrame, path: str) -> DataFrame:
    """All rows ever appended at ``path``, with the columns of ``like``; none if nothing was."""
    try:
        return like.sparkSession.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def _marked(rows: DataFrame, version: int = 0, gone: bool = False) -> DataFrame:
    return rows.withColumns({"_version": F.lit(version).cast("long"), "_gone": F.lit(gone)})


def append_changes(rows: DataFrame, path: str, keys: list[str], changed: DataFrame | None = None) -> None:
    """Let ``rows`` take the place of all earlier rows with their keys.

    Keys of ``changed`` that have no rows any more are noted as gone.
    """
    last = appended_rows(_marked(rows.limit(0)).select("_version"), path).agg(F.max("_version")).first()[0] or 0
    new = _marked(rows, last + 1)
    if changed is not None:
        gone = changed.select(*keys).distinct().join(rows, keys, "left_anti")
        new = new.unionByName(_marked(gone, last + 1, gone=True), allowMissingColumns=True)
    new.write.mode("append").parquet(path)


def current_rows(like: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The newest rows of each key, with the columns of ``like``."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("_version"))
    ranked = appended_rows(_marked(like), path).withColumn("_rank", F.rank().over(newest))
    return ranked.where("_rank = 1 and not _gone").select(*like.columns)
