"""Writers that replace earlier output.

Spark's file commit protocol publishes a job's files only when the job
commits, so a rerun after a stop rewrites a complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a CSV folder with a header line per file.

    Values are written as they are: leading and trailing spaces are kept, and
    an empty string is quoted so it reads back as empty rather than null.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_partitioned(df: DataFrame, path: str, *columns: str) -> str:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
    return path
