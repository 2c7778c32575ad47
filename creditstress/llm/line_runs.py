"""Lines that several documents share stay in one of them only.

What earlier batches of documents said about their lines lies in runs: tables
of line hashes, sorted and bucketed by hash, with the number of documents that
hold a line and the largest of their ids. A new batch is merge-joined with the
runs. Lines on which it has no more to say are left out, the others become a run
of its own. Once a level has ``FAN_IN`` runs, they are merged into one run of the
next level, so a line's history lies in few runs however many batches came.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.llm.common import fresh_folder, set_aside, stored

#: Shorter lines always stay.
LEAST_CHARACTERS = 20
#: A line must stand in so many documents to be dropped from all but one.
LEAST_DOCUMENTS = 3
#: So many runs of a level are merged into one of the next.
FAN_IN = 4
BLANK = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Run:
    """A table of the catalog with columns key, docs and last_doc, bucketed and sorted by key."""

    level: int
    table: str
    path: str


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without the white space around it and the case of A-Z; None if it is too short."""
    line = line.strip(BLANK).lower()
    if len(line) < LEAST_CHARACTERS or len(line.decode("utf-8", "replace")) < LEAST_CHARACTERS:
        return None
    return hashlib.md5(line).digest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(texts: pa.Array) -> pa.Array:
    keys = ({line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {None} for text in texts)
    return pa.array(map(list, keys), pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, lines, gone = [], [], []
    for text, keys in zip(texts, dropped):
        text, keys = text.as_py() or b"", set(keys.as_py() or ())
        lines.append(text.count(b"\n") + 1)
        rest = [line for line in text.split(b"\n") if line_key(line) not in keys] if keys else None
        gone.append(0 if rest is None else lines[-1] - len(rest))
        kept.append(text if rest is None else b"\n".join(rest))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of every line that could be dropped, once for each document."""
    return docs.select("doc_id", F.explode(line_keys(F.col("text").cast("binary"))).alias("key")).distinct()


def write_run(rows: DataFrame, level: int) -> Run:
    spark, name = rows.sparkSession, f"lines_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition("key").write.format("parquet").bucketBy(buckets, "key").sortBy("key")
    writer.option("path", path := fresh_folder(spark, "line-run")).saveAsTable(name)
    return Run(level, name, path)


def known_lines(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """What all runs together say: documents and the largest id for each key."""
    # Read as plain files: a union of bucketed tables would be grouped table by table.
    rows = spark.read.schema(spark.table(runs[0].table).schema).parquet(*(run.path for run in runs))
    return rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


def add_batch(runs: list[Run], lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> list[Run]:
    """The runs after a new batch of documents, given their ``document_lines``.

    A document must come in one batch with all its lines; batches may come in
    any order. A line adds nothing once it is known from enough documents and
    from a larger id than any of the batch: neither of the two can change then.
    """
    own = lines.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
    docs, last = F.lit(0), [F.lit(None)]
    for i, run in enumerate(runs):
        # Runs are bucketed by key: they are merged where they lie, and only the batch is shuffled.
        own = own.join(lines.sparkSession.table(run.table).toDF("key", f"docs_{i}", f"last_{i}").hint("merge"), "key", "left")
        docs, last = docs + F.coalesce(f"docs_{i}", F.lit(0)), [*last, F.col(f"last_{i}")]
    settled = (docs >= least_documents) & (F.greatest(*last, F.lit(None)) > F.coalesce("last_doc", F.lit(None)))
    own = own.where(~F.coalesce(settled, F.lit(False))).select("key", "docs", "last_doc")
    runs = [*runs, write_run(own, 0)]
    while len(full := [run for run in runs if run.level == runs[-1].level]) == FAN_IN:
        merged = write_run(known_lines(lines.sparkSession, full), full[0].level + 1)
        runs = [*(run for run in runs if run not in full), merged]
    return runs


def drop_known_lines(docs: DataFrame, lines: DataFrame, runs: list[Run], least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that the runs know from enough documents and from a larger id.

    ``lines`` are the ``document_lines`` of ``docs``. All rows and columns stay; ``n_lines`` (before) and ``n_dropped`` are added.
    """
    known = known_lines(docs.sparkSession, runs).where(F.col("docs") >= least_documents).select("key", "last_doc")
    # Stored first, so that the join is one of its own and Spark can split a line that very many documents hold.
    found = lines.join(stored(known, "common-lines"), "key").where(F.coalesce(F.col("doc_id") < F.col("last_doc"), F.lit(True)))
    dropped = stored(found.groupBy(F.struct("doc_id").alias("_doc")).agg(F.collect_list("key").alias("_keys")), "dropped-lines")
    docs = set_aside(docs, ["n_lines", "n_dropped"])
    joined = docs.withColumn("_doc", F.struct("doc_id")).join(dropped, "_doc", "left")
    kept = joined.withColumn("_kept", without_lines(F.col("text").cast("binary"), F.col("_keys")))
    new = {"text": F.col("_kept.text")}
    return kept.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns), "_kept.n_lines", "_kept.n_dropped")


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, batches: int = 6) -> DataFrame:
    """``docs`` (doc_id, text) with each common line kept in its document of the largest id only.

    Lines are equal if they differ in the white space around them and the case of
    A-Z only. Those of at least ``LEAST_CHARACTERS`` that ``least_documents``
    hold are common. A repeated line also goes within other documents, and
    stays as often as it is there in the one that keeps it. Null and empty texts
    are one empty line. Rows with the same doc_id are one document; rows
    without one are a document that comes before all others. All rows and columns
    stay (``n_lines`` and ``n_dropped`` of the input get the ending ``_input``).

    Documents are taken in so many ``batches``, as if they had come one after another.
    """
    spark, path = docs.sparkSession, fresh_folder(docs.sparkSession, "document-lines")
    lines = document_lines(docs).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    runs: list[Run] = []
    for batch in range(batches):
        runs = add_batch(runs, lines.where(F.col("batch") == batch), least_documents)
    return drop_known_lines(docs, lines, runs, least_documents)
