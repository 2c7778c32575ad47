"""Streaming jobs over landed repayment ledger files.

Every job reads the landing files as a stream with the declared ledger schema
and keeps its progress in a checkpoint folder, so a restart resumes after the
last committed micro-batch without losing or double counting rows.

Sinks are chosen per job:

* the landing copy and the default alerts use Spark's Parquet file sink,
  which commits each micro-batch exactly once;
* per-borrower and per-day roll-ups keep running totals in the state store
  and emit only changed groups (update mode), whose new totals take the place of
  the old ones;
* these tables, the staged ledger and the incremental features are appended to and
  read as the newest rows of each key. Appending a batch again changes nothing, so a
  batch that is replayed after a stop is safe.

No watermark is set: rows may arrive in any order and none may be dropped
for arriving late, so state is kept per key for the life of the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creditstress.operators.features import application_features, attach_history, score
from creditstress.operators.history import history_measures, with_history_ratios
from creditstress.operators.ledger import LEDGER_COLUMNS, latest_records, utc_date
from creditstress.plans.common import materialize
from creditstress.schemas import APPLICATIONS, FEATURE_COLUMNS, HISTORY_MEASURES, REPAYMENTS
from creditstress.sources.changes import append_changes, appended_rows, current_rows
from creditstress.sources.tables import read_table
from creditstress.workspace import job_dir


def landing_glob(root: str, name: str = "repayments") -> str:
    """File pattern of a landed table (a single file or a folder of files)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed ledger files as a stream with the declared schema."""
    reader = spark.readStream.schema(REPAYMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def check_landed_files(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The landed files as they are now; raises ``ValueError`` if one that an earlier run read has changed since.

    A stream reads each path once, so rows of a file rewritten in place would be missed.
    """
    now = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    try:
        read = spark.read.schema(now.schema).parquet(out + "/landed_files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return now
    changed = read.exceptAll(read.intersect(now)).join(now, "path", "left_semi").select("path").limit(5).collect()
    if changed:
        raise ValueError(f"landed files were changed after they had been read: {', '.join(r['path'] for r in changed)}")
    return now.join(read, "path", "left_anti")


def run_to_end(writer, spark: SparkSession, source: str, out: str) -> None:
    """Process all files that have landed since the last run, and note them as read."""
    new = [tuple(r) for r in check_landed_files(spark, source, out).collect()]
    query = writer.option("checkpointLocation", out + "/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if new:
        files = spark.createDataFrame(new, "path string, modificationTime timestamp, length long")
        files.coalesce(1).write.mode("append").parquet(out + "/landed_files")


def _current_sink(path: str, keys: list[str]):
    """Keeps the newest totals of each group that a batch reports."""
    return lambda batch, batch_id: append_changes(batch, path, keys)


def land_repayments(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """Append every landed row to the staged ledger exactly once."""
    stream = ledger_stream(spark, source, files_per_batch)
    staged = out + "/staged_repayments"
    run_to_end(stream.writeStream.format("parquet").option("path", staged), spark, source, out)
    return spark.read.schema(REPAYMENTS).parquet(staged)


def repayments_landing_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Move landed ledger files into the staged ledger continuously."""
    out = output_dir or job_dir(spark, "repayments_landing_stream", root)
    return land_repayments(spark, landing_glob(root), out)


def stream_history(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """Per-borrower running repayment history; returns the current table."""
    agg = ledger_stream(spark, source, files_per_batch).groupBy("customer_id").agg(*history_measures())
    table = out + "/history"
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_current_sink(table, ["customer_id"])), spark, source, out)
    nothing = spark.createDataFrame([], REPAYMENTS).groupBy("customer_id").agg(*history_measures())
    return with_history_ratios(current_rows(nothing, table, ["customer_id"])).select("customer_id", *HISTORY_MEASURES)


def repayment_history_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Keep per-borrower repayment behaviour current as ledger rows stream in."""
    out = output_dir or job_dir(spark, "repayment_history_stream", root)
    return stream_history(spark, landing_glob(root), out)


def stream_default_alerts(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """One alert per distinct ledger row flagged as a default event."""
    flagged = ledger_stream(spark, source, files_per_batch).where(F.col("is_default_event") == 1)
    alerts = flagged.dropDuplicates(list(LEDGER_COLUMNS))
    sink = out + "/default_alerts"
    run_to_end(alerts.writeStream.format("parquet").option("path", sink), spark, source, out)
    return spark.read.schema(REPAYMENTS).parquet(sink)


def default_event_alerts_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Alert on every ledger record flagged as a default event."""
    out = output_dir or job_dir(spark, "default_event_alerts_stream", root)
    return stream_default_alerts(spark, landing_glob(root), out)


def stream_daily_counts(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """Rows, late payments and default events per UTC day of arrival."""
    table = out + "/daily_counts"

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(utc_date("received_at").alias("received_day")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("is_late_payment").cast("long").alias("late_count"),
            F.sum("is_default_event").cast("long").alias("default_count"),
        )

    daily = counted(ledger_stream(spark, source, files_per_batch))
    run_to_end(daily.writeStream.outputMode("update").foreachBatch(_current_sink(table, ["received_day"])), spark, source, out)
    return current_rows(counted(spark.createDataFrame([], REPAYMENTS)), table, ["received_day"])


def daily_ledger_counts_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Count arriving ledger rows, late payments and defaults per day of arrival."""
    out = output_dir or job_dir(spark, "daily_ledger_counts_stream", root)
    return stream_daily_counts(spark, landing_glob(root), out)


def stream_upsert_repayments(spark: SparkSession, source: str, out: str, files_per_batch=None) -> DataFrame:
    """Merge landed batches into the staged ledger keyed by repayment id.

    Each micro-batch is reduced to its latest version per id and appended. The staged
    ledger is the latest of these (latest ``received_at`` wins, ties by row content, so the
    outcome does not depend on how rows were batched, nor on a batch appended twice).
    The batch's ``received_at`` high mark is recorded. It is taken while the batch is
    merged, so landed rows are read once and needn't be kept in memory. Its ``rows`` may
    count some twice if Spark has to repeat finished tasks of a lost executor.
    """
    table = out + "/staged_repayments"
    marks = out + "/high_marks"

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        rows = batch.observe(seen, F.unix_micros(F.max("received_at")).alias("latest"), F.count(F.lit(1)).alias("rows"))
        latest_records(rows).write.mode("append").parquet(table)
        mark = spark.createDataFrame([(seen.get["latest"], seen.get["rows"])], "latest long, rows long")
        mark.select(F.timestamp_micros("latest").alias("received_at_high_mark"), "rows").write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    run_to_end(ledger_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge), spark, source, out)
    return latest_records(appended_rows(spark.createDataFrame([], REPAYMENTS), table)).select(*LEDGER_COLUMNS)


def upsert_staged_repayments(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Merge landed repayment batches into the staged ledger keyed by repayment id."""
    out = output_dir or job_dir(spark, "upsert_staged_repayments", root)
    return stream_upsert_repayments(spark, landing_glob(root), out)


def stream_customer_features(
    spark: SparkSession,
    applications: DataFrame,
    source: str,
    out: str,
    files_per_batch=None,
) -> DataFrame:
    """Keep the scored features table current as ledger rows land and applications change.

    Each micro-batch carries the running history of the borrowers it touched.
    Their histories are stored, and their applications scored anew. Every run
    begins with the applications that are new, changed or gone since the last
    one: their borrowers are scored on the stored histories.
    """
    table, histories, known = (f"{out}/{name}" for name in ("customer_credit_features", "history", "applications"))
    key = ["customer_id"]
    apps = application_features(applications.select(*[f.name for f in APPLICATIONS.fields]))
    no_history = spark.createDataFrame([], REPAYMENTS).groupBy(*key).agg(*history_measures())

    def scored(some: DataFrame, history: DataFrame) -> DataFrame:
        return score(attach_history(some, with_history_ratios(history))).select(*FEATURE_COLUMNS)

    def rescore(borrowers: DataFrame, history: DataFrame) -> None:
        """Replace the feature rows of some borrowers."""
        append_changes(scored(apps.join(borrowers, key, "left_semi"), history), table, key, changed=borrowers)

    digests = apps.groupBy(*key).agg(F.sum(F.xxhash64(*apps.columns).cast("decimal(38,0)")).alias("digest"), F.count(F.lit(1)).alias("times"))
    before = current_rows(digests, known, key)
    changed = materialize(digests.exceptAll(before).unionByName(before.join(digests, key, "left_anti")))
    if not changed.isEmpty():
        rescore(changed.select(*key), current_rows(no_history, histories, key))
        append_changes(digests.join(changed.select(*key), key, "left_semi"), known, key, changed=changed)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_changes(batch, histories, key)
        rescore(batch.select(*key), batch)
        batch.unpersist()

    agg = ledger_stream(spark, source, files_per_batch).groupBy(*key).agg(*history_measures())
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(refresh), spark, source, out)
    return current_rows(scored(apps.limit(0), no_history), table, key)


def incremental_customer_features(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Refresh scored borrower features incrementally as ledger rows land."""
    out = output_dir or job_dir(spark, "incremental_customer_features", root)
    return stream_customer_features(spark, read_table(spark, root, "applications"), landing_glob(root), out)
