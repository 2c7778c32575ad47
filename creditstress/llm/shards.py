"""Training shards that each hold the same mixture of sources.

Rows are shuffled with a seed inside each source and ranked. The rank as a
fraction of the source's size places a row on a common scale, on which every
source is spread evenly. Cutting that scale into runs of equal row counts gives
shards that all match the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.llm.common import amount_before, cell_count, fresh_folder, set_aside, stored, unit_interval

#: Bytes of text that one file of a shard holds, about.
FILE_BYTES = 256 * 1024 * 1024


def interleaved_positions(docs: DataFrame, seed: int) -> DataFrame:
    """Position of every row in the interleaved order of all sources.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns one row per
    distinct (doc_id, source), as the struct ``unit``, with the first of its
    ``position`` and the number of ``copies``; repeated rows take positions in
    a row. Null sources form a source, null ids an id.
    """
    units = stored(
        docs.groupBy(F.struct("doc_id", "source").alias("unit")).agg(
            F.count(F.lit(1)).alias("copies"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes")
        ),
        "shard-units",
    )
    cells = cell_count(units.count())
    shuffled = units.select(
        "*",
        F.struct("unit.source").alias("stratum"),
        F.xxhash64(F.lit(seed), "unit.doc_id").alias("key"),
    ).withColumn("cell", F.floor(unit_interval(F.lit(seed), "unit.doc_id") * cells))
    ranked = amount_before(shuffled, "stratum", "cell", [F.col("key"), F.col("unit")], F.lit(1), "rank")
    sizes = units.groupBy(F.struct("unit.source").alias("stratum")).agg(F.count(F.lit(1)).alias("stratum_rows"))
    # Each source starts at its own offset below one rank, so that many small sources don't meet at one point.
    start = unit_interval(F.lit(seed), "stratum.source")
    placed = (
        ranked.join(sizes, "stratum")
        .withColumn("fraction", (F.col("rank") + start) / F.col("stratum_rows"))
        .withColumn("cell", F.floor(F.col("fraction") * cells))
    )
    ordered = amount_before(placed, None, "cell", [F.col("fraction"), F.col("unit")], F.col("copies"), "position")
    return stored(ordered.select("unit", "copies", "bytes", "position"), "shard-positions")


#: Columns that sharding adds, for good or for a while.
NEW_COLUMNS = ["shard", "slot", "unit", "position", "copies", "bytes", "part"]


def write_shards(docs: DataFrame, shards: int = 16, seed: int = 17, path: str | None = None) -> str:
    """Write all rows of ``docs`` into ``shards`` shards of the same mixture; returns the folder.

    The folder holds one sub-folder ``shard=<n>`` per shard, with the columns of
    ``docs`` and ``slot``, the row's gapless number in its shard, from 0. Files
    are sorted by slot. Row counts of shards differ by one at most. Repeated
    rows are all kept; null and empty texts are rows like others; an empty table
    gives an empty folder. Columns of ``docs`` named like the new ones are
    written as ``<name>_input``. ``path`` defaults to a new folder beside the
    session's checkpoints.
    """
    path = path or fresh_folder(docs.sparkSession, "shards")
    docs = set_aside(docs, NEW_COLUMNS)
    positions = interleaved_positions(docs, seed)
    rows, size = positions.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    files = 1 + size // (shards * FILE_BYTES)
    copy = F.row_number().over(Window.partitionBy("unit").orderBy(F.xxhash64("text"))) - 1
    placed = (
        docs.withColumn("unit", F.struct("doc_id", "source"))
        .join(positions.select("unit", "position"), "unit")
        .withColumn("position", F.col("position") + copy)
        .withColumn("shard", F.expr(f"cast(position * {shards} div {max(rows, 1)} as int)"))
        .withColumn("slot", F.expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}"))
        .withColumn("part", F.expr(f"cast(position * {shards * files} div {max(rows, 1)} as int)"))
    )
    (
        placed.repartitionById(shards * files, F.col("part"))
        .sortWithinPartitions("shard", "slot")
        .drop("unit", "position", "part")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )
    return path


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """All rows that ``write_shards`` wrote of ``docs``, with ``slot`` and ``shard``; no rows if ``docs`` was empty."""
    schema = set_aside(docs, NEW_COLUMNS).schema.add("slot", "long").add("shard", "integer")
    return docs.sparkSession.read.schema(schema).parquet(path)
