"""How well default probabilities rank bad credits above good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditstress.operators.keys import running_total


def discrimination(rows: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Exact area under the curve and largest gap of each score, in one row.

    ``rows`` holds ``bad`` (boolean) and the score columns; ``scores`` maps the
    prefix of the output columns to a score column without nulls. Rows are
    counted per score value, so ties meet in one row; the counts below each
    value are running totals over range partitions, never a sort in one task.
    Without good or without bad rows the figures are null.
    """
    every = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).alias("score")) for name, column in scores.items()])
    counts = rows.select("bad", F.inline(every)).groupBy("measure", "score").agg(F.count_if(~F.col("bad")).alias("good"), F.count_if("bad").alias("bad"))
    order = ["measure", "score"]
    placed = running_total(running_total(counts, order, "good", "good_before"), order, "bad", "bad_before")
    # Each measure's totals start where those of the one before it end.
    starts = placed.groupBy("measure").agg(*(F.min(f"{kind}_before").alias(f"{kind}_start") for kind in ("good", "bad")), *(F.sum(kind).alias(f"{kind}_count") for kind in ("good", "bad")))
    good_below, bad_below = (F.col(f"{kind}_before") - F.col(f"{kind}_start") for kind in ("good", "bad"))
    gap = F.abs(F.try_divide(bad_below + F.col("bad"), F.col("bad_count")) - F.try_divide(good_below + F.col("good"), F.col("good_count")))
    # A pair counts 2 if the bad row scores higher and 1 if both score the same.
    won = F.sum(F.col("bad").cast("decimal(19,0)") * (2 * good_below + F.col("good")))
    pairs = 2.0 * F.max("good_count") * F.max("bad_count")
    figures = placed.join(starts, "measure").groupBy("measure").agg(
        F.max("good_count").alias("good_count"), F.max("bad_count").alias("bad_count"),
        F.try_divide(won.cast("double"), pairs).alias("auc"), F.max(gap).alias("max_gap"),
    )
    one = next(iter(scores))
    columns = {f"{name}_{figure}": F.max(F.when(F.col("measure") == name, F.col(figure))) for name in scores for figure in ("auc", "max_gap")}
    return figures.agg(
        *(F.coalesce(F.max(F.when(F.col("measure") == one, F.col(count))), F.lit(0)).alias(count) for count in ("good_count", "bad_count")),
        *(value.alias(name) for name, value in columns.items()),
    )
