"""Portfolio concentration over stress results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions.numeric import r2, r4, scaled, unscaled

TOP_SIZES = (10, 100)


def exposure_concentration(results: DataFrame, sizes: tuple[int, ...] = TOP_SIZES) -> DataFrame:
    """Share of exposure and expected loss held by the largest borrowers, per scenario.

    Borrowers are ranked within each scenario twice, by their summed expected
    loss and by their summed exposure (ties by customer id). The ``row_number() <= k`` filter lets Spark keep
    only the top rows per scenario inside each map task before the shuffle,
    so no task collects a whole scenario.
    """
    per_borrower = results.groupBy("scenario_name", "customer_id").agg(
        F.sum(scaled("expected_loss", 2)).alias("_loss"), F.sum("ead").cast("long").alias("_ead")
    )
    totals = per_borrower.groupBy("scenario_name").agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("_loss").alias("_total_loss"),
        F.sum("_ead").alias("_total_ead"),
    )

    def largest(measure: str) -> DataFrame:
        w = Window.partitionBy("scenario_name").orderBy(F.desc_nulls_last(measure), F.asc("customer_id"))
        top = per_borrower.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max(sizes))
        return top.groupBy("scenario_name").agg(
            *[F.sum(F.when(F.col("_rank") <= k, F.col(measure))).alias(f"{measure}_{k}") for k in sizes]
        )

    out = totals.join(largest("_loss"), "scenario_name", "left").join(largest("_ead"), "scenario_name", "left")
    cols = ["scenario_name", "borrowers", r2(unscaled("_total_loss", 2)).alias("total_expected_loss")]
    for k in sizes:
        cols.append(r4(F.try_divide(F.col(f"_loss_{k}").cast("double"), F.col("_total_loss").cast("double")))
                    .alias(f"top{k}_loss_share"))
        cols.append(r4(F.try_divide(F.col(f"_ead_{k}").cast("double"), F.col("_total_ead").cast("double")))
                    .alias(f"top{k}_exposure_share"))
    return out.select(*cols)
