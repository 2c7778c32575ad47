"""Ranges of numeric attributes that tell good credits from bad ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditstress.workspace import checkpoint_dir

ATTRIBUTES = ("Age", "CreditAmount", "Duration")
#: Attributes with more values than this are cut only at the best places of equally filled cells.
ALL_CUTS = 150
CELLS = 50


def possible_cuts(applications: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Where ranges may end: a value, with the good and bad rows up to it and in all, per attribute.

    A range gains most by ending where good and bad rows have drifted furthest
    apart. So of each cell of rows the two furthest drifts are kept, and its end. The
    running counts go over an attribute's different values, not over its rows.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in attributes])
    rows = applications.where(F.col("Risk").isin("good", "bad")).select("Risk", F.inline(cells)).where(F.col("value").isNotNull())
    counts = rows.groupBy("attribute", "value").agg(F.count_if(F.col("Risk") == "good").alias("good"), F.count_if(F.col("Risk") == "bad").alias("bad"))
    whole = Window.partitionBy("attribute")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.select(
        "attribute", "value", F.lead("value").over(whole.orderBy("value")).alias("next_value"),
        F.sum("good").over(upto).alias("good"), F.sum("bad").over(upto).alias("bad"),
        F.sum("good").over(whole).alias("all_good"), F.sum("bad").over(whole).alias("all_bad"), F.count(F.lit(1)).over(whole).alias("values"),
    ).where("all_good > 0 and all_bad > 0")
    cell = F.floor(CELLS * (F.col("good") + F.col("bad") - 1) / (F.col("all_good") + F.col("all_bad")))
    drift = F.col("bad") / F.col("all_bad") - F.col("good") / F.col("all_good")
    placed = summed.withColumns({"cell": F.when(F.col("values") <= ALL_CUTS, F.col("value")).otherwise(cell), "drift": drift})
    cut = F.struct("value", "next_value", "good", "bad", "all_good", "all_bad")
    best = placed.groupBy("attribute", "cell").agg(F.array_distinct(F.array(F.max_by(cut, "value"), F.max_by(cut, "drift"), F.min_by(cut, "drift"))).alias("cuts"))
    return best.select("attribute", F.inline("cuts"))


def monotone_bins(applications: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, most: int = 5, least_share: float = 0.05) -> DataFrame:
    """The most telling split of each attribute into 1 to ``most`` ranges whose bad rate only rises or only falls.

    Each range holds at least ``least_share`` of the rows, and good and bad ones. The
    best chains of ranges are built up range by range: of all chains that end with the
    same range only the best can be part of the answer. With at most ``ALL_CUTS``
    different values the result is the best there is.
    """
    checkpoint_dir(applications.sparkSession)
    cuts = possible_cuts(applications, attributes).checkpoint()
    begin = cuts.groupBy("attribute").agg(F.min("value").alias("value")).select(
        "attribute", F.lit(None).cast("int").alias("start"), F.lit(0).cast("long").alias("good_before"), F.lit(0).cast("long").alias("bad_before")
    )
    # A range starts where the one before it ends; null stands for the attribute's first value.
    starts = begin.unionByName(cuts.where("next_value is not null").select("attribute", F.col("value").alias("start"), F.col("good").alias("good_before"), F.col("bad").alias("bad_before")))
    good, bad = F.col("good") - F.col("good_before"), F.col("bad") - F.col("bad_before")
    ranges = cuts.join(starts, "attribute").where(F.col("start").isNull() | (F.col("start") < F.col("value"))).select(
        "attribute", "start", F.col("value").alias("end"), F.col("next_value").isNull().alias("last"),
        good.alias("good_count"), bad.alias("bad_count"), "all_good", "all_bad",
    ).where((F.col("good_count") > 0) & (F.col("bad_count") > 0) & (F.col("good_count") + F.col("bad_count") >= least_share * (F.col("all_good") + F.col("all_bad"))))
    good_share, bad_share = F.col("good_count") / F.col("all_good"), F.col("bad_count") / F.col("all_bad")
    weighed = ranges.withColumn("weight_of_evidence", F.ln(good_share / bad_share)).withColumns({
        "bad_rate": F.col("bad_count") / (F.col("good_count") + F.col("bad_count")), "value": (good_share - bad_share) * F.col("weight_of_evidence"),
    }).select("attribute", "start", "end", "last", "bad_rate", "value", F.struct("end", "good_count", "bad_count", "bad_rate", "weight_of_evidence").alias("range")).checkpoint()

    def best(chains: DataFrame, *keys: str) -> DataFrame:
        """Of the chains that agree in ``keys`` the one with the greatest value; of equals, the shorter one."""
        rank: Column = F.struct("total", -F.size("chain"), F.transform("chain", lambda r: r["end"]))
        return chains.groupBy(*keys).agg(F.max_by(F.struct("total", "chain"), rank).alias("best")).select(*keys, "best.*")

    directions = F.explode(F.array(F.lit(1), F.lit(-1))).alias("direction")
    chains = weighed.where("start is null").select("attribute", "end", "last", "bad_rate", F.col("value").alias("total"), F.array("range").alias("chain"), directions)
    done = best(chains.where("last"), "attribute")
    for _ in range(most - 1):
        before = chains.where("not last").select("attribute", "direction", F.col("end").alias("start"), F.col("bad_rate").alias("rate_before"), "total", "chain")
        longer = before.join(weighed.where("start is not null"), ["attribute", "start"]).where((F.col("bad_rate") - F.col("rate_before")) * F.col("direction") > 0)
        longer = longer.select("attribute", "direction", "start", "end", "last", "bad_rate", (F.col("total") + F.col("value")).alias("total"), F.concat("chain", F.array("range")).alias("chain"))
        chains = best(longer, "attribute", "direction", "start", "end", "last", "bad_rate").checkpoint()
        done = done.unionByName(best(chains.where("last"), "attribute"))
    bins = best(done, "attribute").select("attribute", F.col("total").alias("information_value"), F.posexplode("chain").alias("place", "range"))
    # Least values come from the rows themselves: a cut names only the last value of its range.
    placed = bins.select("attribute", (F.col("place") + 1).alias("bin_no"), "range.*", "information_value")
    after = cuts.select("attribute", F.col("value").alias("_cut"), "next_value")
    first = applications.where(F.col("Risk").isin("good", "bad")).agg(*(F.min(name).alias(name) for name in attributes))
    firsts = first.select(F.inline(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("first_value")) for name in attributes])))
    previous = F.lag("end").over(Window.partitionBy("attribute").orderBy("bin_no"))
    named = placed.withColumn("_cut", previous).join(after, ["attribute", "_cut"], "left").join(firsts, "attribute")
    return named.select(
        "attribute", "bin_no", F.coalesce("next_value", "first_value").alias("min_value"), F.col("end").alias("max_value"),
        "good_count", "bad_count", "bad_rate", "weight_of_evidence", "information_value",
    )
