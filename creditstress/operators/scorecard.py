"""The raw coded credit file with all its fields: typed records, field checks and information values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditstress.functions.text import int_token, tokens
from creditstress.schemas import CODED_FIELDS, CODED_INTEGER_POSITIONS

CODE_FIELDS = tuple(name for i, name in enumerate(CODED_FIELDS, 1) if i not in CODED_INTEGER_POSITIONS)


def coded_records(lines: DataFrame) -> DataFrame:
    """Every line that isn't blank with its 21 fields: integers where declared, codes as written.

    Missing and unreadable values are null; tokens past the last field are ignored.
    """
    read = lines.select("source_file", "line_no", tokens("record").alias("_tokens")).where(F.size("_tokens") > 0)
    fields = [
        (int_token(F.get("_tokens", i)) if i + 1 in CODED_INTEGER_POSITIONS else F.get("_tokens", i)).alias(name)
        for i, name in enumerate(CODED_FIELDS)
    ]
    return read.select("source_file", "line_no", *fields)


def field_contract(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Per field of the layout, how many lines lack it, can't be cast or hold an unknown value."""
    spark = lines.sparkSession
    layout = [(i, name, i in CODED_INTEGER_POSITIONS) for i, name in enumerate(CODED_FIELDS, 1)]
    fields = spark.createDataFrame(layout, "position int, field_name string, is_integer boolean")
    read = lines.select(tokens("record").alias("_tokens")).where(F.size("_tokens") > 0)
    every = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("field_name"), F.get("_tokens", i - 1).alias("token"))
                      for i, name, _ in layout])
    known = codes.select(F.col("field").alias("field_name"), F.col("code").alias("token"), F.lit(True).alias("known")).distinct()
    cells = read.select(F.inline(every)).join(known, ["field_name", "token"], "left")
    held, number = F.col("token").isNotNull(), int_token(F.col("token"))
    integer = F.col("position").isin(*CODED_INTEGER_POSITIONS)
    unknown = F.when(integer, (F.col("field_name") == "risk_class") & ~number.isin(1, 2)).otherwise(held & F.col("known").isNull())
    counts = cells.groupBy("position").agg(
        F.count_if(~held).alias("missing_values"),
        F.count_if(integer & held & number.isNull()).alias("uncastable_values"),
        F.count_if(unknown).alias("unknown_values"),
    )
    found = fields.join(counts, "position", "left")
    names = ("missing_values", "uncastable_values", "unknown_values")
    return found.select("position", "field_name", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names])


def information_values(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Weight of evidence of every code, and how well its field tells good credits from bad ones.

    Counts are gathered per field and code before anything else, so later steps
    see a row per code. Case of codes doesn't matter.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.upper(name).alias("code")) for name in CODE_FIELDS])
    cells = records.where(F.col("risk_class").isin(1, 2)).select("risk_class", F.inline(pairs)).where(F.col("code").isNotNull())
    counts = cells.groupBy("field", "code").agg(
        F.count_if(F.col("risk_class") == 1).alias("good_count"), F.count_if(F.col("risk_class") == 2).alias("bad_count")
    )
    field = Window.partitionBy("field")

    def share(name: str) -> Column:
        return F.try_divide(F.col(name).cast("double"), F.sum(name).over(field).cast("double"))

    shares = counts.withColumns({"_good": share("good_count"), "_bad": share("bad_count")})
    both = (F.col("good_count") > 0) & (F.col("bad_count") > 0)
    weighed = shares.withColumn("weight_of_evidence", F.when(both, F.ln(F.col("_good") / F.col("_bad"))))
    value = F.sum((F.col("_good") - F.col("_bad")) * F.col("weight_of_evidence")).over(field)
    labels = codes.select("field", "code", "label").distinct()
    return weighed.withColumn("information_value", value).join(labels, ["field", "code"], "left").select(
        "field", "code", "label", "good_count", "bad_count",
        (F.col("bad_count") / (F.col("good_count") + F.col("bad_count"))).alias("bad_rate"),
        "weight_of_evidence", "information_value",
    )
