"""Quality rules that also look at the host a document comes from.

Rules measure each document. How often a host's documents fail them says more
about the host than about any one document, but small hosts give noisy rates:
these are shrunk towards the rates of all hosts by a beta prior fitted to them.
A host that still fails too often loses all its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditstress.llm.common import let, many, stored

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """A document fails below ``min_words``, or above the given shares of its words."""

    min_words: int = 50
    max_repeated: float = 0.5
    max_symbols: float = 0.5
    #: Shrunk share of failing documents above which a host is rejected.
    max_host_failures: float = 0.5


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds more than once.

    Windows are compared by 64-bit hashes. Sorting brings equal ones together,
    so the work stays near the length of the text even if all of it repeats.
    """

    def in_repeated(windows: Column) -> Column:
        def repeats(window: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1), F.get(windows, i + 1)
            return F.coalesce(before.hash == window.hash, F.lit(False)) | F.coalesce(after.hash == window.hash, F.lit(False))

        starts = F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w.at))
        # A window adds three words, fewer if it overlaps the last one.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
            lambda sum_, at: F.struct((sum_.words + F.least(F.lit(3), at - sum_.last)).alias("words"), at.alias("last")),
            lambda sum_: sum_.words,
        )

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))
        return let(F.sort_array(hashed), in_repeated)

    return let(words, lambda w: F.when(F.size(w) > 3, windows(w)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use, as longs; all 0 for a null text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = {
        "word_chars": F.length(F.translate(whole, WHITE_SPACE, "")),
        "n_symbols": F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))),
    }
    by_word = let(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return {"by_word": by_word} | {name: count.cast("long") for name, count in counts.items()}


def host_failures(judged: DataFrame) -> DataFrame:
    """Per ``host``: documents, failing ones, and the failure rate shrunk by a beta prior fitted to all hosts."""
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum((F.col("base_failed") | F.col("symbols_failed")).cast("long")).alias("failed")
    )
    rate = F.col("failed") / F.col("documents")
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    # Moments of a beta distribution; with one host, or none that differ, the prior weighs as much as a large host.
    mean = min(max(mean or 0.0, 0.001), 0.999)
    weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance else 1000.0
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * weight) / (F.col("documents") + weight))


def judge_documents(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text and the ``host`` column).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    ``base_failed`` (too few words, or too many repeated), ``symbols_failed``,
    the host's ``failure_rate``, ``text_hash`` and ``kept``. Null and empty texts
    have no words and fail. Null hosts count as one host. Repeated rows are
    judged alike and all returned; an empty table gives an empty result.
    """
    counted = docs.select(
        "doc_id", F.struct(F.col(host).alias("name")).alias("host"), F.xxhash64("text").alias("text_hash"),
        *(value.alias(name) for name, value in measures(F.col("text")).items()),
    )
    words, repeated = (F.col(f"by_word.{name}").cast("long") for name in ("n_words", "n_repeat_words"))
    judged = stored(
        counted.select(
            "doc_id", "host", "text_hash", words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
            ((words < rules.min_words) | (repeated > rules.max_repeated * words)).alias("base_failed"),
            (F.col("n_symbols") > rules.max_symbols * words).alias("symbols_failed"),
        ),
        "document-measures",
    )
    hosts = stored(host_failures(judged).select("host", "failure_rate"), "host-failures")
    kept = ~F.col("base_failed") & ~F.col("symbols_failed") & (F.col("failure_rate") <= rules.max_host_failures)
    return judged.join(hosts, "host").withColumn("kept", kept).drop("host")


def keep_good_documents(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    judged = judge_documents(docs, host, rules)
    rejected = stored(judged.where(~F.col("kept")).select("doc_id", "text_hash").distinct(), "rejected-documents")
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"]) == rejected["text_hash"])
    return docs.join(many(rejected), same, "left_anti")
