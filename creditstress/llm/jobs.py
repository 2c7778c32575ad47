"""Jobs over the tables of a folder: ``(spark, root) -> DataFrame``, one per operator.

``root`` holds ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.llm.line_runs import drop_repeated_lines
from creditstress.llm.mixture import mixture_epochs, token_count
from creditstress.llm.near_duplicates import near_duplicate_classes
from creditstress.llm.pieces import encode_documents, vocabulary_words
from creditstress.llm.pseudonyms import pseudonymise, session_key
from creditstress.llm.quality import judge_documents
from creditstress.llm.secret_spans import PASSWORD_WORDS, find_secrets
from creditstress.llm.shards import read_shards, write_shards
from creditstress.llm.token_alignment import aligned_tokens, scored_alignments
from creditstress.llm.url_rules import PATTERN_RULES, judge_urls, site_rule
from creditstress.llm.vector_search import nearest_vectors
from creditstress.llm.warc import read_archives, write_archives
from creditstress.sources.tables import read_raw

#: The SentencePiece model in the folder that the environment names.
PIECE_MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: The byte-level vocabulary in the same folder.
BYTE_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records as the archives hold them."""
    records = read_archives(spark, write_archives(read_raw(spark, root, "pages")))

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into 16 shards of the same mixture of sources and list the shards' rows."""
    docs = read_raw(spark, root, "documents")
    shards = read_shards(docs, write_shards(docs, shards=16))
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in all documents and list their spans, with a digest of those found by form alone."""
    words = [*PASSWORD_WORDS, *vocabulary_words(PIECE_MODEL)]
    found = find_secrets(read_raw(spark, root, "documents"), words)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s.kind != "credential")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every page by the site rules and, where none fits, by the pattern rules."""
    return judge_urls(read_raw(spark, root, "pages"), [*SITE_RULES, *PATTERN_RULES])


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents by the quality rules and judge them together with the sources they come from."""
    return judge_documents(read_raw(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "symbols_failed", "failure_rate",
    )


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace the personal data in all documents by pseudonyms under the session's key, or a new one if it has none."""
    return pseudonymise(read_raw(spark, root, "documents"), session_key(spark))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Find the near-duplicates of all documents and give each document the smallest id of its class."""
    return near_duplicate_classes(read_raw(spark, root, "documents"))


def neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth vec_id."""
    return nearest_vectors(read_raw(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to as many tokens as they hold, with small sources repeated and large ones cut."""
    docs = read_raw(spark, root, "documents")
    return mixture_epochs(docs, budget=docs.agg(F.sum(token_count(F.col("text")))).first()[0] or 0)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token ids, and decode these back into text."""
    return encode_documents(read_raw(spark, root, "documents"), PIECE_MODEL, decode=True)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Keep each line that several documents share in the last of them, and give a digest of what stays of each text."""
    kept = drop_repeated_lines(read_raw(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two tokenizers over all documents and say how usual the links of each document are."""
    return scored_alignments(aligned_tokens(read_raw(spark, root, "documents"), BYTE_VOCABULARY, PIECE_MODEL)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps",
    )
