"""From crawled documents to the token ids of a training mixture.

``run(spark, root)`` takes ``<root>/documents.parquet`` through all ``STAGES`` in
turn. Each stage gets the documents that the one before it kept, stored as
Parquet in the session's shared checkpoint folder, so lost executors repeat no
more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditstress.llm.common import stored
from creditstress.llm.jobs import PIECE_MODEL
from creditstress.llm.mixture import mix_documents
from creditstress.llm.near_duplicates import drop_near_duplicates
from creditstress.llm.pieces import encode_documents
from creditstress.llm.pseudonyms import pseudonymise, session_key
from creditstress.llm.quality import keep_good_documents
from creditstress.sources.tables import read_raw


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from sources that mostly do."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def linked_pseudonyms(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms that are the same in all documents."""
    return pseudonymise(docs, session_key(spark))


def training_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small domains, languages and sources; every document stays at least once."""
    return mix_documents(docs, temperature=0.9)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode each document of the mixture, as often as it occurs."""
    return encode_documents(docs, PIECE_MODEL)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("pseudonyms", linked_pseudonyms),
    ("mixture", training_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns doc_id, tokens and n_tokens."""
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
