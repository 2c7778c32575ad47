"""The stages in turn: what each keeps, and that the columns of documents stay."""

import os
import random

import pytest

import corpus_pipeline
from creditstress.llm.jobs import PIECE_MODEL

pytestmark = pytest.mark.skipif(not os.path.exists(PIECE_MODEL), reason="TOKENIZER_DIR holds no SentencePiece model")


def test_stages_keep_clean_documents_once_or_more(spark, tmp_path):
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    clean = [(i, text(), "en", f"s{i % 3}", 0) for i in range(60)]
    copies = [(100 + i, clean[i][1], "en", "s1", 0) for i in range(5)] + [(200 + i, clean[i][1] + " more", "en", "s1", 0) for i in range(5)]
    # A made-up mail address to be replaced, and documents without use.
    rows = clean[:-1] + [(59, clean[59][1] + " bob@acme.com", "en", "s2", 0)] + copies + [(300, "short", "en", "s1", 0), (301, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = docs.collect()
    assert {r.doc_id for r in kept} == set(range(60))
    assert not [r for r in kept if "acme" in r.text]


def test_run_takes_a_folder(spark, tmp_path):
    docs = spark.createDataFrame([(1, "word " * 10, "en", "s", 50)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "tokens", "n_tokens"]
