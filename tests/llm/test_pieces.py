"""Encoding against the SentencePiece library, and exact round trips."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from creditstress.llm.pieces import decoded, encode_documents, encode_texts, vocabulary, vocabulary_words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no SentencePiece model")


def encode(texts):
    tokens, counts = encode_texts(iter(texts), vocabulary(MODEL))
    ends = counts.cumsum()
    return [tokens[end - size : end].tolist() for end, size in zip(ends, counts)]


def library(texts):
    return sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text("etaoin shr\n.", max_size=80)), min_size=1, max_size=8))
def test_equals_the_library_on_any_text(texts):
    texts = [text.encode("utf-8", "ignore").decode() for text in texts]
    assert encode(texts) == library(texts)


def test_equals_the_library_on_words_and_oddities():
    texts = ["", " ", "   ", "a  b   ", "internationalization of the unbelievable", "aaaa" * 50, "日本語 😀 Ａ é\x00\t\r\n", "=" * 99, "x" * 5000]
    assert encode(texts) == library(texts)


def test_documents_come_back_whole(spark):
    rows = [(1, "Grüße,\n\n  Welt ", 0), (2, None, 0), (3, "", 0), (4, "long text " * 30_000, 0), (4, "long text " * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = encode_documents(docs, MODEL, decode=True).collect()
    assert sorted((r.doc_id, r.decoded) for r in found) == sorted((i, text or "") for i, text, _ in rows)
    assert all(r.n_tokens == len(r.tokens) for r in found)
    again = encode_documents(docs, MODEL).withColumn("text", decoded("tokens", MODEL)).select("doc_id", "text").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.decoded) for r in found)
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_vocabulary_words_are_ordered_by_use():
    words = vocabulary_words(MODEL)
    assert words.index("the") < words.index("house") and len(words) > 5000
