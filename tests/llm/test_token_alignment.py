"""Token alignment against the tokenizer libraries and plain Python."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from creditstress.llm.token_alignment import aligned_tokens, byte_tokenizer, exact_tokenizer, groups, scored_alignments

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not os.path.exists(A), reason="TOKENIZER_DIR holds no vocabularies")


@given(st.lists(st.integers(1, 4), max_size=30), st.lists(st.integers(1, 4), max_size=30))
def test_groups_and_overlaps_equal_plain_search(a, b):
    total = max(sum(a), sum(b))
    a, b = ([*sizes, total - sum(sizes)] if sum(sizes) < total else sizes for sizes in (a, b))
    ends_a, ends_b = list(accumulate(a)), list(accumulate(b))
    in_a, in_b, first, second = groups(np.array(ends_a, np.int64), np.array(ends_b, np.int64))
    both = sorted(set(ends_a) & set(ends_b))
    assert np.cumsum(in_a).tolist() == [ends_a.index(end) + 1 for end in both]
    assert np.cumsum(in_b).tolist() == [ends_b.index(end) + 1 for end in both]
    sharing = [(i, j) for i, x in enumerate(ends_a) for j, y in enumerate(ends_b) if x - a[i] < y and y - b[j] < x]
    assert list(zip(first.tolist(), second.tolist())) == sharing


@needs_files
@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("etaoin shr\n\t'.0", max_size=90)))
def test_byte_tokens_equal_the_library(text):
    text = text.encode("utf-8", "ignore").decode()
    assert byte_tokenizer(A).encode(text) == exact_tokenizer(A).encode(text, add_special_tokens=False).ids


def expected(rows):
    """Per text, tokens are cut where both sides end."""
    exact, pieces = exact_tokenizer(A), sentencepiece.SentencePieceProcessor(model_file=B)
    found, counts = [], Counter()
    for doc, text, _ in rows:
        if not text or "▁" in text:
            found.append((doc, [], [], []))
            continue
        a, b = exact.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        size = {"a": [len(byte_tokenizer(A).texts[i]) for i in a], "b": [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]}
        ends_a, ends_b = (dict(zip(accumulate(size[side]), range(len(size[side])))) for side in "ab")
        parts, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            parts.append((a[i : ends_a[end] + 1], b[j : ends_b[end] + 1]))
            i, j = ends_a[end] + 1, ends_b[end] + 1
        counts.update((one[-1], other[-1]) for one, other in parts)
        found.append((doc, a, b, parts))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    result = []
    for doc, a, b, parts in found:
        links = [(one[-1], other[-1]) for one, other in parts]
        text = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in parts)
        digest = hashlib.sha256(text.encode()).hexdigest() if parts else ""
        result.append((doc, len(a), len(b), len(parts), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return sorted(result, key=str)


@needs_files
def test_documents_equal_plain_python(spark):
    texts = ["the internationalization of Grüße", "the the the", None, "", "a▁b", "<|endoftext|> <s> 日本語 😀\x00", " " * 3000 + "x", "word " * 40_000, " "]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(0, texts[0], 1), (None, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens_a int")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = scored_alignments(aligned_tokens(docs, A, B)).select(columns)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert scored_alignments(aligned_tokens(docs.limit(0), A, B)).count() == 0


@needs_files
def test_tokens_and_groups_stand_for_the_text(spark):
    row = aligned_tokens(spark.createDataFrame([(1, "unbelievable Grüße")], "doc_id long, text string"), A, B).first()
    assert b"".join(byte_tokenizer(A).texts[i] for i in row.tokens_a).decode() == " unbelievable Grüße"
    assert (sum(row.sizes_a), sum(row.sizes_b)) == (len(row.tokens_a), len(row.tokens_b)) == (row.n_a, row.n_b)
