"""Repeated lines against plain Python, over batches in any order."""

import random
import string
from collections import defaultdict

import pytest

from creditstress.llm.line_runs import FAN_IN, add_batch, document_lines, drop_known_lines, drop_repeated_lines, known_lines

SCHEMA = "doc_id long, text string, n_lines string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows, least=3):
    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    found = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < least or max(holders[key(x)]) == (-1 if doc is None else doc)]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def result(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: lines with other white space, case, non-ASCII capitals, and lengths around the limit.
    rng = random.Random(4)
    lines = ["All rights reserved by X", "  ALL rights reserved by x\t", "ÄÖÜ straße äöü ÄÖÜ ß", "äöü straße äöü ÄÖÜ ß", "x" * 19, "x" * 20, "é" * 19, "é" * 20,
             "\x1f unit separators stay \x1f", "", " ", "\r", *(f"a line of its own, number {i}" for i in range(40))]
    found = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 9))), "x") for i in range(60)]
    return [*found, found[0], (7, "All rights reserved by x", "x"), (None, lines[0], "x"), (None, None, "x"), (90, "", "x"), (91, (lines[0] + "\n") * 30_000, "x")]


def test_equals_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = drop_repeated_lines(docs)
    assert result(found) == expected(rows)
    assert found.columns == ["doc_id", "text", "n_lines_input", "n_lines", "n_dropped"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_batches_in_any_order_give_the_same_runs(spark, rows):
    rows = [row for row in rows if row[0] is not None]
    docs = spark.createDataFrame(rows, SCHEMA)
    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1]):
        runs = []
        for part in order:
            runs = add_batch(runs, document_lines(docs.where(f"doc_id % 5 = {part}")))
        assert [run.level for run in runs] == [1, 0] and FAN_IN == 4
        assert result(drop_known_lines(docs, document_lines(docs), runs)) == expected(rows)


def test_settled_lines_add_nothing(spark):
    shared = "a line that all of them share"
    newest_first = [[(i, shared, "x") for i in ids] for ids in ((30, 31, 32), (20, 21), (10, 11))]
    runs = []
    for batch in newest_first:
        runs = add_batch(runs, document_lines(spark.createDataFrame(batch, SCHEMA)))
    assert [spark.table(run.table).count() for run in runs] == [1, 0, 0]
    assert [(r.docs, r.last_doc) for r in known_lines(spark, runs).collect()] == [(3, 32)]
