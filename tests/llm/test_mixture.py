"""Budgets against hand-computed shares; documents taken as often as their leaf needs."""

import pytest
from pyspark.sql import functions as F

from creditstress.llm.mixture import fill_siblings, mix_documents, mixture_epochs

SCHEMA = "doc_id long, text string, domain string, lang string, source string, epochs string"


def docs(spark, rows):
    return spark.createDataFrame([(*row, "own") for row in rows], SCHEMA)


def test_shortages_go_to_siblings(spark):
    rows = [("p", "a", 10.0, 1.0, 100.0), ("p", "b", 30.0, 1.0, 100.0), ("p", "c", 500.0, 2.0, 100.0), ("q", "d", 5.0, 1.0, 100.0)]
    found = dict(fill_siblings(spark.createDataFrame(rows, "parent string, node string, most double, weight double, given double")).collect())
    # a is full at 10; the other 90 go 1 : 2, which is all that b can take.
    assert found == pytest.approx({"a": 10, "b": 30, "c": 60, "d": 5})


def test_targets_are_met_and_ancestors_only_get_what_siblings_leave(spark):
    nine = " ".join("w" * 1 for _ in range(9))  # ten tokens with the end mark
    rows = [(i, nine, "web", "en", "big") for i in range(1000)]
    rows += [(1000 + i, nine, "web", "de", "small") for i in range(10)]
    rows += [(2000 + i, nine, "books", "en", "x") for i in range(200)]
    weights = {"domain": {"web": 1, "books": 1}, "lang": {"en": 1, "de": 1}, "source": {}}
    found = mixture_epochs(docs(spark, rows), weights, budget=4000, max_epochs=4)
    taken = {r.source: r.taken for r in found.groupBy("source").agg(F.sum(F.col("tokens") * F.col("epochs")).alias("taken")).collect()}
    # Half of 4,000 for each domain; the small source gives 4 epochs of 100, its sibling the rest of the web's half.
    assert taken == {"big": 1600, "small": 400, "x": 2000}
    assert found.count() == len(rows)
    assert {r.epochs for r in found.where("source = 'small'").collect()} == {4}
    assert {r.epochs for r in found.where("source = 'big'").collect()} == {0, 1}


def test_without_a_budget_every_document_stays(spark):
    rows = [(i, "some words here", None if i % 7 else "d", "en", "hot" if i % 3 else f"s{i % 5}") for i in range(300)]
    rows += [(400, None, "d", None, None), (401, "", "d", None, None), (402, "w " * 50_000, "d", "en", "s1"), (None, "a", "d", "en", "s1")]
    mixed = mix_documents(docs(spark, rows))
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r.doc_id for r in mixed.collect()} == {row[0] for row in rows}
    assert {r.epochs for r in mixed.collect()} == {"own"}


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a b", "d", "en", "s"), (1, "a b", "d", "en", "s"), (2, "c d", "d", "en", "s")]
    found = {r.doc_id: (r.copies, r.epochs) for r in mixture_epochs(docs(spark, rows)).collect()}
    assert found == {1: (2, 1), 2: (1, 1)}
    assert mix_documents(docs(spark, rows)).count() == 3
    assert mix_documents(docs(spark, rows).limit(0)).count() == 0
    assert mixture_epochs(docs(spark, rows).drop("domain")).count() == 2
