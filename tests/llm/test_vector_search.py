"""Nearest vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from creditstress.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def searched(spark, rows, asks, count):
    found = {}
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    for r in nearest_vectors(vectors, asks, count).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def brute(rows, query, count):
    """Largest inner products in double precision, ties to the smaller id."""
    own = np.array(dict(rows)[query], np.float32).astype(float)
    scores = [(-float(np.array(v, np.float32).astype(float) @ own), i) for i, v in rows if i != query]
    return [i for _, i in sorted(scores)[:count]]


def test_recall_on_clusters_and_scattered_vectors_of_any_length(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = [centres[i % 30] + 0.1 * rng.normal(size=16) if i % 4 else rng.normal(size=16) for i in range(4000)]
    rows = [(i, (p * rng.uniform(0.5, 1.5)).tolist()) for i, p in enumerate(points)]
    found = searched(spark, rows, F.col("vec_id") % 50 == 0, 10)
    assert len(found) == 80 and all(len(hits) == 10 for hits in found.values())
    recall = np.mean([len({i for i, _ in hits} & set(brute(rows, q, 10))) / 10 for q, hits in found.items()])
    assert recall >= 0.9


def test_ties_and_unusable_vectors(spark):
    good = [(i, [1.0, 2.0]) for i in range(300, 0, -1)]
    bad = [(1000, None), (1001, [0.0, 0.0]), (1002, [float("nan"), 1.0]), (1003, [float("inf"), 1.0]), (1004, [None, 1.0]), (1005, [])]
    found = searched(spark, good + bad, F.col("vec_id").isin(2, 1001, 1003), 5)
    assert found == {2: [(i, 5.0) for i in (1, 3, 4, 5, 6)]}


def test_few_or_no_vectors(spark):
    assert searched(spark, [(1, [1.0]), (2, [3.0])], F.lit(True), 20) == {1: [(2, 3.0)], 2: [(1, 3.0)]}
    assert searched(spark, [(1, [1.0])], F.lit(True), 20) == {}
    assert searched(spark, [(1, None)], F.lit(True), 20) == {}
