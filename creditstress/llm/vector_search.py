"""Nearest neighbours by inner product in a tree of k-means clusters.

A tree of cluster centres is fitted on a sample; every vector is filed under a
leaf. A query walks the tree best bin first: a priority queue always opens the
nearest centre seen so far, so leaves come in the order in which they are likely
to hold neighbours. How many leaves a query visits is calibrated on sample
queries whose true neighbours are known, and grows with the query's distance to
its first leaf: queries far from all clusters have neighbours in many places.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from creditstress.llm.common import stored

#: Vectors that the tree is fitted on, at most, and queries that the visits are calibrated on.
SAMPLE_ROWS, CALIBRATION_QUERIES = 50_000, 200
#: Children of a node, and sample vectors that a leaf must hold to be split for more leaves.
BRANCHES, LEAF_ROWS = 4, 8
#: Share of true neighbours that calibrated visits must find.
RECALL = 0.97
#: Groups of queries by distance to their first leaf, each with visits of its own.
GRADES = 8
#: Vectors and queries that one task compares at once.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 4096


@dataclass
class Node:
    """A cluster: its centres and children, or the number of a leaf."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def fit_tree(points: np.ndarray, wanted: int, seed: int = 0) -> tuple[Node, int]:
    """Split the points by k-means into about ``wanted`` leaves; returns the root and the number of leaves."""
    random, leaves = np.random.default_rng(seed), 0
    # Clusters stop being split at twice the mean size, and so end near it.
    most = max(LEAF_ROWS, 2 * len(points) // wanted)

    def split(own: np.ndarray) -> Node:
        nonlocal leaves
        different = np.unique(own, axis=0) if len(own) > most else own[:1]
        if len(different) < 2:
            leaves += 1
            return Node(leaf=leaves - 1)
        centres = different[random.permutation(len(different))[:BRANCHES]]
        for _ in range(10):
            nearest = squared_distances(own, centres).argmin(1)
            centres = np.array([own[nearest == i].mean(0) for i in np.unique(nearest)])
        nearest = squared_distances(own, centres).argmin(1)
        used = np.unique(nearest)
        if len(used) < 2:
            leaves += 1
            return Node(leaf=leaves - 1)
        return Node(centres[used], [split(own[nearest == i]) for i in used])

    return split(points), leaves


def leaf_of(root: Node, points: np.ndarray) -> np.ndarray:
    """The leaf of each point: the nearest centre at every level."""
    found = np.zeros(len(points), np.int64)
    open_ = [(root, np.arange(len(points)))]
    while open_:
        node, own = open_.pop()
        if node.centres is None:
            found[own] = node.leaf
        elif len(own):
            nearest = squared_distances(points[own], node.centres).argmin(1)
            open_ += [(child, own[nearest == i]) for i, child in enumerate(node.children)]
    return found


def leaves_by_distance(root: Node, query: np.ndarray) -> Iterator[tuple[float, int]]:
    """Leaves with the distances of their centres, the nearest bin first."""
    queue, opened = [(0.0, 0, root)], 0
    while queue:
        distance, _, node = heapq.heappop(queue)
        if node.centres is None:
            yield distance, node.leaf
            continue
        for child, away in zip(node.children, squared_distances(query[None], node.centres)[0].tolist()):
            opened += 1
            heapq.heappush(queue, (away, opened, child))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings all to the same length.

    Among vectors of one length the nearest have the largest inner product.
    """
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def usable(vector: Column) -> Column:
    """Whether a vector holds finite numbers only, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


FOUND = "query_id long, vec_id long, score double"


def compare(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest of a block of vectors for each query of a block, ties to the smaller id.

    A query may bring a ``least`` score, below which it has enough neighbours.
    Matrix products pick the candidates. Their scores are then summed anew, in
    the same order for every pair, so that equal vectors tie wherever they stand.
    """
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, block, found = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float), []
    reach = np.sqrt((block**2).sum(1).max())
    for start in range(0, len(queries), 512):
        part = queries.iloc[start : start + 512]
        own, asked = part["query_id"].to_numpy(), np.stack(part["vector"]).astype(float)
        rough = asked @ block.T
        # One more than asked for, as the query itself may be among them; the margin covers rounding.
        last = max(0, len(ids) - count - 1)
        least = np.partition(rough, last, axis=1)[:, last]
        if "least" in part:
            least = np.maximum(least, part["least"].to_numpy())
        least = least - 1e-12 * reach * np.sqrt((asked**2).sum(1))
        row, column = np.nonzero((rough >= least[:, None]) & (ids != own[:, None]))
        scores = np.einsum("id,id->i", asked[row], block[column])
        order = np.lexsort((ids[column], -scores, row))
        row, column, scores = row[order], column[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        near = place < count
        found.append(pd.DataFrame({"query_id": own[row[near]], "vec_id": ids[column[near]], "score": scores[near]}))
    return pd.concat(found)


def top(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def exact_neighbours(vectors: DataFrame, queries: pd.DataFrame, count: int) -> DataFrame:
    """The true neighbours of a few queries, each compared with all vectors."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (compare(queries, batch, count) for batch in batches)

    return top(vectors.select("vec_id", "vector").mapInPandas(nearest, FOUND), count)


def calibrated_visits(root: Node, longest: float, queries: pd.DataFrame, truth: pd.DataFrame, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaves to visit by distance to the first leaf: upper bounds of the grades, and visits for each.

    ``truth`` has the query_id and the vector of each true neighbour. A grade's
    visits are the fewest that find the wanted share of its neighbours.
    """
    held = leaf_of(root, lifted(np.stack(truth["vector"]).astype(float), longest))
    wanted = pd.Series(held).groupby(truth["query_id"].to_numpy()).apply(list)
    first, needed = [], []
    for query_id, vector in zip(queries["query_id"], queries["vector"]):
        order = list(leaves_by_distance(root, np.append(np.asarray(vector, float), 0.0)))
        place = {leaf: i + 1 for i, (_, leaf) in enumerate(order)}
        first.append(order[0][0])
        needed.append([place[leaf] for leaf in wanted.get(query_id, [])])
    grades = np.array_split(np.argsort(first), min(GRADES, len(first)))
    bounds = np.array([first[own[-1]] for own in grades])
    visits = np.array([np.quantile(np.concatenate([needed[i] for i in own] + [[1]]), recall, method="higher") for own in grades])
    bounds[-1] = np.inf
    return bounds, np.maximum.accumulate(visits).astype(int)


def visited(asked: DataFrame, filed: DataFrame, count: int) -> DataFrame:
    """What queries find in the ``leaves`` they visit.

    Leaves and the queries that visit them are cut into blocks, so that full or
    popular leaves are spread over many tasks.
    """
    calls = asked.select("query_id", "vector", "least", F.explode("leaves").alias("leaf"))
    sizes = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("vector_blocks"))
    callers = calls.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    blocks = stored(sizes.join(callers, "leaf"), "leaf-blocks")

    def dealt(rows: DataFrame, own: str, key: str, other: str) -> GroupedData:
        """Each row goes to one of its own blocks, once for every block of the other side."""
        one = F.pmod(F.xxhash64(F.lit(3), key), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        columns = [c for c in rows.columns if c in (key, "vector", "leaf", "least")]
        return rows.join(blocks, "leaf").select(*columns, one, every).groupBy("leaf", "vector_blocks", "query_blocks")

    members = dealt(filed, "vector_blocks", "vec_id", "query_blocks")
    queries = dealt(calls, "query_blocks", "query_id", "vector_blocks")
    return queries.cogroup(members).applyInPandas(lambda q, v: compare(q, v, count), FOUND)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, count: int = 20, recall: float = RECALL, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors of largest inner product for every row that ``is_query`` selects.

    Returns query_id, ``rank`` from 1, vec_id and ``score``, the inner product
    in double precision; ties go to the smaller vec_id. A row is no neighbour of
    itself. Null and zero vectors and those with null or non-finite components
    take no part; all others must have one length. All of them are filed in the
    tree, which is fitted on at most ``SAMPLE_ROWS`` of them, taken by a hash of
    the id. Rows that repeat a vec_id and its vector count once.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = stored(rows.dropDuplicates(["vec_id"]), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(norm), F.lit(0.0))).first()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_hash = F.xxhash64(F.lit(1), "vec_id")
    share = min(1.0, SAMPLE_ROWS / total) * 0.98 if total > SAMPLE_ROWS else 1.0
    taken = rows.where(F.shiftrightunsigned(by_hash, 11) < int(share * 2**53)).select("vector").limit(SAMPLE_ROWS).toPandas()
    # With leaves as many as half the root of the rows, neither their number nor their size gets out of hand.
    root, _ = fit_tree(lifted(np.stack(taken["vector"]).astype(float), longest), max(1, round(total**0.5 / 2)))

    @F.pandas_udf("long")
    def leaf(held: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(root, lifted(np.stack(held).astype(float), longest)))

    tests = rows.orderBy(F.xxhash64(F.lit(2), "vec_id")).limit(CALIBRATION_QUERIES).select(F.col("vec_id").alias("query_id"), "vector").toPandas()
    truth = exact_neighbours(rows, tests, count).join(rows, "vec_id").select("query_id", "vector").toPandas()
    bounds, visits = calibrated_visits(root, longest, tests, truth, recall) if len(truth) else (np.array([np.inf]), np.array([1]))

    @F.pandas_udf("array<long>")
    def leaves_to_visit(asked: pd.Series) -> pd.Series:
        def widened(query: np.ndarray) -> list[int]:
            order = leaves_by_distance(root, np.append(query, 0.0))
            away, leaf = next(order)
            more = visits[np.searchsorted(bounds, away)] - 1
            return [leaf, *(found for _, (_, found) in zip(range(more), order))]

        return asked.map(widened)

    filed = stored(rows.withColumn("leaf", leaf("vector")), "filed-vectors")
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector", leaves_to_visit("vector").alias("leaves"))
    asked = stored(asked.withColumn("soon", F.ceil(F.sqrt(F.size("leaves"))).cast("int")), "visits")
    # The first leaves set the bar: of the others, only vectors that are nearer than what these gave can count.
    soon = asked.select("query_id", "vector", F.slice("leaves", 1, F.col("soon")).alias("leaves"), F.lit(float("-inf")).alias("least"))
    near = stored(top(visited(soon, filed, count), count), "near-vectors")
    bar = near.where(F.col("rank") == count).select("query_id", F.col("score").alias("least"))
    late = asked.select("query_id", "vector", F.slice("leaves", F.col("soon") + 1, F.size("leaves")).alias("leaves")).join(bar, "query_id", "left")
    rest = visited(late.withColumn("least", F.coalesce("least", F.lit(float("-inf")))), filed, count)
    return top(near.drop("rank").unionByName(rest), count).select("query_id", "rank", "vec_id", "score")
