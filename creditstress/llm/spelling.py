"""Groups spelling variants: words that differ from a much commoner one by one letter.

Words are points whose coordinates count their letters. An edit of one letter
raises at most one coordinate by one and lowers at most one by one, so the
distance is two at most. K-d trees over these points answer which words can be that close: a
search enters the far side of a cut only if a single rise or fall leads there.
The letters of those found are then compared in order. A tree over a sample
of the words deals them into cells of a similar size; each cell is searched by one task,
for its own words and those that come close to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.llm.common import stored

LETTERS = r"[a-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_USES = 7, 2
#: A word is a variant of one that is used so many times as often.
COMMONER = 10
#: Letters are counted by code point in so many places.
PLACES = 32
#: Words in a cell, about, and the most words that the tree of cells is fitted to.
CELL_WORDS, SAMPLE_WORDS = 10_000, 200_000
LEAF_WORDS = 16
#: Pairs of words that a task compares at once.
BLOCK = 1_000_000


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how many of its letters fall in each place."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % PLACES
    cells = np.repeat(np.arange(len(words)) * PLACES, sizes) + letters
    return np.bincount(cells, minlength=len(words) * PLACES).reshape(-1, PLACES)


class Tree:
    """A k-d tree over letter counts. ``members[starts[i]:starts[i + 1]]`` are the points of leaf i."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.places, self.cuts, self.sides, leaves = [], [], [], []
        todo = [(np.arange(len(points)), None)]
        while todo:
            rows, parent = todo.pop()
            counts = points[rows]
            cuts = counts.mean(axis=0).astype(np.int64) if len(rows) else np.zeros(PLACES, np.int64)
            above = (counts > cuts).sum(axis=0)
            evenness = np.minimum(above, len(rows) - above)
            place = int(evenness.argmax())
            if len(rows) <= leaf_size or not evenness[place]:
                node = ~len(leaves)
                leaves.append(rows)
            else:
                node = len(self.cuts)
                self.places.append(place)
                self.cuts.append(cuts[place])
                self.sides.append([0, 0])
                right = counts[:, place] > cuts[place]
                todo += [(rows[~right], (node, 0)), (rows[right], (node, 1))]
            if parent:
                self.sides[parent[0]][parent[1]] = node
        self.root = 0 if self.cuts else -1
        self.places, self.cuts = np.array(self.places, np.int64), np.array(self.cuts, np.int64)
        self.sides = np.array(self.sides, np.int64).reshape(-1, 2)
        self.members = np.concatenate(leaves)
        self.starts = np.cumsum([0, *map(len, leaves)])

    def leaves_near(self, points: np.ndarray, falls: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves that can hold a point with one count higher and, if it ``falls``, one lower.

        Returns numbers of points, leaves, and whether it is the point's own leaf.
        """
        row, node = np.arange(len(points)), np.full(len(points), self.root)
        # The place that has risen or fallen on the way to a node; -1 if none has.
        unused = -1 if falls else PLACES
        rose, fell = np.full(len(points), -1), np.full(len(points), unused)
        found = []
        while True:
            done = node < 0
            found.append((row[done], ~node[done], (rose[done] < 0) & (fell[done] == unused)))
            row, node, rose, fell = (values[~done] for values in (row, node, rose, fell))
            if not len(row):
                return tuple(map(np.concatenate, zip(*found)))
            place, cut = self.places[node], self.cuts[node]
            count = points[row, place] + (rose == place) - (fell == place)
            side = (count > cut).astype(np.int64)
            up = np.flatnonzero((count == cut) & (rose < 0) & (fell != place))
            down = np.flatnonzero((count == cut + 1) & (fell < 0) & (rose != place))
            node, other = self.sides[node, side], self.sides[node, 1 - side]
            row = np.concatenate([row, row[up], row[down]])
            node = np.concatenate([node, other[up], other[down]])
            rose, fell = np.concatenate([rose, place[up], rose[down]]), np.concatenate([fell, fell[up], place[down]])


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether pairs of words, rows of code points, differ by one letter replaced or (if one is longer) inserted."""
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return (shorter != longer).sum(axis=1) == 1
    before = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= size


def near_pairs(words: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of a word and of a near one, for all pairs in which the longer one is among the cell's ``own``.

    Pairs of equal length come once from either side if the cell owns both.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes[own]):
        inside = np.flatnonzero(own & (sizes == size))
        points = letter_counts(words[inside].tolist())
        tree = Tree(points, LEAF_WORDS)
        letters = words[inside].astype(f"U{size}").view(np.uint32).reshape(-1, size)
        parity = (points & 1) @ (1 << np.arange(PLACES))
        for other in (size - 1, size):
            asked = np.flatnonzero(sizes == other)
            for start in range(0, len(asked), 4096):
                part = asked[start : start + 4096]
                counts = letter_counts(words[part].tolist())
                part_parity = (counts & 1) @ (1 << np.arange(PLACES))
                part_letters = words[part].astype(f"U{other}").view(np.uint32).reshape(-1, other)
                row, leaf, _ = tree.leaves_near(counts, falls=other == size)
                in_leaf = np.diff(tree.starts)[leaf]
                cuts = np.searchsorted(np.cumsum(in_leaf), np.arange(0, in_leaf.sum() + BLOCK, BLOCK))
                for low, high in zip(cuts[:-1], [*cuts[1:-1], len(leaf)]):
                    first = np.repeat(row[low:high], in_leaf[low:high])
                    ends = np.cumsum(in_leaf[low:high])
                    at = np.repeat(tree.starts[leaf[low:high]] - ends + in_leaf[low:high], in_leaf[low:high]) + np.arange(len(first))
                    second = tree.members[at]
                    close = np.flatnonzero(np.bitwise_count(part_parity[first] ^ parity[second]) <= 2)
                    first, second = first[close], second[close]
                    same = one_edit(part_letters[first], letters[second])
                    yield part[first[same]], inside[second[same]]
                    if other < size:
                        yield inside[second[same]], part[first[same]]


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """How often each word occurs in all texts (column ``text``): ``word`` and ``n``. Only A-Z is lower-cased."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_uses)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; no word twice) that has near words: how many, and the commonest (of several, the first in code-point order)."""
    total = words.count()
    sample = words.select("word").sample(min(1.0, SAMPLE_WORDS / max(total, 1)), seed=1).toPandas()["word"].tolist()
    cells = Tree(letter_counts(sample), max(1, math.ceil(len(sample) * CELL_WORDS / max(total, 1))))
    cells.members = None

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells_near(words: pd.Series) -> pd.Series:
        row, leaf, own = cells.leaves_near(letter_counts(words.tolist()), falls=True)
        order = np.lexsort((~own, row))
        return pd.Series(np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(words)))[:-1]))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        words, n, own = rows["word"].to_numpy(object), rows["n"].to_numpy(), rows["place"].to_numpy() == 0
        order = np.array(sorted(range(len(words)), key=words.__getitem__))
        order = order[np.argsort(-n[order], kind="stable")]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for word, near in near_pairs(words, own):
            np.add.at(count, word, 1)
            np.minimum.at(best, word, rank[near])
        found = np.flatnonzero(count)
        near = order[best[found]]
        return pd.DataFrame({"word": words[found], "n_near": count[found], "near": words[near], "near_n": n[near]})

    placed = words.select("word", "n", F.posexplode(cells_near("word")).alias("place", "cell"))
    found = placed.groupBy("cell").applyInPandas(search, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("near")).select(
        "word", "n_near", F.col("near.word").alias("near"), (-F.col("near.n")).alias("near_n"),
    )


def spelling_forms(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """The usual form of each of ``words`` (word, n; no word twice).

    ``form`` is the commonest word one letter away if it is used at least
    ``commoner`` times as often, else null; ``form_n`` its uses. ``root`` is where following
    forms ends, the word itself if it has none. ``n_near`` counts all words that
    are one letter away. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("near_n") >= commoner * F.col("n")
    found = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")),
        "forms",
    )
    # Uses grow with each form, so a chain is short; every turn doubles the way that a root stands for.
    roots = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if further.join(roots, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
