"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

import numpy as np

from creditstress.llm import spelling
from creditstress.llm.spelling import Tree, letter_counts, spelling_forms, word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    beside = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: b[0] for w, b in beside.items() if b and words[b[0]] >= 10 * words[w]}
    rows = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, words[w], len(beside[w]), words.get(form.get(w))))
    return sorted(rows, key=str)


def made_up_words(rng, count):
    """Words over few letters, many of them one or two edits apart."""
    words = {"".join(rng.choices("abcdé", k=rng.randint(7, 9))) for _ in range(count)}
    for word in sorted(words)[:count]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "y" + word[at + 1 :]}
    return {w: rng.choice([1, 2, 3, 20, 200, 2000]) for w in words}


def test_equals_comparing_all_words(spark, monkeypatch):
    words = made_up_words(random.Random(6), 250) | {"x" * 5000: 2, "x" * 4999: 30, "x" * 4998: 300}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    for cell_words in (10_000, 60):
        monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
        assert sorted(map(tuple, spelling_forms(rows).collect()), key=str) == expected(words)
    assert spelling_forms(rows.limit(0)).count() == 0


def test_search_finds_every_point_one_edit_away():
    words = sorted(made_up_words(random.Random(8), 200))
    points = letter_counts(words)
    tree = Tree(points, 5)
    leaf_of = np.empty(len(words), int)
    for leaf, (start, end) in enumerate(zip(tree.starts[:-1], tree.starts[1:])):
        leaf_of[tree.members[start:end]] = leaf
    row, leaf, own = tree.leaves_near(points, falls=True)
    visited = set(zip(row.tolist(), leaf.tolist()))
    assert leaf[own][np.argsort(row[own])].tolist() == leaf_of.tolist()
    assert len(visited) < len(words) * (len(tree.starts) - 1) / 2
    for i, one in enumerate(words):
        for j, other in enumerate(words):
            if len(one) <= len(other) and near(one, other):
                assert (i, leaf_of[j]) in visited


def test_words_of_texts(spark):
    texts = ["Grösser GRösser grösser, kürzer.", None, "", "über-aus UNUSUAL_unusual unusual1unusual", "short", "x" * 100_000]
    found = word_counts(spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string"))
    plain = Counter(w for t in [*texts, texts[-1]] for w in re.findall("[a-zÀ-ÿ]{7,}", (t or "").translate(str.maketrans(spelling.UPPER, spelling.LOWER))))
    assert dict(found.collect()) == {w: n for w, n in plain.items() if n >= 2}
