"""Near-duplicates: alignment against plain edit distance, classes against planted copies."""

import random

import numpy as np

from creditstress.llm.near_duplicates import alike, banded_distance, classes_of, drop_near_duplicates, near_duplicate_classes, rare_words, remaining_pairs, sketches, word_hashes, word_parity

SCHEMA = "doc_id long, text string, class_id string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_banded_distance_equals_edit_distance():
    rng = random.Random(7)
    for _ in range(3000):
        letters = rng.choice([2, 3, 9])
        longer = [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
        shorter = [x for x in longer if rng.random() > 0.2] if rng.random() < 0.6 else [rng.randrange(letters) for _ in range(rng.randint(0, len(longer)))]
        band, distance = rng.randint(0, 40), edit_distance(longer, shorter)
        assert banded_distance(longer, shorter, band) == (distance if distance <= band else None)
        assert alike(longer, shorter) == (distance <= int(0.2 * len(longer) + 1e-9))


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_planted_copies_share_a_class_and_others_do_not(spark):
    rng, rows, family = random.Random(3), [], {}
    passage = words(rng, 60)
    for f in range(40):
        base = words(rng, rng.choice([60, 150, 600]))
        for copy in range(rng.choice([1, 1, 2, 5])):
            text = list(base)
            for _ in range(copy * len(base) // 100):
                text[rng.randrange(len(text))] = "edited"
            family[len(rows)] = f
            rows.append((len(rows), " ".join(text), "x"))
    for _ in range(20):  # these share a passage only
        family[len(rows)] = len(rows) + 1000
        rows.append((len(rows), " ".join(words(rng, 90) + passage + words(rng, 90)), "x"))
    found = dict(near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect())
    first = {}
    for doc in sorted(family):
        first.setdefault(family[doc], doc)
    assert found == {doc: first[f] for doc, f in family.items()}


def test_copies_are_found_among_many_texts_with_the_same_passages(spark):
    rng = random.Random(5)
    passage = words(rng, 150)
    texts = [passage + words(rng, 90) for _ in range(60)]
    for i in range(20, 30):
        # A near copy whose own words are all edited here and there, so that most common sketches are those of the passage.
        texts[i + 10] = passage + [w if k % 4 else f"edited{k}" for k, w in enumerate(texts[i][150:])]
    found = dict(near_duplicate_classes(spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], SCHEMA)).collect())
    assert found == {i: i - 10 if 30 <= i < 40 else i for i in range(60)}


def test_only_similar_texts_are_compared_among_many_with_the_same_repeated_phrase(spark):
    rng = random.Random(8)
    phrase = ["all", "rights"] * 270
    texts = [words(rng, 230) + phrase for _ in range(60)]
    # A near copy that has a third of its own words edited.
    texts.append([w if k % 3 or k >= 230 else f"edited{k}" for k, w in enumerate(texts[20])])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "text_id long, text string")
    shared = spark.createDataFrame([(7, i, -1, 99) for i in range(len(texts))], "sketch long, text_id long, first long, last long")
    none = spark.createDataFrame([], "text_id long, class_id long")
    assert [(r.a, r.b) for r in remaining_pairs(shared, rows, none).collect()] == [(60, 20)]


def test_similar_texts_share_a_rare_word():
    rng = random.Random(9)
    for _ in range(500):
        one = [rng.randrange(50) for _ in range(rng.randint(1, 60))]
        other = [x if rng.random() > 0.15 else rng.randrange(50) for x in one if rng.random() > 0.05] or one
        counts = np.array([rng.randrange(5) for _ in range(16)])
        rare = [set(rare_words(word_hashes([str(x) for x in text]), counts).tolist()) for text in (one, other)]
        assert rare[0] & rare[1] or not alike(one, other)
        parity = [word_parity(word_hashes([str(x) for x in text])) for text in (one, other)]
        changed = int(np.bitwise_count((parity[0] ^ parity[1]).view(np.uint64)).sum()) + abs(len(one) - len(other))
        assert changed <= 2 * int(0.2 * max(len(one), len(other)) + 1e-9) or not alike(one, other)


def test_a_repeated_passage_leaves_other_sketches_alone():
    text = words(random.Random(2), 300)
    assert len(set(sketches(word_hashes(text))) & set(sketches(word_hashes(text + text[:6])))) > 16


def test_odd_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (8, "a b", "x"), (9, "a b", "x"), (9, "a b", "x"), (10, "alone", "x"), (11, "same " * 40_000, "x"), (12, "same " * 39_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(near_duplicate_classes(docs).collect()) == [(3, 3), (5, 3), (8, 8), (9, 8), (9, 8), (10, 10), (11, 11), (12, 11)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 8, 10, 11]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    shared_ids = [(1, "one two three", "x"), (1, "a text of its own", "x"), (1, "a text of its own", "y"), (None, "one two three", "x"), (None, "no id", "x"), (None, "no id", "x")]
    kept = drop_near_duplicates(spark.createDataFrame(shared_ids, SCHEMA))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id"), (1, "a text of its own"), (1, "one two three")]


def test_classes_follow_long_chains(spark):
    chain = [(i + 1, i) for i in range(1, 60)] + [(200, 100), (300, 200), (300, 100)]
    found = dict(classes_of(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 61)} | {200: 100, 300: 100}
