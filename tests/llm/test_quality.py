"""Quality measures against plain Python; verdicts on hosts."""

import random
import re

from creditstress.llm.quality import judge_documents, keep_good_documents

SCHEMA = "doc_id long, text string, source string, kept string"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "é", "#", "😀", " ", " ", "\n", "\t", "\r", "\x0b", "\u00a0"]) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    texts += [None, "", "a b a b a b", "x x x", "x x x x", "a b c\na b c"]
    found = judge_documents(spark.createDataFrame([(i, t, "s", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def good(i):
    return " ".join(f"word{i}x{k}" for k in range(60))


def test_hosts_that_mostly_fail_lose_all_and_small_ones_get_the_benefit_of_the_doubt(spark):
    rows = [(i, "too short" if i % 10 < 9 else good(i), "farm", "") for i in range(500)]
    rows += [(1000 + i, good(i), f"host{i % 8}", "") for i in range(400)]
    rows += [(2000, "too short", "tiny", ""), (2001, good(1), "tiny", ""), (2002, good(2), None, ""), (2003, "# " * 80 + good(3), "host1", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(1000, 1400), 2001, 2002}


def test_repeated_long_and_missing_rows(spark):
    long = " ".join(str(k) for k in range(200_000))
    docs = spark.createDataFrame([(1, good(1), "s", ""), (1, good(1), "s", ""), (1, "short", "s", ""), (2, long, "s", ""), (None, good(5), "s", "")], SCHEMA)
    assert sorted(str(r.doc_id) for r in keep_good_documents(docs).collect()) == ["1", "1", "2", "None"]
    assert keep_good_documents(docs.limit(0)).count() == 0
