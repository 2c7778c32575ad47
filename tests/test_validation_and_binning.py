"""Discrimination figures against counting all pairs, and bins against trying all cuts."""

import itertools
import math
import random

import pytest

from creditstress.operators.binning import ALL_CUTS, monotone_bins
from creditstress.operators.validation import discrimination

APPLICANTS = "Age int, CreditAmount int, Duration int, Risk string"


def test_discrimination_equals_counting_all_pairs(spark):
    draw = random.Random(5)
    rows = [(draw.random() < 0.3, draw.choice([0.05, 0.1, 0.2]), draw.randrange(50) / 50) for _ in range(300)]
    found = discrimination(spark.createDataFrame(rows, "bad boolean, coarse double, fine double"), {"a": "coarse", "b": "fine"}).first()
    assert (found.good_count, found.bad_count) == (sum(not r[0] for r in rows), sum(r[0] for r in rows))
    for place, name in ((1, "a"), (2, "b")):
        bad, good = ([r[place] for r in rows if r[0] == kind] for kind in (True, False))
        won = sum((x > y) + (x == y) / 2 for x in bad for y in good) / len(bad) / len(good)
        gap = max(abs(sum(x <= t for x in bad) / len(bad) - sum(y <= t for y in good) / len(good)) for t in bad + good)
        assert found[f"{name}_auc"] == pytest.approx(won) and found[f"{name}_max_gap"] == pytest.approx(gap)


@pytest.mark.parametrize("rows", [[], [(False, 0.1)]])
def test_discrimination_is_null_without_both_kinds(spark, rows):
    found = discrimination(spark.createDataFrame(rows, "bad boolean, score double"), {"a": "score"}).first()
    assert tuple(found) == (len(rows), 0, None, None)


def best_value(rows: list[tuple[int, str]], most: int = 5, share: float = 0.05) -> float:
    """Greatest information value of all allowed splits, by trying each."""
    values = sorted({v for v, _ in rows})
    counts = {v: (sum(r == (v, "good") for r in rows), sum(r == (v, "bad") for r in rows)) for v in values}
    goods, bads = (sum(c[i] for c in counts.values()) for i in (0, 1))
    best = 0.0
    for size in range(most):
        for cuts in itertools.combinations(range(1, len(values)), size):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
            sums = [tuple(sum(counts[v][i] for v in part) for i in (0, 1)) for part in parts]
            rates = [b / (g + b) for g, b in sums]
            steps = [y - x for x, y in zip(rates, rates[1:])]
            if all(g and b and g + b >= share * len(rows) for g, b in sums) and (all(s > 0 for s in steps) or all(s < 0 for s in steps)):
                best = max(best, sum((g / goods - b / bads) * math.log(g / goods / (b / bads)) for g, b in sums))
    return best


def test_bins_are_the_best_of_all_splits(spark):
    draw = random.Random(3)
    rows = [(age, draw.randrange(12), None, "bad" if draw.random() < 0.2 + age / 40 else "good") for age in (draw.randrange(14) for _ in range(400))]
    rows += [(3, 3, 3, "unknown"), (None, None, None, "bad")]
    bins = monotone_bins(spark.createDataFrame(rows, APPLICANTS)).collect()
    assert {b.attribute for b in bins} == {"Age", "CreditAmount"}
    for place, name in enumerate(("Age", "CreditAmount")):
        counted = [(r[place], r[3]) for r in rows if r[place] is not None and r[3] in ("good", "bad")]
        own = sorted((b for b in bins if b.attribute == name), key=lambda b: b.bin_no)
        assert own[0].information_value == pytest.approx(best_value(counted))
        assert [b.bin_no for b in own] == list(range(1, len(own) + 1))
        for b in own:
            inside = [r for r in counted if b.min_value <= r[0] <= b.max_value]
            assert (b.good_count, b.bad_count) == tuple(sum(r[1] == risk for r in inside) for risk in ("good", "bad"))
            assert {b.min_value, b.max_value} <= {r[0] for r in inside}
        assert sum(b.good_count + b.bad_count for b in own) == len(counted)


def test_bins_of_many_values_lose_little(spark):
    """Among many values only some cuts are tried; with two ranges the best of all cuts is known."""
    draw = random.Random(8)
    rows = [(0, amount, 0, "bad" if draw.random() < (0.2 if amount < 5_000 else 0.35) else "good") for amount in (draw.randrange(20_000) for _ in range(3_000))]
    assert len({r[1] for r in rows}) > ALL_CUTS
    bins = monotone_bins(spark.createDataFrame(rows, APPLICANTS), ("CreditAmount",), most=2).collect()
    rows.sort(key=lambda r: r[1])
    bads, total, bad, best = sum(r[3] == "bad" for r in rows), len(rows), 0, 0.0
    for n, row in enumerate(rows, 1):
        bad += row[3] == "bad"
        if 0.05 * total <= n <= 0.95 * total and rows[n][1] != row[1]:
            shares = [((n - bad) / (total - bads), bad / bads), ((total - n - bads + bad) / (total - bads), (bads - bad) / bads)]
            best = max(best, sum((g - b) * math.log(g / b) for g, b in shares))
    assert 0.95 * best <= bins[0].information_value <= best + 1e-9


def test_no_bins_without_both_kinds(spark):
    assert monotone_bins(spark.createDataFrame([(1, 1, 1, "good")], APPLICANTS)).count() == 0
    assert monotone_bins(spark.createDataFrame([], APPLICANTS)).count() == 0
