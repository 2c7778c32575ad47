"""Loss quantiles against full convolution and all sums."""

import numpy as np
import pytest

from creditstress.operators.loss_distribution import loss_distribution

SCHEMA = "scenario_name string, stressed_pd double, stressed_lgd double, ead int, expected_loss double"


def convolved(rows):
    """Chance of every total loss in whole units, one loss after the other."""
    chances = np.ones(1)
    for p, loss in rows:
        grown = np.zeros(len(chances) + loss)
        grown[: len(chances)] += (1 - p) * chances
        grown[loss:] += p * chances
        chances = grown
    return np.cumsum(chances)


def within(value, reached, low, high):
    return np.searchsorted(reached, low - 1e-9) - 0.01 <= value <= np.searchsorted(reached, high + 1e-9) + 0.01


@pytest.mark.parametrize("count", [3, 16, 60, 400, 2500])
def test_quantiles_equal_convolution(spark, count):
    rng = np.random.default_rng(count)
    risks = {name: [(float(rng.choice(chances)), int(rng.integers(1, 200))) for _ in range(count)] for name, chances in {"mild": [0.04, 0.1, 0.18], "hard": [0.07, 0.3, 1.0]}.items()}
    rows = [(name, p, 0.5, 2 * loss, 1.0) for name, own in risks.items() for p, loss in own]
    rows += [("mild", 0.5, None, 10, None), ("no_rates", None, 0.4, 10, None)]
    found = {r.scenario_name: r for r in loss_distribution(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {"mild", "hard"}
    for name, own in risks.items():
        row, reached = found[name], convolved(own)
        assert row.mean_loss == pytest.approx(sum(p * loss for p, loss in own))
        assert row.loss_sd == pytest.approx(np.sqrt(sum(p * (1 - p) * loss**2 for p, loss in own)))
        assert within(row.p50_loss, reached, 0.48, 0.52) and within(row.p95_loss, reached, 0.94, 0.96) and within(row.p99_loss, reached, 0.985, 0.995)
        assert row.p50_loss <= row.p95_loss <= row.p99_loss


def test_certain_losses_and_no_rows(spark):
    rows = [("sure", 1.0, 0.5, 100, 50.0), ("sure", 0.0, 0.5, 100, 0.0), ("sure", 0.3, 0.5, 0, 0.0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in loss_distribution(docs).collect()] == [("sure", 50.0, 0.0, 50.0, 50.0, 50.0)]
    assert loss_distribution(docs.limit(0)).count() == 0
