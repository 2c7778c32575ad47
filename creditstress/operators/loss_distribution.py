"""How large portfolio losses can get, not just their mean.

A scenario's loss is a sum of independent losses: each borrower defaults or
doesn't. The characteristic function of such a sum is the product of those of
its parts, so its logarithm adds up over rows in any order and on any number of
tasks. Each task sums it at a fixed number of frequencies; what is left per
scenario has the size of one row per frequency. Turning the function back gives the
distribution, without simulation and without forming sums of losses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditstress.workspace import checkpoint_dir

QUANTILES = {"p50_loss": 0.5, "p95_loss": 0.95, "p99_loss": 0.99}
#: With so few uncertain losses or less, all their sums are formed instead.
FEW = 16
FREQUENCIES = 768
#: Standard deviations that the recovered distribution spans, and how many of them smooth it.
SPAN, SMOOTHING = 24.0, 0.02
#: Losses that a task works through at once.
BLOCK = 2048


def quantiles_of_few(chances: np.ndarray, losses: np.ndarray) -> list[float]:
    """Exact quantiles of a few independent losses, from all their sums."""
    sums, weights = np.zeros(1), np.ones(1)
    for p, x in zip(chances, losses):
        sums, weights = np.concatenate([sums, sums + x]), np.concatenate([weights * (1 - p), weights * p])
    order = np.argsort(sums)
    reached = np.cumsum(weights[order])
    return [float(sums[order][min(np.searchsorted(reached, q - 1e-12), len(sums) - 1)]) for q in QUANTILES.values()]


def quantiles_of_function(logs: np.ndarray) -> list[float]:
    """Quantiles of a loss, in standard deviations from its mean, given the logarithm of its characteristic function."""
    step = 2 * np.pi / SPAN
    frequencies = step * np.arange(1, len(logs) + 1)
    at = np.linspace(-SPAN / 2, SPAN / 2, 6001)
    waves = np.exp(logs - (SMOOTHING * frequencies) ** 2 / 2) / (-1j * frequencies)
    below = np.zeros(len(at))
    for frequency, wave in zip(frequencies, waves):
        below += 2 / SPAN * (wave * (np.exp(-1j * frequency * at) - np.exp(1j * frequency * SPAN / 2))).real
    below = np.maximum.accumulate(below + (at + SPAN / 2) / SPAN)
    return [float(np.interp(q, below, at)) for q in QUANTILES.values()]


def loss_distribution(results: DataFrame) -> DataFrame:
    """Mean, standard deviation and quantiles of the total loss of each scenario in the stress ``results``.

    Rows without an expected loss are left out; repeated rows count separately.
    Mean and deviation are exact. A quantile is off by a small fraction of a
    standard deviation at most; with up to ``FEW`` uncertain losses it is exact.
    """
    checkpoint_dir(results.sparkSession)
    loss = (F.col("stressed_lgd") * F.col("ead")).alias("loss")
    rows = results.where(F.col("expected_loss").isNotNull()).select("scenario_name", F.col("stressed_pd").alias("p"), loss)
    # Equal risks are counted once: far fewer rows, and a plan that ends here.
    risks = rows.groupBy("scenario_name", "p", "loss").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    uncertain = (F.col("p") > 0) & (F.col("p") < 1) & (F.col("loss") != 0)
    n, p, x = F.col("n"), F.col("p"), F.col("loss")
    moments = risks.groupBy("scenario_name").agg(
        F.sum(n * p * x).alias("mean_loss"),
        F.sqrt(F.sum(n * p * (1 - p) * x * x)).alias("loss_sd"),
        F.coalesce(F.sum(F.when(uncertain, n)), F.lit(0)).alias("uncertain"),
        F.coalesce(F.sum(F.when(p >= 1, n * x)), F.lit(0.0)).alias("certain_loss"),
    ).checkpoint(eager=True)
    open_risks = risks.where(uncertain).join(moments, "scenario_name")

    def exact(rows: pd.DataFrame) -> pd.DataFrame:
        repeated = rows.loc[rows.index.repeat(rows["n"])]
        found = quantiles_of_few(repeated["p"].to_numpy(), repeated["loss"].to_numpy())
        return pd.DataFrame([(rows["scenario_name"].iloc[0], *(rows["certain_loss"].iloc[0] + q for q in found))])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = 2j * np.pi / SPAN * np.arange(1, FREQUENCIES + 1)
        for batch in batches:
            for name, rows in batch.groupby("scenario_name"):
                total = np.zeros(FREQUENCIES, complex)
                for start in range(0, len(rows), BLOCK):
                    part = rows.iloc[start : start + BLOCK]
                    p, x, n = (part[c].to_numpy(float)[:, None] for c in ("p", "loss", "n"))
                    turn = x / part["loss_sd"].to_numpy()[:, None] * steps
                    # Each loss is taken from its own mean, so that the sum is centred.
                    total += (n * (np.log(1 - p + p * np.exp(turn)) - p * turn)).sum(axis=0)
                yield pd.DataFrame({"scenario_name": name, "k": np.arange(FREQUENCIES), "re": total.real, "im": total.imag})

    def inverted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        return pd.DataFrame([(rows["scenario_name"].iloc[0], *quantiles_of_function(rows["re"].to_numpy() + 1j * rows["im"].to_numpy()))])

    kind = "scenario_name string, " + ", ".join(f"{name} double" for name in QUANTILES)
    few = open_risks.where(F.col("uncertain") <= FEW).groupBy("scenario_name").applyInPandas(exact, kind)
    parts = open_risks.where(F.col("uncertain") > FEW).mapInPandas(summed, "scenario_name string, k int, re double, im double")
    many = parts.groupBy("scenario_name", "k").agg(F.sum("re").alias("re"), F.sum("im").alias("im")).groupBy("scenario_name").applyInPandas(inverted, kind)
    centred = many.join(moments, "scenario_name").select(
        "scenario_name", *(F.greatest(F.col("mean_loss") + F.col(name) * F.col("loss_sd"), F.col("certain_loss")).alias(name) for name in QUANTILES)
    )
    return moments.join(few.unionAll(centred), "scenario_name", "left").select(
        "scenario_name", "mean_loss", "loss_sd", *(F.round(F.coalesce(name, "certain_loss"), 2).alias(name) for name in QUANTILES)
    )
