"""Portfolio analyses over scored features: sensitivity, reverse stress and
PD calibration.

The searches evaluate a fixed grid of multipliers. Rather than multiply every
borrower row by every grid point, features are first rolled up to their
distinct (base PD, LGD, EAD) combinations with a row count; a combination's
loss depends only on those values. The grid is unrolled onto the roll-up with
``explode(sequence())`` (a Generate step, no join) and summed per grid point,
so the work grows with the number of distinct combinations, not with rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.functions.numeric import scaled, unscaled
from creditstress.operators.stress import apply_stress, expand_scenarios
from creditstress.policy import DEFAULT_STRESS, StressPolicy
from creditstress.workspace import checkpoint_dir

# Base PDs are whole numbers of this part.
PD_UNITS = 10_000


def _capped(pd: Column, cap: float = 1.0) -> Column:
    return F.when(pd > cap, F.lit(cap)).otherwise(pd)


def _combos(features: DataFrame) -> DataFrame:
    """Distinct (base PD, LGD, EAD) with row counts."""
    return features.groupBy("base_pd", "lgd", "ead").agg(F.count(F.lit(1)).alias("_n"))


# Grid evaluations per task when a roll-up is spread before its grid is unrolled.
EVALUATIONS_PER_TASK = 4_000_000


def _spread(combos: DataFrame, rows: int, points: int) -> DataFrame:
    """Spread a roll-up over enough tasks for ``rows * points`` grid evaluations.

    The explicit repartition keeps adaptive execution from packing the small
    roll-up into one task before it is multiplied by the grid; the count is
    capped at the shuffle width.
    """
    width = int(combos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(width, -(-rows * points // EVALUATIONS_PER_TASK)))
    return combos.repartition(parts)


def _weighted_loss(el: Column) -> Column:
    """A rounded loss times its row count, in exact integer cents."""
    return scaled(el, 2) * F.col("_n")


def _grid_curve(combos: DataFrame, points: Column, lgd_addon: float) -> DataFrame:
    """Portfolio loss per grid point (hundredths of a multiplier); point 0 is the baseline."""
    grid = combos.select("*", F.explode(points).alias("_k"))
    m = F.col("_k").cast("double") / F.lit(100.0)
    el_m = scoring.expected_loss(
        F.round(_capped(F.col("base_pd") * m), 4), F.round(F.col("lgd") + F.lit(lgd_addon), 4), F.col("ead")
    )
    el_base = scoring.expected_loss(F.round(_capped(F.col("base_pd")), 4), F.round(F.col("lgd"), 4), F.col("ead"))
    el = F.when(F.col("_k") == 0, el_base).otherwise(el_m)
    return grid.groupBy("_k").agg(unscaled(F.coalesce(F.sum(_weighted_loss(el)), F.lit(0)), 2).alias("_el"))


def _first_hit(curve: DataFrame, severity: float) -> DataFrame:
    """Target loss and the first grid point at or above it (one row)."""
    summary = curve.agg(
        F.max(F.when(F.col("_k") == 0, F.col("_el"))).alias("_base"),
        F.collect_list(F.when(F.col("_k") > 0, F.struct("_k", "_el"))).alias("_curve"),
    )
    target = F.round(F.lit(severity) * F.coalesce(F.col("_base"), F.lit(0.0)), 2)
    return summary.select(
        target.alias("target_expected_loss"),
        F.array_min(F.filter("_curve", lambda p: p["_el"] >= target)).alias("_hit"),
    )


def _monotone(combos: DataFrame, lgd_addon: float) -> bool:
    """Whether portfolio loss cannot fall as the multiplier grows.

    True when every PD, stressed LGD and EAD is non-negative: each rounded
    term is then non-decreasing in the multiplier, and so is their sum.
    """
    lows = combos.agg(
        F.min("base_pd").alias("pd"),
        F.min(F.round(F.col("lgd") + F.lit(lgd_addon), 4)).alias("lgd"),
        F.min("ead").alias("ead"),
        F.min(F.round(F.col("lgd"), 4)).alias("base_lgd"),
    ).first()
    return all(v is None or v >= 0 for v in lows)


def reverse_stress_multiplier(
    features: DataFrame,
    severity: float = 1.5,
    lgd_addon: float = 0.10,
    lo_hundredths: int = 100,
    hi_hundredths: int = 2000,
    coarse_step: int = 10,
) -> DataFrame:
    """Smallest PD multiplier on the 0.01 grid at which portfolio loss reaches
    ``severity`` times baseline.

    Loss under multiplier m uses the stress rules with the severe LGD add-on;
    baseline uses multiplier 1 and no add-on. Null terms are skipped. The
    baseline rides along as grid point 0, and the answer is picked from the
    per-point totals (one entry per grid point, a bounded array).

    When loss cannot fall as m grows (no negative PD, LGD or EAD), the grid is
    searched coarse-to-fine: every ``coarse_step``-th point first, then only
    the points just below the first coarse hit. The answer is the same as a
    full scan; otherwise every point is evaluated.
    """
    checkpoint_dir(features.sparkSession)
    pinned = _combos(features).checkpoint(eager=True)
    rows = pinned.count()
    full = F.concat(F.array(F.lit(0)), F.sequence(F.lit(lo_hundredths), F.lit(hi_hundredths)))
    combos = _spread(pinned, rows, hi_hundredths - lo_hundredths + 2)
    if _monotone(pinned, lgd_addon):
        coarse_points = list(range(lo_hundredths, hi_hundredths + 1, coarse_step))
        if coarse_points[-1] != hi_hundredths:
            coarse_points.append(hi_hundredths)
        coarse = _first_hit(_grid_curve(combos, F.array(*[F.lit(k) for k in [0, *coarse_points]]), lgd_addon),
                            severity).first()
        hit = coarse["_hit"]
        if hit is None:
            chosen = combos.sparkSession.createDataFrame(
                [(coarse["target_expected_loss"], None)], "target_expected_loss double, _hit struct<_k:int,_el:double>"
            )
        else:
            previous = max([k for k in coarse_points if k < hit["_k"]] or [lo_hundredths - 1])
            fine = F.concat(F.array(F.lit(0)), F.sequence(F.lit(previous + 1), F.lit(hit["_k"])))
            chosen = _first_hit(_grid_curve(combos, fine, lgd_addon), severity)
    else:
        chosen = _first_hit(_grid_curve(combos, full, lgd_addon), severity)
    return chosen.select(
        (F.col("_hit._k").cast("double") / F.lit(100.0)).alias("multiplier"),
        F.round(F.col("_hit._el"), 2).alias("portfolio_expected_loss"),
        "target_expected_loss",
    )


def pd_calibration_multiplier(
    features: DataFrame,
    good: str = "good",
    bad: str = "bad",
    steps: int = 10_000,
    per_unit: int = 1000,
) -> DataFrame:
    """Smallest PD scaling (grid of 1/per_unit steps) at which the mean capped base PD reaches the bad-label share.

    Base PDs have four decimals, so sums of scaled PDs are exact as whole
    numbers of ``PD_UNITS * per_unit`` to one, and a tie with the bad-label share counts as reached.
    """
    checkpoint_dir(features.sparkSession)
    labelled = features.where(F.col("risk_label").isin(good, bad) & F.col("base_pd").isNotNull())
    per_pd = labelled.groupBy("base_pd").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("risk_label") == bad).alias("_bad")
    )
    pinned = per_pd.checkpoint(eager=True)
    spread = _spread(pinned, pinned.count(), steps)
    grid = spread.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_k"))
    one = PD_UNITS * per_unit
    scaled = F.least(F.round(F.col("base_pd") * PD_UNITS).cast("long") * F.col("_k"), F.lit(one))
    by_k = grid.groupBy("_k").agg(
        F.sum(scaled * F.col("_n")).alias("_pd_sum"),
        F.sum("_n").alias("_total"),
        F.sum("_bad").alias("_bads"),
    )
    summary = by_k.agg(
        F.max("_total").alias("_total"),
        F.max("_bads").alias("_bads"),
        F.collect_list(F.struct("_k", "_pd_sum")).alias("_curve"),
    )
    rate = F.try_divide(F.col("_bads").cast("double"), F.col("_total").cast("double"))
    chosen = summary.select(
        "_bads", "_total", F.array_min(F.filter("_curve", lambda p: p["_pd_sum"] >= F.col("_bads") * one)).alias("_hit")
    )
    return chosen.select(
        (F.col("_hit._k").cast("double") / F.lit(float(per_unit))).alias("multiplier"),
        F.round(F.col("_hit._pd_sum") / F.lit(float(one)) / F.col("_total"), 4).alias("calibrated_mean_pd"),
        F.round(rate, 4).alias("observed_bad_rate"),
    )


def sensitivity_scenarios(spark, first: float = 1.0, last: float = 3.0, step: float = 0.25) -> DataFrame:
    """Stand-in scenarios ``grid_<m>`` with PD multipliers first..last and no LGD add-on."""
    n = int(round((last - first) / step)) + 1
    grid = spark.range(n).select((F.lit(first) + F.col("id") * F.lit(step)).alias("pd_multiplier"))
    return grid.select(
        F.concat(F.lit("grid_"), F.format_number("pd_multiplier", 2)).alias("scenario_name"),
        F.lit(None).cast("double").alias("unemployment_rate"),
        F.lit(None).cast("double").alias("inflation_rate"),
        F.lit(None).cast("double").alias("interest_rate"),
        "pd_multiplier",
    )


def scenario_sensitivity_grid(features: DataFrame, policy: StressPolicy = DEFAULT_STRESS) -> DataFrame:
    """Portfolio loss and review count for each multiplier of the stand-in grid."""
    scen = sensitivity_scenarios(features.sparkSession)
    no_addon = StressPolicy(
        pd_cap=policy.pd_cap,
        lgd_addons=(),
        review_threshold=policy.review_threshold,
        monitor_threshold=policy.monitor_threshold,
    )
    cols = ["customer_id", "base_pd", "lgd", "ead"]
    stressed = apply_stress(expand_scenarios(features.select(*cols), scen), no_addon)
    return stressed.groupBy("pd_multiplier").agg(
        F.round(unscaled(F.sum(scaled("expected_loss", 2)), 2), 2).alias("total_expected_loss"),
        F.count_if(F.col("risk_action") == "Review Immediately").alias("review_count"),
    ).orderBy("pd_multiplier")
