"""Jobs without reference SQL, checked against brute force or held-out accuracy."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from creditstress.operators import analysis
from creditstress.plans import analysis as analysis_jobs
from creditstress.plans import common, ledger, models


def _rank_ok(values: list, returned, q: float) -> bool:
    """Whether ``returned`` is a value whose rank range comes within 1% of the exact rank."""
    n = len(values)
    exact = math.ceil(q * n)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_el_quantiles_within_rank_error(spark, sf001):
    got = {r.scenario_name: r for r in analysis_jobs.approx_el_quantiles(spark, sf001).collect()}
    res = common.results(spark, sf001).where(F.col("expected_loss").isNotNull())
    by_scenario = {}
    for r in res.select("scenario_name", "expected_loss").collect():
        by_scenario.setdefault(r.scenario_name, []).append(r.expected_loss)
    assert set(got) == set(by_scenario)
    for name, values in by_scenario.items():
        for q, col in ((0.5, "p50_el"), (0.9, "p90_el"), (0.99, "p99_el")):
            assert _rank_ok(values, got[name][col], q), (name, col)


def test_dpd_quantiles_within_rank_error(spark, sf001):
    got = {r.due_year: r for r in ledger.approx_dpd_quantiles(spark, sf001).collect()}
    rows = common.table(spark, sf001, "repayments").where("due_date IS NOT NULL AND days_past_due IS NOT NULL")
    by_year = {}
    for r in rows.select(F.year("due_date").alias("y"), "days_past_due").collect():
        by_year.setdefault(r.y, []).append(r.days_past_due)
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            assert _rank_ok(values, got[year][col], q), (year, col)


def test_distinct_counts_match_exact(spark, odd):
    got = ledger.approx_distinct_ledger_counts(spark, odd).first()
    rows = common.table(spark, odd, "repayments").collect()
    for col, name in (("customer_id", "borrowers"), ("loan_id", "loans"), ("repayment_id", "records")):
        exact = len({r[col] for r in rows if r[col] is not None})
        assert abs(got[name] - exact) <= 0.02 * exact


def test_heavy_borrowers_meet_share_bounds(spark, sf001):
    got = {r.customer_id: r.approx_rows for r in ledger.heavy_borrowers(spark, sf001).collect()}
    counts = {}
    for r in common.table(spark, sf001, "repayments").select("customer_id").collect():
        counts[r.customer_id] = counts.get(r.customer_id, 0) + 1
    total = sum(counts.values())
    for cid, n in counts.items():
        if n / total >= 0.01:
            assert cid in got
        if n / total < 0.005:
            assert cid not in got
    for cid, approx in got.items():
        assert abs(approx - counts[cid]) <= 0.001 * total


def test_reverse_stress_full_grid_fallback_matches_search(spark):
    # Made-up features with a negative amount, so loss may fall and the full grid is used.
    rows = [(0.04, 0.45, 1000 + i) for i in range(200)] + [(0.18, 0.5, -300), (0.12, 0.35, 15000)]
    feats = spark.createDataFrame(rows, "base_pd double, lgd double, ead int")
    positive = feats.where("ead >= 0")
    for df in (feats, positive):
        for severity in (1.0, 1.37, 2.0, 100.0):
            got = analysis.reverse_stress_multiplier(df, severity=severity).first()
            rows_ = df.collect()

            def el(m, addon):
                total = 0
                for r in rows_:
                    pd = round_half_up(min(1.0, r.base_pd * m) if r.base_pd * m <= 1 else 1.0, 4)
                    lgd = round_half_up(r.lgd + addon, 4)
                    total += round(round_half_up((pd * lgd) * float(r.ead), 2) * 100)
                return total / 100

            target = round_half_up(severity * el(1.0, 0.0), 2)
            hit = next((k for k in range(100, 2001) if el(k / 100, 0.10) >= target), None)
            assert got.target_expected_loss == target
            assert got.multiplier == (None if hit is None else hit / 100)


def round_half_up(x: float, places: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_calibration_brute_force(spark, odd):
    got = analysis_jobs.pd_calibration_multiplier(spark, odd).first()
    feats = common.features(spark, odd).where("risk_label IN ('good', 'bad') AND base_pd IS NOT NULL").collect()
    bad = sum(r.risk_label == "bad" for r in feats) / len(feats)
    pds = [r.base_pd for r in feats]
    hit = next(k for k in range(1, 10001) if sum(min(1.0, p * (k / 1000)) for p in pds) / len(pds) >= bad - 1e-12)
    assert got.multiplier == hit / 1000
    assert got.observed_bad_rate == round_half_up(bad, 4)


def test_sensitivity_grid_never_decreases(spark, sf001):
    rows = analysis_jobs.scenario_sensitivity_grid(spark, sf001).collect()
    assert [r.pd_multiplier for r in rows] == [1.0 + 0.25 * i for i in range(9)]
    losses = [r.total_expected_loss for r in rows]
    assert losses == sorted(losses)


@pytest.fixture(scope="module")
def sf01():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("sf0.1 not present")
    return path


def test_pd_model_holdout_auc_and_repeatability(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = models.pd_model_scores(spark, sf01)
    rows = scores.collect()
    assert len(rows) >= 1000
    assert all(r.customer_id % 5 == 0 and r.risk_label in ("good", "bad") for r in rows)
    assert all(r.predicted_pd is not None and 0.0 <= r.predicted_pd <= 1.0 for r in rows)
    labelled = scores.withColumn("label", (F.col("risk_label") == "bad").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="predicted_pd", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    again = sorted(models.pd_model_scores(spark, sf01).collect())
    assert [round(r.predicted_pd, 9) for r in again] == [round(r.predicted_pd, 9) for r in sorted(rows)]


def test_model_stress_summary_covers_every_row(spark, sf001):
    summary = models.model_pd_stress_summary(spark, sf001).collect()
    n_feats = common.features(spark, sf001).count()
    n_scen = common.table(spark, sf001, "scenarios").count()
    assert sum(r.customer_count for r in summary) == n_feats * n_scen
    assert all(r.avg_stressed_pd is None or 0 <= r.avg_stressed_pd <= 1 for r in summary)


def test_clusters_assign_every_row_once(spark, sf001):
    got = models.borrower_clusters(spark, sf001, k=4)
    assert got.count() == common.features(spark, sf001).count()
    assert {r.cluster for r in got.select("cluster").distinct().collect()} <= set(range(4))


def test_model_stress_summary_matches_brute_force(spark, sf0001):
    from creditstress.operators import models as model_ops

    feats = common.features(spark, sf0001)
    model = model_ops.fit_pd_model(model_ops.labelled(feats))
    rows = model_ops.predict_pd(model, feats).select("predicted_pd", "lgd", "ead").collect()
    scenarios = common.table(spark, sf0001, "scenarios").collect()
    addon = {"severe_stress": 0.10, "mild_stress": 0.05}
    groups = {}
    for r in rows:
        pd = round_half_up(r.predicted_pd, 4)
        segment = "High Risk" if pd >= 0.15 else "Medium Risk" if pd >= 0.08 else "Low Risk"
        for s in scenarios:
            g = groups.setdefault((s.scenario_name, segment), {"n": 0, "ead": None, "loss": 0, "nloss": 0})
            g["n"] += 1
            if r.ead is None:
                continue
            g["ead"] = (g["ead"] or 0) + r.ead
            if s.pd_multiplier is None:
                continue
            spd = round_half_up(1.0 if pd * s.pd_multiplier > 1 else pd * s.pd_multiplier, 4)
            slgd = round_half_up(r.lgd + addon.get(s.scenario_name, 0.0), 4)
            g["loss"] += round(round_half_up((spd * slgd) * float(r.ead), 2) * 100)
            g["nloss"] += 1
    got = {(r.scenario_name, r.risk_segment): r for r in models.model_pd_stress_summary(spark, sf0001).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        row = got[key]
        assert (row.customer_count, row.total_exposure) == (g["n"], g["ead"])
        want = round_half_up(g["loss"] / 100, 2) if g["nloss"] else None
        assert row.total_expected_loss == want, key


def test_cluster_profiles_match_assignments(spark, sf001):
    profiles = {r.cluster: r for r in models.borrower_cluster_profiles(spark, sf001, k=4).collect()}
    assigned = models.borrower_clusters(spark, sf001, k=4).collect()
    feats = {}
    for r in common.features(spark, sf001).select("customer_id", "risk_label").collect():
        feats.setdefault(r.customer_id, []).append(r.risk_label)
    counts = {}
    for r in assigned:
        counts[r.cluster] = counts.get(r.cluster, 0) + 1
    assert {c: p.borrower_rows for c, p in profiles.items()} == counts
    for c, p in profiles.items():
        pds = [r.base_pd for r in assigned if r.cluster == c]
        assert p.avg_base_pd == round_half_up(sum(pds) / len(pds), 4) or abs(p.avg_base_pd - sum(pds) / len(pds)) < 1e-4


def test_model_segment_migration_covers_every_row(spark, sf001):
    rows = models.model_segment_migration(spark, sf001).collect()
    assert sum(r.customer_count for r in rows) == common.features(spark, sf001).count()
    segments = {"High Risk", "Medium Risk", "Low Risk"}
    assert all(r.rule_segment in segments and r.model_segment in segments for r in rows)
    assert len({(r.rule_segment, r.model_segment) for r in rows}) == len(rows)


def test_sketch_distinct_counts_within_two_percent(spark, sf001):
    from creditstress.operators.approx import distinct_ledger_counts

    ledger_rows = common.table(spark, sf001, "repayments")
    exact = distinct_ledger_counts(ledger_rows).first()
    sketch = distinct_ledger_counts(ledger_rows, exact=False).first()
    for name in ("borrowers", "loans", "records"):
        assert abs(sketch[name] - exact[name]) <= 0.02 * exact[name], name


def test_cluster_assignments_are_repeatable(spark, sf0001):
    first = sorted(models.borrower_clusters(spark, sf0001, k=4).collect())
    second = sorted(models.borrower_clusters(spark, sf0001, k=4).collect())
    assert first == second
