"""Scenario stress: pair every scored borrower with every scenario.

The scenario table is a small dimension (a handful of rows). Up to
``max_inline`` scenarios are read once on the driver (a checked, bounded read),
turned into a literal array and unrolled onto each feature row with
``inline``: a Generate step with no join and no shuffle, so the borrower
partitions stream straight through. A larger scenario table is paired through
a bucket grid equi-join: borrowers are hashed into ``bf`` buckets and copied
once per scenario bucket, scenarios are hashed into ``bs`` buckets and copied
once per borrower bucket, and the join on (borrower bucket, scenario bucket)
gives each reducer one slice of borrowers and one slice of scenarios, so no
task holds all borrowers or all scenarios. Every pair meets exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditstress.functions import scoring
from creditstress.functions.numeric import exact_sum
from creditstress.policy import DEFAULT_STRESS, StressPolicy
from creditstress.schemas import SCENARIOS, STRESS_COLUMNS

MAX_INLINE_SCENARIOS = 4096


def bounded_rows(df: DataFrame, limit: int) -> list[Row] | None:
    """Rows of ``df`` when it has at most ``limit`` of them, else None.

    Reads at most ``limit + 1`` rows, so the driver never holds more.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


# The three published macroeconomic scenarios:
# (scenario_name, unemployment_rate, inflation_rate, interest_rate, pd_multiplier).
REFERENCE_SCENARIOS = (
    ("baseline", 0.04, 0.025, 0.03, 1.0),
    ("mild_stress", 0.065, 0.04, 0.045, 1.25),
    ("severe_stress", 0.1, 0.065, 0.065, 1.75),
)


def reference_scenarios(spark) -> DataFrame:
    """The published baseline, mild and severe scenarios as a scenario table."""
    return spark.createDataFrame(list(REFERENCE_SCENARIOS), SCENARIOS)


def _scenario_literal(row: Row) -> Column:
    return F.struct(
        *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in SCENARIOS.fields]
    )


def _empty_pairs(features: DataFrame) -> DataFrame:
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCENARIOS.fields]
    return features.select("*", *nulls).where(F.lit(False))


def _copies(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _bucket(cols: list[str], n: int) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


def _grid_pairs(features: DataFrame, scenarios: DataFrame, feature_buckets: int, scenario_buckets: int) -> DataFrame:
    fb = features.withColumn("_fb", _bucket(features.columns, feature_buckets)).withColumn(
        "_sb", _copies(scenario_buckets)
    )
    sb = scenarios.withColumn("_sb", _bucket(scenarios.columns, scenario_buckets)).withColumn(
        "_fb", _copies(feature_buckets)
    )
    return fb.join(sb, ["_fb", "_sb"]).drop("_fb", "_sb")


def expand_scenarios(
    features: DataFrame,
    scenarios: DataFrame,
    max_inline: int = MAX_INLINE_SCENARIOS,
    grid_buckets: int | None = None,
) -> DataFrame:
    """Every feature row paired with every scenario row (scenario columns last).

    No scenarios gives no rows.
    """
    scen = scenarios.select(*[F.col(f.name).cast(f.dataType) for f in SCENARIOS.fields])
    rows = bounded_rows(scen, max_inline)
    if rows is None:
        width = grid_buckets or int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        scenario_buckets = -(-scen.count() // max_inline)
        return _grid_pairs(features, scen, max(1, width), scenario_buckets)
    if not rows:
        return _empty_pairs(features)
    return features.select("*", F.inline(F.array(*[_scenario_literal(r) for r in rows])))


def apply_stress(pairs: DataFrame, policy: StressPolicy = DEFAULT_STRESS) -> DataFrame:
    """Stressed PD and LGD, expected loss and risk action for borrower-scenario pairs."""
    stressed = pairs.withColumns(
        {
            "stressed_pd": scoring.stressed_pd(policy=policy),
            "stressed_lgd": scoring.stressed_lgd(policy=policy),
        }
    )
    stressed = stressed.withColumn("expected_loss", scoring.expected_loss())
    return stressed.withColumn("risk_action", scoring.risk_action(policy=policy))


def stress_test_results(
    features: DataFrame,
    scenarios: DataFrame,
    policy: StressPolicy = DEFAULT_STRESS,
    max_inline: int = MAX_INLINE_SCENARIOS,
) -> DataFrame:
    """The 28-column stress results: one row per feature row and scenario."""
    keep = [c for c in STRESS_COLUMNS if c in features.columns]
    pairs = expand_scenarios(features.select(*keep), scenarios, max_inline=max_inline)
    return apply_stress(pairs, policy).select(*STRESS_COLUMNS)


def macro_multiplier(
    reference_unemployment: float = 0.04,
    reference_interest: float = 0.03,
    unemployment_sensitivity: float = 9.0,
    interest_sensitivity: float = 6.0,
) -> Column:
    """PD multiplier of a scenario from its rates: 1 at the reference rates, growing with both, never below 0."""
    unemployment = unemployment_sensitivity * (F.col("unemployment_rate") - reference_unemployment)
    interest = interest_sensitivity * (F.col("interest_rate") - reference_interest)
    multiplier = F.round(1 + unemployment + interest, 4)
    return F.when(multiplier < 0, 0.0).otherwise(multiplier)


def macro_linked_losses(features: DataFrame, scenarios: DataFrame, multiplier: Column) -> DataFrame:
    """Portfolio loss of every scenario under a multiplier derived from its rates."""
    linked = scenarios.withColumn("pd_multiplier", multiplier)
    losses = stress_test_results(features, linked).groupBy("scenario_name").agg(
        F.round(exact_sum("expected_loss", 2), 2).alias("total_expected_loss")
    )
    return linked.join(losses, "scenario_name", "left").select(
        "scenario_name", "unemployment_rate", "inflation_rate", "interest_rate", "pd_multiplier", "total_expected_loss"
    )


def loss_change_attribution(
    features: DataFrame, scenarios: DataFrame, baseline: str = "baseline", policy: StressPolicy = DEFAULT_STRESS
) -> DataFrame:
    """What drives each scenario's loss away from the baseline's: default probability, severity, or both together.

    The baseline's rates follow from the same row, so nothing is joined. Without
    a baseline there is nothing to compare with, and no rows.
    """
    rows = scenarios.where(F.col("scenario_name") == baseline).select("pd_multiplier").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"scenarios occur more than once: {baseline}")
    results = stress_test_results(features, scenarios if rows else scenarios.limit(0), policy)
    multiplier = F.lit(rows[0]["pd_multiplier"] if rows else None).cast("double")
    compared = results.select(
        "scenario_name", "risk_segment", F.col("stressed_pd").alias("p"), F.col("stressed_lgd").alias("g"), F.col("ead").cast("double").alias("e"),
        scoring.stressed_pd(F.col("base_pd"), multiplier, policy).alias("p0"), scoring.stressed_lgd(F.col("lgd"), F.lit(baseline), policy).alias("g0"),
    )
    whole = F.col("p").isNotNull() & F.col("g").isNotNull() & F.col("p0").isNotNull() & F.col("g0").isNotNull()
    parts = {
        "baseline_loss": "p0 * g0 * e", "pd_effect": "(p - p0) * g0 * e", "lgd_effect": "p0 * (g - g0) * e",
        "joint_effect": "(p - p0) * (g - g0) * e", "scenario_loss": "p * g * e",
    }
    return compared.groupBy("scenario_name", "risk_segment").agg(*[F.sum(F.when(whole, F.expr(term))).alias(name) for name, term in parts.items()])


def scenario_losses(
    features: DataFrame,
    scenarios: DataFrame,
    names: tuple[str, ...],
    policy: StressPolicy = DEFAULT_STRESS,
) -> DataFrame:
    """Expected loss and action of each feature row under the named scenarios, side by side.

    Adds ``<name>_el`` and ``<name>_action`` for each name. A missing scenario
    gives a null loss; one that occurs more than once has no single loss and
    raises ``ValueError``. No rows are multiplied, so this is a single pass over
    the features.
    """
    wanted = scenarios.where(F.col("scenario_name").isin(*names)).groupBy("scenario_name")
    rows = wanted.agg(F.count(F.lit(1)).alias("times"), F.first("pd_multiplier").alias("pd_multiplier")).collect()
    if repeated := sorted(r["scenario_name"] for r in rows if r["times"] > 1):
        raise ValueError(f"scenarios occur more than once: {', '.join(repeated)}")
    found = {r["scenario_name"]: r["pd_multiplier"] for r in rows}
    out = features
    for name in names:
        mult = F.lit(found.get(name)).cast("double")
        pd = scoring.stressed_pd(F.col("base_pd"), mult, policy)
        lg = scoring.stressed_lgd(F.col("lgd"), F.lit(name), policy)
        el = scoring.expected_loss(pd, lg, F.col("ead"))
        out = out.withColumn(f"{name}_el", el)
        out = out.withColumn(f"{name}_action", scoring.risk_action(F.col(f"{name}_el"), policy))
    return out
