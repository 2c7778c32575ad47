"""Reference SQL (DuckDB dialect) stating what each job returns.

The input tables are registered as views under their names. Every rounding
step of the jobs is spelled out: ``r2``/``r4`` round half-up from the
double's shortest decimal form, and sums of rounded values are exact decimal
sums. Tests compare each job with its SQL; the SQL is written independently
of the Spark plans, as plain joins, groupings and window functions.
"""

from __future__ import annotations


def _r(x: str, places: int) -> str:
    return f"CAST(ROUND(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def r2(x: str) -> str:
    return _r(x, 2)


def r4(x: str) -> str:
    return _r(x, 4)


def _history_select(keys: str, source: str = "repayments", where: str = "") -> str:
    return f"""
    SELECT {keys},
           COUNT(*) AS total_installments,
           CAST(SUM(is_late_payment) AS BIGINT) AS late_payment_count,
           CAST(SUM(is_default_event) AS BIGINT) AS default_event_count,
           AVG(days_past_due) AS avg_days_past_due,
           MAX(days_past_due) AS max_days_past_due,
           CAST(SUM(scheduled_amount) AS BIGINT) AS total_scheduled_amount,
           CAST(SUM(paid_amount) AS BIGINT) AS total_paid_amount,
           {r4("CAST(SUM(is_late_payment) AS DOUBLE) / COUNT(*)")} AS late_payment_ratio,
           {r4("CAST(SUM(paid_amount) AS DOUBLE) / NULLIF(CAST(SUM(scheduled_amount) AS DOUBLE), 0)")}
               AS repayment_completion_ratio
    FROM {source} {where}
    GROUP BY {keys}"""


REPAYMENT_HISTORY_SQL = _history_select("customer_id")

LOAN_REPAYMENT_HISTORY_SQL = f"""
SELECT loan_id, customer_id, total_installments, late_payment_count, default_event_count,
       avg_days_past_due, max_days_past_due, total_scheduled_amount, total_paid_amount,
       late_payment_ratio, repayment_completion_ratio
FROM ({_history_select("customer_id, loan_id", where="WHERE loan_id IS NOT NULL")})"""


def _features_ctes(apps: str = "applications", ledger: str = "repayments") -> str:
    return f"""
hist AS ({_history_select("customer_id", source=ledger)}),
feat_in AS (
    SELECT a.customer_id, a.Age AS age, a.CreditAmount AS credit_amount, a.Duration AS duration_months,
           a.Purpose AS loan_purpose, a.Sex AS sex, a.Housing AS housing, a.Job AS job_type,
           a.SavingAccounts AS saving_accounts, a.CheckingAccount AS checking_account, a.Risk AS risk_label,
           COALESCE(h.total_installments, 0) AS total_installments,
           COALESCE(h.late_payment_count, 0) AS late_payment_count,
           COALESCE(h.default_event_count, 0) AS default_event_count,
           COALESCE(h.avg_days_past_due, 0.0) AS avg_days_past_due,
           COALESCE(h.max_days_past_due, 0) AS max_days_past_due,
           COALESCE(h.late_payment_ratio, 0.0) AS late_payment_ratio,
           COALESCE(h.repayment_completion_ratio, 1.0) AS repayment_completion_ratio
    FROM {apps} a LEFT JOIN hist h ON a.customer_id = h.customer_id),
feat_pd AS (
    SELECT *,
           CAST(CASE WHEN risk_label = 'bad' THEN 0.18
                     WHEN late_payment_ratio > 0.30 THEN 0.14
                     WHEN max_days_past_due >= 60 THEN 0.12
                     WHEN credit_amount > 10000 THEN 0.10
                     ELSE 0.04 END AS DOUBLE) AS base_pd,
           CAST(CASE WHEN housing = 'own' THEN 0.35 WHEN housing = 'rent' THEN 0.50 ELSE 0.45 END AS DOUBLE) AS lgd,
           credit_amount AS ead
    FROM feat_in),
features AS (
    SELECT customer_id, age, credit_amount, duration_months, loan_purpose, sex, housing, job_type,
           saving_accounts, checking_account, risk_label, total_installments, late_payment_count,
           default_event_count, avg_days_past_due, max_days_past_due, late_payment_ratio,
           repayment_completion_ratio, base_pd, lgd, ead,
           CASE WHEN base_pd >= 0.15 THEN 'High Risk' WHEN base_pd >= 0.08 THEN 'Medium Risk'
                ELSE 'Low Risk' END AS risk_segment
    FROM feat_pd)"""


FEATURE_COLUMNS_SQL = """customer_id, age, credit_amount, duration_months, loan_purpose, sex, housing, job_type,
       saving_accounts, checking_account, risk_label, total_installments, late_payment_count,
       default_event_count, avg_days_past_due, max_days_past_due, late_payment_ratio,
       repayment_completion_ratio, base_pd, lgd, ead, risk_segment"""

STRESS_COLUMNS_SQL = """customer_id, age, credit_amount, duration_months, loan_purpose, housing, job_type, risk_label,
       total_installments, late_payment_count, default_event_count, avg_days_past_due, max_days_past_due,
       late_payment_ratio, repayment_completion_ratio, base_pd, lgd, ead, risk_segment, scenario_name,
       unemployment_rate, inflation_rate, interest_rate, pd_multiplier, stressed_pd, stressed_lgd,
       expected_loss, risk_action"""

DEFAULT_ADDON_CASE = "CASE s.scenario_name WHEN 'severe_stress' THEN 0.10 WHEN 'mild_stress' THEN 0.05 ELSE 0.0 END"


def _stress_ctes(
    apps: str = "applications",
    ledger: str = "repayments",
    scenarios: str = "scenarios",
    addon_case: str = DEFAULT_ADDON_CASE,
) -> str:
    return _features_ctes(apps, ledger) + f""",
stress_in AS (
    SELECT f.*, s.scenario_name, s.unemployment_rate, s.inflation_rate, s.interest_rate, s.pd_multiplier,
           {r4("CASE WHEN f.base_pd * s.pd_multiplier > 1 THEN 1.0 ELSE f.base_pd * s.pd_multiplier END")}
               AS stressed_pd,
           {r4(f"f.lgd + CAST({addon_case} AS DOUBLE)")} AS stressed_lgd
    FROM features f CROSS JOIN {scenarios} s),
stress_el AS (
    SELECT *, {r2("(stressed_pd * stressed_lgd) * CAST(ead AS DOUBLE)")} AS expected_loss FROM stress_in),
stress AS (
    SELECT *, CASE WHEN expected_loss >= 2000 THEN 'Review Immediately'
                   WHEN expected_loss >= 750 THEN 'Monitor Closely'
                   ELSE 'Standard Monitoring' END AS risk_action
    FROM stress_el)"""


CUSTOMER_CREDIT_FEATURES_SQL = f"WITH {_features_ctes()}\nSELECT {FEATURE_COLUMNS_SQL} FROM features"

STRESS_TEST_RESULTS_SQL = f"WITH {_stress_ctes()}\nSELECT {STRESS_COLUMNS_SQL} FROM stress"

CUSTOMER_FEATURES_DEDUPLICATED_SQL = f"""WITH current_ledger AS (
    SELECT * FROM repayments
    QUALIFY ROW_NUMBER() OVER (PARTITION BY repayment_id ORDER BY received_at DESC NULLS LAST,
        customer_id NULLS FIRST, loan_id NULLS FIRST, installment_no NULLS FIRST, due_date NULLS FIRST,
        paid_date NULLS FIRST, scheduled_amount NULLS FIRST, paid_amount NULLS FIRST, days_past_due NULLS FIRST,
        is_late_payment NULLS FIRST, is_default_event NULLS FIRST) = 1),
{_features_ctes(ledger="current_ledger")}
SELECT {FEATURE_COLUMNS_SQL} FROM features"""

STRESS_WITH_ADDON_MAP_SQL = (
    "WITH "
    + _stress_ctes(
        addon_case="CASE s.scenario_name WHEN 'mild_stress' THEN 0.05 WHEN 'severe_stress' THEN 0.10 "
        "WHEN 'rate_shock' THEN 0.05 WHEN 'tail_event' THEN 0.20 ELSE 0.0 END"
    )
    + f"\nSELECT {STRESS_COLUMNS_SQL} FROM stress"
)

# Report measures over the stress rows.
N = "COUNT(*)"
EXP = "CAST(SUM(ead) AS BIGINT)"
APD = r4("CAST(SUM(CAST(stressed_pd AS DECIMAL(18,4))) AS DOUBLE) / NULLIF(COUNT(stressed_pd), 0)")
ALGD = r4("CAST(SUM(CAST(stressed_lgd AS DECIMAL(18,4))) AS DOUBLE) / NULLIF(COUNT(stressed_lgd), 0)")
LOSS = r2("CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE)")
RATE = r4(
    "CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(CAST(SUM(ead) AS DOUBLE), 0)"
)
MAXL = r2("MAX(expected_loss)")


def _report(keys: str, measures: str, order: str = "", source: str | None = None) -> str:
    ctes = source or _stress_ctes()
    tail = f"\nORDER BY {order}" if order else ""
    return f"WITH {ctes}\nSELECT {keys}, {measures}\nFROM stress GROUP BY {keys}{tail}"


PORTFOLIO_STRESS_SUMMARY_SQL = _report(
    "scenario_name, risk_segment",
    f"{N} AS customer_count, {EXP} AS total_exposure, {APD} AS avg_stressed_pd, {ALGD} AS avg_stressed_lgd, "
    f"{LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate",
    "scenario_name, total_expected_loss DESC NULLS LAST",
)
SCENARIO_COMPARISON_SQL = _report(
    "scenario_name",
    f"{N} AS total_customers, {EXP} AS total_ead, {LOSS} AS total_expected_loss, {APD} AS average_pd, "
    f"{ALGD} AS average_lgd",
    "total_expected_loss DESC NULLS LAST",
)
RISK_ACTION_SUMMARY_SQL = _report(
    "scenario_name, risk_action",
    f"{N} AS customer_count, {LOSS} AS expected_loss",
    "scenario_name, expected_loss DESC NULLS LAST",
)
VW_PORTFOLIO_RISK_SUMMARY_SQL = _report(
    "scenario_name",
    f"{N} AS total_customers, {EXP} AS total_exposure, {APD} AS average_probability_of_default, "
    f"{ALGD} AS average_loss_given_default, {LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate",
)
VW_RISK_SEGMENT_SUMMARY_SQL = _report(
    "scenario_name, risk_segment",
    f"{N} AS customer_count, {EXP} AS total_exposure, {APD} AS average_stressed_pd, "
    f"{ALGD} AS average_stressed_lgd, {LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate",
)
VW_SCENARIO_COMPARISON_SQL = _report(
    "scenario_name",
    f"{N} AS total_customers, {EXP} AS total_ead, {LOSS} AS total_expected_loss, {APD} AS average_pd, "
    f"{ALGD} AS average_lgd, {MAXL} AS max_customer_expected_loss",
)
VW_RISK_ACTION_SUMMARY_SQL = _report(
    "scenario_name, risk_action",
    f"{N} AS customer_count, {EXP} AS total_exposure, {LOSS} AS total_expected_loss",
)
LOSS_BY_SCENARIO_SQL = _report(
    "scenario_name",
    f"{N} AS total_customers, {EXP} AS total_exposure, {LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate",
    "total_expected_loss DESC NULLS LAST",
)
LOSS_BY_SEGMENT_SQL = _report(
    "scenario_name, risk_segment",
    f"{N} AS customer_count, {EXP} AS total_exposure, {APD} AS avg_pd, {ALGD} AS avg_lgd, "
    f"{LOSS} AS total_expected_loss",
    "scenario_name, total_expected_loss DESC NULLS LAST",
)
LOSS_BY_PURPOSE_SQL = _report(
    "scenario_name, loan_purpose",
    f"{N} AS customer_count, {EXP} AS total_exposure, {LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate",
)
LOSS_BY_HOUSING_SQL = _report(
    "scenario_name, housing",
    f"{N} AS customer_count, {EXP} AS total_exposure, {ALGD} AS avg_stressed_lgd, {LOSS} AS total_expected_loss",
)

_TOP_COLUMNS = (
    "customer_id, scenario_name, risk_segment, credit_amount, stressed_pd, stressed_lgd, ead, expected_loss, "
    "risk_action"
)
TOP_RISK_CUSTOMERS_SQL = f"""WITH {_stress_ctes()}
SELECT {_TOP_COLUMNS} FROM stress WHERE scenario_name = 'severe_stress'
ORDER BY expected_loss DESC NULLS LAST, customer_id LIMIT 50"""

TOP_SEVERE_CUSTOMERS_SQL = f"""WITH {_stress_ctes()}
SELECT customer_id, credit_amount, risk_segment, stressed_pd, stressed_lgd, ead, expected_loss, risk_action
FROM stress WHERE scenario_name = 'severe_stress'
ORDER BY expected_loss DESC NULLS LAST, customer_id LIMIT 50"""

VW_SEVERE_STRESS_TOP_EXPOSURE_SQL = f"""WITH {_stress_ctes()}
SELECT customer_id, scenario_name, risk_segment, credit_amount, ead, stressed_pd, stressed_lgd, expected_loss,
       risk_action
FROM stress WHERE scenario_name = 'severe_stress'
ORDER BY expected_loss DESC NULLS LAST, customer_id"""

SEVERE_STRESS_RESULTS_SQL = f"""WITH {_stress_ctes()}
SELECT {STRESS_COLUMNS_SQL} FROM stress WHERE scenario_name = 'severe_stress'"""

VW_HIGH_RISK_CUSTOMERS_SQL = f"""WITH {_stress_ctes()}
SELECT customer_id, scenario_name, age, loan_purpose, housing, job_type, risk_label, risk_segment,
       credit_amount, ead, base_pd, stressed_pd, stressed_lgd, expected_loss, risk_action,
       late_payment_count, default_event_count, avg_days_past_due, max_days_past_due,
       late_payment_ratio, repayment_completion_ratio
FROM stress WHERE risk_action IN ('Review Immediately', 'Monitor Closely')"""

CUSTOMER_SCENARIO_PIVOT_SQL = f"""WITH {_stress_ctes()}
SELECT customer_id,
       {r2("CAST(SUM(CAST(CASE WHEN scenario_name = 'baseline' THEN expected_loss END AS DECIMAL(18,2))) AS DOUBLE)")}
           AS baseline_el,
       {r2("CAST(SUM(CAST(CASE WHEN scenario_name = 'mild_stress' THEN expected_loss END AS DECIMAL(18,2))) AS DOUBLE)")}
           AS mild_stress_el,
       {r2("CAST(SUM(CAST(CASE WHEN scenario_name = 'severe_stress' THEN expected_loss END AS DECIMAL(18,2))) AS DOUBLE)")}
           AS severe_stress_el
FROM stress GROUP BY customer_id"""


def _three_scenarios() -> str:
    """Each features row with its baseline, mild and severe loss and action."""
    one = lambda name, alias: f"""
    LEFT JOIN (SELECT pd_multiplier FROM scenarios WHERE scenario_name = '{name}') {alias} ON TRUE"""
    lg = lambda addon: f"CAST({addon} AS DOUBLE)"
    el = lambda alias, addon: r2(
        f"({r4(f'CASE WHEN f.base_pd * {alias}.pd_multiplier > 1 THEN 1.0 ELSE f.base_pd * {alias}.pd_multiplier END')}"
        f" * {r4(f'f.lgd + {lg(addon)}')}) * CAST(f.ead AS DOUBLE)"
    )
    return f"""WITH {_features_ctes()},
numbered AS (SELECT ROW_NUMBER() OVER () AS row_id, * FROM features),
losses AS (
    SELECT f.row_id, f.customer_id, {el("b", "0.0")} AS baseline_el, {el("m", "0.05")} AS mild_stress_el,
           {el("s", "0.10")} AS severe_stress_el
    FROM numbered f {one("baseline", "b")} {one("mild_stress", "m")} {one("severe_stress", "s")}),
actions AS (
    SELECT *,
      CASE WHEN baseline_el >= 2000 THEN 'Review Immediately' WHEN baseline_el >= 750 THEN 'Monitor Closely'
           ELSE 'Standard Monitoring' END AS baseline_action,
      CASE WHEN severe_stress_el >= 2000 THEN 'Review Immediately' WHEN severe_stress_el >= 750
           THEN 'Monitor Closely' ELSE 'Standard Monitoring' END AS severe_action
    FROM losses)"""


RISK_ACTION_MIGRATION_SQL = (
    _three_scenarios()
    + "\nSELECT baseline_action, severe_action, COUNT(*) AS customer_count FROM actions "
    "GROUP BY baseline_action, severe_action"
)

EL_UPLIFT_TOP_SQL = (
    _three_scenarios()
    + f"""
SELECT customer_id, baseline_el, severe_stress_el AS severe_el, {r2("severe_stress_el - baseline_el")} AS el_uplift
FROM actions WHERE baseline_el IS NOT NULL AND severe_stress_el IS NOT NULL
ORDER BY el_uplift DESC, customer_id LIMIT 100"""
)

EL_MONOTONICITY_VIOLATIONS_SQL = (
    _three_scenarios()
    + """
SELECT customer_id, baseline_el, mild_stress_el, severe_stress_el FROM actions
WHERE COALESCE(mild_stress_el < baseline_el, FALSE) OR COALESCE(severe_stress_el < baseline_el, FALSE)
   OR COALESCE(severe_stress_el < mild_stress_el, FALSE)"""
)

STRESS_TOTALS_RECONCILIATION_SQL = f"""WITH {_stress_ctes()},
seg AS (SELECT scenario_name, risk_segment,
               COALESCE({r2("CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE)")}, 0) AS loss,
               COALESCE(SUM(ead), 0) AS exposure
        FROM stress GROUP BY scenario_name, risk_segment),
act AS (SELECT scenario_name, risk_action,
               COALESCE({r2("CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE)")}, 0) AS loss,
               COALESCE(SUM(ead), 0) AS exposure
        FROM stress GROUP BY scenario_name, risk_action),
tot AS (SELECT scenario_name,
               COALESCE({r2("CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE)")}, 0) AS loss,
               CAST(COALESCE(SUM(ead), 0) AS BIGINT) AS exposure
        FROM stress GROUP BY scenario_name),
seg_t AS (SELECT scenario_name, {r2("CAST(SUM(CAST(loss AS DECIMAL(18,2))) AS DOUBLE)")} AS loss,
                 CAST(SUM(exposure) AS BIGINT) AS exposure, COUNT(*) AS groups FROM seg GROUP BY scenario_name),
act_t AS (SELECT scenario_name, {r2("CAST(SUM(CAST(loss AS DECIMAL(18,2))) AS DOUBLE)")} AS loss,
                 CAST(SUM(exposure) AS BIGINT) AS exposure, COUNT(*) AS groups FROM act GROUP BY scenario_name)
SELECT t.scenario_name, t.loss AS total_expected_loss, s.loss AS segment_loss_sum, a.loss AS action_loss_sum,
       t.exposure AS total_exposure, s.exposure AS segment_exposure_sum, a.exposure AS action_exposure_sum,
       (ABS(t.loss - s.loss) <= 0.01 * s.groups + 1e-9 AND ABS(t.loss - a.loss) <= 0.01 * a.groups + 1e-9
        AND t.exposure = s.exposure AND t.exposure = a.exposure) AS balanced
FROM tot t JOIN seg_t s USING (scenario_name) JOIN act_t a USING (scenario_name)"""

SCENARIO_SENSITIVITY_GRID_SQL = f"""WITH {_features_ctes()},
grid AS (SELECT 1.0 + 0.25 * i AS m FROM range(0, 9) t(i)),
el AS (SELECT CAST(g.m AS DOUBLE) AS pd_multiplier,
              {r2(f"({r4('CASE WHEN f.base_pd * CAST(g.m AS DOUBLE) > 1 THEN 1.0 ELSE f.base_pd * CAST(g.m AS DOUBLE) END')} * {r4('f.lgd')}) * CAST(f.ead AS DOUBLE)")} AS expected_loss
       FROM features f CROSS JOIN grid g)
SELECT pd_multiplier, {r2("CAST(SUM(CAST(expected_loss AS DECIMAL(18,2))) AS DOUBLE)")} AS total_expected_loss,
       COUNT(*) FILTER (WHERE expected_loss >= 2000) AS review_count
FROM el GROUP BY pd_multiplier ORDER BY pd_multiplier"""

REVERSE_STRESS_MULTIPLIER_SQL = f"""WITH {_features_ctes()},
grid AS (SELECT i AS k, CAST(i AS DOUBLE) / 100.0 AS m FROM range(100, 2001) t(i)),
curve AS (SELECT g.k, g.m,
                 CAST(SUM(CAST({r2(f"({r4('CASE WHEN f.base_pd * g.m > 1 THEN 1.0 ELSE f.base_pd * g.m END')} * {r4('f.lgd + 0.1')}) * CAST(f.ead AS DOUBLE)")} AS DECIMAL(18,2))) AS DOUBLE) AS el
          FROM features f CROSS JOIN grid g GROUP BY g.k, g.m),
base AS (SELECT {r2(f"1.5 * COALESCE(CAST(SUM(CAST({r2(f'({r4('CASE WHEN base_pd > 1 THEN 1.0 ELSE base_pd END')} * {r4('lgd')}) * CAST(ead AS DOUBLE)')} AS DECIMAL(18,2))) AS DOUBLE), 0)")} AS target
         FROM features),
hit AS (SELECT c.m, c.el FROM curve c, base b WHERE c.el >= b.target ORDER BY c.k LIMIT 1)
SELECT hit.m AS multiplier, {r2("hit.el")} AS portfolio_expected_loss, base.target AS target_expected_loss
FROM base LEFT JOIN hit ON TRUE"""

PD_CALIBRATION_MULTIPLIER_SQL = f"""WITH {_features_ctes()},
lab AS (SELECT base_pd, risk_label FROM features
        WHERE risk_label IN ('good', 'bad') AND base_pd IS NOT NULL),
rate AS (SELECT CAST(COUNT(*) FILTER (WHERE risk_label = 'bad') AS DOUBLE) / NULLIF(COUNT(*), 0) AS bad_rate
         FROM lab),
grid AS (SELECT i AS k, CAST(i AS DOUBLE) / 1000.0 AS m FROM range(1, 10001) t(i)),
curve AS (SELECT g.k, g.m, AVG(CASE WHEN l.base_pd * g.m > 1 THEN 1.0 ELSE l.base_pd * g.m END) AS mean_pd
          FROM lab l CROSS JOIN grid g GROUP BY g.k, g.m),
hit AS (SELECT c.m, c.mean_pd FROM curve c, rate r WHERE c.mean_pd >= r.bad_rate ORDER BY c.k LIMIT 1)
SELECT hit.m AS multiplier, {r4("hit.mean_pd")} AS calibrated_mean_pd, {r4("rate.bad_rate")} AS observed_bad_rate
FROM rate LEFT JOIN hit ON TRUE"""

NULL_PROFILE_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
       COUNT(*) FILTER (WHERE Age IS NULL) AS Age,
       COUNT(*) FILTER (WHERE CreditAmount IS NULL) AS CreditAmount,
       COUNT(*) FILTER (WHERE Duration IS NULL) AS Duration,
       COUNT(*) FILTER (WHERE Purpose IS NULL) AS Purpose,
       COUNT(*) FILTER (WHERE Sex IS NULL) AS Sex,
       COUNT(*) FILTER (WHERE Housing IS NULL) AS Housing,
       COUNT(*) FILTER (WHERE Job IS NULL) AS Job,
       COUNT(*) FILTER (WHERE SavingAccounts IS NULL) AS SavingAccounts,
       COUNT(*) FILTER (WHERE CheckingAccount IS NULL) AS CheckingAccount,
       COUNT(*) FILTER (WHERE Risk IS NULL) AS Risk
FROM applications"""

DUPLICATE_LOAN_KEYS_SQL = """
WITH k AS (SELECT customer_id, loan_index, COUNT(*) AS n FROM loans GROUP BY customer_id, loan_index)
SELECT COUNT(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS surplus_rows
FROM k"""


def _quality_sql(table: str, columns: list[str], key: str) -> str:
    nulls = "\n".join(
        f"UNION ALL SELECT '{table}', 'null_count', '{c}', COUNT(*) FILTER (WHERE \"{c}\" IS NULL) FROM {table}"
        for c in columns
    )
    return f"""SELECT '{table}' AS table_name, 'row_count' AS check_name, '*' AS column_name, COUNT(*) AS value
FROM {table}
{nulls}
UNION ALL SELECT '{table}', 'duplicate_keys', '{key}',
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1))"""


_APP_COLS = ["customer_id", "Age", "CreditAmount", "Duration", "Purpose", "Sex", "Housing", "Job",
             "SavingAccounts", "CheckingAccount", "Risk"]
_LEDGER_COLS = ["repayment_id", "customer_id", "loan_id", "installment_no", "due_date", "paid_date",
                "scheduled_amount", "paid_amount", "days_past_due", "is_late_payment", "is_default_event",
                "received_at"]
_SCEN_COLS = ["scenario_name", "unemployment_rate", "inflation_rate", "interest_rate", "pd_multiplier"]

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality_sql("applications", _APP_COLS, "customer_id"),
        _quality_sql("repayments", _LEDGER_COLS, "repayment_id"),
        _quality_sql("scenarios", _SCEN_COLS, "scenario_name"),
    ]
)

ORPHAN_REPAYMENTS_SQL = """
SELECT customer_id, COUNT(*) AS repayment_rows, COUNT(DISTINCT loan_id) AS loan_count,
       CAST(SUM(scheduled_amount) AS BIGINT) AS total_scheduled_amount
FROM repayments
WHERE customer_id NOT IN (SELECT customer_id FROM applications WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

APPLICANTS_WITHOUT_HISTORY_SQL = """
SELECT customer_id, COUNT(*) AS application_rows, CAST(SUM(CreditAmount) AS BIGINT) AS total_credit_amount
FROM applications
WHERE customer_id NOT IN (SELECT customer_id FROM repayments WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

DELINQUENCY_BY_DUE_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, COUNT(*) AS installments,
       CAST(SUM(is_late_payment) AS BIGINT) AS late_count, CAST(SUM(is_default_event) AS BIGINT) AS default_count,
       {r4("CAST(SUM(is_late_payment) AS DOUBLE) / COUNT(*)")} AS late_rate,
       {r4("CAST(SUM(is_default_event) AS DOUBLE) / COUNT(*)")} AS default_rate,
       CAST(SUM(scheduled_amount) AS BIGINT) AS scheduled_amount, CAST(SUM(paid_amount) AS BIGINT) AS paid_amount
FROM repayments WHERE due_date IS NOT NULL GROUP BY 1"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS d, COALESCE(paid_date, due_date) AS e
           FROM repayments)
SELECT CAST(date_trunc('month', d) AS DATE) AS received_month, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE date_diff('day', e, d) > 30) AS late_rows,
       CAST(MAX(date_diff('day', e, d)) AS INTEGER) AS max_lag_days
FROM r WHERE e IS NOT NULL GROUP BY 1"""

_DERIVED = """
WITH d AS (
  SELECT *, CASE WHEN date_diff('day', due_date, paid_date) < 0 THEN 0
                 ELSE date_diff('day', due_date, paid_date) END AS derived_days_past_due
  FROM repayments),
x AS (
  SELECT *, CASE WHEN derived_days_past_due > 15 THEN 1 ELSE 0 END AS derived_is_late_payment,
            CASE WHEN derived_days_past_due >= 90 OR paid_amount = 0 THEN 1 ELSE 0 END AS derived_is_default_event
  FROM d)"""

DELINQUENCY_RECOMPUTE_SQL = _DERIVED + """
SELECT repayment_id, customer_id, loan_id, installment_no, due_date, paid_date, scheduled_amount, paid_amount,
       CAST(derived_days_past_due AS INTEGER) AS days_past_due, derived_is_late_payment AS is_late_payment,
       derived_is_default_event AS is_default_event, received_at
FROM x"""

DPD_CONSISTENCY_CHECK_SQL = _DERIVED + """
SELECT repayment_id, customer_id, due_date, paid_date, paid_amount, days_past_due,
       CAST(derived_days_past_due AS INTEGER) AS derived_days_past_due, is_late_payment, derived_is_late_payment,
       is_default_event, derived_is_default_event
FROM x
WHERE days_past_due IS DISTINCT FROM derived_days_past_due
   OR is_late_payment IS DISTINCT FROM derived_is_late_payment
   OR is_default_event IS DISTINCT FROM derived_is_default_event"""

DUPLICATE_REPAYMENT_IDS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS copies FROM repayments GROUP BY ALL)
SELECT repayment_id, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM v GROUP BY repayment_id HAVING SUM(copies) > 1"""

LATEST_REPAYMENT_RECORDS_SQL = """
SELECT repayment_id, customer_id, loan_id, installment_no, due_date, paid_date, scheduled_amount, paid_amount,
       days_past_due, is_late_payment, is_default_event, received_at
FROM repayments
QUALIFY ROW_NUMBER() OVER (PARTITION BY repayment_id ORDER BY received_at DESC NULLS LAST,
        customer_id NULLS FIRST, loan_id NULLS FIRST, installment_no NULLS FIRST, due_date NULLS FIRST,
        paid_date NULLS FIRST, scheduled_amount NULLS FIRST, paid_amount NULLS FIRST, days_past_due NULLS FIRST,
        is_late_payment NULLS FIRST, is_default_event NULLS FIRST) = 1"""

_SCHEDULE = """
WITH s AS (
  SELECT l.customer_id, l.loan_index, printf('L%05d_', l.customer_id) || CAST(l.loan_index AS VARCHAR) AS loan_id,
         CAST(k.i AS INTEGER) AS installment_no, l.start_date + CAST(30 * k.i AS INTEGER) AS due_date
  FROM loans l, LATERAL (SELECT unnest(range(1, l.installments + 1)) AS i) k
  WHERE l.installments >= 1)"""

INSTALLMENT_SCHEDULE_SQL = _SCHEDULE + """
SELECT ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, loan_index NULLS FIRST, installment_no,
                          due_date NULLS FIRST) AS repayment_id,
       customer_id, loan_id, installment_no, due_date
FROM s"""

MISSING_INSTALLMENTS_SQL = _SCHEDULE + """
SELECT DISTINCT customer_id, loan_id, installment_no, due_date FROM s
WHERE NOT EXISTS (SELECT 1 FROM repayments r WHERE r.loan_id = s.loan_id AND r.installment_no = s.installment_no)"""

QUARANTINE_BAD_REPAYMENTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN repayment_id IS NULL OR customer_id IS NULL OR loan_id IS NULL OR installment_no IS NULL
           OR due_date IS NULL OR scheduled_amount IS NULL THEN 'missing_value'
      WHEN NOT starts_with(loan_id, printf('L%05d_', customer_id)) THEN 'loan_mismatch'
      WHEN paid_amount < 0 OR installment_no < 1 OR scheduled_amount < 100 OR scheduled_amount > 900
           THEN 'out_of_range'
      END AS reason
  FROM repayments)
WHERE reason IS NOT NULL"""

_INT_TOKEN = "CASE WHEN regexp_full_match(t[{i}], '[+-]?[0-9]+') THEN TRY_CAST(t[{i}] AS INTEGER) END"

_CODED = f"""
WITH lines AS (
  SELECT source_file, line_no, regexp_extract_all(record, '\\S+') AS t FROM credit_lines),
kept AS (SELECT * FROM lines WHERE len(t) > 0),
coded AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS BIGINT) AS customer_id,
         {_INT_TOKEN.format(i=13)} AS Age, {_INT_TOKEN.format(i=5)} AS CreditAmount,
         {_INT_TOKEN.format(i=2)} AS Duration, t[4] AS Purpose, t[9] AS Sex, t[15] AS Housing, t[17] AS Job,
         t[6] AS SavingAccounts, t[1] AS CheckingAccount,
         CASE {_INT_TOKEN.format(i=21)} WHEN 1 THEN 'good' WHEN 2 THEN 'bad' END AS Risk
  FROM kept)"""

STAGE_CODED_APPLICATIONS_SQL = _CODED + "\nSELECT * FROM coded"

CODED_LINE_REJECTS_SQL = f"""
WITH lines AS (
  SELECT source_file, line_no, regexp_extract_all(record, '\\S+') AS t FROM credit_lines)
SELECT source_file, line_no, CAST(len(t) AS INTEGER) AS token_count, reason FROM (
  SELECT *, CASE
    WHEN len(t) <> 21 THEN 'field_count'
    WHEN {" OR ".join(f"({_INT_TOKEN.format(i=i)}) IS NULL" for i in (2, 5, 8, 11, 13, 16, 18))} THEN 'bad_integer'
    WHEN t[21] NOT IN ('1', '2') THEN 'bad_label'
  END AS reason
  FROM lines WHERE len(t) > 0)
WHERE reason IS NOT NULL"""

CODED_INTAKE_STRESS_SUMMARY_SQL = PORTFOLIO_STRESS_SUMMARY_SQL.replace(
    "WITH ", "WITH " + _CODED.strip()[len("WITH "):] + ",\n", 1
).replace("FROM applications a LEFT JOIN", "FROM coded a LEFT JOIN", 1)

_DECODE = """
WITH book AS (SELECT DISTINCT field, code, label FROM category_codes),
decoded AS (
  SELECT a.customer_id, a.Age, a.CreditAmount, a.Duration,
         COALESCE((SELECT label FROM book WHERE field = 'purpose' AND code = a.Purpose), a.Purpose) AS Purpose,
         COALESCE((SELECT label FROM book WHERE field = 'personal_status_sex' AND code = a.Sex), a.Sex) AS Sex,
         COALESCE((SELECT label FROM book WHERE field = 'housing' AND code = a.Housing), a.Housing) AS Housing,
         COALESCE((SELECT label FROM book WHERE field = 'job' AND code = a.Job), a.Job) AS Job,
         COALESCE((SELECT label FROM book WHERE field = 'savings_account' AND code = a.SavingAccounts),
                  a.SavingAccounts) AS SavingAccounts,
         COALESCE((SELECT label FROM book WHERE field = 'checking_account_status' AND code = a.CheckingAccount),
                  a.CheckingAccount) AS CheckingAccount,
         a.Risk
  FROM applications a)"""

DECODE_CATEGORIES_SQL = _DECODE + "\nSELECT * FROM decoded"

DECODED_STRESS_SUMMARY_SQL = PORTFOLIO_STRESS_SUMMARY_SQL.replace(
    "WITH ", "WITH " + _DECODE.strip()[len("WITH "):] + ",\n", 1
).replace("FROM applications a LEFT JOIN", "FROM decoded a LEFT JOIN", 1)

STAGE_INPUTS_SQL = """
SELECT 'applications' AS table_name, COUNT(*) AS row_count FROM applications
UNION ALL SELECT 'repayments', COUNT(*) FROM repayments
UNION ALL SELECT 'scenarios', COUNT(*) FROM scenarios"""

WRITE_RESULTS_BY_SCENARIO_SQL = (
    "WITH " + _stress_ctes() + "\nSELECT scenario_name, COUNT(*) AS row_count FROM stress GROUP BY scenario_name"
)

REPORTING_VIEWS_SQL = f"""WITH {_stress_ctes()}
SELECT 'stress_test_results' AS view_name, COUNT(*) AS row_count FROM stress
UNION ALL SELECT 'vw_portfolio_risk_summary', COUNT(DISTINCT scenario_name) FROM stress
UNION ALL SELECT 'vw_risk_segment_summary', COUNT(*) FROM (SELECT DISTINCT scenario_name, risk_segment FROM stress)
UNION ALL SELECT 'vw_high_risk_customers', COUNT(*) FROM stress
    WHERE risk_action IN ('Review Immediately', 'Monitor Closely')
UNION ALL SELECT 'vw_severe_stress_top_exposure', COUNT(*) FROM stress WHERE scenario_name = 'severe_stress'
UNION ALL SELECT 'vw_scenario_comparison', COUNT(DISTINCT scenario_name) FROM stress
UNION ALL SELECT 'vw_risk_action_summary', COUNT(*) FROM (SELECT DISTINCT scenario_name, risk_action FROM stress)"""


REPAYMENTS_LANDING_SQL = """
SELECT repayment_id, customer_id, loan_id, installment_no, due_date, paid_date, scheduled_amount, paid_amount,
       days_past_due, is_late_payment, is_default_event, received_at
FROM repayments"""

DEFAULT_EVENT_ALERTS_SQL = """
SELECT DISTINCT repayment_id, customer_id, loan_id, installment_no, due_date, paid_date, scheduled_amount,
       paid_amount, days_past_due, is_late_payment, is_default_event, received_at
FROM repayments WHERE is_default_event = 1"""

DAILY_LEDGER_COUNTS_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_day, COUNT(*) AS row_count,
       CAST(SUM(is_late_payment) AS BIGINT) AS late_count, CAST(SUM(is_default_event) AS BIGINT) AS default_count
FROM repayments GROUP BY 1"""


_CURRENT_LEDGER = """current_ledger AS (
    SELECT * FROM repayments
    QUALIFY ROW_NUMBER() OVER (PARTITION BY repayment_id ORDER BY received_at DESC NULLS LAST,
        customer_id NULLS FIRST, loan_id NULLS FIRST, installment_no NULLS FIRST, due_date NULLS FIRST,
        paid_date NULLS FIRST, scheduled_amount NULLS FIRST, paid_amount NULLS FIRST, days_past_due NULLS FIRST,
        is_late_payment NULLS FIRST, is_default_event NULLS FIRST) = 1)"""

VINTAGE_DEFAULT_CURVES_SQL = f"""WITH {_CURRENT_LEDGER},
cohorts AS (
    SELECT printf('L%05d_', customer_id) || CAST(loan_index AS VARCHAR) AS loan_id,
           CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month
    FROM loans WHERE start_date IS NOT NULL AND customer_id IS NOT NULL AND loan_index IS NOT NULL
    GROUP BY 1)
SELECT c.cohort_month, r.installment_no AS months_on_book, COUNT(*) AS installments,
       CAST(SUM(r.is_late_payment) AS BIGINT) AS late_count, CAST(SUM(r.is_default_event) AS BIGINT) AS default_count,
       {r4("CAST(SUM(r.is_late_payment) AS DOUBLE) / COUNT(*)")} AS late_rate,
       {r4("CAST(SUM(r.is_default_event) AS DOUBLE) / COUNT(*)")} AS default_rate
FROM current_ledger r JOIN cohorts c ON r.loan_id = c.loan_id
GROUP BY 1, 2"""

DELINQUENCY_ROLL_RATES_SQL = f"""WITH {_CURRENT_LEDGER},
b AS (
    SELECT loan_id, installment_no, repayment_id,
           CASE WHEN paid_amount = 0 OR days_past_due IS NULL THEN 'unpaid'
                WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due <= 15 THEN '1-15'
                WHEN days_past_due <= 30 THEN '16-30' WHEN days_past_due <= 60 THEN '31-60'
                WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS to_bucket
    FROM current_ledger WHERE loan_id IS NOT NULL AND installment_no IS NOT NULL),
p AS (
    SELECT CASE WHEN LAG(installment_no) OVER w = installment_no - 1 THEN LAG(to_bucket) OVER w END AS from_bucket,
           to_bucket
    FROM b WINDOW w AS (PARTITION BY loan_id ORDER BY installment_no, repayment_id)),
c AS (SELECT from_bucket, to_bucket, COUNT(*) AS transitions FROM p WHERE from_bucket IS NOT NULL GROUP BY 1, 2)
SELECT from_bucket, to_bucket, transitions,
       {r4("CAST(transitions AS DOUBLE) / SUM(transitions) OVER (PARTITION BY from_bucket)")} AS roll_rate
FROM c"""

EXPOSURE_CONCENTRATION_SQL = f"""WITH {_stress_ctes()},
pb AS (SELECT scenario_name, customer_id, SUM(CAST(expected_loss AS DECIMAL(18,2))) AS loss,
              CAST(SUM(ead) AS BIGINT) AS ead
       FROM stress GROUP BY scenario_name, customer_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY scenario_name ORDER BY loss DESC NULLS LAST, customer_id)
                     AS rk,
                     ROW_NUMBER() OVER (PARTITION BY scenario_name ORDER BY ead DESC NULLS LAST, customer_id)
                     AS ead_rk FROM pb)
SELECT scenario_name, COUNT(*) AS borrowers, {r2("CAST(SUM(loss) AS DOUBLE)")} AS total_expected_loss,
       {r4("CAST(SUM(loss) FILTER (WHERE rk <= 10) AS DOUBLE) / NULLIF(CAST(SUM(loss) AS DOUBLE), 0)")}
           AS top10_loss_share,
       {r4("CAST(SUM(ead) FILTER (WHERE ead_rk <= 10) AS DOUBLE) / NULLIF(CAST(SUM(ead) AS DOUBLE), 0)")}
           AS top10_exposure_share,
       {r4("CAST(SUM(loss) FILTER (WHERE rk <= 100) AS DOUBLE) / NULLIF(CAST(SUM(loss) AS DOUBLE), 0)")}
           AS top100_loss_share,
       {r4("CAST(SUM(ead) FILTER (WHERE ead_rk <= 100) AS DOUBLE) / NULLIF(CAST(SUM(ead) AS DOUBLE), 0)")}
           AS top100_exposure_share
FROM ranked GROUP BY scenario_name"""


LOSS_BY_DURATION_BAND_SQL = f"""WITH {_stress_ctes()},
banded AS (
    SELECT *, CASE WHEN duration_months IS NULL THEN 'unknown' WHEN duration_months <= 12 THEN 'up to 12'
                   WHEN duration_months <= 24 THEN '13-24' WHEN duration_months <= 36 THEN '25-36'
                   ELSE 'over 36' END AS duration_band
    FROM stress)
SELECT scenario_name, duration_band, {N} AS customer_count, {EXP} AS total_exposure, {LOSS} AS total_expected_loss,
       {RATE} AS expected_loss_rate
FROM banded GROUP BY scenario_name, duration_band"""

CURE_RATES_SQL = f"""WITH {_CURRENT_LEDGER},
p AS (
    SELECT due_date, days_past_due,
           LEAD(days_past_due) OVER w AS next_dpd, LEAD(paid_amount) OVER w AS next_paid,
           LEAD(installment_no) OVER w = installment_no + 1 AS followed
    FROM current_ledger
    WHERE loan_id IS NOT NULL AND installment_no IS NOT NULL
    WINDOW w AS (PARTITION BY loan_id ORDER BY installment_no, repayment_id))
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, COUNT(*) AS delinquent_installments,
       COUNT(*) FILTER (WHERE next_dpd <= 15 AND next_paid > 0) AS cured_installments,
       {r4("CAST(COUNT(*) FILTER (WHERE next_dpd <= 15 AND next_paid > 0) AS DOUBLE) / COUNT(*)")} AS cure_rate
FROM p WHERE days_past_due > 30 AND followed AND due_date IS NOT NULL
GROUP BY 1"""


# The declared ledger columns with their DuckDB types.
_LEDGER_DECLARED = (
    ("repayment_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("loan_id", "VARCHAR"),
    ("installment_no", "INTEGER"),
    ("due_date", "DATE"),
    ("paid_date", "DATE"),
    ("scheduled_amount", "INTEGER"),
    ("paid_amount", "INTEGER"),
    ("days_past_due", "INTEGER"),
    ("is_late_payment", "INTEGER"),
    ("is_default_event", "INTEGER"),
    ("received_at", "TIMESTAMP WITH TIME ZONE"),
)

CONTRACT_CHECK_SQL = f"""WITH declared(name, type) AS (VALUES {", ".join(f"('{n}', '{t}')" for n, t in _LEDGER_DECLARED)}),
actual AS (SELECT column_name AS name, data_type AS type FROM information_schema.columns
           WHERE table_name = 'repayments'),
schema_problems AS (
    SELECT (SELECT COUNT(*) FROM declared d LEFT JOIN actual a USING (name) WHERE a.type IS DISTINCT FROM d.type)
         + (SELECT COUNT(*) FROM actual WHERE name NOT IN (SELECT name FROM declared)) AS n)
SELECT 'schema' AS check_name, '*' AS column_name, CAST(n AS BIGINT) AS violations FROM schema_problems
UNION ALL SELECT 'null', 'repayment_id', COUNT(*) FILTER (WHERE repayment_id IS NULL) FROM repayments
UNION ALL SELECT 'null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM repayments
UNION ALL SELECT 'null', 'loan_id', COUNT(*) FILTER (WHERE loan_id IS NULL) FROM repayments
UNION ALL SELECT 'null', 'installment_no', COUNT(*) FILTER (WHERE installment_no IS NULL) FROM repayments
UNION ALL SELECT 'null', 'due_date', COUNT(*) FILTER (WHERE due_date IS NULL) FROM repayments
UNION ALL SELECT 'null', 'scheduled_amount', COUNT(*) FILTER (WHERE scheduled_amount IS NULL) FROM repayments
UNION ALL SELECT 'null', 'paid_amount', COUNT(*) FILTER (WHERE paid_amount IS NULL) FROM repayments
UNION ALL SELECT 'range', 'installment_no', COUNT(*) FILTER (WHERE installment_no < 1) FROM repayments
UNION ALL SELECT 'range', 'scheduled_amount', COUNT(*) FILTER (WHERE scheduled_amount < 100 OR scheduled_amount > 900)
    FROM repayments
UNION ALL SELECT 'range', 'paid_amount', COUNT(*) FILTER (WHERE paid_amount < 0) FROM repayments
UNION ALL SELECT 'range', 'days_past_due', COUNT(*) FILTER (WHERE days_past_due < 0) FROM repayments
UNION ALL SELECT 'range', 'is_late_payment', COUNT(*) FILTER (WHERE is_late_payment NOT IN (0, 1)) FROM repayments
UNION ALL SELECT 'range', 'is_default_event', COUNT(*) FILTER (WHERE is_default_event NOT IN (0, 1)) FROM repayments
UNION ALL SELECT 'row_count', '*', CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM repayments"""


INT_FIELDS = (2, 5, 8, 11, 13, 16, 18, 21)
_FIELDS = (
    "checking_account_status duration_months credit_history purpose credit_amount savings_account employment_since "
    "installment_rate personal_status_sex other_debtors present_residence_since property age other_installment_plans "
    "housing existing_credits job people_liable telephone foreign_worker risk_class"
).split()
_RECORDS = f"""records AS (
  SELECT source_file, line_no, {", ".join(f"{_INT_TOKEN.format(i=i) if i in INT_FIELDS else f't[{i}]'} AS {n}" for i, n in enumerate(_FIELDS, 1))}
  FROM (SELECT *, regexp_extract_all(record, '\\S+') AS t FROM credit_lines) WHERE len(t) > 0)"""

CODED_CREDIT_FILE_SQL = f"WITH {_RECORDS}\nSELECT * FROM records"

CODED_FIELD_CONTRACT_SQL = "WITH lines AS (SELECT regexp_extract_all(record, '\\S+') AS t FROM credit_lines)\n" + "\nUNION ALL ".join(
    f"""SELECT {i} AS position, '{n}' AS field_name, COUNT(*) FILTER (WHERE len(t) < {i}) AS missing_values,
    COUNT(*) FILTER (WHERE {i in INT_FIELDS} AND len(t) >= {i} AND {_INT_TOKEN.format(i=i)} IS NULL) AS uncastable_values,
    COUNT(*) FILTER (WHERE len(t) >= {i} AND {
        f"{_INT_TOKEN.format(i=i)} NOT IN (1, 2)" if n == "risk_class" else "FALSE" if i in INT_FIELDS
        else f"t[{i}] NOT IN (SELECT code FROM category_codes WHERE field = '{n}')"}) AS unknown_values
    FROM lines WHERE len(t) > 0"""
    for i, n in enumerate(_FIELDS, 1)
)

ATTRIBUTE_INFORMATION_VALUE_SQL = f"""WITH {_RECORDS},
cells AS ({" UNION ALL ".join(f"SELECT '{n}' AS field, upper({n}) AS code, risk_class FROM records WHERE risk_class IN (1, 2)"
                              for i, n in enumerate(_FIELDS, 1) if i not in INT_FIELDS)}),
c AS (SELECT field, code, COUNT(*) FILTER (WHERE risk_class = 1) AS g, COUNT(*) FILTER (WHERE risk_class = 2) AS b
      FROM cells WHERE code IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CAST(g AS DOUBLE) / NULLIF(SUM(g) OVER f, 0) AS gs, CAST(b AS DOUBLE) / NULLIF(SUM(b) OVER f, 0) AS bs
      FROM c WINDOW f AS (PARTITION BY field)),
w AS (SELECT *, CASE WHEN g > 0 AND b > 0 THEN ln(gs / bs) END AS woe FROM s)
SELECT w.field, w.code, k.label, g AS good_count, b AS bad_count, CAST(b AS DOUBLE) / (g + b) AS bad_rate,
       woe AS weight_of_evidence, SUM((gs - bs) * woe) OVER (PARTITION BY w.field) AS information_value
FROM w LEFT JOIN category_codes k ON k.field = w.field AND k.code = w.code"""

_LINKED = f"""linked AS (
  SELECT * REPLACE (greatest({r4("1 + 9.0::DOUBLE * (unemployment_rate - 0.04::DOUBLE) + 6.0::DOUBLE * (interest_rate - 0.03::DOUBLE)")}, 0.0)
                    * CASE WHEN unemployment_rate + interest_rate IS NOT NULL THEN 1 END AS pd_multiplier) FROM scenarios)"""
MACRO_LINKED_MULTIPLIERS_SQL = f"""WITH {_LINKED}, {_stress_ctes(scenarios="linked")}
SELECT l.*, (SELECT {LOSS} FROM stress s WHERE s.scenario_name = l.scenario_name) AS total_expected_loss FROM linked l"""

LOSS_CHANGE_ATTRIBUTION_SQL = f"""WITH {_stress_ctes()},
b AS (SELECT *, {r4("CASE WHEN base_pd * m > 1 THEN 1.0 ELSE base_pd * m END")} AS p0, lgd AS g0
      FROM stress, (SELECT pd_multiplier AS m FROM scenarios WHERE scenario_name = 'baseline')),
x AS (SELECT *, stressed_pd AS p, stressed_lgd AS g, (stressed_pd + stressed_lgd + p0 + g0 + ead) IS NOT NULL AS whole FROM b)
SELECT scenario_name, risk_segment, SUM(p0 * g0 * ead) FILTER (WHERE whole) AS baseline_loss,
       SUM((p - p0) * g0 * ead) FILTER (WHERE whole) AS pd_effect, SUM(p0 * (g - g0) * ead) FILTER (WHERE whole) AS lgd_effect,
       SUM((p - p0) * (g - g0) * ead) FILTER (WHERE whole) AS joint_effect, SUM(p * g * ead) FILTER (WHERE whole) AS scenario_loss
FROM x GROUP BY ALL"""

_ALL_BORROWERS = """applicants AS (
  SELECT * FROM applications UNION ALL BY NAME
  SELECT DISTINCT customer_id FROM loans WHERE customer_id NOT IN (SELECT customer_id FROM applications))"""
_LOAN_STRESS = f"""WITH {_ALL_BORROWERS}, {_features_ctes("applicants")},
borrowers AS (SELECT customer_id, MAX(base_pd) AS base_pd, MAX(lgd) AS lgd FROM features GROUP BY 1),
lent AS (SELECT customer_id, loan_index, MAX(principal) AS ead FROM loan_principals GROUP BY ALL),
book AS (SELECT DISTINCT customer_id, loan_index FROM loans),
s AS (SELECT s.scenario_name, customer_id, loan_index, b.base_pd, l.ead, s.pd_multiplier,
             {r4("CASE WHEN base_pd * pd_multiplier > 1 THEN 1.0 ELSE base_pd * pd_multiplier END")} AS stressed_pd,
             {r4(f"lgd + CAST({DEFAULT_ADDON_CASE} AS DOUBLE)")} AS stressed_lgd
      FROM book JOIN borrowers b USING (customer_id) LEFT JOIN lent l USING (customer_id, loan_index), scenarios s),
stress AS (SELECT *, {r2("(stressed_pd * stressed_lgd) * CAST(ead AS DOUBLE)")} AS expected_loss,
                  CASE WHEN base_pd >= 0.15 THEN 'High Risk' WHEN base_pd >= 0.08 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_segment
           FROM s)"""
LOAN_BOOK_STRESS_SQL = f"""{_LOAN_STRESS}
SELECT scenario_name, risk_segment, COUNT(*) AS loan_count, COUNT(*) FILTER (WHERE ead IS NULL) AS loans_without_principal,
       {EXP} AS total_exposure, {LOSS} AS total_expected_loss, {RATE} AS expected_loss_rate
FROM stress GROUP BY scenario_name, risk_segment"""

ARREARS_AGING_SQL = f"""WITH {_CURRENT_LEDGER},
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM range(DATE '2021-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)),
o AS (SELECT month_end, customer_id, loan_id, due_date,
             scheduled_amount - CASE WHEN paid_date <= month_end THEN paid_amount ELSE 0 END AS open
      FROM current_ledger, months
      WHERE loan_id IS NOT NULL AND due_date < month_end AND scheduled_amount IS NOT NULL),
l AS (SELECT month_end, customer_id, loan_id, month_end - MIN(due_date) AS days, SUM(open) AS open FROM o WHERE open > 0 GROUP BY month_end, customer_id, loan_id)
SELECT month_end, CASE WHEN days <= 15 THEN '1-15' WHEN days <= 59 THEN '16-59' WHEN days <= 89 THEN '60-89' ELSE '90+' END AS age_bucket,
       COUNT(*) AS loan_count, CAST(SUM(open) AS BIGINT) AS overdue_amount
FROM l GROUP BY 1, 2"""

PD_BACKTEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{day}' AS cutoff_date, risk_segment, COUNT(*) AS borrower_rows, AVG(base_pd) AS mean_base_pd,
       COUNT(*) FILTER (WHERE defaulted = 1) AS default_count, AVG(CASE WHEN defaulted = 1 THEN 1.0 ELSE 0.0 END) AS default_rate
FROM (WITH known AS (SELECT * FROM repayments WHERE received_at < TIMESTAMPTZ '{day} 00:00:00+00'), {_features_ctes(ledger="known")}
      SELECT * FROM features)
JOIN (SELECT customer_id, MAX(is_default_event) AS defaulted FROM repayments
      WHERE due_date >= DATE '{day}' AND due_date < DATE '{day}' + INTERVAL 1 YEAR GROUP BY 1) USING (customer_id)
GROUP BY risk_segment"""
    for day in (f"{2022 + i // 4}-{1 + 3 * (i % 4):02d}-01" for i in range(12))
)

REFRESHED_REPORTING_VIEWS_SQL = f"""WITH refreshed AS ({REPORTING_VIEWS_SQL}),
reference AS (SELECT * FROM scenarios WHERE scenario_name IN ('baseline', 'mild_stress', 'severe_stress')),
first AS ({REPORTING_VIEWS_SQL.replace("CROSS JOIN scenarios s", "CROSS JOIN reference s")})
SELECT view_name, first.row_count AS first_row_count, refreshed.row_count FROM first JOIN refreshed USING (view_name)"""


LOSS_ROLLUP_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (WITH {_stress_ctes()}
SELECT {level} AS level, {", ".join(c if i < level else f"NULL::VARCHAR AS {c}" for i, c in enumerate(("scenario_name", "risk_segment", "loan_purpose", "housing")))},
       COUNT(*) AS customer_count, CAST(SUM(ead) AS BIGINT) AS total_exposure,
       {r2("SUM(CAST(expected_loss AS DECIMAL(38,2)))")} AS total_expected_loss,
       {r4("CAST(SUM(CAST(expected_loss AS DECIMAL(38,2))) AS DOUBLE) / NULLIF(CAST(SUM(ead) AS DOUBLE), 0)")} AS expected_loss_rate
FROM stress GROUP BY {", ".join(("scenario_name", "risk_segment", "loan_purpose", "housing")[:level])})"""
    for level in (1, 2, 3, 4)
)

_LATEST_VALUES = """
latest AS (
  SELECT repayment_id, MAX(customer_id) AS customer_id, MAX(due_date) AS due_date, MAX(paid_date) AS paid_date,
         MAX(scheduled_amount) AS scheduled_amount, MAX(paid_amount) AS paid_amount
  FROM (SELECT *, MAX(received_at) OVER (PARTITION BY repayment_id) AS newest FROM repayments) WHERE received_at = newest GROUP BY repayment_id
)"""

PAYMENT_WATERFALL_SQL = f"""
WITH {_LATEST_VALUES},
pay AS (
  SELECT customer_id, repayment_id, paid_date, SUM(paid_amount) OVER w AS upto, SUM(paid_amount) OVER w - paid_amount AS before
  FROM latest WHERE paid_date IS NOT NULL AND paid_amount > 0 WINDOW w AS (PARTITION BY customer_id ORDER BY paid_date, repayment_id)
),
inst AS (
  SELECT customer_id, repayment_id, due_date, SUM(scheduled_amount) OVER w AS upto, SUM(scheduled_amount) OVER w - scheduled_amount AS before
  FROM latest WHERE due_date IS NOT NULL AND scheduled_amount > 0 WINDOW w AS (PARTITION BY customer_id ORDER BY due_date, repayment_id)
),
owed AS (SELECT customer_id, MAX(upto) AS total FROM inst GROUP BY customer_id)
SELECT p.customer_id, p.repayment_id AS payment_id, i.repayment_id AS installment_id, paid_date, due_date,
       CAST(LEAST(p.upto, i.upto) - GREATEST(p.before, i.before) AS BIGINT) AS allocated_amount
FROM pay p JOIN inst i ON p.customer_id = i.customer_id AND p.before < i.upto AND i.before < p.upto
UNION ALL
SELECT p.customer_id, p.repayment_id, NULL, paid_date, NULL, CAST(p.upto - GREATEST(p.before, COALESCE(total, 0)) AS BIGINT)
FROM pay p LEFT JOIN owed o ON p.customer_id = o.customer_id WHERE p.upto > COALESCE(total, 0)"""

ORIGINATION_TRAINING_SET_SQL = f"""
WITH book AS (SELECT DISTINCT * FROM loans WHERE start_date IS NOT NULL),
known AS ({_history_select("b.customer_id, b.start_date", source="(SELECT DISTINCT customer_id, start_date FROM book) b JOIN repayments r ON r.customer_id = b.customer_id AND r.received_at < b.start_date")}),
outcome AS (SELECT customer_id, loan_id, MAX(is_default_event) AS defaulted FROM repayments WHERE loan_id IS NOT NULL GROUP BY ALL)
SELECT b.customer_id, b.loan_index, b.start_date, b.installments, COALESCE(total_installments, 0) AS total_installments,
       COALESCE(late_payment_count, 0) AS late_payment_count, COALESCE(default_event_count, 0) AS default_event_count,
       COALESCE(avg_days_past_due, 0) AS avg_days_past_due, COALESCE(max_days_past_due, 0) AS max_days_past_due,
       COALESCE(late_payment_ratio, 0) AS late_payment_ratio, COALESCE(repayment_completion_ratio, 1) AS repayment_completion_ratio, defaulted
FROM book b LEFT JOIN known k ON k.customer_id = b.customer_id AND k.start_date = b.start_date
LEFT JOIN outcome o ON o.customer_id = b.customer_id
  AND o.loan_id = 'L' || CASE WHEN b.customer_id < 10000 THEN LPAD(CAST(b.customer_id AS VARCHAR), 5, '0') ELSE CAST(b.customer_id AS VARCHAR) END || '_' || b.loan_index"""

PEAK_OPEN_LOANS_SQL = """
WITH lent AS (SELECT customer_id, loan_index, MAX(principal) AS principal FROM loan_principals GROUP BY ALL),
book AS (
  SELECT b.customer_id, start_date AS first_day, start_date + 30 * installments AS last_day, COALESCE(principal, 0) AS principal
  FROM (SELECT DISTINCT * FROM loans WHERE start_date IS NOT NULL AND installments >= 1) b
  LEFT JOIN lent l ON l.customer_id = b.customer_id AND l.loan_index = b.loan_index
),
days AS (SELECT DISTINCT customer_id, first_day AS day FROM book UNION SELECT customer_id, last_day + 1 FROM book),
open AS (
  SELECT d.customer_id, d.day, COUNT(*) AS loans, SUM(principal) AS principal
  FROM days d JOIN book b ON b.customer_id = d.customer_id AND d.day BETWEEN first_day AND last_day GROUP BY ALL
),
peak AS (SELECT customer_id, MAX(loans) AS peak_loans, MAX(principal) AS peak_principal FROM open GROUP BY customer_id)
SELECT p.customer_id, peak_loans, MIN(day) FILTER (WHERE loans = peak_loans) AS peak_loans_date,
       CAST(peak_principal AS BIGINT) AS peak_principal, MIN(day) FILTER (WHERE principal = peak_principal) AS peak_principal_date
FROM peak p JOIN open o ON o.customer_id = p.customer_id GROUP BY ALL"""


TIME_TO_DEFAULT_CURVES_SQL = f"""
WITH applicants AS (
  SELECT * FROM applications UNION ALL BY NAME
  SELECT DISTINCT customer_id FROM repayments WHERE customer_id NOT IN (SELECT customer_id FROM applications)
), {_features_ctes("applicants")},
latest AS (
  SELECT repayment_id, MAX(customer_id) AS customer_id, MAX(loan_id) AS loan_id, MAX(installment_no) AS installment_no, MAX(is_default_event) AS is_default
  FROM (SELECT *, MAX(received_at) OVER (PARTITION BY repayment_id) AS newest FROM repayments) WHERE received_at = newest GROUP BY repayment_id
),
ended AS (
  SELECT customer_id, loan_id, MIN(installment_no) FILTER (WHERE is_default = 1) AS failed, MAX(installment_no) AS last_seen
  FROM latest WHERE loan_id IS NOT NULL GROUP BY ALL
),
loan AS (
  SELECT CASE WHEN pd >= 0.15 THEN 'High Risk' WHEN pd >= 0.08 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_segment,
         COALESCE(failed, last_seen) AS installment_no, failed IS NOT NULL AS defaulted
  FROM ended JOIN (SELECT customer_id, MAX(base_pd) AS pd FROM features GROUP BY 1) USING (customer_id)
),
times AS (
  SELECT t.risk_segment, t.installment_no, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE defaulted AND l.installment_no = t.installment_no) AS default_count
  FROM (SELECT DISTINCT risk_segment, installment_no FROM loan) t JOIN loan l ON l.risk_segment = t.risk_segment AND l.installment_no >= t.installment_no
  GROUP BY ALL
)
SELECT risk_segment, installment_no, at_risk, default_count,
       PRODUCT(1 - default_count / at_risk) OVER (PARTITION BY risk_segment ORDER BY installment_no) AS survival_rate
FROM times"""


LOAN_STAGING_SQL = f"""{_LOAN_STRESS},
latest AS (
  SELECT repayment_id, MAX(customer_id) AS customer_id, MAX(loan_id) AS loan_id, MAX(due_date) AS due_date, MAX(paid_date) AS paid_date,
         MAX(scheduled_amount) AS scheduled_amount, MAX(paid_amount) AS paid_amount
  FROM (SELECT *, MAX(received_at) OVER (PARTITION BY repayment_id) AS newest FROM repayments) WHERE received_at = newest GROUP BY repayment_id
),
arrears AS (
  SELECT customer_id, loan_id, DATE '2023-12-31' - MIN(due_date) AS days FROM latest
  WHERE loan_id IS NOT NULL AND due_date < DATE '2023-12-31'
    AND scheduled_amount - CASE WHEN paid_date <= DATE '2023-12-31' THEN paid_amount ELSE 0 END > 0
  GROUP BY ALL
),
staged AS (
  SELECT scenario_name, ead, CASE WHEN days >= 90 THEN 'defaulted' WHEN days >= 60 THEN 'significantly worse' ELSE 'performing' END AS stage,
         CASE WHEN days >= 90 THEN {r2("stressed_lgd * CAST(ead AS DOUBLE)")} ELSE expected_loss END AS expected_loss
  FROM stress s LEFT JOIN arrears a ON a.customer_id = s.customer_id AND a.loan_id = printf('L%05d_%d', s.customer_id, s.loan_index)
)
SELECT scenario_name, stage, COUNT(*) AS loan_count, {EXP} AS total_exposure, {LOSS} AS expected_credit_loss, {RATE} AS coverage_ratio
FROM staged GROUP BY scenario_name, stage"""

LGD_BACKTEST_SQL = f"""
WITH {_features_ctes()},
latest AS (
  SELECT repayment_id, MAX(customer_id) AS customer_id, MAX(loan_id) AS loan_id, MAX(due_date) AS due_date,
         MAX(scheduled_amount) AS owed, MAX(paid_amount) AS paid, MAX(is_default_event) AS is_default
  FROM (SELECT *, MAX(received_at) OVER (PARTITION BY repayment_id) AS newest FROM repayments) WHERE received_at = newest GROUP BY repayment_id
),
due AS (SELECT * FROM latest WHERE loan_id IS NOT NULL AND due_date IS NOT NULL AND owed IS NOT NULL),
failed AS (SELECT customer_id, loan_id, MIN(due_date) AS default_date FROM due WHERE is_default = 1 GROUP BY ALL),
loan AS (
  SELECT customer_id, loan_id, default_date, SUM(owed) AS owed, SUM(paid) AS paid
  FROM failed JOIN due USING (customer_id, loan_id) WHERE due_date >= default_date GROUP BY ALL
),
assumed AS (SELECT customer_id, MAX(lgd) AS lgd FROM features GROUP BY ALL)
SELECT CAST(year(default_date) AS INTEGER) AS default_year, COALESCE(lgd, 0.45) AS assumed_lgd, COUNT(*) AS defaulted_loans,
       CAST(SUM(owed) AS BIGINT) AS exposure_at_default, CAST(SUM(paid) AS BIGINT) AS recovered_amount,
       1 - CAST(SUM(paid) AS DOUBLE) / NULLIF(SUM(owed), 0) AS realised_lgd
FROM loan LEFT JOIN assumed USING (customer_id) GROUP BY 1, 2"""

PREPAYMENT_RATES_SQL = """
WITH book AS (SELECT DISTINCT * FROM loans WHERE start_date IS NOT NULL AND installments >= 1),
judged AS (
  SELECT start_date, EXISTS (
    SELECT 1 FROM loan_payoffs p WHERE p.customer_id = b.customer_id AND p.loan_index = b.loan_index
      AND p.payoff_date >= start_date AND p.payoff_date < start_date + 30 * installments) AS early
  FROM book b
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, COUNT(*) AS loan_count,
       COUNT(*) FILTER (WHERE early) AS prepaid_count, COUNT(*) FILTER (WHERE early) / COUNT(*) AS prepayment_rate
FROM judged GROUP BY 1"""

RECOVERED_LOAN_IDS_SQL = f"""
WITH missing AS ({MISSING_INSTALLMENTS_SQL}),
record AS (
  SELECT repayment_id, MAX(customer_id) AS customer_id, MAX(installment_no) AS installment_no, MAX(due_date) AS due_date, MAX(loan_id) AS loan_id
  FROM repayments GROUP BY repayment_id HAVING COUNT(*) > COUNT(loan_id)
),
near AS (
  SELECT repayment_id, m.customer_id, m.loan_id, m.installment_no
  FROM record r JOIN missing m ON m.customer_id = r.customer_id AND m.installment_no = r.installment_no AND abs(m.due_date - r.due_date) <= 15
  WHERE r.loan_id IS NULL
  QUALIFY abs(m.due_date - r.due_date) = MIN(abs(m.due_date - r.due_date)) OVER (PARTITION BY repayment_id)
),
claims AS (SELECT customer_id, loan_id, installment_no, COUNT(DISTINCT repayment_id) AS n FROM near GROUP BY ALL),
found AS (SELECT repayment_id, MIN(loan_id) AS loan_id, COUNT(DISTINCT loan_id) AS loans, MAX(n) AS claims FROM near JOIN claims USING (customer_id, loan_id, installment_no) GROUP BY ALL)
SELECT r.repayment_id, r.customer_id, r.installment_no, r.due_date,
       COALESCE(r.loan_id, CASE WHEN loans = 1 AND claims = 1 THEN f.loan_id END) AS recovered_loan_id,
       CASE WHEN r.loan_id IS NOT NULL THEN 'redelivered' WHEN loans = 1 AND claims = 1 THEN 'matched'
            WHEN loans IS NOT NULL THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM record r LEFT JOIN found f USING (repayment_id)"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {
        "repayment_history": REPAYMENT_HISTORY_SQL,
        "loan_repayment_history": LOAN_REPAYMENT_HISTORY_SQL,
        "customer_credit_features": CUSTOMER_CREDIT_FEATURES_SQL,
        "stress_test_results": STRESS_TEST_RESULTS_SQL,
        "customer_features_deduplicated": CUSTOMER_FEATURES_DEDUPLICATED_SQL,
        "stress_with_addon_map": STRESS_WITH_ADDON_MAP_SQL,
        "portfolio_stress_summary": PORTFOLIO_STRESS_SUMMARY_SQL,
        "credit_stress_end_to_end": PORTFOLIO_STRESS_SUMMARY_SQL,
        "scenario_comparison": SCENARIO_COMPARISON_SQL,
        "risk_action_summary": RISK_ACTION_SUMMARY_SQL,
        "vw_portfolio_risk_summary": VW_PORTFOLIO_RISK_SUMMARY_SQL,
        "vw_risk_segment_summary": VW_RISK_SEGMENT_SUMMARY_SQL,
        "vw_scenario_comparison": VW_SCENARIO_COMPARISON_SQL,
        "vw_risk_action_summary": VW_RISK_ACTION_SUMMARY_SQL,
        "loss_by_scenario": LOSS_BY_SCENARIO_SQL,
        "loss_by_segment": LOSS_BY_SEGMENT_SQL,
        "loss_by_purpose": LOSS_BY_PURPOSE_SQL,
        "loss_by_housing": LOSS_BY_HOUSING_SQL,
        "top_risk_customers": TOP_RISK_CUSTOMERS_SQL,
        "top_severe_customers": TOP_SEVERE_CUSTOMERS_SQL,
        "vw_severe_stress_top_exposure": VW_SEVERE_STRESS_TOP_EXPOSURE_SQL,
        "severe_stress_results": SEVERE_STRESS_RESULTS_SQL,
        "vw_high_risk_customers": VW_HIGH_RISK_CUSTOMERS_SQL,
        "customer_scenario_pivot": CUSTOMER_SCENARIO_PIVOT_SQL,
        "risk_action_migration": RISK_ACTION_MIGRATION_SQL,
        "el_uplift_top": EL_UPLIFT_TOP_SQL,
        "el_monotonicity_violations": EL_MONOTONICITY_VIOLATIONS_SQL,
        "stress_totals_reconciliation": STRESS_TOTALS_RECONCILIATION_SQL,
        "scenario_sensitivity_grid": SCENARIO_SENSITIVITY_GRID_SQL,
        "reverse_stress_multiplier": REVERSE_STRESS_MULTIPLIER_SQL,
        "pd_calibration_multiplier": PD_CALIBRATION_MULTIPLIER_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "duplicate_loan_keys": DUPLICATE_LOAN_KEYS_SQL,
        "data_quality_report": DATA_QUALITY_REPORT_SQL,
        "orphan_repayments": ORPHAN_REPAYMENTS_SQL,
        "applicants_without_history": APPLICANTS_WITHOUT_HISTORY_SQL,
        "delinquency_by_due_month": DELINQUENCY_BY_DUE_MONTH_SQL,
        "late_arrivals_by_month": LATE_ARRIVALS_BY_MONTH_SQL,
        "delinquency_recompute": DELINQUENCY_RECOMPUTE_SQL,
        "dpd_consistency_check": DPD_CONSISTENCY_CHECK_SQL,
        "duplicate_repayment_ids": DUPLICATE_REPAYMENT_IDS_SQL,
        "latest_repayment_records": LATEST_REPAYMENT_RECORDS_SQL,
        "installment_schedule": INSTALLMENT_SCHEDULE_SQL,
        "missing_installments": MISSING_INSTALLMENTS_SQL,
        "quarantine_bad_repayments": QUARANTINE_BAD_REPAYMENTS_SQL,
        "stage_coded_applications": STAGE_CODED_APPLICATIONS_SQL,
        "coded_line_rejects": CODED_LINE_REJECTS_SQL,
        "coded_intake_stress_summary": CODED_INTAKE_STRESS_SUMMARY_SQL,
        "decode_categories": DECODE_CATEGORIES_SQL,
        "decoded_stress_summary": DECODED_STRESS_SUMMARY_SQL,
        "stage_inputs": STAGE_INPUTS_SQL,
        "write_results_by_scenario": WRITE_RESULTS_BY_SCENARIO_SQL,
        "reporting_views": REPORTING_VIEWS_SQL,
        "repayments_landing_stream": REPAYMENTS_LANDING_SQL,
        "repayment_history_stream": REPAYMENT_HISTORY_SQL,
        "default_event_alerts_stream": DEFAULT_EVENT_ALERTS_SQL,
        "daily_ledger_counts_stream": DAILY_LEDGER_COUNTS_SQL,
        "upsert_staged_repayments": LATEST_REPAYMENT_RECORDS_SQL,
        "incremental_customer_features": CUSTOMER_CREDIT_FEATURES_SQL,
        "vintage_default_curves": VINTAGE_DEFAULT_CURVES_SQL,
        "delinquency_roll_rates": DELINQUENCY_ROLL_RATES_SQL,
        "exposure_concentration": EXPOSURE_CONCENTRATION_SQL,
        "loss_by_duration_band": LOSS_BY_DURATION_BAND_SQL,
        "cure_rates": CURE_RATES_SQL,
        "contract_check": CONTRACT_CHECK_SQL,
        "coded_credit_file": CODED_CREDIT_FILE_SQL,
        "coded_field_contract": CODED_FIELD_CONTRACT_SQL,
        "attribute_information_value": ATTRIBUTE_INFORMATION_VALUE_SQL,
        "macro_linked_multipliers": MACRO_LINKED_MULTIPLIERS_SQL,
        "loss_change_attribution": LOSS_CHANGE_ATTRIBUTION_SQL,
        "loan_book_stress": LOAN_BOOK_STRESS_SQL,
        "arrears_aging": ARREARS_AGING_SQL,
        "pd_backtest": PD_BACKTEST_SQL,
        "refreshed_reporting_views": REFRESHED_REPORTING_VIEWS_SQL,
        "loss_rollup": LOSS_ROLLUP_SQL,
        "payment_waterfall": PAYMENT_WATERFALL_SQL,
        "origination_training_set": ORIGINATION_TRAINING_SET_SQL,
        "time_to_default_curves": TIME_TO_DEFAULT_CURVES_SQL,
        "peak_open_loans": PEAK_OPEN_LOANS_SQL,
        "loan_staging": LOAN_STAGING_SQL,
        "lgd_backtest": LGD_BACKTEST_SQL,
        "prepayment_rates": PREPAYMENT_RATES_SQL,
        "recovered_loan_ids": RECOVERED_LOAN_IDS_SQL,
    }
