"""Column-level building blocks: rounding, ratios, scoring and ledger rules.

All are built from Spark SQL expressions so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from creditstress.functions.numeric import (
    exact_avg,
    exact_sum,
    r2,
    r4,
    ratio,
    safe_ratio,
    scaled,
    unscaled,
)
from creditstress.functions.scoring import (
    base_pd,
    expected_loss,
    lgd,
    risk_action,
    risk_segment,
    stressed_lgd,
    stressed_pd,
)
from creditstress.functions.ledger import (
    days_past_due,
    default_flag,
    late_flag,
    loan_key,
    loan_key_prefix,
)
from creditstress.functions.text import int_token, tokens
