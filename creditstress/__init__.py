"""Credit-risk stress testing on Spark.

Loads loan applications, repayment ledgers and macroeconomic scenarios, profiles
their quality, derives per-borrower repayment behaviour, scores probability of
default (PD), loss given default (LGD) and exposure at default (EAD), applies
stress scenarios and reports expected loss (EL = PD x LGD x EAD).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas", "policy"]
