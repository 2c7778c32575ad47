"""Rounding, ratios and order-independent sums.

Spark's ``round`` on a double rounds half-up from the value's decimal string
form, so ``r2``/``r4`` give the same answer on every engine that prints the
shortest decimal form. Sums of doubles, however, depend on the order in which
partitions are combined; ``exact_sum`` sums values that are already rounded to
a fixed number of places as integer units (cents for money), so a total never
changes with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Half-up rounding to 2 places."""
    return F.round(_col(c), 2)


def r4(c: Column | str) -> Column:
    """Half-up rounding to 4 places."""
    return F.round(_col(c), 4)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a null or zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """Rounded ratio; null for a null or zero divisor."""
    return F.round(ratio(numerator, denominator), places)


def scaled(c: Column | str, places: int) -> Column:
    """A value rounded to ``places`` decimals as an integer count of 10**-places units.

    Exact for values already rounded to ``places`` (and below 2**53 units), so
    sums of it are exact and independent of the order rows are combined in.
    """
    return F.round(_col(c) * F.lit(float(10**places))).cast("long")


def unscaled(c: Column | str, places: int) -> Column:
    """Back from integer units to a double."""
    return _col(c).cast("double") / F.lit(float(10**places))


def exact_sum(c: Column | str, places: int) -> Column:
    """Sum of values rounded to ``places`` decimals, computed exactly, as a double.

    Ignores nulls; null when every value is null.
    """
    return unscaled(F.sum(scaled(c, places)), places)


def exact_avg(c: Column | str, places: int) -> Column:
    """Mean of non-null values with an exact (partition-independent) sum."""
    return F.try_divide(exact_sum(c, places), F.count(_col(c)).cast("double"))
