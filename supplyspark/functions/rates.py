"""Rates and percentages computed from integer counts.

Percentages are rounded half up from the integer counts themselves, so the
result never depends on floating-point noise: tenths of a percent are
floor((2000 * hits + n) / (2 * n)).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_half_up(hits: Column, n: Column) -> Column:
    """100 * hits / n in tenths of a percent, rounded half up, as a long; NULL when n is 0 or NULL."""
    hits = hits.cast("long")
    n = n.cast("long")
    return F.when(n > 0, F.floor((hits * 2000 + n) / (n * 2)).cast("long"))


def pct_half_up(hits: Column, n: Column, as_decimal: bool = False) -> Column:
    """100 * hits / n rounded half up to one decimal, as double or decimal(5,1)."""
    tenths = tenths_half_up(hits, n)
    if as_decimal:
        return (tenths.cast("decimal(6,0)") / F.lit(10)).cast("decimal(5,1)")
    return (tenths / F.lit(10.0)).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
