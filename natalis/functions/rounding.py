"""Exact half-up rounding of ratios of integers.

Rates and means in the reports are ratios of integer counts and sums. Rounding
the double quotient can land on the wrong side of a half (1.005 is stored as
1.00499...), so these helpers round the exact fraction with integer arithmetic
in ``decimal(38,0)`` and only turn the result into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative exact integers."""
    return ((x - F.pmod(x, y)) / y).cast(_DEC)


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as double.

    NULL when the denominator is zero or NULL.
    """
    n = num.cast(_DEC)
    d = den.cast(_DEC)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    unit = F.lit(10 ** scale).cast(_DEC)
    q = _int_div(an * unit * F.lit(2).cast(_DEC) + ad, ad * F.lit(2).cast(_DEC))
    value = (q.cast("double") / float(10 ** scale)) * sign
    return F.when(d != 0, F.when(q == 0, F.lit(0.0)).otherwise(value))


def pct(count: Column, total: Column, scale: int | None = 2) -> Column:
    """100 * count / total, rounded half up to ``scale`` places (None: unrounded)."""
    if scale is None:
        return F.when(total != 0, F.lit(100.0) * count / total)
    return round_ratio(F.lit(100) * count.cast("long"), total, scale)


def mean_rounded(total: Column, count: Column, scale: int) -> Column:
    """Mean of integers given their exact sum and count, rounded half up."""
    return round_ratio(total, count, scale)


def round_half_up(value: Column, scale: int) -> Column:
    """Half-up rounding of a value that is already a double (e.g. a difference)."""
    return F.round(value.cast("decimal(38,10)"), scale).cast("double")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 on no rows."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column) -> Column:
    """Like SQL ``SUM(CASE WHEN cond THEN 1 ELSE 0 END)``: NULL on no rows."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
