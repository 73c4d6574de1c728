"""Three rounding rules, each matching one way amounts are rounded.

Plain ``F.round(x, n)`` rounds the decimal text of a double, which agrees with
none of the rules below on values that sit near a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scale(n: int) -> float:
    return float(10 ** n)


def round_even(x: Column, n: int) -> Column:
    """Scale by 10^n, round half to even, unscale.

    This is how prices, fees and rates are rounded when transfers are priced:
    the double ``x * 10^n`` is rounded to an integer with ties to even.
    """
    s = _scale(n)
    return F.rint(x * F.lit(s)) / F.lit(s)


def round_away(x: Column, n: int) -> Column:
    """Scale by 10^n, round half away from zero, unscale.

    Used for the published marts. Rounding a double to zero decimals with
    ``F.round`` is exact: a double prints as ``k.5`` only when it is exactly
    that tie.
    """
    s = _scale(n)
    return F.round(x * F.lit(s), 0) / F.lit(s)


def round_exact(x: Column, n: int) -> Column:
    """Round the exact binary value of ``x`` to ``n`` decimals, ties to even.

    ``format_number`` formats through ``java.text.DecimalFormat``, which
    rounds the exact binary value half to even; the grouping commas it adds
    are removed before casting back.
    """
    return F.regexp_replace(F.format_number(x, n), ",", "").cast("double")
