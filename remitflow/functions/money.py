"""Exact sums of money amounts.

Amounts carry a fixed number of decimals (2 for GBP). Summing them as doubles
makes the last bits depend on partitioning and summation order, which can
make or break ties in rankings. Summing whole minor units (pence) as integers
is exact and order-independent, so every partitioning gives the same total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_minor_units(x: Column, scale: int = 2) -> Column:
    """The amount as a whole number of minor units (``long``)."""
    return F.round(x * F.lit(float(10 ** scale)), 0).cast("long")


def money_sum(x: Column, scale: int = 2) -> Column:
    """Exact sum of ``scale``-decimal amounts, as a double; null if none."""
    return F.sum(to_minor_units(x, scale)) / F.lit(float(10 ** scale))


def money_mean(x: Column, scale: int = 2) -> Column:
    """The exact sum divided by the number of non-null amounts."""
    return money_sum(x, scale) / F.count(x)
