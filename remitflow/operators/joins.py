"""Joins against small dimension tables with a checked size, and joins of large tables.

A dimension is broadcast only after counting it: below the limit every
executor gets a copy and the large side never shuffles; above it the join
falls back to a regular shuffle join, which adaptive execution can still turn
into a broadcast or split for skew at run time.

Spark broadcasts by the size of a table in bytes. Rows of two or three numbers take little
room, so a table of hundreds of thousands of rows still counts as small, and the hash table
built for it on the driver can be many times as large. ``large_side`` keeps such tables shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast without further thought.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def large_side(df: DataFrame) -> DataFrame:
    """``df``, which grows with the input, marked so that a join shuffles it and never broadcasts it."""
    return df.hint("merge")


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column | str | list,
                   how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting the dimension if it is small."""
    return fact.join(small_side(dim, max_rows), on, how)
