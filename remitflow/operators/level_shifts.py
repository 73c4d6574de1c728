"""When the weekly volume of a corridor moved to a new level.

Transfers are summed up per corridor and week in Spark. A corridor then has one short series, as long as the
calendar, and all series are cut into levels in parallel. The best cuts are found by dynamic programming over the number
of levels; it stops as soon as the penalty for that many levels alone exceeds the best cost so far.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units

#: Least weeks in a level, weight of the penalty per level, and costs that count as equal.
LEAST_WEEKS, PENALTY, EQUAL = 4, 3.0, 1e-9


def weekly_volume(staged: DataFrame) -> DataFrame:
    """(corridor, first week, weeks in all, pence by number of week) over the weeks of the whole table."""
    week = F.trunc("transfer_date", "week")
    dated = staged.where("transfer_date IS NOT NULL")
    span = dated.select(F.min(week).alias("first"), F.max(week).alias("last"))
    first = span.select("first").scalar()
    n_weeks = span.select((F.datediff("last", "first") / F.lit(7) + 1).cast("int")).scalar()
    weekly = dated.groupBy("corridor", (F.datediff(week, first) / F.lit(7)).cast("int").alias("week")).agg(
        F.coalesce(F.sum(to_minor_units(F.col("send_amount_gbp"))), F.lit(0)).alias("cents"))
    return weekly.groupBy("corridor").agg(F.map_from_entries(F.collect_list(F.struct("week", "cents"))).alias("cents")).select(
        "corridor", first.alias("first_week"), n_weeks.alias("n_weeks"), "cents")


def level_starts(values: np.ndarray, least: int = LEAST_WEEKS, weight: float = PENALTY) -> list[int]:
    """First places of the levels into which ``values`` are cut at the least cost.

    The cost is the squared deviation from each level's mean plus a penalty per level. Of equal
    costs, fewer levels win, then earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    penalty = weight * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values ** 2))
    length = np.arange(n + 1)[None] - np.arange(n + 1)[:, None]
    spread = squares[None] - squares[:, None] - (sums[None] - sums[:, None]) ** 2 / np.maximum(length, 1)
    # deviation of the stretch from row to column; too short ones are out
    spread = np.where(length >= least, np.maximum(spread, 0), np.inf)
    # rest[k][i]: least deviation of everything from place i on, in k + 1 levels
    rest = [spread[:, n]]
    best = rest[0][0] + penalty
    while (len(rest) + 1) * penalty < best + EQUAL and (len(rest) + 1) * least <= n:
        rest.append((spread + rest[-1]).min(axis=1))
        best = min(best, rest[-1][0] + len(rest) * penalty)
    levels = next(k for k, r in enumerate(rest) if r[0] + (k + 1) * penalty <= best + EQUAL)
    starts, spent = [0], 0.0
    for k in range(levels, 0, -1):
        total = spent + spread[starts[-1]] + rest[k - 1]
        cut = int(np.flatnonzero(total <= rest[levels][0] + EQUAL)[0])
        spent += spread[starts[-1], cut]
        starts.append(cut)
    return starts


def level_shifts(staged: DataFrame) -> DataFrame:
    """One row per corridor and level: first Monday, last Sunday, weeks, and mean weekly volume.

    Volumes are compared by their logarithm, so a doubling weighs the same for small and large corridors.
    """
    def cut(cents: pd.Series, n_weeks: pd.Series) -> pd.Series:
        found = []
        for known, n in zip(cents, n_weeks):
            pence = np.zeros(n)
            for week, value in (known.items() if isinstance(known, dict) else known):
                pence[week] = value
            starts = level_starts(np.log1p(np.maximum(pence / 100, 0)))
            found.append([{"start": a, "weeks": b - a, "volume": sum(map(int, pence[a:b])) / 100 / (b - a)}
                          for a, b in zip(starts, [*starts[1:], n])])
        return pd.Series(found)

    levels = F.pandas_udf(cut, "array<struct<start:int,weeks:int,volume:double>>")
    monday = lambda weeks: F.date_add("first_week", (weeks * 7).cast("int"))
    return weekly_volume(staged).select("corridor", "first_week", F.inline(levels("cents", "n_weeks"))).select(
        "corridor", monday(F.col("start")).alias("level_from"), F.date_sub(monday(F.col("start") + F.col("weeks")), 1).alias("level_to"),
        F.col("weeks").cast("long").alias("n_weeks"), F.col("volume").alias("weekly_volume_gbp"))
