"""Groups of senders with similar recency, frequency and volume.

Senders are points: logarithms of their three measures, in whole millionths, each scaled to mean 0 and
standard deviation 1. As these are whole numbers, their sums are exact and the groups don't depend on stored order.

Groups are searched for among distinct points with their number of senders. If there are more points than
``MOST_POINTS``, neighbours are first put together on a grid of eighths of a standard deviation, which has a
bounded number of cells; each cell counts with all its senders at their exact mean. Every sender is then given the nearest group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.sources.scratch import materialize

GROUPS = 5
#: Distinct points searched as they are; cells per standard deviation beyond that, and how far the grid reaches.
MOST_POINTS, CELLS, REACH = 5_000, 8, 5
#: Searches, each from other starting points; the best one counts.
SEARCHES, SEED = 30, 42
UNIT = 1e6
AXES = ("_r", "_f", "_m")


def _points(metrics: DataFrame) -> DataFrame:
    """Metrics with the three measures in whole millionths."""
    volume = F.greatest(F.col("monetary_gbp"), F.lit(0.0))
    logs = (F.log1p("recency_days"), F.log("frequency"), F.log1p(volume))
    return metrics.select("customer_id", "recency_days", "frequency", "monetary_gbp", *(
        F.coalesce(F.round(x * UNIT), F.lit(0)).cast("long").alias(name) for x, name in zip(logs, AXES)))


def _scales(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each measure over all senders, from exact sums; a constant has scale 0."""
    whole = lambda x: F.sum(x.cast("decimal(19,0)"))
    row = points.agg(F.count(F.lit(1)), *(whole(F.col(a)) for a in AXES), *(whole(F.col(a) * F.col(a)) for a in AXES)).first()
    n, sums, squares = row[0], row[1:4], row[4:]
    if not n:
        return np.zeros(3), np.zeros(3)
    spread = [n * int(q) - int(s) ** 2 for s, q in zip(sums, squares)]
    return np.array([int(s) / n for s in sums]), np.array([v ** 0.5 / n for v in spread])


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the squared distance to it."""
    distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(points)), found]


def search(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Centres of at most ``k`` groups with the least weighted sum of squared distances of all searches.

    Starting points are drawn far from each other; then nearest centre and new means alternate until no point moves.
    """
    best, least = points[:0], np.inf
    draw = np.random.default_rng(SEED)
    for _ in range(SEARCHES if len(points) else 0):
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = weights * nearest(points, centres)[1]
            if not far.any():
                break
            centres = np.concatenate([centres, points[[draw.choice(len(points), p=far / far.sum())]]])
        before = None
        for _ in range(300):
            found, distances = nearest(points, centres)
            if before is not None and (found == before).all():
                break
            before, total = found, np.bincount(found, weights, len(centres))
            sums = np.stack([np.bincount(found, weights * x, len(centres)) for x in points.T], axis=1)
            centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
        if (cost := float((weights * distances).sum())) < least * (1 - 1e-9):
            best, least = centres, cost
    return best


def sender_groups(metrics: DataFrame, k: int = GROUPS) -> DataFrame:
    """Each sender's three measures and group number; group 1 has the highest mean volume.

    Senders equal in all three measures share a group. With fewer than ``k`` different senders there are fewer groups.
    """
    points = materialize(_points(metrics), "sender-points")
    means, scales = _scales(points)
    size = [float(1 / s) if s else 0.0 for s in scales]
    scaled = [(F.col(a) - F.lit(float(m))) * F.lit(s) for a, m, s in zip(AXES, means, size)]
    cells = points.groupBy(*AXES).agg(F.count(F.lit(1)).alias("n"), *(F.first(a).alias(f"s{a}") for a in AXES))
    if cells.limit(MOST_POINTS + 1).count() > MOST_POINTS:
        edge = CELLS * REACH
        cells = points.groupBy(*(F.greatest(F.lit(-edge), F.least(F.lit(edge), F.floor(x * CELLS))).alias(f"c{a}")
                                 for x, a in zip(scaled, AXES))).agg(
            F.count(F.lit(1)).alias("n"), *((F.sum(F.col(a).cast("decimal(19,0)")) / F.count(F.lit(1))).cast("double").alias(f"s{a}")
                                            for a in AXES))
    found = cells.select("n", *(f"s{a}" for a in AXES)).toPandas().to_numpy(dtype=float).reshape(-1, 4)
    found = found[np.lexsort(found.T)]
    centres = search((found[:, 1:] - means) * size, found[:, 0], k)

    distance = [sum(((x - F.lit(float(c))) ** 2 for x, c in zip(scaled, centre)), F.lit(0.0)) for centre in centres]
    choice: Column = F.array_min(F.array(*(F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(distance)))).i \
        if distance else F.lit(0)
    grouped = points.withColumn("_group", choice)
    volumes = grouped.groupBy("_group").agg(F.sum(to_minor_units(F.col("monetary_gbp"))).alias("pence"),
                                            F.count("monetary_gbp").alias("n")).collect()
    order = sorted(volumes, key=lambda g: (-(g.pence / g.n) if g.n else np.inf, g["_group"]))
    number = F.lit(None).cast("long")
    for place, group in enumerate(order, 1):
        number = F.when(F.col("_group") == group["_group"], F.lit(place).cast("long")).otherwise(number)
    return grouped.select("customer_id", "recency_days", "frequency", "monetary_gbp", number.alias("group_no"))
