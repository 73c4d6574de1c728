"""Destination weights recalibrated to the transfers that were landed.

Given how many transfers left each source and reached each destination, the fitted table keeps as close as it can to
the published weights while it meets all of these totals. It is found by iterative proportional fitting: rows and
columns are scaled to their totals in turn until neither changes.

Transfers are counted in Spark. The table to fit has one cell per source and destination country, so it is small whatever the
number of transfers; its size is checked before it is brought together.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("remitflow.weight_fitting")

#: Most pairs of countries, and when fitting stops: relative error of the totals, and rounds.
MOST_PAIRS, TOLERANCE, ROUNDS = 1_000_000, 1e-10, 200_000


def transport(supply: np.ndarray, demand: np.ndarray, allowed: np.ndarray) -> np.ndarray | None:
    """Any table over the allowed cells with these whole-number totals; None if there is none."""
    if supply.sum() != demand.sum():
        return None
    table = np.zeros(allowed.shape, dtype=np.int64)
    for row in range(len(supply)):
        while (left := supply[row] - table[row].sum()) > 0:
            # shortest way to a column with room: to any allowed column, and back to rows that use it
            came, frontier, end = {("row", row): None}, [("row", row)], None
            while frontier and end is None:
                kind, place = node = frontier.pop(0)
                if kind == "column" and table[:, place].sum() < demand[place]:
                    end = node
                    break
                following = np.flatnonzero(allowed[place] if kind == "row" else table[:, place] > 0)
                for other in (("column" if kind == "row" else "row", int(i)) for i in following):
                    if other not in came:
                        came[other] = node
                        frontier.append(other)
            if end is None:
                return None
            way, node = [], end
            while came[node] is not None:
                way.append((came[node], node))
                node = came[node]
            back = [(b[1], a[1]) for a, b in way if a[0] == "column"]
            moved = min([left, demand[end[1]] - table[:, end[1]].sum(), *(table[cell] for cell in back)])
            for (kind, a), (_, b) in way:
                table[(a, b) if kind == "row" else (b, a)] += moved if kind == "row" else -moved
    return table


def usable_cells(table: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Allowed cells that are above 0 in some table with the same totals as ``table``.

    Such a cell is used already, or transfers can be moved round a circle through it.
    """
    rows = len(table)
    reach = np.eye(sum(table.shape), dtype=bool)
    reach[:rows, rows:], reach[rows:, :rows] = allowed, (table > 0).T
    while True:
        further = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (further == reach).all():
            return allowed & ((table > 0) | reach[rows:, :rows].T)
        reach = further


def fit_table(weights: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray | None:
    """The table closest to ``weights`` (rows x columns, 0 = not allowed) with these totals; None if none has them."""
    start = transport(supply, demand, weights > 0)
    if start is None:
        return None
    table = np.where(usable_cells(start, weights > 0), weights, 0.0)
    scaled = lambda total, wanted: np.divide(wanted, total, out=np.zeros(len(total)), where=total > 0)
    for _ in range(ROUNDS):
        table *= scaled(table.sum(axis=1), supply)[:, None]
        columns = table.sum(axis=0)
        if np.all(np.abs(columns - demand) <= TOLERANCE * demand):
            break
        table *= scaled(columns, demand)
    return table


def fitted_dest_weights(transfers: DataFrame, weights: DataFrame) -> DataFrame:
    """Fitted transfers and weight for every source with transfers and each destination of its set.

    A source without a set of its own uses the one without a source. If no table meets all totals, both
    fitted columns are null and a warning names the destinations that no source can send to, if any.
    """
    counted = transfers.where("dest_country IS NOT NULL").groupBy("source_country", "dest_country").count()
    own = weights.select(F.col("source_country").alias("_own")).distinct()
    sources = counted.groupBy("source_country").agg(F.sum("count").alias("_sent")).join(
        own, F.col("source_country") == F.col("_own"), "left")
    sets = weights.select(F.col("source_country").alias("_set"), "dest_country", F.col("weight").cast("double")).where("weight > 0")
    pairs = sources.join(sets, F.col("_own").eqNullSafe(F.col("_set"))).select("source_country", "dest_country", "weight", "_sent")
    arrivals = counted.groupBy("dest_country").agg(F.sum("count").alias("n"))
    cells, received = (df.limit(MOST_PAIRS + 1).collect() for df in (pairs, arrivals))
    if max(len(cells), len(received)) > MOST_PAIRS:
        raise ValueError(f"more than {MOST_PAIRS} pairs of countries: check the country names of the transfers")
    demand = {r["dest_country"]: r["n"] for r in received}
    rows, columns = sorted({c["source_country"] for c in cells}), sorted({c["dest_country"] for c in cells} | set(demand))
    place = [{name: i for i, name in enumerate(names)} for names in (rows, columns)]
    given, supply = np.zeros((len(rows), len(columns))), np.zeros(len(rows), dtype=np.int64)
    for c in cells:
        given[place[0][c["source_country"]], place[1][c["dest_country"]]] = c["weight"]
        supply[place[0][c["source_country"]]] = c["_sent"]
    fitted = fit_table(given, supply, np.array([demand.get(name, 0) for name in columns], dtype=np.int64)) if cells else None
    if fitted is None and cells:
        unreachable = sorted(set(demand) - {c["dest_country"] for c in cells})
        log.warning("no weights meet all totals; destinations in no set: %s", unreachable or "none")
    out = []
    for c in cells:
        i, j = place[0][c["source_country"]], place[1][c["dest_country"]]
        n = None if fitted is None else float(fitted[i, j])
        out.append((c["source_country"], c["dest_country"], c["weight"], n, None if n is None else n / float(supply[i])))
    return transfers.sparkSession.createDataFrame(
        out, "source_country string, dest_country string, weight double, fitted_transfers double, fitted_weight double")
