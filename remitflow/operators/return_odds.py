"""How likely each sender is to send again soon.

The past is the teacher: for days 90, 180, ... days before the date asked about, it is known who sent again within
90 days. Senders are compared by how long ago they last sent, on how many days they have sent and for how long
they have been sending. Spark counts senders and returns per bin of these three, so what is brought together to
fit a logistic curve is bounded by the number of bins, whatever the number of senders.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.sources.scratch import materialize

#: Days ahead, and how many past dates the curve is learned from.
HORIZON, PAST_DATES = 90, 4
#: Highest bin number of a measure. Bins are thirds of a doubling: 30 covers 1,000 days.
MOST_BIN = 30


def _bin(days: Column) -> Column:
    return F.least(F.lit(MOST_BIN), F.floor(3 * F.log2(1 + days))).cast("int")


def sender_bins(per_day: DataFrame, day: date) -> DataFrame:
    """Each sender's bins on ``day``, and whether the sender sent within the horizon after it."""
    seen, at = F.col("transfer_date") <= F.lit(day), F.lit(day)
    found = per_day.groupBy("customer_id").agg(
        F.max(F.when(seen, F.col("transfer_date"))).alias("last"), F.min("transfer_date").alias("first"),
        F.count(F.when(seen, 1)).alias("days"),
        F.max((~seen & (F.col("transfer_date") <= F.lit(day + timedelta(HORIZON)))).cast("int")).alias("returned"))
    return found.where("last IS NOT NULL").select(
        "customer_id", _bin(F.datediff(at, "last")).alias("recency"), _bin(F.col("days")).alias("activity"),
        _bin(F.datediff(at, "first")).alias("tenure"), "returned")


def _terms(recency, activity, tenure) -> list:
    """What the curve adds up, besides its constant; works on columns and on arrays."""
    r, a, t = recency / 10, activity / 10, tenure / 10
    return [r, a, t, r * r, a * a, t * t, r * a, r * t, a * t]


def fit(bins: np.ndarray, senders: np.ndarray, returned: np.ndarray) -> np.ndarray:
    """Weights of the logistic curve, by Newton's method with a small penalty. Without senders all odds are even."""
    terms = np.stack([np.ones(len(bins)), *_terms(*bins.T)], axis=1)
    penalty = np.diag([0.01] + [1.0] * (terms.shape[1] - 1))
    weights = np.zeros(terms.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (returned - senders * chance) - penalty @ weights
        step = np.linalg.solve((terms.T * (senders * chance * (1 - chance))) @ terms + penalty, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-10:
            break
    return weights


def return_odds(staged: DataFrame, as_of: date | None = None) -> DataFrame:
    """(sender, last date, frequency, probability of sending within 90 days after ``as_of``).

    Senders without an id and those not seen by ``as_of`` have no row. By default ``as_of`` is 90 days before
    the latest transfer. Transfers after ``as_of`` are never looked at.
    """
    if as_of is None:
        latest = staged.agg(F.max("transfer_date")).first()[0]
        as_of = latest - timedelta(HORIZON) if latest else date(1970, 1, 1)
    known = staged.where(F.col("customer_id").isNotNull() & (F.col("transfer_date") <= F.lit(as_of)))
    per_day = materialize(known.select("customer_id", "transfer_date").distinct(), "sender-days")
    names = ["recency", "activity", "tenure"]
    past = reduce(DataFrame.unionByName, (
        sender_bins(per_day, as_of - timedelta(HORIZON * n)) for n in range(1, PAST_DATES + 1)))
    rows = past.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("r")).orderBy(*names).collect()
    table = np.array([tuple(row) for row in rows], dtype=np.int64).reshape(-1, 5)
    weights = fit(table[:, :3], table[:, 3], table[:, 4])
    power = sum((float(w) * term for w, term in zip(weights[1:], _terms(*map(F.col, names)))), F.lit(float(weights[0])))
    chance = F.round(1 / (1 + F.exp(-power)), 9)
    sums = known.groupBy("customer_id").agg(F.max("transfer_date").alias("last_transfer_date"),
                                            F.count_distinct("transfer_id").alias("frequency"))
    return sums.join(sender_bins(per_day, as_of), "customer_id").select(
        "customer_id", "last_transfer_date", "frequency", chance.alias("return_probability"))
