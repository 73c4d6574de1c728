"""When senders' running totals pass volume thresholds.

A sender may hold a large share of all transfers, so no step puts a sender's whole history into one
task. Running totals are built in two levels: within each day of a sender, and over the sender's daily
totals, of which there is at most one per date. Adding both gives the running total at every moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.functions.rounding import round_away

THRESHOLDS_GBP = (1_000.0, 10_000.0, 100_000.0)


def running_totals(transfers: DataFrame) -> DataFrame:
    """(sender, moment, pence, transfers) up to and including each moment at which the sender sent.

    Transfers of one moment count together. Amounts that are null or NaN add nothing, but their transfers count.
    """
    amount = F.nanvl(F.col("send_amount_gbp"), F.lit(None).cast("double"))
    day = F.to_date(F.col("transfer_ts").cast("timestamp_ntz"))
    moments = transfers.select("customer_id", day.alias("day"), "transfer_ts", to_minor_units(amount).alias("cents")).groupBy(
        "customer_id", "day", "transfer_ts").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"), F.count(F.lit(1)).alias("n"))
    days = moments.groupBy(F.col("customer_id").alias("_id"), F.col("day").alias("_day")).agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_id", "_day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("cents", "n")))
    so_far = Window.partitionBy("customer_id", "day").orderBy("transfer_ts")
    within = moments.select("customer_id", "day", "transfer_ts", *(F.sum(c).over(so_far).alias(c) for c in ("cents", "n")))
    same_day = within["customer_id"].eqNullSafe(before["_id"]) & (within["day"] == before["_day"])
    return within.join(before, same_day).select(
        "customer_id", "transfer_ts", (F.col("cents") + F.col("_cents")).alias("cents"), (F.col("n") + F.col("_n")).alias("n"))


def volume_milestones(transfers: DataFrame, thresholds: Sequence[float] = THRESHOLDS_GBP) -> DataFrame:
    """First moment at which each sender's running total reaches each threshold.

    Later negative amounts don't undo a milestone. Senders without an id count as one sender.
    """
    reached = F.filter(F.array(*(F.lit(float(t)) for t in thresholds)), lambda t: F.col("cents") >= F.round(t * 100))
    first = running_totals(transfers).select("customer_id", "transfer_ts", "cents", "n", F.explode(reached).alias("threshold_gbp")).groupBy(
        "customer_id", "threshold_gbp").agg(F.min(F.struct("transfer_ts", "cents", "n")).alias("first"))
    return first.select("customer_id", "threshold_gbp", F.col("first.transfer_ts").alias("reached_ts"),
                        round_away(F.col("first.cents") / F.lit(100.0), 2).alias("total_gbp"),
                        F.col("first.n").alias("n_transfers"))


# Reference SQL (DuckDB): milestones from a plain window over each sender's whole history.
VOLUME_MILESTONES_SQL = """
WITH t AS (SELECT customer_id, transfer_ts, CASE WHEN isfinite(send_amount_gbp) THEN CAST(round(send_amount_gbp * 100) AS BIGINT) END AS cents
           FROM transfers),
r AS (SELECT customer_id, transfer_ts,
             coalesce(sum(cents) OVER w, 0) AS cents, count(*) OVER w AS n
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY transfer_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer_id, threshold AS threshold_gbp, min(transfer_ts) AS reached_ts,
       CAST(arg_min(cents, transfer_ts) AS DOUBLE) / 100 AS total_gbp, arg_min(n, transfer_ts) AS n_transfers
FROM r, (SELECT CAST(unnest([1000, 10000, 100000]) AS DOUBLE) AS threshold)
WHERE cents >= threshold * 100 GROUP BY customer_id, threshold
"""
