"""How senders' RFM segments changed over time.

Every sender has a segment at each month's end, scored on what was known by then. The metrics of
all month ends come from one roll-up per sender and month and running totals over it; a sender
has at most one such row per month, so no task holds a long history. All snapshots are
ranked in one distributed sort, and equal neighbours are folded into intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.operators.customers import rfm_segment
from remitflow.operators.ranking import ntiles_per_group
from remitflow.operators.spreading import spread
from remitflow.sources.scratch import materialize


def month_end_metrics(staged: DataFrame) -> DataFrame:
    """(snapshot, sender, recency, frequency, volume) for every month end since a sender's first transfer.

    ``frequency`` counts a transfer id once, in the month where the sender first used it; amounts
    count every row.
    """
    dated = staged.where(F.col("transfer_date").isNotNull())
    end = F.last_day("transfer_date")
    per_id = dated.groupBy("customer_id", "transfer_id").agg(
        F.min("transfer_date").alias("first_use")).where("transfer_id IS NOT NULL")
    new_ids = per_id.select("customer_id", F.last_day("first_use").alias("snapshot"), F.lit(1).alias("ids"),
                            F.lit(None).cast("date").alias("last"), F.lit(None).cast("long").alias("cents"))
    sent = dated.select("customer_id", end.alias("snapshot"), F.lit(0).alias("ids"), F.col("transfer_date").alias("last"),
                        to_minor_units(F.col("send_amount_gbp")).alias("cents"))
    monthly = sent.unionByName(new_ids).groupBy("customer_id", "snapshot").agg(
        F.sum("ids").alias("ids"), F.max("last").alias("last"), F.sum("cents").alias("cents"))
    by_month = Window.partitionBy("customer_id").orderBy("snapshot")
    last_snapshot = dated.select(F.last_day(F.max("transfer_date"))).scalar()
    running = monthly.select(
        "customer_id", "snapshot", F.lead("snapshot").over(by_month).alias("next"),
        F.sum("ids").over(by_month).alias("frequency"), F.max("last").over(by_month).alias("last"),
        (F.sum("cents").over(by_month) / F.lit(100.0)).alias("monetary_gbp"))
    # months without transfers keep the totals of the month before
    until = F.coalesce(F.add_months("next", -1), last_snapshot)
    months = F.sequence(F.trunc("snapshot", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    held = running.select("customer_id", "frequency", "last", "monetary_gbp", F.explode(months).alias("month"))
    return held.select(F.last_day("month").alias("snapshot"), "customer_id",
                       F.datediff(F.last_day("month"), "last").alias("recency_days"), "frequency", "monetary_gbp")


def segment_snapshots(metrics: DataFrame) -> DataFrame:
    """(snapshot, sender, segment), with quintiles taken among the senders of the same snapshot."""
    scores = ntiles_per_group(metrics, "snapshot", "customer_id", [
        ("r", "recency_days", True, 5), ("f", "frequency", False, 5), ("m", "monetary_gbp", False, 5)])
    return scores.select("snapshot", "customer_id", rfm_segment(*map(F.col, "rfm")).alias("rfm_segment"))


def segment_history(staged: DataFrame) -> DataFrame:
    """One row per sender and stretch of month ends with the same segment.

    ``valid_to`` is the first snapshot with another segment, null for the present one. Senders
    without an id count as one sender.
    """
    month_ends = materialize(month_end_metrics(staged), "month-ends")
    snapshots = spread(segment_snapshots(month_ends), "customer_id", n_rows=month_ends.count(), rows_per_task=1_000_000)
    in_time = Window.partitionBy("customer_id").orderBy("snapshot")
    changed = F.coalesce(F.col("rfm_segment") != F.lag("rfm_segment").over(in_time), F.lit(True))
    stretch = snapshots.withColumn("_changed", changed.cast("int")).withColumn(
        "_stretch", F.sum("_changed").over(in_time)).groupBy("customer_id", "_stretch", "rfm_segment").agg(
        F.min("snapshot").alias("valid_from"), F.count(F.lit(1)).alias("n_snapshots"))
    later = Window.partitionBy("customer_id").orderBy("valid_from")
    return stretch.select("customer_id", "rfm_segment", "valid_from",
                          F.lead("valid_from").over(later).alias("valid_to"), "n_snapshots")
