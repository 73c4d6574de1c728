"""Pricing at the tariff version in force on the day of each transfer.

A corridor's versions may overlap, leave gaps or be published late for days long past; of those valid on a day,
the one published last applies. The version is looked up once per corridor and day, not per transfer. Periods are cut into blocks
of days, so that corridor and block match by equality and a period is only compared with days
near it. The result is joined to the transfers on corridor and day, which also spreads a busy corridor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import join_dimension
from remitflow.operators.pricing import apply_fees, nan_as_null

#: Days per block.
BLOCK_DAYS = 32


def versions_by_day(days: DataFrame, versions: DataFrame) -> DataFrame:
    """The version in force for each (``corridor``, ``day``) that has one.

    ``versions`` has ``corridor``, ``version``, ``valid_from`` and ``valid_to``, both dates included and null
    meaning without limit, and what the version sets. The highest version wins; of equal ones the greatest row.
    """
    span = days.select(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    block = lambda day: F.floor(F.unix_date(day) / F.lit(BLOCK_DAYS))
    starts, ends = F.greatest("valid_from", first), F.least("valid_to", last)
    set_by = F.struct("version", *(c for c in versions.columns if c not in ("corridor", "version")))
    periods = versions.where(starts <= ends).select(
        F.col("corridor").alias("_corridor"), starts.alias("_from"), ends.alias("_to"), set_by.alias("_set"),
        F.explode(F.sequence(block(starts), block(ends))).alias("_block"))
    inside = ((F.col("corridor") == F.col("_corridor")) & (block(F.col("day")) == F.col("_block"))
              & F.col("day").between(F.col("_from"), F.col("_to")))
    return days.join(periods, inside).groupBy("corridor", "day").agg(F.max("_set").alias("_set")).select(
        "corridor", "day", "_set.*")


def price_at_versions(transfers: DataFrame, versions: DataFrame) -> DataFrame:
    """Fee and total cost of every transfer at its day's tariff version; null where none was in force.

    ``versions`` also has ``fee_pct`` and ``min_fee_gbp``.
    """
    dated = nan_as_null(transfers.withColumn("_sent", F.array("send_amount_gbp"))).withColumn(
        "day", F.to_date(F.col("transfer_ts").cast("timestamp_ntz")))
    days = dated.where("corridor IS NOT NULL").select("corridor", "day").distinct()
    in_force = versions_by_day(days, nan_as_null(versions)).select("corridor", "day", "version", "fee_pct", "min_fee_gbp")
    return apply_fees(join_dimension(dated, in_force, ["corridor", "day"])).select(
        "transfer_id", "transfer_ts", "corridor", F.col("_sent")[0].alias("send_amount_gbp"), F.col("version").cast("long").alias("tariff_version"),
        "fee_gbp", "total_cost_gbp")
