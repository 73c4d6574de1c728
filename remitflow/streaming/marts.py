"""All five marts kept current while new, repeated and corrected transfers arrive.

Arriving rows are merged into a fact keyed by transfer id. A changed transfer is taken out of every
sum with its stored version and put in with its new one, so a correction may name another
sender, corridor or date. The sums are kept at a level where taking out is exact:

- ``sender_days``: per sender, date and currency. First and last dates and the alphabetical
  maximum currency can't be taken back from a sender's own row, but follow from the days that still have
  transfers. A sender has at most one row per date and currency, however many transfers.
- ``corridor_senders``: per corridor and sender, for distinct senders.
- ``days``: per date, for both calendar marts.

Only senders with changed transfers are rolled up again. The ranks of the RFM mart depend on all senders, so it
is scored anew from the table of senders after each batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.functions.calendar import day_label, is_weekend, iso_dow
from remitflow.functions.money import to_minor_units
from remitflow.functions.rounding import round_away
from remitflow.operators.concentration import volume_concentration
from remitflow.operators.customers import customer_rfm, stage_transfers, with_recency
from remitflow.operators.marts import CORRIDOR_KEY
from remitflow.sources.scratch import materialize
from remitflow.sources.versions import TableSet, rows_within
from remitflow.streaming.current import keep_current, read_transfer_stream
from remitflow.streaming.landed import merge_arrivals

#: Transfers, transfers with an amount, and pence; each can be taken back by adding its negative.
SUMS = {"n": "sum", "n_amounts": "sum", "cents": "sum"}


def _signed_sums() -> list[Column]:
    pence = to_minor_units(F.col("send_amount_gbp"))
    return [F.sum("sign").alias("n"), F.sum(F.when(pence.isNotNull(), F.col("sign")).otherwise(0)).alias("n_amounts"),
            F.sum(F.coalesce(pence, F.lit(0)) * F.col("sign")).alias("cents")]


def _volume() -> Column:
    """Pounds of a group of sums; null if none of its transfers has an amount."""
    return F.when(F.sum("n_amounts") > 0, F.sum("cents") / F.lit(100.0))


def merge_transfers(tables: TableSet, rows: DataFrame) -> DataFrame:
    """Merge arriving rows into ``transfers`` and return the change, signed, as staged transfers."""
    latest, replaced = merge_arrivals(tables, rows)
    signed = stage_transfers(latest).withColumn("sign", F.lit(1))
    return signed.unionByName(stage_transfers(replaced).withColumn("sign", F.lit(-1))) if replaced else signed


def update_marts(tables: TableSet, rows: DataFrame) -> None:
    """Bring all tables from before to after the arrival of ``rows``."""
    changed = materialize(merge_transfers(tables, rows), "changed")
    for name, keys in (("sender_days", ["customer_id", "transfer_date", "dest_currency"]),
                       ("corridor_senders", [*CORRIDOR_KEY, "customer_id"]), ("days", ["transfer_date"])):
        tables.change(name, changed.groupBy(*keys).agg(*_signed_sums()), keys, SUMS)

    touched = changed.select("customer_id").distinct()
    tables.change("senders", _senders(rows_within(tables.read("sender_days"), touched, ["customer_id"])), ["customer_id"])
    senders = tables.read("senders").where("frequency > 0")
    metrics = materialize(with_recency(senders, senders.select(F.max("last_transfer_date")).scalar()), "metrics")
    tables.replace("dim_customer_rfm", customer_rfm(metrics))
    tables.replace("fct_volume_concentration", volume_concentration(metrics))
    tables.replace("fct_corridor_summary", _corridors(tables.read("corridor_senders")))
    days = tables.read("days").where("n > 0 AND transfer_date IS NOT NULL")
    day = F.col("transfer_date")
    tables.replace("fct_seasonality_day_of_month", days.groupBy(F.dayofmonth(day).cast("long").alias("day_of_month")).agg(
        F.sum("n").alias("n_transfers"), round_away(_volume(), 2).alias("total_volume_gbp"),
        round_away(F.try_divide(_volume(), F.sum("n_amounts")), 2).alias("avg_transfer_gbp")))
    tables.replace("fct_seasonality_weekday", days.groupBy(
        iso_dow(day).alias("iso_dow"), day_label(day).alias("day_name"), is_weekend(day).alias("is_weekend")).agg(
        F.sum("n").alias("n_transfers"), round_away(_volume(), 2).alias("total_volume_gbp")))


def _senders(sender_days: DataFrame) -> DataFrame:
    """Sender rows without recency. A sender whose transfers have all gone stays with frequency 0."""
    alive = F.col("n") > 0
    return sender_days.groupBy("customer_id").agg(
        F.min(F.when(alive, F.col("transfer_date"))).alias("first_transfer_date"),
        F.max(F.when(alive, F.col("transfer_date"))).alias("last_transfer_date"),
        F.sum("n").alias("frequency"), _volume().alias("monetary_gbp"),
        F.try_divide(_volume(), F.sum("n_amounts")).alias("avg_send_gbp"),
        F.max(F.when(alive, F.col("dest_currency"))).alias("dest_currency"))


def _corridors(corridor_senders: DataFrame) -> DataFrame:
    return corridor_senders.where("n > 0").groupBy(*CORRIDOR_KEY).agg(
        F.sum("n").alias("n_transfers"), F.count("customer_id").alias("n_senders"),
        round_away(_volume(), 2).alias("total_volume_gbp"))


def stream_marts(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1) -> TableSet:
    """Keep the merged fact and all marts current in ``out_dir``; return the tables once caught up.

    ``schema`` must include the arrival sequence column.
    """
    return keep_current(read_transfer_stream(spark, source_dir, schema, files_per_batch), out_dir, checkpoint_dir,
                        update_marts)
