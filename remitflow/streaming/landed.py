"""Streams over landed transfer rows: sender metrics, corridor summary, weekdays, upsert.

Each batch is summed up per sender, corridor or weekday, and the sums are added to those of
earlier batches. Distinct counts (transfers per sender, senders per corridor) can't be added up,
so the pairs seen so far are a table of their own, and a batch adds only its new pairs to the
count. No batch reads a sender's or corridor's earlier rows again. The
tables equal the batch computation on all rows that have arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.functions.calendar import day_label, is_weekend, iso_dow
from remitflow.functions.money import to_minor_units
from remitflow.functions.rounding import round_away
from remitflow.operators.customers import stage_transfers
from remitflow.operators.marts import CORRIDOR_KEY
from remitflow.sources.scratch import materialize
from remitflow.sources.versions import TableSet, rows_within
from remitflow.streaming.current import (
    ARRIVAL_COLUMN, current_table, first_seen, keep_current, read_transfer_stream)

SENDER_SUMS = {"first_transfer_date": "min", "last_transfer_date": "max", "frequency": "sum", "cents": "sum",
               "n_amounts": "sum", "dest_currency": "max"}
SENDER_SCHEMA = ("customer_id string, first_transfer_date date, last_transfer_date date, frequency long, cents long, "
                 "n_amounts long, dest_currency string")
CORRIDOR_SCHEMA = ", ".join(f"{k} string" for k in CORRIDOR_KEY) + ", n_transfers long, n_senders long, cents long"
WEEKDAY_KEY = ("iso_dow", "day_name", "is_weekend")
WEEKDAY_SCHEMA = "iso_dow long, day_name string, is_weekend boolean, n_transfers long, cents long"


def pounds(cents: str) -> Column:
    """A sum of pence as pounds."""
    return F.col(cents) / F.lit(100.0)


# -- sender metrics ---------------------------------------------------------

def add_to_senders(tables: TableSet, rows: DataFrame) -> None:
    """Add a batch of transfers to the sums per sender; a transfer id counts once per sender."""
    staged = stage_transfers(rows)
    new_ids = first_seen(tables, "sender_transfers", staged.where("transfer_id IS NOT NULL"), ["customer_id", "transfer_id"])
    added = staged.select("customer_id", "transfer_date", "dest_currency", "send_amount_gbp", F.lit(0).alias("new")).unionByName(
        new_ids.select("customer_id", F.lit(1).alias("new")), allowMissingColumns=True)
    amount = F.col("send_amount_gbp")
    tables.change("senders", added.groupBy("customer_id").agg(
        F.min("transfer_date").alias("first_transfer_date"), F.max("transfer_date").alias("last_transfer_date"),
        F.sum("new").alias("frequency"), F.sum(to_minor_units(amount)).alias("cents"),
        F.count(amount).alias("n_amounts"), F.max("dest_currency").alias("dest_currency")), ["customer_id"], SENDER_SUMS)


def stream_customer_metrics(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per-sender metrics current; return them once caught up."""
    keep_current(read_transfer_stream(spark, source_dir, files_per_batch=files_per_batch), out_dir, checkpoint_dir,
                 add_to_senders)
    return current_customer_metrics(spark, out_dir)


def current_customer_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sender metrics as of the last committed batch."""
    senders = current_table(TableSet(spark, out_dir), "senders", SENDER_SCHEMA)
    latest = senders.select(F.max("last_transfer_date")).scalar()
    return senders.select(
        "customer_id", "first_transfer_date", "last_transfer_date", "frequency", pounds("cents").alias("monetary_gbp"),
        F.try_divide(pounds("cents"), "n_amounts").alias("avg_send_gbp"), "dest_currency",
        F.datediff(latest, F.col("last_transfer_date")).cast("long").alias("recency_days"))


# -- corridor summary -------------------------------------------------------

def add_to_corridors(tables: TableSet, rows: DataFrame) -> None:
    """Add a batch of transfers to the sums per corridor; a sender counts once per corridor."""
    staged = stage_transfers(rows)
    new_senders = first_seen(tables, "corridor_senders", staged.where("customer_id IS NOT NULL"), [*CORRIDOR_KEY, "customer_id"])
    added = staged.select(*CORRIDOR_KEY, "send_amount_gbp", F.lit(1).alias("row"), F.lit(0).alias("new")).unionByName(
        new_senders.select(*CORRIDOR_KEY, F.lit(0).alias("row"), F.lit(1).alias("new")), allowMissingColumns=True)
    tables.change("corridors", added.groupBy(*CORRIDOR_KEY).agg(
        F.sum("row").alias("n_transfers"), F.sum("new").alias("n_senders"),
        F.sum(to_minor_units(F.col("send_amount_gbp"))).alias("cents")), CORRIDOR_KEY,
        {"n_transfers": "sum", "n_senders": "sum", "cents": "sum"})


def stream_corridor_summary(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the corridor summary current; return it once caught up."""
    keep_current(read_transfer_stream(spark, source_dir, files_per_batch=files_per_batch), out_dir, checkpoint_dir,
                 add_to_corridors)
    return current_corridor_summary(spark, out_dir)


def current_corridor_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Corridor summary as of the last committed batch, largest volume first."""
    rows = current_table(TableSet(spark, out_dir), "corridors", CORRIDOR_SCHEMA)
    return rows.select(*CORRIDOR_KEY, "n_transfers", "n_senders", round_away(pounds("cents"), 2).alias("total_volume_gbp")
                       ).orderBy(F.col("total_volume_gbp").desc_nulls_last())


# -- upsert by transfer id --------------------------------------------------

def latest_arrivals(transfers: DataFrame, key: str = "transfer_id",
                    arrival: str = ARRIVAL_COLUMN) -> DataFrame:
    """Per key, the row with the greatest arrival sequence."""
    values = [c for c in transfers.columns if c != key]
    return transfers.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col(arrival)).alias("__rf_row"))


def merge_arrivals(tables: TableSet, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Merge arriving rows into ``transfers``; return the rows put in and the stored versions they replaced, if any.

    The latest arrival of a transfer id wins, also against versions stored by earlier batches, so rows that are
    delivered again change nothing.
    """
    latest = latest_arrivals(rows).select("transfer_id", "__rf_row.*")
    replaced = None
    if "transfers" in tables:
        stored = materialize(rows_within(tables.read("transfers"), latest, ["transfer_id"]), "stored")
        known = stored.select(F.col("transfer_id").alias("_id"), F.col(ARRIVAL_COLUMN).alias("_arrival"))
        latest = latest.join(known, latest["transfer_id"].eqNullSafe(known["_id"]), "left").where(
            F.col("_arrival").isNull() | (F.col(ARRIVAL_COLUMN) > F.col("_arrival"))).drop("_id", "_arrival")
        latest = materialize(latest, "latest")
        replaced = rows_within(stored, latest, ["transfer_id"])
    else:
        latest = materialize(latest, "latest")
    tables.change("transfers", latest, ["transfer_id"])
    return latest, replaced


def stream_upsert_transfers(spark: SparkSession, source_dir: str, schema: T.StructType,
                            target_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Merge arriving rows into a fact keyed by ``transfer_id``, latest arrival winning.

    ``schema`` must include the arrival sequence column. Replaying rows that
    were already merged leaves the target unchanged. Arriving rows are compared with the target
    itself, so no executor has to keep all transfers in memory.
    """
    keep_current(read_transfer_stream(spark, source_dir, schema, files_per_batch), target_dir, checkpoint_dir, merge_arrivals)
    return current_upserted(spark, target_dir, schema)


def current_upserted(spark: SparkSession, target_dir: str, schema: T.StructType) -> DataFrame:
    """The merged fact as of the last committed batch, without the arrival column."""
    merged = current_table(TableSet(spark, target_dir), "transfers", schema)
    return merged.select("transfer_id", *(f.name for f in schema.fields if f.name not in ("transfer_id", ARRIVAL_COLUMN)))


# -- weekday seasonality ----------------------------------------------------

def add_to_weekdays(tables: TableSet, rows: DataFrame) -> None:
    """Add a batch of transfers to the sums per ISO weekday."""
    day = F.col("transfer_date")
    added = stage_transfers(rows).where(day.isNotNull()).groupBy(
        iso_dow(day).alias("iso_dow"), day_label(day).alias("day_name"), is_weekend(day).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("n_transfers"), F.sum(to_minor_units(F.col("send_amount_gbp"))).alias("cents"))
    tables.change("weekdays", added, WEEKDAY_KEY, {"n_transfers": "sum", "cents": "sum"})


def stream_seasonality_weekday(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep transfers and volume per ISO weekday current; return them once caught up."""
    keep_current(read_transfer_stream(spark, source_dir, files_per_batch=files_per_batch), out_dir, checkpoint_dir,
                 add_to_weekdays)
    return current_seasonality_weekday(spark, out_dir)


def current_seasonality_weekday(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weekday seasonality as of the last committed batch, ordered by weekday."""
    rows = current_table(TableSet(spark, out_dir), "weekdays", WEEKDAY_SCHEMA)
    return rows.select(*WEEKDAY_KEY, "n_transfers", round_away(pounds("cents"), 2).alias("total_volume_gbp")
                       ).orderBy("iso_dow")
