"""Corridors: who sends where, and what each corridor costs.

Each sender gets one destination, drawn from the destination weights of their
origin country with a stable keyed draw, so a sender's destination never
depends on which other senders exist or on row order. Transfers are then
labelled with their corridor (``'<source> -> <dest>'``), and each distinct
corridor gets a fee rate, fee floor and FX spread drawn from its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.keyed import keyed_uniform, keyed_unit
from remitflow.functions.rounding import round_exact
from remitflow.operators.joins import join_dimension, small_side

BASE_CURRENCY = "GBP"
SEED = 42

# Tariff bands: (lower, upper) bounds of each drawn value and its decimals.
FEE_PCT_BAND = (0.004, 0.012, 4)
MIN_FEE_GBP_BAND = (0.50, 2.00, 2)
FX_SPREAD_BAND = (0.004, 0.015, 4)


def sender_origins(transfers: DataFrame) -> DataFrame:
    """Source country of each sender's earliest transfer, skipping nulls.

    Earliest means least ``(transfer_ts, transfer_id)``; the origin is null
    when every transfer of the sender lacks a source country.
    """
    src = F.col("source_country")
    key = F.when(src.isNotNull(), F.struct(F.col("transfer_ts").alias("t"),
                                           F.col("transfer_id").alias("i"),
                                           src.alias("v")))
    return (transfers.groupBy("customer_id")
                     .agg(F.min(key).alias("_o"))
                     .select("customer_id", F.col("_o.v").alias("origin_country")))


def destination_intervals(weights: DataFrame) -> DataFrame:
    """Normalised shares and ``[lo, hi)`` draw intervals per source.

    Rows are grouped by source country (null = the fallback set) and ordered
    by destination; the last interval of each group ends at exactly 1. The
    weights table is a small parameter table, so the window is cheap.
    """
    by_source = Window.partitionBy("source_country").orderBy("dest_country")
    whole = by_source.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = by_source.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("weight").over(whole)
    hi = F.when(F.row_number().over(by_source) == F.count(F.lit(1)).over(whole), F.lit(1.0)) \
          .otherwise(F.sum("weight").over(running) / total)
    with_hi = weights.select("source_country", "dest_country", F.col("weight").cast("double"),
                             (F.col("weight") / total).alias("share"), hi.alias("hi"))
    lo = F.coalesce(F.lag("hi").over(by_source), F.lit(0.0))
    return with_hi.select("source_country", "dest_country", "weight", "share",
                          lo.alias("lo"), "hi")


def assign_destinations(origins: DataFrame, weights: DataFrame, seed: int = SEED) -> DataFrame:
    """One destination per sender from a keyed draw on their origin's weights.

    ``u`` = first 8 hex digits of MD5('<seed>:dest:<customer_id>') / 2^32
    picks the interval that holds it. Origins with no weights of their own
    use the fallback set (null source). Amounts play no part.
    """
    intervals = destination_intervals(weights)
    listed = small_side(intervals.where(F.col("source_country").isNotNull())
                                 .select(F.col("source_country").alias("_listed")).distinct())
    keyed = (origins.join(listed, origins["origin_country"] == listed["_listed"], "left")
                    .withColumn("_u", keyed_unit(F.concat(F.lit(f"{seed}:dest:"),
                                                          F.col("customer_id")))))
    iv = small_side(intervals.select(F.col("source_country").alias("_src"), "dest_country",
                                     "lo", "hi"))
    cond = [keyed["_listed"].eqNullSafe(iv["_src"]), keyed["_u"] >= iv["lo"], keyed["_u"] < iv["hi"]]
    return keyed.join(iv, cond, "left").select("customer_id", "origin_country", "dest_country")


def attach_destination(transfers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Copy each sender's destination onto all their transfers.

    A shuffle join on ``customer_id``; adaptive execution splits the
    partition of a sender who holds a large share of the transfers.
    """
    return transfers.join(assignments.select("customer_id", "dest_country"), "customer_id", "left")


def attach_currency(df: DataFrame, country_currencies: DataFrame) -> DataFrame:
    """Destination country to receiving currency; a miss gives null."""
    return join_dimension(df, country_currencies.select("dest_country", "dest_currency"),
                          "dest_country", "left")


def label_corridors(df: DataFrame, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Constant send currency and ``'<source> -> <dest>'`` (null if either is null)."""
    corridor = F.concat(F.col("source_country"), F.lit(" -> "), F.col("dest_country"))
    return df.withColumns({"corridor": corridor, "send_currency": F.lit(base_currency)})


def assign_corridors(transfers: DataFrame, assignments: DataFrame,
                     country_currencies: DataFrame, base_currency: str = BASE_CURRENCY
                     ) -> DataFrame:
    """Label each transfer with its sender's destination, currencies and corridor.

    The corridor uses the transfer's own source country, so a sender who
    changes source has several corridors.
    """
    labelled = label_corridors(
        attach_currency(attach_destination(transfers, assignments), country_currencies),
        base_currency)
    return labelled.select(
        "transfer_id", "customer_id", "transfer_ts", "source_country", "dest_country",
        "corridor", "send_currency", "dest_currency", "send_amount_gbp", "n_line_items")


def distinct_corridors(labelled: DataFrame) -> DataFrame:
    """Distinct (corridor, source, destination, currency) combinations."""
    return labelled.select("corridor", "source_country", "dest_country", "dest_currency").distinct()


def _draw(prefix: str, band: tuple[float, float, int], seed: int):
    lo, hi, decimals = band
    raw = keyed_uniform(F.concat(F.lit(prefix), F.col("corridor")), lo, hi, seed)
    return round_exact(raw, decimals)


def corridor_tariffs(corridors: DataFrame, seed: int = SEED) -> DataFrame:
    """The corridor dimension: fee rate, fee floor and FX spread per corridor.

    Each value is a keyed draw on ``'<seed>:<prefix><corridor>'`` within its
    band, rounded from its exact binary value.
    """
    return (corridors.where(F.col("corridor").isNotNull())
                     .select("corridor", "source_country", "dest_country", "dest_currency",
                             _draw("fee:", FEE_PCT_BAND, seed).alias("fee_pct"),
                             _draw("min:", MIN_FEE_GBP_BAND, seed).alias("min_fee_gbp"),
                             _draw("spr:", FX_SPREAD_BAND, seed).alias("fx_spread")))


def _lines_sql():
    from remitflow.operators.ingest import LINES_TO_TRANSFERS_SQL
    return LINES_TO_TRANSFERS_SQL


# Reference SQL (DuckDB): origin country of each sender.
SENDER_ORIGINS_SQL = f"""
SELECT customer_id,
       min(CASE WHEN source_country IS NOT NULL
                THEN struct_pack(t := transfer_ts, i := transfer_id, v := source_country) END).v
         AS origin_country
FROM ({_lines_sql()}) GROUP BY customer_id
"""

# Reference SQL: normalised draw intervals.
DESTINATION_INTERVALS_SQL = """
WITH w AS (
  SELECT source_country, dest_country, CAST(weight AS DOUBLE) AS weight,
         sum(weight) OVER (PARTITION BY source_country ORDER BY dest_country
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(weight) OVER (PARTITION BY source_country ORDER BY dest_country
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total,
         row_number() OVER (PARTITION BY source_country ORDER BY dest_country) AS rn,
         count(*) OVER (PARTITION BY source_country) AS n
  FROM dest_weights),
h AS (SELECT *, CASE WHEN rn = n THEN 1.0 ELSE cum / total END AS hi FROM w)
SELECT source_country, dest_country, weight, weight / total AS share,
       coalesce(lag(hi) OVER (PARTITION BY source_country ORDER BY dest_country), 0.0) AS lo, hi
FROM h
"""

# Reference SQL: one destination per sender.
ASSIGN_DESTINATIONS_SQL = f"""
WITH o AS ({SENDER_ORIGINS_SQL}),
iv AS ({DESTINATION_INTERVALS_SQL}),
k AS (SELECT o.*, l.src AS key_src,
             CAST(('0x' || substr(md5('42:dest:' || customer_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u
      FROM o LEFT JOIN (SELECT DISTINCT source_country AS src FROM dest_weights
                        WHERE source_country IS NOT NULL) l ON o.origin_country = l.src)
SELECT k.customer_id, k.origin_country, iv.dest_country
FROM k LEFT JOIN iv ON k.key_src IS NOT DISTINCT FROM iv.source_country AND k.u >= iv.lo AND k.u < iv.hi
"""

# Reference SQL: labelled transfers.
ASSIGN_CORRIDORS_SQL = f"""
WITH t AS ({_lines_sql()}), a AS ({ASSIGN_DESTINATIONS_SQL})
SELECT t.transfer_id, t.customer_id, t.transfer_ts, t.source_country, a.dest_country,
       t.source_country || ' -> ' || a.dest_country AS corridor, 'GBP' AS send_currency,
       cc.dest_currency, t.send_amount_gbp, t.n_line_items
FROM t LEFT JOIN a ON t.customer_id = a.customer_id
LEFT JOIN country_currencies cc ON a.dest_country = cc.dest_country
"""

# Reference SQL: distinct corridors.
DISTINCT_CORRIDORS_SQL = f"""
SELECT DISTINCT corridor, source_country, dest_country, dest_currency FROM ({ASSIGN_CORRIDORS_SQL})
"""


def _bucket_sql(prefix: str) -> str:
    word = "CAST(('0x' || substr(md5('42:{p}' || corridor), {s}, 8)) AS BIGINT)"
    parts = [f"{w} * {word.format(p=prefix, s=8 * i + 1)}" for i, w in enumerate((336, 1616, 7296, 1))]
    return "((" + " + ".join(parts) + ") % 10000)"


# Reference SQL: corridor dimension with drawn tariffs.
CORRIDOR_TARIFFS_SQL = f"""
SELECT corridor, source_country, dest_country, dest_currency,
       CAST(printf('%.4f', 0.004 + {_bucket_sql('fee:')} / 10000.0 * (0.012 - 0.004)) AS DOUBLE) AS fee_pct,
       CAST(printf('%.2f', 0.5 + {_bucket_sql('min:')} / 10000.0 * (2.0 - 0.5)) AS DOUBLE) AS min_fee_gbp,
       CAST(printf('%.4f', 0.004 + {_bucket_sql('spr:')} / 10000.0 * (0.015 - 0.004)) AS DOUBLE) AS fx_spread
FROM ({DISTINCT_CORRIDORS_SQL}) WHERE corridor IS NOT NULL
"""
