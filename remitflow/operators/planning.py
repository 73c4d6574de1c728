"""Reports for planning: daily patterns, funding per currency, restated volume, segment moves.

Each first rolls the fact up to a table that grows with days, currencies or
senders, and looks for windows, gaps and latest versions in that table only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.calendar import iso_dow
from remitflow.functions.money import to_minor_units
from remitflow.operators.customers import (
    STAGE_TRANSFERS_SQL, customer_metrics, customer_metrics_as_of, customer_rfm)
from remitflow.sources.scratch import materialize


def _pence(column: str):
    """Exact sum of an amount in pence; 0 if there is none."""
    return F.coalesce(F.sum(to_minor_units(F.col(column))), F.lit(0))


def adjusted_seasonality(staged: DataFrame) -> DataFrame:
    """Transfers and volume per active day, for each day of the month and each weekday.

    Dividing by the dates that traded keeps short months and closed days from
    looking like weak demand. ``transfers_index`` is 1 for an average active day.
    Positions on which nothing was ever sent stay, with null averages.
    """
    daily = materialize(staged.where(F.col("transfer_date").isNotNull()).groupBy("transfer_date").agg(
        F.count(F.lit(1)).alias("n"), _pence("send_amount_gbp").alias("pence")), "daily")
    span = daily.agg(F.min("transfer_date").alias("first"), F.max("transfer_date").alias("last")).where("first IS NOT NULL")
    day = F.col("transfer_date")
    places = F.array(F.struct(F.lit("day_of_month").alias("calendar"), F.dayofmonth(day).cast("long").alias("position")),
                     F.struct(F.lit("weekday").alias("calendar"), iso_dow(day).alias("position")))
    per_place = (span.select(F.explode(F.sequence("first", "last")).alias("transfer_date"))
                     .join(daily, "transfer_date", "left")
                     .select(F.inline(places), "n", "pence")
                     .groupBy("calendar", "position")
                     .agg(F.count(F.lit(1)).alias("n_days"), F.count("n").alias("n_active_days"),
                          F.sum("n").alias("n"), F.sum("pence").alias("pence")))
    whole = Window.partitionBy("calendar")
    per_day = F.try_divide("n", "n_active_days")
    return per_place.select(
        "calendar", "position", "n_days", "n_active_days", per_day.alias("transfers_per_active_day"),
        F.try_divide(F.col("pence") / F.lit(100.0), F.col("n_active_days")).alias("volume_per_active_day"),
        (per_day / (F.sum("n").over(whole) / F.sum("n_active_days").over(whole))).alias("transfers_index"))


# Reference SQL (DuckDB): patterns per active day.
ADJUSTED_SEASONALITY_SQL = f"""
WITH daily AS (
  SELECT transfer_date AS day, count(*) AS n, coalesce(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)), 0) AS pence
  FROM ({STAGE_TRANSFERS_SQL}) GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
places AS (SELECT 'day_of_month' AS calendar, dayofmonth(day) AS position, day FROM span
           UNION ALL SELECT 'weekday', isodow(day), day FROM span)
SELECT calendar, CAST(position AS BIGINT) AS position, count(*) AS n_days, count(n) AS n_active_days,
       sum(n) / count(n) AS transfers_per_active_day,
       CAST(sum(pence) AS DOUBLE) / 100 / count(n) AS volume_per_active_day,
       sum(n) / count(n) / (SELECT sum(n) / count(*) FROM daily) AS transfers_index
FROM places LEFT JOIN daily USING (day) GROUP BY calendar, position
"""


def currency_funding_peaks(transfers: DataFrame, days: int = 7) -> DataFrame:
    """Largest payout of each receiving currency over ``days`` consecutive dates, against the average.

    Shows how much of a currency to hold. Of equal peaks the earliest counts.
    The average spreads a currency's payouts over all dates of the whole table.
    """
    sent_on = F.to_date(F.col("transfer_ts").cast("timestamp_ntz"))
    n_dates = transfers.select((F.datediff(F.max(sent_on), F.min(sent_on)) + 1).alias("n")).scalar()
    daily = (transfers.where("dest_currency IS NOT NULL AND recipient_amount IS NOT NULL")
                      .groupBy("dest_currency", sent_on.alias("day"))
                      .agg(_pence("recipient_amount").alias("payout"), _pence("send_amount_gbp").alias("sent")))
    recent = Window.partitionBy("dest_currency").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    window = F.struct(F.sum("payout").over(recent).alias("payout"), (-F.unix_date("day")).alias("earlier"),
                      F.col("day"), F.sum("sent").over(recent).alias("sent"))
    peaks = daily.select("dest_currency", "payout", window.alias("window")).groupBy("dest_currency").agg(
        F.max("window").alias("peak"), F.sum("payout").alias("total"))
    return peaks.select(
        "dest_currency", (F.col("peak.payout") / 100.0).alias("peak_payout"), F.col("peak.day").alias("peak_end_date"),
        (F.col("peak.sent") / 100.0).alias("peak_send_gbp"),
        (F.lit(days) * (F.col("total") / 100.0) / n_dates).alias("avg_payout"))


# Reference SQL: funding peaks over seven days.
CURRENCY_FUNDING_PEAKS_SQL = """
WITH daily AS (
  SELECT dest_currency, CAST(transfer_ts AS DATE) AS day, sum(CAST(round(recipient_amount * 100) AS BIGINT)) AS payout,
         coalesce(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)), 0) AS sent
  FROM transfers WHERE dest_currency IS NOT NULL AND recipient_amount IS NOT NULL GROUP BY 1, 2),
weekly AS (
  SELECT a.dest_currency, a.day, sum(b.payout) AS payout, sum(b.sent) AS sent
  FROM daily a JOIN daily b ON a.dest_currency = b.dest_currency AND b.day BETWEEN a.day - 6 AND a.day GROUP BY 1, 2)
SELECT dest_currency, CAST(payout AS DOUBLE) / 100 AS peak_payout, day AS peak_end_date,
       CAST(sent AS DOUBLE) / 100 AS peak_send_gbp,
       7 * ((SELECT CAST(sum(payout) AS DOUBLE) FROM daily d WHERE d.dest_currency = weekly.dest_currency) / 100)
         / (SELECT max(CAST(transfer_ts AS DATE)) - min(CAST(transfer_ts AS DATE)) + 1 FROM transfers) AS avg_payout
FROM weekly QUALIFY row_number() OVER (PARTITION BY dest_currency ORDER BY payout DESC, day) = 1
"""


def restated_volume(transfers: DataFrame, order_col: str) -> DataFrame:
    """Monthly volume as landed, and with only the last version of each transfer.

    ``order_col`` tells which of two rows with one transfer id landed later. A
    correction may move a transfer to another month.
    """
    month = F.trunc(F.to_date(F.col("transfer_ts").cast("timestamp_ntz")), "month")
    rows = transfers.select("transfer_id", F.col(order_col).alias("landed"), month.alias("month"), "send_amount_gbp")
    last = rows.groupBy("transfer_id").agg(F.max(F.struct("landed", "month", "send_amount_gbp")).alias("last"))
    before = rows.groupBy("month").agg(F.count(F.lit(1)).alias("landed_rows"), _pence("send_amount_gbp").alias("before"))
    after = last.select("last.*").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_transfers"), _pence("send_amount_gbp").alias("after"))
    return before.join(after, "month", "left").fillna(0, ["n_transfers", "after"]).select(
        "month", "landed_rows", "n_transfers", (F.col("before") / 100.0).alias("landed_volume_gbp"),
        (F.col("after") / 100.0).alias("restated_volume_gbp"),
        ((F.col("before") - F.col("after")) / 100.0).alias("overstated_gbp"))


# Reference SQL: the last stored row of each transfer is its valid version.
RESTATED_VOLUME_SQL = """
WITH landed AS (
  SELECT transfer_id, row_number() OVER () AS place, CAST(date_trunc('month', transfer_ts) AS DATE) AS month,
         CAST(round(send_amount_gbp * 100) AS BIGINT) AS pence FROM transfers),
marked AS (SELECT *, place = max(place) OVER (PARTITION BY transfer_id) AS valid FROM landed)
SELECT month, count(*) AS landed_rows, count(*) FILTER (valid) AS n_transfers,
       CAST(coalesce(sum(pence), 0) AS DOUBLE) / 100 AS landed_volume_gbp,
       CAST(coalesce(sum(pence) FILTER (valid), 0) AS DOUBLE) / 100 AS restated_volume_gbp,
       CAST(coalesce(sum(pence) FILTER (NOT valid), 0) AS DOUBLE) / 100 AS overstated_gbp
FROM marked GROUP BY month
"""


def segment_migration(staged: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    """Senders by their RFM segment on ``as_of`` and now, and what they sent since.

    ``segment_then`` is null for senders first seen later. Transfers without a
    sender count as one sender's.
    """
    now = customer_rfm(customer_metrics(staged)).select("customer_id", F.col("rfm_segment").alias("segment_now"))
    then = customer_rfm(customer_metrics_as_of(staged, as_of)).select(
        F.col("customer_id").alias("then_id"), F.col("rfm_segment").alias("segment_then"))
    later = staged.where(F.col("transfer_date") > F.lit(str(as_of)).cast("date")).groupBy(
        F.col("customer_id").alias("later_id")).agg(F.count(F.lit(1)).alias("n"), _pence("send_amount_gbp").alias("pence"))
    return (now.join(then, F.col("customer_id").eqNullSafe(F.col("then_id")), "left")
               .join(later, F.col("customer_id").eqNullSafe(F.col("later_id")), "left")
               .groupBy("segment_then", "segment_now")
               .agg(F.count(F.lit(1)).alias("n_customers"), F.count("n").alias("n_returned"),
                    (F.coalesce(F.sum("pence"), F.lit(0)) / 100.0).alias("later_volume_gbp")))
