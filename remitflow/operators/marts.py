"""Published marts: corridor, calendar, currency and segment summaries.

Each is one grouped aggregate over staged or landed transfers (or over the
scored sender table), with exact pence sums rounded half away from zero.
Grouping keys are small (corridors, days, currencies, segments), so partial
aggregation before the shuffle keeps even a corridor holding a third of all
rows cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.calendar import day_label, is_weekend, iso_dow
from remitflow.functions.money import money_sum, to_minor_units
from remitflow.functions.rounding import round_away
from remitflow.operators.customers import (
    CUSTOMER_METRICS_SQL, STAGE_TRANSFERS_SQL, rfm_segment)
from remitflow.operators.spreading import spread

CORRIDOR_KEY = ("corridor", "source_country", "dest_country", "dest_currency")

# Volume bands (GBP, lower bound inclusive) for the sender distribution.
VOLUME_BANDS = (0.0, 100.0, 500.0, 1_000.0, 5_000.0, 10_000.0, 50_000.0, 100_000.0)


def _cents_sum(col: str) -> Column:
    return F.sum(to_minor_units(F.col(col)))


def _gbp2(col: str) -> Column:
    """Exact sum of a 2 dp column rounded to 2 dp, null when no value."""
    return round_away(money_sum(F.col(col)), 2)


# Reference SQL: corridor summary.
CORRIDOR_SUMMARY_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL})
SELECT corridor, source_country, dest_country, dest_currency,
       CAST(count(*) AS BIGINT) AS n_transfers,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_senders,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS total_volume_gbp
FROM stg GROUP BY ALL ORDER BY total_volume_gbp DESC NULLS LAST
"""


def corridor_summary(staged: DataFrame) -> DataFrame:
    """Transfers, distinct senders and volume per corridor and currency.

    Nulls are key values. Ordered by volume, largest first.
    """
    return (staged.groupBy(*CORRIDOR_KEY)
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       F.count_distinct("customer_id").cast("long").alias("n_senders"),
                       _gbp2("send_amount_gbp").alias("total_volume_gbp"))
                  .orderBy(F.col("total_volume_gbp").desc_nulls_last()))


# Reference SQL: day-of-month seasonality.
SEASONALITY_DAY_OF_MONTH_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL})
SELECT CAST(dayofmonth(transfer_date) AS BIGINT) AS day_of_month,
       CAST(count(*) AS BIGINT) AS n_transfers,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS total_volume_gbp,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0
             / count(send_amount_gbp) * 100) / 100 AS avg_transfer_gbp
FROM stg WHERE transfer_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def seasonality_day_of_month(staged: DataFrame) -> DataFrame:
    """Transfers, volume and mean amount per day of month that has data."""
    amount = F.col("send_amount_gbp")
    return (staged.where(F.col("transfer_date").isNotNull())
                  .groupBy(F.dayofmonth("transfer_date").cast("long").alias("day_of_month"))
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       round_away(money_sum(amount), 2).alias("total_volume_gbp"),
                       round_away(money_sum(amount) / F.count(amount), 2).alias("avg_transfer_gbp"))
                  .orderBy("day_of_month"))


# Reference SQL: ISO weekday seasonality.
SEASONALITY_WEEKDAY_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL})
SELECT CAST(isodow(transfer_date) AS BIGINT) AS iso_dow,
       CAST(isodow(transfer_date) AS VARCHAR) || '-' || dayname(transfer_date) AS day_name,
       isodow(transfer_date) IN (6, 7) AS is_weekend,
       CAST(count(*) AS BIGINT) AS n_transfers,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS total_volume_gbp
FROM stg WHERE transfer_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1
"""


def seasonality_weekday(staged: DataFrame) -> DataFrame:
    """Transfers and volume per ISO weekday with a weekend flag."""
    d = F.col("transfer_date")
    return (staged.where(d.isNotNull())
                  .groupBy(iso_dow(d).alias("iso_dow"), day_label(d).alias("day_name"),
                           is_weekend(d).alias("is_weekend"))
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       _gbp2("send_amount_gbp").alias("total_volume_gbp"))
                  .orderBy("iso_dow"))


# Reference SQL: monthly volume.
MONTHLY_VOLUME_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL})
SELECT CAST(date_trunc('month', transfer_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_transfers,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_senders,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS total_volume_gbp,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0
             / count(send_amount_gbp) * 100) / 100 AS avg_transfer_gbp
FROM stg WHERE transfer_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_volume(staged: DataFrame) -> DataFrame:
    """Transfers, active senders and volume per calendar month."""
    amount = F.col("send_amount_gbp")
    return (staged.where(F.col("transfer_date").isNotNull())
                  .groupBy(F.trunc("transfer_date", "month").alias("month"))
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       F.count_distinct("customer_id").cast("long").alias("n_senders"),
                       round_away(money_sum(amount), 2).alias("total_volume_gbp"),
                       round_away(money_sum(amount) / F.count(amount), 2).alias("avg_transfer_gbp"))
                  .orderBy("month"))


# Reference SQL: daily volume per corridor.
CORRIDOR_DAILY_VOLUME_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL})
SELECT corridor, transfer_date, CAST(count(*) AS BIGINT) AS n_transfers,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS total_volume_gbp
FROM stg GROUP BY corridor, transfer_date
"""


def corridor_daily_volume(staged: DataFrame) -> DataFrame:
    """Daily transfers and volume per corridor; days without rows are absent."""
    return (staged.groupBy("corridor", "transfer_date")
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       _gbp2("send_amount_gbp").alias("total_volume_gbp")))


# Reference SQL: demand per receiving currency.
CURRENCY_DEMAND_SQL = """
SELECT dest_currency, CAST(count(*) AS BIGINT) AS n_transfers,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_senders,
       round(CAST(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS volume_gbp,
       round(CAST(sum(CAST(round(recipient_amount * 100) AS BIGINT)) AS DOUBLE) / 100.0 * 100) / 100
         AS payout_amount
FROM transfers GROUP BY dest_currency
"""


def currency_demand(transfers: DataFrame) -> DataFrame:
    """Transfers, senders, GBP sent and amount paid out per receiving currency."""
    return (transfers.groupBy("dest_currency")
                     .agg(F.count(F.lit(1)).alias("n_transfers"),
                          F.count_distinct("customer_id").cast("long").alias("n_senders"),
                          _gbp2("send_amount_gbp").alias("volume_gbp"),
                          _gbp2("recipient_amount").alias("payout_amount")))


# Reference SQL: provider revenue per corridor.
CORRIDOR_REVENUE_SQL = """
WITH c AS (
  SELECT corridor, count(*) AS n,
         sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS vol,
         sum(CAST(round(fee_gbp * 100) AS BIGINT)) AS fee,
         sum(CAST(round(fx_margin_gbp * 100) AS BIGINT)) AS fx
  FROM transfers GROUP BY corridor)
SELECT corridor, CAST(n AS BIGINT) AS n_transfers,
       round(CAST(vol AS DOUBLE) / 100.0 * 100) / 100 AS volume_gbp,
       round(CAST(fee AS DOUBLE) / 100.0 * 100) / 100 AS fee_revenue_gbp,
       round(CAST(fx AS DOUBLE) / 100.0 * 100) / 100 AS fx_margin_gbp,
       CASE WHEN fee IS NULL AND fx IS NULL THEN NULL
            ELSE round(CAST(coalesce(fee, 0) + coalesce(fx, 0) AS DOUBLE) / 100.0 * 100) / 100 END
         AS revenue_gbp
FROM c
"""


def corridor_revenue(transfers: DataFrame) -> DataFrame:
    """Fee revenue and FX margin per corridor; a null corridor is its own row."""
    per = transfers.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        _cents_sum("send_amount_gbp").alias("vol"),
        _cents_sum("fee_gbp").alias("fee"),
        _cents_sum("fx_margin_gbp").alias("fx"))

    def gbp(c):
        return round_away(c.cast("double") / F.lit(100.0), 2)

    revenue = F.when(F.col("fee").isNull() & F.col("fx").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("fee"), F.lit(0)) + F.coalesce(F.col("fx"), F.lit(0)))
    return per.select("corridor", "n_transfers", gbp(F.col("vol")).alias("volume_gbp"),
                      gbp(F.col("fee")).alias("fee_revenue_gbp"),
                      gbp(F.col("fx")).alias("fx_margin_gbp"),
                      gbp(revenue).alias("revenue_gbp"))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Headcount against volume for each RFM segment, with unrounded shares.

    The grouped table has at most five rows, so the totals come from a window
    over that tiny table.
    """
    per = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        _cents_sum("monetary_gbp").alias("cents"))
    everything = Window.partitionBy()
    n_all = F.sum("n_customers").over(everything)
    cents_all = F.sum("cents").over(everything)
    return per.select(
        "rfm_segment", "n_customers",
        round_away(F.col("cents").cast("double") / F.lit(100.0), 2).alias("volume_gbp"),
        (F.lit(100.0) * F.col("n_customers") / n_all).alias("customer_share_pct"),
        F.try_divide(F.lit(100.0) * (F.col("cents").cast("double") / F.lit(100.0)),
                     cents_all.cast("double") / F.lit(100.0)).alias("volume_share_pct"))


def high_value_senders(rfm: DataFrame, k: int | None = None) -> DataFrame:
    """Top-decile senders by volume, marking single-transfer senders.

    ``k`` optionally keeps only the first ``k`` rows of the report.
    """
    out = (rfm.where(F.col("is_high_value_top_decile"))
              .select("customer_id", "monetary_gbp", "frequency", "recency_days",
                      "avg_send_gbp", "rfm_segment",
                      (F.col("frequency") == 1).alias("is_single_transfer"))
              .orderBy(F.col("monetary_gbp").desc_nulls_last(),
                       F.col("customer_id").asc_nulls_last()))
    return out.limit(k) if k is not None else out


def rfm_score_grid(rfm: DataFrame) -> DataFrame:
    """Senders and volume in each (r, f, m) score cell that has senders."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (rfm.groupBy("r_score", "f_score", "m_score")
               .agg(F.count(F.lit(1)).alias("n_customers"),
                    _gbp2("monetary_gbp").alias("volume_gbp"))
               .select("r_score", "f_score", "m_score", rfm_segment(r, f, m).alias("rfm_segment"),
                       "n_customers", "volume_gbp"))


# Reference SQL: sender distribution over volume bands.
CUSTOMERS_BY_VOLUME_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
b AS (SELECT CASE {' '.join(f"WHEN monetary_gbp >= {lo} THEN {i}" for i, lo in reversed(list(enumerate(VOLUME_BANDS))))}
             END AS band_index, monetary_gbp FROM m),
g AS (SELECT band_index, count(*) AS n, sum(CAST(round(monetary_gbp * 100) AS BIGINT)) AS cents
      FROM b GROUP BY band_index),
t AS (SELECT sum(n) AS n_all, sum(cents) AS cents_all FROM g)
SELECT CAST(band_index AS BIGINT) AS band_index,
       CASE band_index {' '.join(f"WHEN {i} THEN '{_lo:g}-{_hi:g}'" for i, (_lo, _hi) in enumerate(zip(VOLUME_BANDS, VOLUME_BANDS[1:])))}
            WHEN {len(VOLUME_BANDS) - 1} THEN '{VOLUME_BANDS[-1]:g}+' ELSE 'unknown' END AS volume_band,
       CAST(n AS BIGINT) AS n_customers,
       100.0 * n / n_all AS customer_share_pct,
       round(CAST(cents AS DOUBLE) / 100.0 * 100) / 100 AS volume_gbp,
       100.0 * (CAST(cents AS DOUBLE) / 100.0) / nullif(CAST(cents_all AS DOUBLE) / 100.0, 0)
         AS volume_share_pct
FROM g, t
"""


def _band_labels() -> list[str]:
    labels = [f"{lo:g}-{hi:g}" for lo, hi in zip(VOLUME_BANDS, VOLUME_BANDS[1:])]
    labels.append(f"{VOLUME_BANDS[-1]:g}+")
    return labels


def customers_by_volume(metrics: DataFrame) -> DataFrame:
    """How senders spread across volume bands: count against value per band.

    A sender with negative or no volume falls in no band (null index,
    label ``unknown``). Shares are of all senders and of total volume.
    """
    v = F.col("monetary_gbp")
    band = None
    for i, lo in reversed(list(enumerate(VOLUME_BANDS))):
        band = F.when(v >= F.lit(lo), F.lit(i)) if band is None else band.when(v >= F.lit(lo), F.lit(i))
    labels = F.array(*[F.lit(x) for x in _band_labels()])
    per = (metrics.select(band.cast("long").alias("band_index"), v)
                  .groupBy("band_index")
                  .agg(F.count(F.lit(1)).alias("n_customers"), _cents_sum("monetary_gbp").alias("cents")))
    everything = Window.partitionBy()
    return per.select(
        "band_index",
        F.when(F.col("band_index").isNull(), F.lit("unknown"))
         .otherwise(F.element_at(labels, F.col("band_index").cast("int") + 1)).alias("volume_band"),
        "n_customers",
        (F.lit(100.0) * F.col("n_customers") / F.sum("n_customers").over(everything))
        .alias("customer_share_pct"),
        round_away(F.col("cents").cast("double") / F.lit(100.0), 2).alias("volume_gbp"),
        F.try_divide(F.lit(100.0) * (F.col("cents").cast("double") / F.lit(100.0)),
                     F.sum("cents").over(everything).cast("double") / F.lit(100.0))
        .alias("volume_share_pct")).orderBy(F.col("band_index").asc_nulls_last())


# Reference SQL: most used receiving currency per sender.
SENDER_MAIN_CURRENCY_SQL = """
WITH c AS (SELECT customer_id, dest_currency, count(*) AS n FROM transfers
           WHERE customer_id IS NOT NULL AND dest_currency IS NOT NULL
           GROUP BY customer_id, dest_currency),
s AS (SELECT customer_id, arg_min(dest_currency, (-n, dest_currency)) AS main_currency,
             max(n) AS main_n, sum(n) AS all_n, max(dest_currency) AS top_currency
      FROM c GROUP BY customer_id)
SELECT customer_id, main_currency, 100.0 * main_n / all_n AS main_share_pct, top_currency,
       main_currency <> top_currency AS differs
FROM s
"""


def sender_main_currency(transfers: DataFrame) -> DataFrame:
    """Each sender's most used receiving currency against the alphabetical maximum.

    Counted first per (sender, currency), so a hot sender shrinks to a few
    rows before the per-sender shuffle.
    """
    per_pair = (transfers.where(F.col("customer_id").isNotNull() & F.col("dest_currency").isNotNull())
                         .groupBy("customer_id", "dest_currency")
                         .agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("dest_currency").alias("cur")))
    per = per_pair.groupBy("customer_id").agg(
        best.alias("best"), F.sum("n").alias("all_n"), F.max("dest_currency").alias("top_currency"))
    return per.select(
        "customer_id", F.col("best.cur").alias("main_currency"),
        (F.lit(100.0) * (-F.col("best.neg_n")) / F.col("all_n")).alias("main_share_pct"),
        "top_currency", (F.col("best.cur") != F.col("top_currency")).alias("differs"))


# Reference SQL: senders using more than one corridor.
SENDERS_MULTIPLE_CORRIDORS_SQL = """
SELECT customer_id, CAST(count(DISTINCT corridor) AS BIGINT) AS n_corridors,
       CAST(count(DISTINCT source_country) AS BIGINT) AS n_sources,
       CAST(count(DISTINCT dest_country) AS BIGINT) AS n_destinations,
       CAST(count(DISTINCT dest_currency) AS BIGINT) AS n_currencies,
       max(dest_currency) AS top_currency
FROM transfers WHERE customer_id IS NOT NULL AND corridor IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT corridor) >= 2
"""


def senders_multiple_corridors(transfers: DataFrame) -> DataFrame:
    """Senders with two or more distinct corridors.

    Rows are first reduced to distinct (sender, corridor, source, destination,
    currency) combinations, so the sets that are counted per sender come from a small table.
    """
    distinct = lambda column: F.size(F.collect_set(column)).cast("long")
    combos = (spread(transfers, "customer_id", rows_per_task=500_000).where(F.col("customer_id").isNotNull() & F.col("corridor").isNotNull())
                       .select("customer_id", *CORRIDOR_KEY).distinct())
    per = combos.groupBy("customer_id").agg(
        distinct("corridor").alias("n_corridors"),
        distinct("source_country").alias("n_sources"),
        distinct("dest_country").alias("n_destinations"),
        distinct("dest_currency").alias("n_currencies"),
        F.max("dest_currency").alias("top_currency"))
    return per.where(F.col("n_corridors") >= 2)


def sender_cohort_retention(staged: DataFrame) -> DataFrame:
    """Senders by month of first transfer, and how many send again each later month.

    One row per cohort month and month since, up to the last month with any
    transfer, so months in which nobody returned show 0: ``n_active`` senders of the cohort who sent in that month,
    ``cohort_size`` the senders whose first transfer fell in the cohort
    month, and ``retention_pct`` = 100 x n_active / cohort_size. Activity is
    first reduced to distinct (sender, month) pairs, so the per-sender window
    sees at most one row per month.
    """
    activity = (staged.where(F.col("customer_id").isNotNull() & F.col("transfer_date").isNotNull())
                      .select("customer_id", F.trunc("transfer_date", "month").alias("month"))
                      .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = activity.select("month", first.alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("long")
    per = tagged.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active"))
    last = F.max(F.expr("add_months(cohort_month, int(months_since))"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("n_active")))
    cohorts = per.groupBy("cohort_month").agg(size.alias("cohort_size"))
    ages = F.sequence(F.lit(0).cast("long"), F.months_between("last", "cohort_month").cast("long"))
    grid = cohorts.crossJoin(per.agg(last.alias("last"))).select(
        "cohort_month", "cohort_size", F.explode(ages).alias("months_since"))
    return (grid.join(per, ["cohort_month", "months_since"], "left")
               .select("cohort_month", "months_since",
                       F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"), "cohort_size")
               .withColumn("retention_pct",
                           F.lit(100.0) * F.col("n_active") / F.col("cohort_size"))
               .orderBy("cohort_month", "months_since"))


# Reference SQL: cohort retention.
SENDER_COHORT_RETENTION_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL}),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transfer_date) AS DATE) AS month
      FROM stg WHERE customer_id IS NOT NULL AND transfer_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
p AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS BIGINT) AS months_since,
             count(*) AS n_active
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
g AS (SELECT cohort_month, n_active AS cohort_size,
             unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM a)) + 1)) AS months_since
      FROM p WHERE months_since = 0)
SELECT cohort_month, months_since, CAST(coalesce(n_active, 0) AS BIGINT) AS n_active,
       CAST(cohort_size AS BIGINT) AS cohort_size, 100.0 * coalesce(n_active, 0) / cohort_size AS retention_pct
FROM g LEFT JOIN p USING (cohort_month, months_since) ORDER BY cohort_month, months_since
"""


def fx_margin_by_currency(transfers: DataFrame) -> DataFrame:
    """Provider FX margin and effective spread per receiving currency and month.

    One row per (dest_currency, month of transfer_ts) with rows; a null
    currency is its own group. Volume and margin are exact pence sums rounded
    to 2 dp; ``effective_spread_pct`` = 100 x margin / volume over rows with
    both values, unrounded, null when that volume is 0.
    """
    month = F.trunc(F.to_date(F.col("transfer_ts").cast("timestamp_ntz")), "month")
    both = F.col("send_amount_gbp").isNotNull() & F.col("fx_margin_gbp").isNotNull()
    per = (transfers.where(F.col("transfer_ts").isNotNull())
                    .groupBy("dest_currency", month.alias("month"))
                    .agg(F.count(F.lit(1)).alias("n_transfers"),
                         _cents_sum("send_amount_gbp").alias("vol"),
                         _cents_sum("fx_margin_gbp").alias("margin"),
                         F.sum(F.when(both, to_minor_units(F.col("send_amount_gbp")))).alias("vol_both"),
                         F.sum(F.when(both, to_minor_units(F.col("fx_margin_gbp")))).alias("margin_both")))
    return per.select(
        "dest_currency", "month", "n_transfers",
        round_away(F.col("vol").cast("double") / F.lit(100.0), 2).alias("volume_gbp"),
        round_away(F.col("margin").cast("double") / F.lit(100.0), 2).alias("fx_margin_gbp"),
        F.try_divide(F.lit(100.0) * F.col("margin_both").cast("double"),
                     F.col("vol_both").cast("double")).alias("effective_spread_pct"))


# Reference SQL: FX margin per currency and month.
FX_MARGIN_BY_CURRENCY_SQL = """
WITH p AS (
  SELECT dest_currency, CAST(date_trunc('month', CAST(transfer_ts AS DATE)) AS DATE) AS month,
         count(*) AS n,
         sum(CAST(round(send_amount_gbp * 100) AS BIGINT)) AS vol,
         sum(CAST(round(fx_margin_gbp * 100) AS BIGINT)) AS margin,
         sum(CASE WHEN send_amount_gbp IS NOT NULL AND fx_margin_gbp IS NOT NULL
                  THEN CAST(round(send_amount_gbp * 100) AS BIGINT) END) AS vol_both,
         sum(CASE WHEN send_amount_gbp IS NOT NULL AND fx_margin_gbp IS NOT NULL
                  THEN CAST(round(fx_margin_gbp * 100) AS BIGINT) END) AS margin_both
  FROM transfers WHERE transfer_ts IS NOT NULL GROUP BY 1, 2)
SELECT dest_currency, month, CAST(n AS BIGINT) AS n_transfers,
       round(CAST(vol AS DOUBLE) / 100.0 * 100) / 100 AS volume_gbp,
       round(CAST(margin AS DOUBLE) / 100.0 * 100) / 100 AS fx_margin_gbp,
       100.0 * CAST(margin_both AS DOUBLE) / nullif(CAST(vol_both AS DOUBLE), 0) AS effective_spread_pct
FROM p
"""
