"""How concentrated transfer volume is among senders.

``volume_concentration`` answers the headline question: what percent of all
volume do the top 1%, 5% and 10% of senders send? Senders are cut by percent
rank, so tied senders are all in or all out. ``concentration_curve`` gives the
same share for every whole percent, and ``top_fraction_share`` cuts by a
whole number of senders instead.

All three work on the table of distinct volumes (or on positions) produced by
:mod:`remitflow.operators.ranking`; no single task ever holds all senders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.functions.rounding import round_away
from remitflow.operators.customers import (
    CUSTOMER_METRICS_SQL, STAGE_TRANSFERS_SQL, VALUE_PERCENT_RANK_SQL)
from remitflow.operators.ranking import value_groups, with_global_position

DEFAULT_CUTS = (0.01, 0.05, 0.10)


def _share_sql(cut: float) -> str:
    """Percent of all pence held by senders ranked before ``cut``, to one decimal."""
    return (f"round(100.0 * (sum(pence) FILTER (pct_rank < {cut}) / 100.0) "
            f"/ nullif(sum(pence) / 100.0, 0) * 10) / 10")


# Reference SQL for the headline concentration mart.
VOLUME_CONCENTRATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_customers, CAST(sum(pence) AS DOUBLE) / 100 AS total_volume_gbp,
       {_share_sql(0.01)} AS top_1pct_volume_share,
       {_share_sql(0.05)} AS top_5pct_volume_share,
       {_share_sql(0.10)} AS top_10pct_volume_share
FROM (SELECT pct_rank, CAST(round(monetary_gbp * 100) AS BIGINT) AS pence FROM ({VALUE_PERCENT_RANK_SQL}))
HAVING count(*) > 0
"""

# Reference SQL for the concentration curve, one row per whole percent.
CONCENTRATION_CURVE_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
c AS (SELECT monetary_gbp,
             percent_rank() OVER (ORDER BY monetary_gbp DESC NULLS LAST) AS pct_rank FROM m),
t AS (SELECT CAST(sum(CAST(round(monetary_gbp * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total FROM c),
p AS (SELECT CAST(range AS BIGINT) AS p FROM range(1, 101))
SELECT p.p,
       CAST(count(c.pct_rank) AS BIGINT) AS n_senders,
       round(100.0 * (CAST(coalesce(sum(round(c.monetary_gbp * 100)), 0) AS DOUBLE) / 100.0)
             / nullif(t.total, 0) * 10) / 10 AS volume_share_pct
FROM p CROSS JOIN t LEFT JOIN c ON c.pct_rank < p.p / 100.0
WHERE EXISTS (SELECT 1 FROM m)
GROUP BY p.p, t.total
ORDER BY p.p
"""

# Reference SQL for the share of the largest tenth of senders by count.
TOP_FRACTION_SHARE_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL}),
v AS (SELECT customer_id,
             coalesce(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)), 0) AS cents
      FROM stg WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT cents, row_number() OVER (ORDER BY cents DESC, customer_id) AS pos FROM v),
k AS (SELECT count(*) AS n, greatest(1, CAST(floor(0.10 * count(*)) AS BIGINT)) AS k FROM v)
SELECT CAST(k.n AS BIGINT) AS n_senders, CAST(k.k AS BIGINT) AS n_top,
       100.0 * (CAST(sum(CASE WHEN r.pos <= k.k THEN r.cents ELSE 0 END) AS DOUBLE) / 100.0)
         / nullif(CAST(sum(r.cents) AS DOUBLE) / 100.0, 0) AS top_share_pct
FROM r, k GROUP BY k.n, k.k
"""


def _share_column(cut: float) -> str:
    return f"top_{round(cut * 100)}pct_volume_share"


def _pct(cents_selected, total_cents):
    """100 x selected / total, both exact sums in pence; null on a zero total."""
    return F.try_divide(F.lit(100.0) * (cents_selected.cast("double") / F.lit(100.0)),
                        total_cents.cast("double") / F.lit(100.0))


def _volume_groups(metrics: DataFrame) -> tuple[DataFrame, int]:
    groups, n = value_groups(
        metrics.select("customer_id", "monetary_gbp"), "monetary_gbp", True,
        [F.col("customer_id").asc_nulls_last()],
        [F.sum(to_minor_units(F.col("monetary_gbp"))).alias("cents")])
    denom = float(n - 1) if n > 1 else None
    pct = ((F.col("rank") - F.lit(1)).cast("double") / F.lit(denom)) if denom else F.lit(0.0)
    return groups.withColumn("pct_rank", pct), n


def volume_concentration(metrics: DataFrame, cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """Percent of total volume held by senders whose percent rank is below each cut.

    One row: sender count, total volume (2 dp) and one share per cut (1 dp,
    half away from zero). No row when there are no senders; a zero total
    gives null shares.
    """
    groups, n = _volume_groups(metrics)
    total = F.sum("cents")
    aggs = [F.lit(n).cast("long").alias("n_customers"),
            round_away(total.cast("double") / F.lit(100.0), 2).alias("total_volume_gbp")]
    for cut in cuts:
        selected = F.coalesce(F.sum(F.when(F.col("pct_rank") < F.lit(float(cut)), F.col("cents"))
                                    .otherwise(F.lit(0))), F.lit(0))
        aggs.append(round_away(_pct(selected, total), 1).alias(_share_column(cut)))
    return groups.agg(*aggs).where(F.lit(n > 0))


def shares_row(spark: SparkSession, n_senders: int, total_cents: int | None, top_cents: Sequence[int],
               cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """The row of :func:`volume_concentration` from exact sums that are known already."""
    known = spark.createDataFrame([(n_senders, total_cents, list(top_cents))] if n_senders else [],
                                  "n_customers long, total long, tops array<long>")
    total = F.col("total")
    return known.select(
        "n_customers", round_away(total.cast("double") / F.lit(100.0), 2).alias("total_volume_gbp"),
        *(round_away(_pct(F.col("tops")[i], total), 1).alias(_share_column(cut)) for i, cut in enumerate(cuts)))


def concentration_curve(metrics: DataFrame) -> DataFrame:
    """Share of volume held by the top p percent of senders, p = 1 to 100.

    A sender group enters the curve at the smallest p with
    ``pct_rank < p / 100``; counts and volume per entry point are accumulated
    over the 100 rows of the curve.
    """
    groups, n = _volume_groups(metrics)
    spark = metrics.sparkSession
    pr = F.col("pct_rank")
    base = F.floor(pr * F.lit(100.0)).cast("long")
    entry = None
    for delta in (-1, 0, 1, 2):
        cand = base + F.lit(delta)
        cond = (cand >= 1) & (pr < cand.cast("double") / F.lit(100.0))
        entry = F.when(cond, cand) if entry is None else entry.when(cond, cand)
    entries = (groups.withColumn("p_entry", entry)
                     .groupBy("p_entry")
                     .agg(F.sum("group_rows").alias("rows"), F.sum("cents").alias("cents")))
    total_cents = groups.select(F.sum("cents")).scalar()
    curve = spark.range(1, 101).withColumnRenamed("id", "p")
    # at most 103 entry points: a bounded broadcast
    joined = curve.join(F.broadcast(entries), curve["p"] == entries["p_entry"], "left")
    running = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        F.col("p").cast("long").alias("p"),
        F.coalesce(F.sum("rows").over(running), F.lit(0)).cast("long").alias("n_senders"),
        round_away(_pct(F.coalesce(F.sum("cents").over(running), F.lit(0)), total_cents), 1)
        .alias("volume_share_pct"),
    )
    return out.where(F.lit(n > 0)).orderBy("p")


def top_fraction_share(staged: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Volume share of the largest ``max(1, floor(fraction x N))`` senders.

    Senders with a null id are left out; a sender with no amount has volume
    0. Ties at the cut do not change the share.
    """
    per = (staged.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.coalesce(F.sum(to_minor_units(F.col("send_amount_gbp"))), F.lit(0))
                      .alias("cents")))
    positioned, n = with_global_position(
        per, [F.col("cents").desc(), F.col("customer_id").asc()], "position")
    k = max(1, int(math.floor(fraction * n)))
    top = F.coalesce(F.sum(F.when(F.col("position") <= F.lit(k), F.col("cents"))), F.lit(0))
    return positioned.agg(
        F.lit(n).cast("long").alias("n_senders"),
        F.lit(k).cast("long").alias("n_top"),
        _pct(top, F.sum("cents")).alias("top_share_pct"),
    )


def corridor_concentration(staged: DataFrame, cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """Per corridor, the share of its volume sent by its top 1%, 5% and 10% of senders.

    Shows whether concentration is a corridor effect or a sender effect.
    Within each corridor senders are cut by percent rank of their corridor
    volume (ties all in or all out). Rank within a corridor comes from one
    distributed sort on (corridor, volume, sender): the corridor's first
    position and the first position of each volume give the rank, so no
    window ever holds a whole corridor, however large, in one task.
    Transfers without a sender count as one sender's, as in the overall
    report; transfers without a corridor are left out.
    """
    per = (staged.where(F.col("corridor").isNotNull())
                 .groupBy("corridor", "customer_id")
                 .agg(F.coalesce(F.sum(to_minor_units(F.col("send_amount_gbp"))), F.lit(0))
                      .alias("cents")))
    positioned, _ = with_global_position(
        per, [F.col("corridor").asc(), F.col("cents").desc(), F.col("customer_id").asc()], "pos")
    bounds = positioned.groupBy(F.col("corridor").alias("__rf_c")).agg(
        F.min("pos").alias("start"), F.count(F.lit(1)).alias("n_senders"),
        F.sum("cents").alias("total_cents"))
    groups = positioned.groupBy("corridor", "cents").agg(
        F.min("pos").alias("first"), F.sum("cents").alias("group_cents"))
    ranked = groups.join(bounds, groups["corridor"] == bounds["__rf_c"], "inner")
    pct = F.when(F.col("n_senders") > 1,
                 (F.col("first") - F.col("start")).cast("double")
                 / (F.col("n_senders") - F.lit(1)).cast("double")).otherwise(F.lit(0.0))
    ranked = ranked.withColumn("pct_rank", pct)
    aggs = [F.first("n_senders").cast("long").alias("n_senders"),
            round_away(F.first("total_cents").cast("double") / F.lit(100.0), 2).alias("total_volume_gbp")]
    for cut in cuts:
        selected = F.coalesce(F.sum(F.when(F.col("pct_rank") < F.lit(float(cut)), F.col("group_cents"))),
                              F.lit(0))
        aggs.append(round_away(_pct(selected, F.first("total_cents")), 1).alias(_share_column(cut)))
    return ranked.groupBy("corridor").agg(*aggs)


# Reference SQL: per-corridor concentration.
CORRIDOR_CONCENTRATION_SQL = f"""
WITH stg AS ({STAGE_TRANSFERS_SQL}),
v AS (SELECT corridor, customer_id,
             coalesce(sum(CAST(round(send_amount_gbp * 100) AS BIGINT)), 0) AS cents
      FROM stg WHERE corridor IS NOT NULL GROUP BY corridor, customer_id),
r AS (SELECT *, percent_rank() OVER (PARTITION BY corridor ORDER BY cents DESC) AS pct_rank,
             count(*) OVER (PARTITION BY corridor) AS n,
             sum(cents) OVER (PARTITION BY corridor) AS total FROM v)
SELECT corridor, CAST(max(n) AS BIGINT) AS n_senders,
       round(CAST(max(total) AS DOUBLE) / 100.0 * 100) / 100 AS total_volume_gbp,
       round(100.0 * (CAST(sum(CASE WHEN pct_rank < 0.01 THEN cents ELSE 0 END) AS DOUBLE) / 100.0)
             / nullif(CAST(max(total) AS DOUBLE) / 100.0, 0) * 10) / 10 AS top_1pct_volume_share,
       round(100.0 * (CAST(sum(CASE WHEN pct_rank < 0.05 THEN cents ELSE 0 END) AS DOUBLE) / 100.0)
             / nullif(CAST(max(total) AS DOUBLE) / 100.0, 0) * 10) / 10 AS top_5pct_volume_share,
       round(100.0 * (CAST(sum(CASE WHEN pct_rank < 0.10 THEN cents ELSE 0 END) AS DOUBLE) / 100.0)
             / nullif(CAST(max(total) AS DOUBLE) / 100.0, 0) * 10) / 10 AS top_10pct_volume_share
FROM r GROUP BY corridor
"""
