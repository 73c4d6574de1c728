"""Profiles and integrity counts over landed transfers.

Exact medians are taken by position in a distributed sort (see
:mod:`remitflow.operators.ranking`) of a narrow band around the median that a
sketch picks out, rather than by collecting every distinct value of a group
into one aggregation buffer, so a corridor holding a third of all rows is
still split across tasks and only a sliver of it is sorted. The ``approx_`` variants use Spark's
sketches (``percentile_approx``, ``approx_count_distinct``) for inputs where a
bounded error is acceptable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions.money import money_sum, to_minor_units
from remitflow.functions.rounding import round_away
from remitflow.operators.joins import join_dimension
from remitflow.operators.marts import CORRIDOR_KEY
from remitflow.operators.ranking import with_global_position

TOP_CORRIDORS = 8
APPROX_ACCURACY = 10_000
APPROX_DISTINCT_RSD = 0.01

_TIE = "__rf_tie"


def _with_tiebreak(df: DataFrame) -> DataFrame:
    """A per-row id so identical sort keys still spread over range partitions."""
    return df.withColumn(_TIE, F.monotonically_increasing_id())


# Half-width, in quantile terms, of the band around the median that is
# sorted exactly; three times the sketch's rank error keeps the median inside.
_BAND_MARGIN_RANKS = 3.0


def group_medians(df: DataFrame, group: str, value: str, name: str = "median",
                  accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values).

    Meant for a bounded set of groups chosen by the caller (one sketch row
    per group reaches the driver). Null values are ignored; groups without
    values are absent.

    A ``percentile_approx`` sketch brackets each median in a narrow value
    band; one counting pass gives the number of values below the band, and
    only the band is positioned by a distributed sort, so the work is a few
    scans rather than a sort of every value. A group whose median falls
    outside its band (the sketch's bound failed) is sorted in full instead.
    """
    spark = df.sparkSession
    v = F.col(value)
    vals = _with_tiebreak(df.where(v.isNotNull()).select(group, value))
    margin = _BAND_MARGIN_RANKS / accuracy
    quantiles = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    sketch = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx(value, quantiles, accuracy).alias("q"))
    bounds = sketch.select(group, "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    joined = vals.join(F.broadcast(bounds), group)
    counted = joined.groupBy(group).agg(
        F.first("n").alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.count_if(v < F.col("lo")).alias("below"),
        F.count_if((v >= F.col("lo")) & (v <= F.col("hi"))).alias("inside")).collect()
    plan = []
    for r in counted:
        first, second = (r["n"] - 1) // 2, r["n"] // 2
        banded = r["below"] <= first and second < r["below"] + r["inside"]
        lo, hi, below = (r["lo"], r["hi"], r["below"]) if banded else (None, None, 0)
        plan.append((r[group], lo, hi, first - below, second - below))
    if not plan:
        return spark.createDataFrame([], f"`{group}` {dict(vals.dtypes)[group]}, `{name}` double")
    schema = f"`{group}` {dict(vals.dtypes)[group]}, __rf_lo double, __rf_hi double, " \
             "__rf_t1 long, __rf_t2 long"
    targets = F.broadcast(spark.createDataFrame(plan, schema))
    in_band = ((F.col("__rf_lo").isNull() | (v >= F.col("__rf_lo")))
               & (F.col("__rf_hi").isNull() | (v <= F.col("__rf_hi"))))
    band = vals.join(targets, group).where(in_band)
    positioned, _ = with_global_position(
        band, [F.col(group).asc_nulls_first(), v.asc(), F.col(_TIE).asc()], "__rf_pos")
    starts = positioned.groupBy(group).agg(F.min("__rf_pos").alias("__rf_start"))
    offset = F.col("__rf_pos") - F.col("__rf_start")
    middle = (positioned.join(starts, group)
                        .where((offset == F.col("__rf_t1")) | (offset == F.col("__rf_t2"))))
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / F.lit(2.0)).alias(name))


def exact_median(values: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Exact median of a column over the whole frame, and the value count.

    Returns a one-row frame (null median when there are no values).
    """
    spark = values.sparkSession
    one = values.select(F.lit(1).alias("__rf_all"), value)
    n = one.where(F.col(value).isNotNull()).count()
    medians = group_medians(one, "__rf_all", value, "median")
    base = spark.range(1).select(F.lit(1).alias("__rf_all"))
    return base.join(medians, "__rf_all", "left").select("median"), n


def _per_sender_counts(transfers: DataFrame) -> DataFrame:
    return (transfers.where(F.col("customer_id").isNotNull())
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")))


def sender_activity_profile(transfers: DataFrame) -> DataFrame:
    """Senders, median, p90 and maximum transfers per sender, share sending once.

    Quantiles interpolate linearly at ``q x (n - 1)``. ``percentile`` keeps
    one counter per distinct transfer count, and counts have few distinct
    values, so its buffers stay small however many senders there are.
    """
    c = F.col("c")
    return _per_sender_counts(transfers).agg(
        F.count(F.lit(1)).cast("long").alias("n_senders"),
        F.percentile(c, 0.5).cast("double").alias("median_transfers"),
        F.percentile(c, 0.9).cast("double").alias("p90_transfers"),
        F.max(c).cast("long").alias("max_transfers"),
        F.try_divide(F.lit(100.0) * F.count_if(c == 1), F.count(F.lit(1))).alias("pct_single"))


def approx_sender_activity_profile(transfers: DataFrame, accuracy: int = APPROX_ACCURACY
                                   ) -> DataFrame:
    """As :func:`sender_activity_profile`, with sketch-based median and p90."""
    c = F.col("c")
    q = F.percentile_approx(c, [0.5, 0.9], accuracy)
    return _per_sender_counts(transfers).agg(
        F.count(F.lit(1)).cast("long").alias("n_senders"),
        q[0].cast("double").alias("median_transfers"),
        q[1].cast("double").alias("p90_transfers"),
        F.max(c).cast("long").alias("max_transfers"),
        F.try_divide(F.lit(100.0) * F.count_if(c == 1), F.count(F.lit(1))).alias("pct_single"))


def _busiest(transfers: DataFrame, k: int) -> list:
    counts = (transfers.where(F.col("corridor").isNotNull())
                       .groupBy("corridor").agg(F.count(F.lit(1)).alias("n_transfers")))
    return counts.orderBy(F.col("n_transfers").desc(), F.col("corridor").asc()).limit(k).collect()


def _top_frame(transfers: DataFrame, top: list, medians: DataFrame) -> DataFrame:
    spark = transfers.sparkSession
    head = spark.createDataFrame([(r["corridor"], r["n_transfers"]) for r in top],
                                 "corridor string, n_transfers bigint")
    return (head.join(medians, "corridor", "left")
                .select("corridor", "n_transfers", F.col("median").cast("double")
                        .alias("median_send_gbp"))
                .orderBy(F.col("n_transfers").desc(), F.col("corridor").asc()))


def top_corridors(transfers: DataFrame, k: int = TOP_CORRIDORS) -> DataFrame:
    """The ``k`` busiest corridors with the exact median amount sent on each.

    Counting is one aggregate; only the ``k`` winners (a bounded list) come
    back to the driver, and medians are computed for their rows alone.
    """
    top = _busiest(transfers, k)
    names = [r["corridor"] for r in top]
    rows = transfers.where(F.col("corridor").isin(names)).select("corridor", "send_amount_gbp")
    medians = group_medians(rows, "corridor", "send_amount_gbp", "median")
    return _top_frame(transfers, top, medians)


def approx_top_corridors(transfers: DataFrame, k: int = TOP_CORRIDORS,
                         accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`top_corridors`, with sketch-based medians."""
    top = _busiest(transfers, k)
    names = [r["corridor"] for r in top]
    medians = (transfers.where(F.col("corridor").isin(names))
                        .groupBy("corridor")
                        .agg(F.percentile_approx("send_amount_gbp", 0.5, accuracy).alias("median")))
    return _top_frame(transfers, top, medians)


def approx_corridor_senders(staged: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Corridor summary with an approximate distinct sender count (HyperLogLog++)."""
    return (staged.groupBy(*CORRIDOR_KEY)
                  .agg(F.count(F.lit(1)).alias("n_transfers"),
                       F.approx_count_distinct("customer_id", rsd).cast("long")
                       .alias("approx_n_senders"),
                       round_away(money_sum(F.col("send_amount_gbp")), 2).alias("total_volume_gbp")))


def integrity_profile(transfers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Missing corridors and rates, fees below the corridor floor, non-positive amounts."""
    floors = tariffs.select("corridor", F.col("min_fee_gbp").alias("__rf_floor"))
    joined = join_dimension(transfers, floors, "corridor", "left")
    fee, floor = F.col("fee_gbp"), F.col("__rf_floor")
    return joined.agg(
        F.count_if(F.col("corridor").isNull()).cast("long").alias("null_corridor_rows"),
        F.count_if(F.col("fx_mid_rate").isNull()).cast("long").alias("null_fx_rate_rows"),
        F.count_if(fee.isNotNull() & floor.isNotNull() & (fee < floor)).cast("long")
        .alias("fee_below_floor_rows"),
        F.count_if(F.col("send_amount_gbp") <= 0).cast("long").alias("non_positive_amount_rows"))


def median_fee_rate(transfers: DataFrame) -> DataFrame:
    """Median of 100 x fee / amount over rows with both and a non-zero amount."""
    fee, amount = F.col("fee_gbp"), F.col("send_amount_gbp")
    rates = (transfers.where(fee.isNotNull() & amount.isNotNull() & (amount != 0))
                      .select((F.lit(100.0) * fee / amount).alias("r")))
    median, n = exact_median(rates, "r")
    return median.select(F.col("median").cast("double").alias("median_fee_pct"),
                         F.lit(n).cast("long").alias("n_rows"))


def fee_floor_share(transfers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per corridor, the share of transfers charged exactly the fee floor."""
    floors = tariffs.select("corridor", F.col("min_fee_gbp").alias("__rf_floor"))
    joined = join_dimension(transfers.where(F.col("fee_gbp").isNotNull()), floors,
                            "corridor", "inner")
    fee_p, floor_p = to_minor_units(F.col("fee_gbp")), to_minor_units(F.col("__rf_floor"))
    per = joined.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.count_if(fee_p == floor_p).cast("long").alias("n_at_floor"),
        F.count_if(fee_p < floor_p).cast("long").alias("n_below_floor"))
    return per.withColumn("floor_share_pct",
                          F.lit(100.0) * F.col("n_at_floor") / F.col("n_transfers"))


UNPRICED_REASONS = ("no_corridor", "no_tariff", "no_currency", "no_rate")


def unpriced_transfers(transfers: DataFrame, tariffs: DataFrame, fx: DataFrame) -> DataFrame:
    """Transfers lacking a corridor, tariff, currency or mid-rate, by reason.

    Rows are first counted per (corridor, currency, tariff found, rate found),
    a small table, and only then fanned out to one row per reason met.
    """
    known_corridors = tariffs.select("corridor", F.lit(True).alias("__rf_has_tariff")).distinct()
    known_rates = fx.select(F.col("currency").alias("dest_currency"),
                            F.lit(True).alias("__rf_has_rate")).distinct()
    flagged = join_dimension(transfers.select("corridor", "dest_currency"), known_corridors,
                             "corridor", "left")
    flagged = join_dimension(flagged, known_rates, "dest_currency", "left")
    counted = flagged.groupBy("corridor", "dest_currency", "__rf_has_tariff", "__rf_has_rate") \
                     .agg(F.count(F.lit(1)).alias("n"))
    corridor, currency = F.col("corridor"), F.col("dest_currency")
    reasons = F.array(
        F.when(corridor.isNull(), F.lit("no_corridor")),
        F.when(corridor.isNotNull() & F.col("__rf_has_tariff").isNull(), F.lit("no_tariff")),
        F.when(currency.isNull(), F.lit("no_currency")),
        F.when(currency.isNotNull() & F.col("__rf_has_rate").isNull(), F.lit("no_rate")))
    exploded = counted.select(F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
                              "corridor", "dest_currency", "n")
    return exploded.groupBy("reason", "corridor", "dest_currency") \
                   .agg(F.sum("n").cast("long").alias("n_rows"))


def duplicate_transfer_ids(transfers: DataFrame) -> DataFrame:
    """Transfer ids in two or more landed rows: exact repeats against corrections.

    Rows of one id are told apart by 128 bits of hash, so only ids and hashes
    are shuffled, not whole rows.
    """
    # hashing skips nulls, so the null flags are hashed too
    content = [*transfers.columns, *(F.col(name).isNull() for name in transfers.columns)]
    versions = (transfers.where(F.col("transfer_id").isNotNull())
                         .groupBy("transfer_id", F.xxhash64(*content).alias("__rf_h1"),
                                  F.xxhash64(F.lit(1), *content).alias("__rf_h2"))
                         .agg(F.count(F.lit(1)).alias("__rf_copies")))
    per_id = versions.groupBy("transfer_id").agg(
        F.sum("__rf_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_versions"))
    return (per_id.where(F.col("n_rows") >= 2)
                  .withColumn("has_corrections", F.col("n_versions") > 1))


# Reference SQL (DuckDB): activity profile.
SENDER_ACTIVITY_PROFILE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS c FROM transfers WHERE customer_id IS NOT NULL
           GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS n_senders,
       CAST(quantile_cont(c, 0.5) AS DOUBLE) AS median_transfers,
       CAST(quantile_cont(c, 0.9) AS DOUBLE) AS p90_transfers,
       CAST(max(c) AS BIGINT) AS max_transfers,
       100.0 * count(*) FILTER (WHERE c = 1) / nullif(count(*), 0) AS pct_single
FROM c
"""

# Reference SQL: busiest corridors with median amounts (mean of the two middle values).
TOP_CORRIDORS_SQL = """
WITH c AS (SELECT corridor, count(*) AS n_transfers FROM transfers WHERE corridor IS NOT NULL
           GROUP BY corridor ORDER BY n_transfers DESC, corridor ASC LIMIT 8),
v AS (SELECT t.corridor, t.send_amount_gbp AS v,
             row_number() OVER (PARTITION BY t.corridor ORDER BY t.send_amount_gbp) - 1 AS i,
             count(*) OVER (PARTITION BY t.corridor) AS n
      FROM transfers t JOIN c ON t.corridor = c.corridor WHERE t.send_amount_gbp IS NOT NULL),
m AS (SELECT corridor, (min(v) + max(v)) / 2.0 AS median_send_gbp FROM v
      WHERE i = (n - 1) // 2 OR i = n // 2 GROUP BY corridor)
SELECT c.corridor, CAST(c.n_transfers AS BIGINT) AS n_transfers,
       CAST(m.median_send_gbp AS DOUBLE) AS median_send_gbp
FROM c LEFT JOIN m ON c.corridor = m.corridor ORDER BY c.n_transfers DESC, c.corridor ASC
"""

# Reference SQL: integrity counts.
INTEGRITY_PROFILE_SQL = """
SELECT CAST(count(*) FILTER (WHERE t.corridor IS NULL) AS BIGINT) AS null_corridor_rows,
       CAST(count(*) FILTER (WHERE t.fx_mid_rate IS NULL) AS BIGINT) AS null_fx_rate_rows,
       CAST(count(*) FILTER (WHERE t.fee_gbp < d.min_fee_gbp) AS BIGINT) AS fee_below_floor_rows,
       CAST(count(*) FILTER (WHERE t.send_amount_gbp <= 0) AS BIGINT) AS non_positive_amount_rows
FROM transfers t LEFT JOIN tariffs d ON t.corridor = d.corridor
"""

# Reference SQL: median fee rate (mean of the two middle values).
MEDIAN_FEE_RATE_SQL = """
WITH r AS (SELECT 100.0 * fee_gbp / send_amount_gbp AS r FROM transfers
           WHERE fee_gbp IS NOT NULL AND send_amount_gbp IS NOT NULL AND send_amount_gbp <> 0),
o AS (SELECT r, row_number() OVER (ORDER BY r) - 1 AS i, count(*) OVER () AS n FROM r)
SELECT CAST((SELECT (min(r) + max(r)) / 2.0 FROM o WHERE i = (n - 1) // 2 OR i = n // 2) AS DOUBLE)
         AS median_fee_pct,
       CAST((SELECT count(*) FROM r) AS BIGINT) AS n_rows
"""

# Reference SQL: fee floor share per corridor.
FEE_FLOOR_SHARE_SQL = """
SELECT t.corridor, CAST(count(*) AS BIGINT) AS n_transfers,
       CAST(count(*) FILTER (WHERE round(t.fee_gbp * 100) = round(d.min_fee_gbp * 100)) AS BIGINT)
         AS n_at_floor,
       CAST(count(*) FILTER (WHERE round(t.fee_gbp * 100) < round(d.min_fee_gbp * 100)) AS BIGINT)
         AS n_below_floor,
       100.0 * count(*) FILTER (WHERE round(t.fee_gbp * 100) = round(d.min_fee_gbp * 100)) / count(*)
         AS floor_share_pct
FROM transfers t JOIN tariffs d ON t.corridor = d.corridor
WHERE t.fee_gbp IS NOT NULL GROUP BY t.corridor
"""

# Reference SQL: unpriced transfers by reason.
UNPRICED_TRANSFERS_SQL = """
WITH f AS (
  SELECT t.corridor, t.dest_currency,
         t.corridor IS NULL AS no_corridor,
         t.corridor IS NOT NULL AND t.corridor NOT IN (SELECT corridor FROM tariffs
                                                       WHERE corridor IS NOT NULL) AS no_tariff,
         t.dest_currency IS NULL AS no_currency,
         t.dest_currency IS NOT NULL AND t.dest_currency NOT IN (SELECT currency FROM fx_rates
                                                                 WHERE currency IS NOT NULL) AS no_rate
  FROM transfers t)
SELECT 'no_corridor' AS reason, corridor, dest_currency, CAST(count(*) AS BIGINT) AS n_rows
FROM f WHERE no_corridor GROUP BY ALL
UNION ALL SELECT 'no_tariff', corridor, dest_currency, CAST(count(*) AS BIGINT) FROM f WHERE no_tariff GROUP BY ALL
UNION ALL SELECT 'no_currency', corridor, dest_currency, CAST(count(*) AS BIGINT) FROM f WHERE no_currency GROUP BY ALL
UNION ALL SELECT 'no_rate', corridor, dest_currency, CAST(count(*) AS BIGINT) FROM f WHERE no_rate GROUP BY ALL
"""

# Reference SQL: repeated transfer ids.
DUPLICATE_TRANSFER_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM transfers WHERE transfer_id IS NOT NULL GROUP BY ALL)
SELECT transfer_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       count(*) > 1 AS has_corrections
FROM v GROUP BY transfer_id HAVING sum(copies) >= 2
"""
