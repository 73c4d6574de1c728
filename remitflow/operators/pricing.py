"""Pricing: FX conversion and fees on labelled transfers.

The customer rate is the mid-rate less the corridor's spread. The fee is the
larger of the corridor's floor and its percentage of the amount, and is added
on top of the amount sent. All rounding is half to even on the scaled double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.rounding import round_even
from remitflow.operators.joins import join_dimension

FACT_COLUMNS = (
    "transfer_id", "customer_id", "transfer_ts", "source_country", "dest_country",
    "corridor", "send_currency", "dest_currency", "send_amount_gbp", "fee_gbp",
    "total_cost_gbp", "fx_mid_rate", "fx_spread", "customer_rate", "recipient_amount",
    "fx_margin_gbp", "n_line_items",
)


def fx_dimension(fx_rates: DataFrame) -> DataFrame:
    """The currency dimension, checked: currency must be filled and unique.

    Fails when the input breaks either rule; the as-of label is free text.
    """
    check = fx_rates.agg(
        F.count_if(F.col("currency").isNull()).alias("nulls"),
        (F.count(F.col("currency")) - F.count_distinct("currency")).alias("repeats")).first()
    if check["nulls"] or check["repeats"]:
        raise ValueError(f"fx_rates currency must be filled and unique: "
                         f"{check['nulls']} null, {check['repeats']} repeated")
    return fx_rates.select("currency", F.col("gbp_mid_rate").cast("double"),
                           F.col("as_of").cast("string"))


def attach_tariff(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Fee rate, fee floor and spread of each transfer's corridor; misses give null."""
    return join_dimension(df, tariffs.select("corridor", "fee_pct", "min_fee_gbp", "fx_spread"),
                          "corridor", "left")


def attach_mid_rate(df: DataFrame, fx: DataFrame) -> DataFrame:
    """Static mid-rate of the receiving currency as ``fx_mid_rate``; a miss gives null."""
    rates = fx.select(F.col("currency").alias("dest_currency"),
                      F.col("gbp_mid_rate").alias("fx_mid_rate"))
    return join_dimension(df, rates, "dest_currency", "left")


def convert_fx(df: DataFrame) -> DataFrame:
    """Customer rate (mid less spread, 6 dp), payout and FX margin (2 dp).

    The payout uses the rounded customer rate.
    """
    amount, spread = F.col("send_amount_gbp"), F.col("fx_spread")
    with_rate = df.withColumn(
        "customer_rate", round_even(F.col("fx_mid_rate") * (F.lit(1.0) - spread), 6))
    return with_rate.withColumns({
        "recipient_amount": round_even(amount * F.col("customer_rate"), 2),
        "fx_margin_gbp": round_even(amount * spread, 2),
    })


def apply_fees(df: DataFrame) -> DataFrame:
    """Fee = larger of floor and rate x amount (2 dp), added on top of the amount.

    The fee is null when the floor, the rate or the amount is missing.
    """
    amount, floor_fee, pct = F.col("send_amount_gbp"), F.col("min_fee_gbp"), F.col("fee_pct")
    fee = F.when(floor_fee.isNull() | pct.isNull() | amount.isNull(), F.lit(None).cast("double")) \
           .otherwise(F.greatest(floor_fee, pct * amount))
    with_fee = df.withColumn("fee_gbp", round_even(fee, 2))
    return with_fee.withColumn("total_cost_gbp", round_even(amount + F.col("fee_gbp"), 2))


def apply_fx_and_fees(labelled: DataFrame, tariffs: DataFrame, fx: DataFrame) -> DataFrame:
    """Attach tariff and mid-rate, then compute rate, fee, cost, payout and margin."""
    return apply_fees(convert_fx(attach_mid_rate(attach_tariff(labelled, tariffs), fx)))


def select_fact(priced: DataFrame) -> DataFrame:
    """The 17 fact columns in their published order."""
    return priced.select(*FACT_COLUMNS)


def price_transfers(labelled: DataFrame, tariffs: DataFrame, fx: DataFrame) -> DataFrame:
    """Priced transfer fact: labelled transfers with tariff and FX applied."""
    return select_fact(apply_fx_and_fees(labelled, tariffs, fx))


PRICE_COLUMNS = ("fee_gbp", "total_cost_gbp", "fx_mid_rate", "fx_spread", "customer_rate",
                 "recipient_amount", "fx_margin_gbp")
#: Stored and expected prices that differ by no more than this agree.
PRICE_TOLERANCE = 0.0000005


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in any double column read as null."""
    return df.withColumns({name: F.nanvl(name, F.lit(None).cast("double"))
                           for name, kind in df.dtypes if kind == "double"})


def pricing_audit(transfers: DataFrame, tariffs: DataFrame, fx: DataFrame) -> DataFrame:
    """Stored prices that disagree with the published tariffs and rates, one row per price.

    Every transfer is priced anew from its amount, corridor and receiving
    currency alone. A price that only one side has disagrees too; NaN counts
    as null. Rows of repeated transfers are each reported.
    """
    landed = nan_as_null(transfers).select(
        "transfer_id", "corridor", "dest_currency", "send_amount_gbp",
        F.struct(*PRICE_COLUMNS).alias("__rf_stored"))
    priced = apply_fx_and_fees(landed, nan_as_null(tariffs), nan_as_null(fx))

    def disagreement(name: str) -> Column:
        stored, expected = F.col(f"__rf_stored.{name}"), F.col(name)
        agrees = F.coalesce(F.abs(stored - expected) <= PRICE_TOLERANCE, stored.isNull() & expected.isNull())
        return F.when(~agrees, F.struct(F.lit(name).alias("column_name"), stored.alias("stored_value"),
                                        expected.alias("expected_value")))

    found = F.filter(F.array(*map(disagreement, PRICE_COLUMNS)), lambda price: price.isNotNull())
    return priced.select("transfer_id", "corridor", F.inline(found))


def reprice_at_daily_rates(transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transfer at the latest mid-rate published by its day, with its own spread.

    ``rates`` has one row per ``currency`` and ``rate_date`` with ``mid_rate``. The
    latest rate is looked up once per currency and date, not per transfer; a
    transfer older than all rates of its currency has null rates.
    """
    day = F.to_date(F.col("transfer_ts").cast("timestamp_ntz"))
    wanted = transfers.select("dest_currency", day.alias("day")).where("dest_currency IS NOT NULL").distinct()
    published = rates.select(F.col("currency").alias("dest_currency"), F.col("rate_date").alias("day"),
                             F.struct("rate_date", "mid_rate").alias("rate"))
    so_far = Window.partitionBy("dest_currency").orderBy("day")
    latest = wanted.join(published, ["dest_currency", "day"], "full").select(
        "dest_currency", "day", F.last("rate", ignorenulls=True).over(so_far).alias("rate"))
    rated = join_dimension(transfers.withColumn("day", day), latest, ["dest_currency", "day"])
    return convert_fx(rated.withColumn("fx_mid_rate", F.col("rate.mid_rate"))).select(
        "transfer_id", "transfer_ts", "dest_currency", "send_amount_gbp", "rate.rate_date",
        F.col("fx_mid_rate").alias("daily_mid_rate"), "customer_rate", "recipient_amount")


def _tariffs_sql():
    from remitflow.operators.corridors import ASSIGN_CORRIDORS_SQL, CORRIDOR_TARIFFS_SQL
    return ASSIGN_CORRIDORS_SQL, CORRIDOR_TARIFFS_SQL


# Reference SQL (DuckDB): the currency dimension.
FX_DIMENSION_SQL = """
SELECT CAST(currency AS VARCHAR) AS currency, CAST(gbp_mid_rate AS DOUBLE) AS gbp_mid_rate,
       CAST(as_of AS VARCHAR) AS as_of FROM fx_rates
"""

# Reference SQL: the priced fact from raw lines.
PRICE_TRANSFERS_SQL = """
WITH l AS ({labelled}), d AS ({tariffs}),
p AS (
  SELECT l.*, d.fee_pct, d.min_fee_gbp, d.fx_spread, f.gbp_mid_rate AS fx_mid_rate
  FROM l LEFT JOIN d ON l.corridor = d.corridor
  LEFT JOIN fx_rates f ON l.dest_currency = f.currency),
q AS (
  SELECT *, round_even(fx_mid_rate * (1 - fx_spread) * 1000000, 0) / 1000000 AS customer_rate,
         round_even(CASE WHEN min_fee_gbp IS NULL OR fee_pct IS NULL OR send_amount_gbp IS NULL THEN NULL
                         ELSE greatest(min_fee_gbp, fee_pct * send_amount_gbp) END * 100, 0) / 100 AS fee_gbp
  FROM p)
SELECT transfer_id, customer_id, transfer_ts, source_country, dest_country, corridor, send_currency,
       dest_currency, send_amount_gbp, fee_gbp,
       round_even((send_amount_gbp + fee_gbp) * 100, 0) / 100 AS total_cost_gbp,
       fx_mid_rate, fx_spread, customer_rate,
       round_even(send_amount_gbp * customer_rate * 100, 0) / 100 AS recipient_amount,
       round_even(send_amount_gbp * fx_spread * 100, 0) / 100 AS fx_margin_gbp,
       n_line_items
FROM q
""".format(labelled=_tariffs_sql()[0], tariffs=_tariffs_sql()[1])
