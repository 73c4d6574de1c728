"""How much capital to hold per receiving currency on each coming day.

A day's payouts depend on its weekday and on how near it is to payday. Both effects are taken from the number of
transfers of all currencies together, which steadies them for rare currencies. Free of these effects, the payouts of a
currency's last weeks are comparable; nine in ten of them stay below their 90th percentile, and that amount with the
effects of the coming day is what to hold.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions.calendar import iso_dow
from remitflow.functions.money import money_sum
from remitflow.sources.scratch import materialize

#: Days forecast, and past days that the amounts and the calendar effects rest on.
AHEAD, RECENT, SEASON = 28, 84, 364
COVERED = 0.9


def _payday(day: Column) -> Column:
    """Whether salaries have just been paid: from the 25th to the 2nd."""
    return (F.dayofmonth(day) >= 25) | (F.dayofmonth(day) <= 2)


def day_effects(daily: DataFrame, as_of: date) -> DataFrame:
    """(weekday, payday, effect): transfers on such days against an average day, over up to a year.

    Days without any transfer count as 0. One transfer a day is added, so that no effect is 0.
    """
    spark = daily.sparkSession
    first = F.greatest(daily.agg(F.min("day")).scalar(), F.lit(as_of - timedelta(SEASON - 1)))
    days = spark.range(1).select(F.explode(F.sequence(first, F.lit(as_of))).alias("day"))
    kinds = days.join(daily.groupBy("day").agg(F.sum("n").alias("n")), "day", "left").groupBy(
        iso_dow(F.col("day")).alias("weekday"), _payday(F.col("day")).alias("payday")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("days"))

    def mean(*same: str) -> Column:
        """Transfers a day over all days that have the same weekday or payday; the table has 14 rows at most."""
        group = Window.partitionBy(*same, F.lit(0))
        return F.sum("n").over(group) / F.sum("days").over(group) + 1

    return kinds.select("weekday", "payday", (mean("weekday") * mean("payday") / mean() ** 2).alias("effect"))


def funding_forecast(transfers: DataFrame, as_of: date | None = None) -> DataFrame:
    """(currency, date, amount to hold) for the 28 days after ``as_of``, by default the last 28 days of the table.

    Every currency paid out by ``as_of`` has all 28 dates. Later transfers are never looked at.
    """
    sent = transfers.select("dest_currency", F.to_date("transfer_ts").alias("day"), "recipient_amount").where(
        "dest_currency IS NOT NULL AND recipient_amount IS NOT NULL AND NOT isnan(recipient_amount)")
    if as_of is None:
        latest = transfers.agg(F.max(F.to_date("transfer_ts"))).first()[0]
        as_of = latest - timedelta(AHEAD) if latest else date(1970, 1, 1)
    daily = materialize(sent.where(F.col("day") <= F.lit(as_of)).groupBy("dest_currency", "day").agg(
        F.count(F.lit(1)).alias("n"), money_sum(F.col("recipient_amount")).alias("paid")), "daily-payouts")
    effects = F.broadcast(materialize(day_effects(daily, as_of), "day-effects"))

    def with_effect(rows: DataFrame) -> DataFrame:
        """A kind of day that the past doesn't show counts as average."""
        same = (iso_dow(F.col("day")) == F.col("weekday")) & (_payday(F.col("day")) == F.col("payday"))
        return rows.join(effects, same, "left").withColumn("effect", F.coalesce("effect", F.lit(1.0)))

    def calendar(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(low, high)).alias("day")

    since = F.greatest(F.col("first"), F.lit(as_of - timedelta(RECENT - 1)))
    # a currency that began lately still gets four weeks
    since = F.least(since, F.lit(as_of - timedelta(AHEAD - 1)))
    currencies = daily.groupBy("dest_currency").agg(F.min("day").alias("first"))
    recent = currencies.select("dest_currency", calendar(since, F.lit(as_of))).join(daily, ["dest_currency", "day"], "left")
    levels = with_effect(recent).groupBy("dest_currency").agg(
        F.percentile(F.coalesce("paid", F.lit(0.0)) / F.col("effect"), F.lit(COVERED)).alias("level"))
    coming = levels.select("dest_currency", "level", calendar(F.lit(as_of + timedelta(1)), F.lit(as_of + timedelta(AHEAD))))
    return with_effect(coming).select("dest_currency", F.col("day").alias("payout_date"),
                                      F.greatest(F.lit(0.0), F.round(F.col("level") * F.col("effect"), 2)).alias("funding_amount"))
