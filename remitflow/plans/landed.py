"""Reports over the landed transfer fact and its dimensions.

Each function takes a session and the folder holding the tables, reads what
it needs and returns the report as a lazy DataFrame. The operators they call
live in :mod:`remitflow.operators`; these functions only wire inputs to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import (
    active_senders, concentration, customers, funding, history, intervals, level_shifts, marts, milestones, planning,
    pricing, profiling, quality, return_odds, weight_fitting)
from remitflow.operators import sender_groups as similar_senders
from remitflow.session import published_path
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table, read_transfers, table_path
from remitflow.sources.warehouse import publish_table


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.stage_transfers(read_transfers(spark, base_dir))


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_metrics(_staged(spark, base_dir))


def _rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_rfm(_metrics(spark, base_dir))


def stage_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine-column staging relation of the landed fact."""
    return _staged(spark, base_dir)


def customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sender recency, frequency and monetary metrics."""
    return _metrics(spark, base_dir)


def customer_metrics_as_of(spark: SparkSession, base_dir: str,
                           as_of: str = "2024-06-30") -> DataFrame:
    """Per-sender metrics as they stood on ``as_of``."""
    return customers.customer_metrics_as_of(_staged(spark, base_dir), as_of)


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores, top-decile flag and segment per sender."""
    return _rfm(spark, base_dir)


def value_percent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent rank of senders by volume."""
    return customers.value_percent_rank(_metrics(spark, base_dir))


def volume_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of volume sent by the top 1%, 5% and 10% of senders."""
    return concentration.volume_concentration(_metrics(spark, base_dir))


def concentration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of volume held by the top p percent of senders, p = 1..100."""
    return concentration.concentration_curve(_metrics(spark, base_dir))


def top_fraction_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of volume of the largest tenth of senders, by count."""
    return concentration.top_fraction_share(_staged(spark, base_dir))


def corridor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers, senders and volume per corridor."""
    return marts.corridor_summary(_staged(spark, base_dir))


def seasonality_day_of_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers and volume by day of month."""
    return marts.seasonality_day_of_month(_staged(spark, base_dir))


def seasonality_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers and volume by ISO weekday."""
    return marts.seasonality_weekday(_staged(spark, base_dir))


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers, senders and volume per calendar month."""
    return marts.monthly_volume(_staged(spark, base_dir))


def corridor_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily transfers and volume per corridor."""
    return marts.corridor_daily_volume(_staged(spark, base_dir))


def currency_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand per receiving currency."""
    return marts.currency_demand(read_transfers(spark, base_dir))


def corridor_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee and FX-margin revenue per corridor."""
    return marts.corridor_revenue(read_transfers(spark, base_dir))


def sender_main_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most used receiving currency per sender."""
    return marts.sender_main_currency(read_transfers(spark, base_dir))


def senders_multiple_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders using two or more corridors."""
    return marts.senders_multiple_corridors(read_transfers(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount against volume per RFM segment."""
    return marts.segment_summary(_rfm(spark, base_dir))


def high_value_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-decile senders by volume."""
    return marts.high_value_senders(_rfm(spark, base_dir))


def rfm_score_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders and volume per RFM score cell."""
    return marts.rfm_score_grid(_rfm(spark, base_dir))


def customers_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender distribution over volume bands."""
    return marts.customers_by_volume(_metrics(spark, base_dir))


def read_dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed dimension table (``tariffs`` or ``fx_rates``)."""
    return read_table(spark, base_dir, name)


def sender_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers per sender: count, median, p90, maximum, share sending once."""
    return profiling.sender_activity_profile(read_transfers(spark, base_dir))


def approx_sender_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity profile with sketch-based quantiles."""
    return profiling.approx_sender_activity_profile(read_transfers(spark, base_dir))


def top_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight busiest corridors with exact median amounts."""
    return profiling.top_corridors(read_transfers(spark, base_dir))


def approx_top_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight busiest corridors with sketch-based median amounts."""
    return profiling.approx_top_corridors(read_transfers(spark, base_dir))


def approx_corridor_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corridor summary with an approximate distinct sender count."""
    return profiling.approx_corridor_senders(_staged(spark, base_dir))


def integrity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrity counts on landed transfers."""
    return profiling.integrity_profile(read_transfers(spark, base_dir),
                                       read_table(spark, base_dir, "tariffs"))


def median_fee_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median fee as a percent of the amount sent."""
    return profiling.median_fee_rate(read_transfers(spark, base_dir))


def fee_floor_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of transfers charged the corridor's fee floor."""
    return profiling.fee_floor_share(read_transfers(spark, base_dir),
                                     read_table(spark, base_dir, "tariffs"))


def unpriced_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers lacking a corridor, tariff, currency or rate, by reason."""
    return profiling.unpriced_transfers(read_transfers(spark, base_dir),
                                        read_table(spark, base_dir, "tariffs"),
                                        read_table(spark, base_dir, "fx_rates"))


def pricing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices that disagree with the published tariffs and rates."""
    return pricing.pricing_audit(read_transfers(spark, base_dir),
                                 read_table(spark, base_dir, "tariffs"),
                                 read_table(spark, base_dir, "fx_rates"))


def duplicate_transfer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer ids landed more than once."""
    return profiling.duplicate_transfer_ids(read_transfers(spark, base_dir))


def _marts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The marts the data tests read, each written once.

    Every mart feeds several tests (a rule pass, a uniqueness grouping, the
    reconciliation), so each is written to the shared folder first instead of
    being recomputed from the fact for every test.
    """
    staged = _staged(spark, base_dir)
    metrics = materialize(customers.customer_metrics(staged), "customer_metrics")
    built = {
        "rfm": customers.customer_rfm(metrics),
        "concentration": concentration.volume_concentration(metrics),
        "corridor_summary": marts.corridor_summary(staged),
        "day_of_month": marts.seasonality_day_of_month(staged),
        "weekday": marts.seasonality_weekday(staged),
    }
    written = {name: materialize(df, name) for name, df in built.items()}
    return {"staged": staged, **written}


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure count of each of the 30 declared data tests."""
    m = _marts(spark, base_dir)
    return quality.quality_report(
        read_transfers(spark, base_dir), read_table(spark, base_dir, "tariffs"),
        read_table(spark, base_dir, "fx_rates"), m["staged"], m["rfm"], m["concentration"],
        m["corridor_summary"], m["day_of_month"], m["weekday"])


def transfers_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the four required fact columns."""
    return quality.transfers_not_null(read_transfers(spark, base_dir))


def dimension_key_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null and unique checks on the dimension keys."""
    return quality.dimension_key_checks(read_table(spark, base_dir, "tariffs"),
                                        read_table(spark, base_dir, "fx_rates"))


def rfm_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and segments outside their accepted values."""
    return quality.rfm_accepted_values(_rfm(spark, base_dir))


def mart_range_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing rows of the eight declared range rules."""
    m = _marts(spark, base_dir)
    return quality.mart_range_checks(m["rfm"], m["concentration"], m["corridor_summary"],
                                     m["day_of_month"], m["weekday"])


def reconcile_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged total against the customer mart total."""
    staged = _staged(spark, base_dir)
    return quality.reconcile_volume(staged, customers.customer_rfm(customers.customer_metrics(staged)))


def corridor_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each corridor's volume held by its top senders."""
    return concentration.corridor_concentration(_staged(spark, base_dir))


def sender_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohorts of senders and how many send again."""
    return marts.sender_cohort_retention(_staged(spark, base_dir))


def fx_margin_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """FX margin and effective spread per receiving currency and month."""
    return marts.fx_margin_by_currency(read_transfers(spark, base_dir))


def adjusted_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payday and workweek patterns per active day."""
    return planning.adjusted_seasonality(_staged(spark, base_dir))


def currency_funding_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest seven-day payout per receiving currency, against the average."""
    return planning.currency_funding_peaks(read_transfers(spark, base_dir))


def restated_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volume before and after corrections; rows stored later correct earlier ones."""
    stored = spark.read.parquet(table_path(base_dir, "transfers")).select(
        "transfer_id", "transfer_ts", "send_amount_gbp",
        F.struct("_metadata.file_path", "_metadata.row_index").alias("stored_at"))
    return planning.restated_volume(stored, "stored_at")


def segment_migration(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """How senders moved between RFM segments since ``as_of``."""
    return planning.segment_migration(_staged(spark, base_dir), as_of)


def segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end history of every sender's RFM segment, published as table ``segment_history``."""
    return publish_table(history.segment_history(_staged(spark, base_dir)), "segment_history",
                         published_path(spark, "segment_history"))


def sender_volume_milestones(spark: SparkSession, base_dir: str,
                             thresholds: Sequence[float] = milestones.THRESHOLDS_GBP) -> DataFrame:
    """When each sender's running total first reached each threshold."""
    return milestones.volume_milestones(read_transfers(spark, base_dir), thresholds)


def active_senders_by_range(spark: SparkSession, base_dir: str, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Approximate distinct senders per corridor and range of dates, from the published daily summaries.

    Without ``ranges``, every run of whole calendar months in the table is answered.
    """
    daily = publish_table(active_senders.daily_senders(_staged(spark, base_dir)), "corridor_daily_senders",
                          published_path(spark, "corridor_daily_senders"))
    first, last = daily.agg(F.min("transfer_date"), F.max("transfer_date")).first()
    return active_senders.active_senders(daily, ranges or (active_senders.month_ranges(first, last) if first else []))


def concentration_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% intervals for the share of volume sent by the top 1%, 5% and 10% of senders."""
    return intervals.concentration_intervals(_staged(spark, base_dir))


def corridor_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each corridor's weekly volume moved to a new level."""
    return level_shifts.level_shifts(_staged(spark, base_dir))


def fitted_dest_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination weights that reproduce the landed transfers per source and destination."""
    return weight_fitting.fitted_dest_weights(read_transfers(spark, base_dir), read_table(spark, base_dir, "dest_weights"))


def payout_funding_forecast(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Capital to hold per receiving currency on each of the 28 days after ``as_of``."""
    return funding.funding_forecast(read_transfers(spark, base_dir), as_of)


def sender_return_odds(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Probability that each sender sends again within 90 days after ``as_of``."""
    return return_odds.return_odds(_staged(spark, base_dir), as_of)


def sender_groups(spark: SparkSession, base_dir: str, k: int = similar_senders.GROUPS) -> DataFrame:
    """Senders in groups of similar recency, frequency and volume."""
    return similar_senders.sender_groups(_metrics(spark, base_dir), k)
