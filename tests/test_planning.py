"""Hand-worked cases for the planning reports and for pricing at daily rates. All transfers are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from remitflow.operators import planning, pricing

STAGED = ("transfer_id string, customer_id string, transfer_date date, dest_currency string, send_amount_gbp double")


def test_days_without_transfers_do_not_lower_the_pattern(spark):
    staged = spark.createDataFrame([("1", "a", date(2024, 1, 31), "EUR", 10.0), ("2", "a", date(2024, 1, 31), "EUR", 20.0),
                                    ("3", "b", date(2024, 2, 2), "EUR", 6.0)], STAGED)
    found = {(r.calendar, r.position): tuple(r)[2:] for r in planning.adjusted_seasonality(staged).collect()}
    assert found["day_of_month", 31] == (1, 1, 2.0, 30.0, pytest.approx(4 / 3))
    assert found["day_of_month", 1] == found["weekday", 4] == (1, 0, None, None, None)
    assert found["weekday", 5] == (1, 1, 1.0, 6.0, pytest.approx(2 / 3)) and len(found) == 6
    assert planning.adjusted_seasonality(staged.limit(0)).count() == 0


def test_earliest_of_equal_funding_peaks(spark):
    paid = lambda day, payout, sent: (datetime(2024, 1, day, 23), "EUR", payout, sent)
    transfers = spark.createDataFrame([paid(1, 10.0, 8.0), paid(7, 5.0, None), paid(8, 10.0, 9.0), paid(8, None, 1.0)],
                                      "transfer_ts timestamp_ntz, dest_currency string, recipient_amount double, "
                                      "send_amount_gbp double")
    assert [tuple(r) for r in planning.currency_funding_peaks(transfers).collect()] == [
        ("EUR", 15.0, date(2024, 1, 7), 8.0, 7 * 25 / 8)]


def test_a_correction_moves_a_transfer_to_another_month(spark):
    landed = spark.createDataFrame([("a", datetime(2024, 1, 5), 100.0, 1), ("b", datetime(2024, 1, 6), 50.0, 2),
                                    ("a", datetime(2024, 2, 1), 80.0, 3)],
                                   "transfer_id string, transfer_ts timestamp_ntz, send_amount_gbp double, place int")
    assert sorted(map(tuple, planning.restated_volume(landed, "place").collect())) == [
        (date(2024, 1, 1), 2, 1, 150.0, 50.0, 100.0), (date(2024, 2, 1), 1, 1, 80.0, 80.0, 0.0)]


def test_new_senders_have_no_earlier_segment(spark):
    staged = spark.createDataFrame([("1", "a", date(2024, 1, 1), "EUR", 10.0), ("2", None, date(2024, 1, 2), "EUR", 5.0),
                                    ("3", None, date(2024, 8, 1), "EUR", 7.0), ("4", "b", date(2024, 8, 1), "EUR", 3.0)], STAGED)
    moves = planning.segment_migration(staged).collect()
    assert sum(r.n_customers for r in moves) == 3 and sum(r.later_volume_gbp for r in moves) == 10.0
    assert [(r.n_customers, r.n_returned, r.later_volume_gbp) for r in moves if r.segment_then is None] == [(1, 1, 3.0)]


def test_weekend_transfers_take_the_last_published_rate(spark):
    rates = spark.createDataFrame([("EUR", date(2024, 1, 5), 2.0), ("EUR", date(2024, 1, 9), 3.0)],
                                  "currency string, rate_date date, mid_rate double")
    transfers = spark.createDataFrame(
        [(str(day), datetime(2024, 1, day, 12), currency, 10.0, 0.5) for day, currency in
         [(4, "EUR"), (6, "EUR"), (6, "EUR"), (9, "EUR"), (10, None)]],
        "transfer_id string, transfer_ts timestamp_ntz, dest_currency string, send_amount_gbp double, fx_spread double")
    found = sorted((int(r.transfer_id), r.rate_date, r.customer_rate, r.recipient_amount)
                   for r in pricing.reprice_at_daily_rates(transfers, rates).collect())
    friday = (6, date(2024, 1, 5), 1.0, 10.0)
    assert found == [(4, None, None, None), friday, friday, (9, date(2024, 1, 9), 1.5, 15.0), (10, None, None, None)]
