"""Reports on RFM segments, by hand-worked cases."""

from __future__ import annotations

from datetime import date

import pytest

from remitflow.operators import marts, planning, quality
from remitflow.plans import landed, modelling

RFM = ("customer_id string, monetary_gbp double, frequency long, recency_days long, avg_send_gbp double, r_score long, "
       "f_score long, m_score long, is_high_value_top_decile boolean, rfm_segment string")


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        ("a", 60.0, 1, 3, 60.0, 5, 1, 5, True, "Loyal"), ("b", 30.0, 2, 9, 15.0, 5, 1, 5, True, "Loyal"),
        (None, 30.0, 3, 1, 10.0, 3, 3, 3, True, "Regular"), ("d", None, 1, 90, None, 1, 1, 1, False, "Hibernating")], RFM)


def test_headcount_against_volume(scored):
    found = {r.rfm_segment: tuple(r)[1:] for r in marts.segment_summary(scored).collect()}
    assert found == {"Loyal": (2, 90.0, 50.0, 75.0), "Regular": (1, 30.0, 25.0, 25.0), "Hibernating": (1, None, 25.0, None)}


def test_high_value_senders_come_by_volume_and_mark_single_transfers(scored):
    found = [(r.customer_id, r.is_single_transfer) for r in marts.high_value_senders(scored).collect()]
    assert found == [("a", True), ("b", False), (None, False)]


def test_score_cells(scored):
    found = {tuple(r) for r in marts.rfm_score_grid(scored).collect()}
    assert found == {(5, 1, 5, "Loyal", 2, 90.0), (3, 3, 3, "Regular", 1, 30.0), (1, 1, 1, "Hibernating", 1, None)}


def test_moves_between_segments(spark):
    staged = spark.createDataFrame(
        [("1", "a", date(2024, 1, 5), "EUR", 5.0), ("2", None, date(2024, 8, 5), "EUR", 7.0), ("3", "a", date(2024, 9, 5), "EUR", 1.5)],
        "transfer_id string, customer_id string, transfer_date date, dest_currency string, send_amount_gbp double")
    # alone, a scored 1 throughout; now a is the later and more frequent of two, but the smaller
    assert {tuple(r) for r in planning.segment_migration(staged).collect()} == {
        ("Hibernating", "Hibernating", 1, 1, 1.5), (None, "Hibernating", 1, 1, 7.0)}


def test_totals_that_differ_are_reported(spark, scored):
    staged = lambda amount: spark.createDataFrame([(120.0,), (amount,), (None,)], "send_amount_gbp double")
    assert quality.reconcile_volume(staged(0.0), scored).count() == 0
    assert quality.reconcile_volume(staged(0.02), scored).count() == 1


def test_all_declared_checks_run_on_the_landed_tables(spark, small_dir):
    report = {r.test: r.failures for r in landed.quality_report(spark, small_dir).collect()}
    assert len(report) == 30 and report["assert_monetary_reconciles"] == 0
    assert {r.test: r.failures for r in modelling.build_marts(spark, small_dir).collect()} == report
    assert landed.rfm_accepted_values(spark, small_dir).count() == landed.reconcile_volume(spark, small_dir).count() == 0
