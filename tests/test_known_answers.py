"""Small hand-worked cases: cleaning, roll-up, pricing, scores, shares and checks."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from remitflow.operators import (
    concentration, corridors, ingest, pricing, profiling, quality)

LINE_SCHEMA = ("invoice string, stock_code string, description string, quantity long, "
               "invoice_date string, price double, customer_id string, country string")

# Made-up invoice lines covering each cleaning rule once.
DIRTY_LINES = [
    ("1001", "A", "x", 2, "2024-01-05 09:00:00", 5.00, "7.0", "North"),
    ("1001", "B", "y", 3, "2024-01-05 08:59:00", 1.25, "7.0", "North"),
    ("1002", "C", "z", 1, "2024-01-07 23:59:00", 200.00, "7", "South"),
    ("C1003", "D", None, 1, "2024-01-08 10:00:00", 9.00, "8", "North"),
    ("c1004", "D", None, 1, "2024-01-08 10:00:00", 9.00, "8", "North"),
    ("1005", "E", None, 0, "2024-01-09 10:00:00", 4.00, "8", "North"),
    ("1006", "E", None, 1, "2024-01-09 10:00:00", -4.00, "8", "North"),
    ("1007", "E", None, 1, "2024-01-09 10:00:00", 4.00, None, "North"),
    ("1008", "E", None, 1, "junk", 4.00, "8", "North"),
    ("1009", "F", None, 1, "2024-01-31 12:00:00", 0.004, "8", "North"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY_LINES, LINE_SCHEMA)


def test_cleaning_rules_and_audit(dirty):
    kept = ingest.clean_lines(dirty)
    assert kept.count() == 4
    reasons = {r.invoice: r.reason for r in ingest.line_rejections(dirty).collect()}
    assert reasons == {"C1003": "cancelled", "c1004": "cancelled", "1005": "bad_quantity",
                       "1006": "bad_price", "1007": "no_customer", "1008": "bad_date"}
    audit = ingest.cleaning_audit(dirty).first()
    assert (audit.lines_in, audit.lines_kept, audit.lines_dropped) == (10, 4, 6)
    outcomes = {r.outcome: r.n_lines for r in ingest.line_outcomes(dirty).collect()}
    assert outcomes == {"kept": 4, "no_customer": 1, "cancelled": 2, "bad_quantity": 1,
                        "bad_price": 1, "bad_date": 1}


def test_empty_audit_is_zeros(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert tuple(ingest.cleaning_audit(empty).first()) == (0, 0, 0)


def test_country_changes(dirty):
    for changes in (ingest.lines_country_changes(ingest.clean_lines(dirty)).collect(),
                    ingest.country_changes_from_lines(dirty).collect()):
        assert [(r.customer_id, r.n_countries, r.n_transfers, r.first_country) for r in changes] == \
            [("7", 2, 2, "North")]


def test_missing_columns_stop_the_job(spark):
    df = spark.createDataFrame([("1", 2.0)], "InvoiceNo string, UnitPrice double")
    with pytest.raises(ValueError, match=r"\['country', 'customer_id', 'invoice_date', 'quantity'\]"):
        ingest.require_columns(df, "extract")


def test_pricing_known_answers(spark):
    labelled = spark.createDataFrame(
        [("t1", 10.0), ("t2", 200.0), ("t3", 1000.0)], "transfer_id string, send_amount_gbp double"
    ).select("transfer_id", F.lit("c").alias("customer_id"), F.lit(None).cast("timestamp_ntz")
             .alias("transfer_ts"), F.lit("United Kingdom").alias("source_country"),
             F.lit("Nigeria").alias("dest_country"), F.lit("United Kingdom -> Nigeria").alias("corridor"),
             F.lit("GBP").alias("send_currency"), F.lit("NGN").alias("dest_currency"),
             "send_amount_gbp", F.lit(1).cast("long").alias("n_line_items"))
    tariffs = spark.createDataFrame([("United Kingdom -> Nigeria", 0.0095, 0.81, 0.0051)],
                                    "corridor string, fee_pct double, min_fee_gbp double, fx_spread double")
    fx = spark.createDataFrame([("NGN", 1150.0, "static, illustrative")],
                               "currency string, gbp_mid_rate double, as_of string")
    rows = {r.transfer_id: r for r in pricing.price_transfers(labelled, tariffs, fx).collect()}
    assert rows["t1"].customer_rate == 1144.135
    got = [(rows[t].fee_gbp, rows[t].total_cost_gbp, rows[t].recipient_amount, rows[t].fx_margin_gbp)
           for t in ("t1", "t2", "t3")]
    assert got == [(0.81, 10.81, 11441.35, 0.05), (1.9, 201.9, 228827.0, 1.02),
                   (9.5, 1009.5, 1144135.0, 5.1)]


def test_fx_dimension_rejects_repeated_currency(spark):
    fx = spark.createDataFrame([("EUR", 1.1, "a"), ("EUR", 1.2, "b")],
                               "currency string, gbp_mid_rate double, as_of string")
    with pytest.raises(ValueError):
        pricing.fx_dimension(fx)


def _metrics(spark, values):
    rows = [(str(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "customer_id string, monetary_gbp double")


def test_concentration_with_ties(spark):
    m = _metrics(spark, [100.0, 100.0, 50.0, 30.0, 20.0])
    row = concentration.volume_concentration(m).first()
    assert row.n_customers == 5 and row.total_volume_gbp == 300.0
    assert (row.top_1pct_volume_share, row.top_5pct_volume_share, row.top_10pct_volume_share) == \
        (66.7, 66.7, 66.7)
    curve = concentration.concentration_curve(m).collect()
    assert len(curve) == 100 and curve[0].volume_share_pct == 66.7
    shares = [r.volume_share_pct for r in curve]
    assert shares == sorted(shares)


def test_single_sender_and_empty_input(spark):
    one = concentration.volume_concentration(_metrics(spark, [42.0])).first()
    assert (one.top_1pct_volume_share, one.top_10pct_volume_share) == (100.0, 100.0)
    assert concentration.volume_concentration(_metrics(spark, [])).count() == 0
    assert concentration.concentration_curve(_metrics(spark, [])).count() == 0


def test_top_fraction_share_counts_whole_senders(spark):
    staged = spark.createDataFrame(
        [(str(i), v) for i, v in enumerate([100.0, 100.0, 50.0, 30.0, 20.0])],
        "customer_id string, send_amount_gbp double")
    row = concentration.top_fraction_share(staged).first()
    assert (row.n_senders, row.n_top) == (5, 1)
    assert round(row.top_share_pct, 1) == 33.3


def test_quality_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1,), (1,), (6,), (None,), (None,)], "v long")
    assert quality.check_not_null(df, "v").count() == 2
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [(1, 2)]
    assert [r.v for r in quality.check_accepted_values(df, "v", [1, 2, 3, 4, 5]).collect()] == [6]
    assert [r.v for r in quality.check_range(df, "v", 1, 5).collect()] == [6]
    staged = spark.createDataFrame([(100.0,)], "send_amount_gbp double")
    assert quality.check_reconciles(staged, spark.createDataFrame([(100.02,)], "monetary_gbp double")).count() == 1
    assert quality.check_reconciles(staged, spark.createDataFrame([(100.0,)], "monetary_gbp double")).count() == 0
    counts = {r.test: r.failures for r in quality.failure_counts(df, [
        quality.not_null("t", "v"), quality.unique("t", "v"),
        quality.accepted_values("t", "v", [1, 2, 3, 4, 5]), quality.accepted_range("t", "v", 1, 5)]).collect()}
    assert counts == {"t.v.not_null": 2, "t.v.unique": 1, "t.v.accepted_values": 1,
                      "t.v.accepted_range": 1}


def test_destination_intervals_tile_unit_interval(spark):
    weights = spark.createDataFrame(
        [("NATION_0", "India", 5.0), ("NATION_0", "Poland", 3.0), ("NATION_0", "Kenya", 2.0),
         (None, "India", 4.0), (None, "Kenya", 3.0), (None, "USA", 2.0), (None, "Poland", 1.0)],
        "source_country string, dest_country string, weight double")
    rows = corridors.destination_intervals(weights).collect()
    for src in ("NATION_0", None):
        group = sorted((r for r in rows if r.source_country == src), key=lambda r: r.dest_country)
        assert group[0].lo == 0.0 and group[-1].hi == 1.0
        assert all(a.hi == b.lo for a, b in zip(group, group[1:]))
    origins = spark.createDataFrame([("1", "NATION_0"), ("2", "Elsewhere"), ("3", None)],
                                    "customer_id string, origin_country string")
    assigned = {r.customer_id: r.dest_country
                for r in corridors.assign_destinations(origins, weights).collect()}
    assert assigned["1"] in {"India", "Poland", "Kenya"}
    assert assigned["2"] in {"India", "Kenya", "USA", "Poland"} and assigned["3"] is not None


def test_quality_report_flags_each_planted_fault(spark):
    from remitflow.operators.quality import quality_report

    # made-up relations, each with one planted fault
    transfers = spark.createDataFrame(
        [("t1", "1", 10.0, "A -> B"), ("t2", "2", 5.0, None)],
        "transfer_id string, customer_id string, send_amount_gbp double, corridor string")
    tariffs = spark.createDataFrame([("A -> B",), ("A -> B",)], "corridor string")
    fx = spark.createDataFrame([("EUR",), (None,)], "currency string")
    staged = spark.createDataFrame([(10.0,), (5.0,)], "send_amount_gbp double")
    rfm = spark.createDataFrame(
        [("1", 1, 2, 6, "Loyal", "EUR", 10.0), ("2", 3, 3, 3, "Sleepy", None, -1.0)],
        "customer_id string, r_score long, f_score long, m_score long, rfm_segment string, "
        "top_currency string, monetary_gbp double")
    conc = spark.createDataFrame([(150.0, 50.0, 50.0)],
                                 "top_1pct_volume_share double, top_5pct_volume_share double, "
                                 "top_10pct_volume_share double")
    corr = spark.createDataFrame([("A -> B", 0, 1.0), ("A -> B", 2, 3.0)],
                                 "corridor string, n_transfers long, total_volume_gbp double")
    dom = spark.createDataFrame([(32,)], "day_of_month long")
    wd = spark.createDataFrame([(8, "8-Someday")], "iso_dow long, day_name string")
    report = {r.test: (r.failures, r.passed) for r in quality_report(
        transfers, tariffs, fx, staged, rfm, conc, corr, dom, wd).collect()}
    assert len(report) == 30
    failing = {t for t, (f, ok) in report.items() if not ok}
    assert failing == {
        "fct_transfers.corridor.not_null", "dim_corridor.corridor.unique", "dim_fx.currency.not_null",
        "dim_customer_rfm.m_score.accepted_values", "dim_customer_rfm.rfm_segment.accepted_values",
        "dim_customer_rfm.top_currency.not_null", "dim_customer_rfm.monetary_gbp.accepted_range",
        "fct_volume_concentration.top_1pct_volume_share.accepted_range",
        "fct_corridor_summary.corridor.unique", "fct_corridor_summary.n_transfers.accepted_range",
        "fct_seasonality_day_of_month.day_of_month.accepted_range",
        "fct_seasonality_weekday.iso_dow.accepted_range", "assert_monetary_reconciles"}
    assert report["assert_monetary_reconciles"] == (1, False)


def test_one_pass_roll_up_equals_clean_then_roll_up(dirty):
    from remitflow.sources.warehouse import multiset_equal

    two_step = ingest.lines_to_transfers(ingest.clean_lines(dirty))
    assert multiset_equal(ingest.transfers_from_lines(dirty), two_step)
    assert multiset_equal(ingest.lines_to_transfers_one_pass(ingest.clean_lines(dirty)), two_step)


def test_destination_draws_follow_the_weights_and_ignore_other_senders(spark):
    from collections import Counter

    weights = spark.createDataFrame(
        [("North", "India", 5.0), ("North", "Poland", 3.0), ("North", "Kenya", 2.0),
         (None, "USA", 1.0)], "source_country string, dest_country string, weight double")
    # made-up sender ids
    origins = spark.range(20_000).selectExpr("cast(id + 100000 as string) AS customer_id",
                                             "'North' AS origin_country")
    assigned = corridors.assign_destinations(origins, weights)
    shares = Counter(r.dest_country for r in assigned.collect())
    assert abs(shares["India"] / 20_000 - 0.5) < 0.02
    assert abs(shares["Poland"] / 20_000 - 0.3) < 0.02
    assert abs(shares["Kenya"] / 20_000 - 0.2) < 0.02
    few = {r.customer_id: r.dest_country
           for r in corridors.assign_destinations(origins.limit(50), weights).collect()}
    many = {r.customer_id: r.dest_country for r in assigned.collect()}
    assert all(many[c] == d for c, d in few.items())


def test_accepted_values_counts_each_failing_value_and_lets_nulls_pass(spark):
    rfm = spark.createDataFrame(
        [(1, 5, 3, "Loyal"), (0, 6, 3, "Whale"), (0, 2, None, None)],
        "r_score int, f_score int, m_score int, rfm_segment string")
    found = {tuple(r) for r in quality.rfm_accepted_values(rfm).collect()}
    assert found == {("r_score", "0", 2), ("f_score", "6", 1), ("rfm_segment", "Whale", 1)}


def test_repeated_ids_tell_a_moved_null_from_an_exact_repeat(spark):
    rows = spark.createDataFrame(
        [("1", "a", None), ("1", None, "a"), ("2", "a", None), ("2", "a", None), ("3", "a", "b"), (None, "a", "b")],
        "transfer_id string, source_country string, dest_country string")
    found = {tuple(r) for r in profiling.duplicate_transfer_ids(rows).collect()}
    assert found == {("1", 2, 2, True), ("2", 2, 1, False)}


def test_approximate_corridor_medians_are_near_the_exact_ones(spark):
    # made-up amounts: 1 to 2001 on one corridor, 10 to 1010 on the other
    transfers = spark.range(2001).selectExpr("'A -> B' AS corridor", "id + 1.0D AS send_amount_gbp").union(
        spark.range(1001).selectExpr("'A -> C'", "id + 10.0D"))
    found = {r.corridor: tuple(r)[1:] for r in profiling.approx_top_corridors(transfers).collect()}
    assert found["A -> B"] == (2001, pytest.approx(1001, rel=0.01))
    assert found["A -> C"] == (1001, pytest.approx(510, rel=0.01))


def test_pricing_audit_lists_each_price_that_disagrees(spark):
    # made-up tariff, rate and transfers; a correct transfer of 100 has the prices in ``right``
    tariffs = spark.createDataFrame([("A -> B", 0.005, 1.0, 0.01)],
                                    "corridor string, fee_pct double, min_fee_gbp double, fx_spread double")
    fx = spark.createDataFrame([("EUR", 1.2)], "currency string, gbp_mid_rate double")
    right = (1.0, 101.0, 1.2, 0.01, 1.188, 118.8, 1.0)
    rows = [("ok", "A -> B", "EUR", 100.0, *right),
            ("free", "A -> B", "EUR", 100.0, 0.0, 100.0, *right[2:]),
            ("lost", "A -> B", "EUR", 100.0, *right[:5], float("nan"), 1.0),
            ("nowhere", None, None, 100.0, *[None] * 7),
            ("invented", None, "EUR", 100.0, 1.0, None, 1.2, None, None, None, None)]
    names = ["transfer_id string", "corridor string", "dest_currency string", "send_amount_gbp double",
             *(f"{c} double" for c in pricing.PRICE_COLUMNS)]
    transfers = spark.createDataFrame(rows, ", ".join(names))
    found = {tuple(r) for r in pricing.pricing_audit(transfers, tariffs, fx).collect()}
    assert found == {("free", "A -> B", "fee_gbp", 0.0, 1.0), ("free", "A -> B", "total_cost_gbp", 100.0, 101.0),
                     ("lost", "A -> B", "recipient_amount", None, 118.8), ("invented", None, "fee_gbp", 1.0, None)}
