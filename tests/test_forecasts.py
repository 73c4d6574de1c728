"""Return odds, payout funding and sender groups: quality on known outcomes, and independence of later rows and stored order."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitflow.operators import funding, return_odds, sender_groups
from remitflow.sources.tables import read_transfers

METRICS = "customer_id string, recency_days bigint, frequency bigint, monetary_gbp double"


@pytest.fixture(scope="module")
def landed(spark, mid_dir):
    return read_transfers(spark, mid_dir).select(
        "transfer_id", "customer_id", "transfer_ts", "source_country", "dest_country", "corridor", "dest_currency",
        "send_amount_gbp", "fee_gbp", "recipient_amount").cache()


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_funding_costs_less_than_the_latest_percentile(landed):
    found = funding.funding_forecast(landed).collect()
    latest = landed.agg(F.max(F.to_date("transfer_ts"))).first()[0]
    as_of = latest - timedelta(28)
    paid = {(r[0], r[1]): float(r[2]) for r in landed.groupBy("dest_currency", F.to_date("transfer_ts")).agg(
        F.sum("recipient_amount")).where("dest_currency IS NOT NULL AND `sum(recipient_amount)` IS NOT NULL").collect()}
    currencies = {c for c, day in paid if day <= as_of}
    coming = [as_of + timedelta(n) for n in range(1, 29)]
    assert {(r.dest_currency, r.payout_date) for r in found} == {(c, d) for c in currencies for d in coming}
    cost = lambda held, due: max(0.9 * (due - held), 0.1 * (held - due))
    mine = plain = 0.0
    for row in found:
        mean = sum(v for (c, d), v in paid.items() if c == row.dest_currency and d <= as_of)
        recent = [paid.get((row.dest_currency, as_of - timedelta(n)), 0.0) for n in range(28)]
        due = paid.get((row.dest_currency, row.payout_date), 0.0)
        mine += cost(row.funding_amount, due) / mean
        plain += cost(np.percentile(recent, 90), due) / mean
    assert mine < plain
    earlier = landed.where(F.to_date("transfer_ts") <= F.lit(as_of)).repartition(5, "transfer_id")
    assert as_set(funding.funding_forecast(earlier, as_of)) == {tuple(r) for r in found}
    assert funding.funding_forecast(landed.limit(0)).count() == 0


def plain_search(points, k, draw):
    """Least sum of squares of 20 searches from random senders."""
    best = np.inf
    for _ in range(20):
        centres, before = points[draw.choice(len(points), k, replace=False)], None
        while True:
            found = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            if before is not None and (found != before).mean() < 0.001:
                break
            before = found
            centres = np.array([points[found == i].mean(axis=0) if (found == i).any() else centres[i] for i in range(k)])
        best = min(best, sum_of_squares(points, found))
    return best


def sum_of_squares(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def test_few_different_senders_have_a_group_each(spark):
    rows = [("a", 1, 1, 10.0), ("b", 1, 1, 10.0), ("c", 5, 2, 30.0), (None, 5, 2, None)]
    found = {r.customer_id: r.group_no for r in sender_groups.sender_groups(spark.createDataFrame(rows, METRICS)).collect()}
    assert found == {"c": 1, "a": 2, "b": 2, None: 3}
    same = [(str(i), 3, 1, 5.0) for i in range(9)]
    assert {r.group_no for r in sender_groups.sender_groups(spark.createDataFrame(same, METRICS)).collect()} == {1}
    assert sender_groups.sender_groups(spark.createDataFrame([], METRICS)).count() == 0
