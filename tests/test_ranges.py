"""Tariff versions, volume milestones and sender sketches against plain loops, on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from remitflow.operators import active_senders, milestones, tariff_versions

DAY = date(2024, 1, 1)


def test_the_last_published_version_valid_on_the_day_applies(spark):
    draw = random.Random(2)
    versions = []
    for number in range(60):
        start = None if number == 7 else DAY + timedelta(draw.randrange(-50, 300))
        end = None if number % 9 == 0 else (start or DAY) + timedelta(draw.randrange(-3, 120))
        versions.append((draw.choice("abc"), number % 50, start, end, number / 1000, 0.5 + number % 50))
    transfers = [(str(i), datetime(2024, 1, 1, 23, 59) + timedelta(draw.randrange(-20, 400)), draw.choice(["a", "b", "c", "d", None]), 10.0 * i)
                 for i in range(400)]
    got = tariff_versions.price_at_versions(
        spark.createDataFrame(transfers, "transfer_id string, transfer_ts timestamp_ntz, corridor string, send_amount_gbp double"),
        spark.createDataFrame(versions, "corridor string, version int, valid_from date, valid_to date, fee_pct double, min_fee_gbp double"))
    found = {r.transfer_id: (r.tariff_version, r.fee_gbp) for r in got.collect()}
    assert len(found) == 400
    for name, moment, corridor, amount in transfers:
        # of two equal versions the greater row applies: the one that starts later, null first
        valid = [(n, f or date.min, t or date.min, pct, floor) for c, n, f, t, pct, floor in versions
                 if c == corridor and (f is None or f <= moment.date()) and (t is None or moment.date() <= t)]
        version = max(v[0] for v in valid) if valid else None
        assert found[name][0] == version
        if valid and sum(v[0] == version for v in valid) == 1:
            _, _, _, pct, floor = max(valid)
            assert found[name][1] == pytest.approx(max(floor, pct * amount), abs=0.0051)


def test_milestones_within_a_day_stay_reached(spark):
    at = lambda hour, day=1: datetime(2024, 1, day, hour)
    rows = [("a", at(9), 60.0), ("a", at(9), 50.0), ("a", at(10), -80.0), ("a", at(11, 3), 75.0), ("a", at(8, 2), None),
            (None, at(1), 100.0), ("b", at(1), 99.99), ("b", at(2), float("nan"))]
    df = spark.createDataFrame(rows, "customer_id string, transfer_ts timestamp_ntz, send_amount_gbp double")
    found = {(r.customer_id, r.threshold_gbp): tuple(r)[2:] for r in milestones.volume_milestones(df, [100, 105.0]).collect()}
    assert found == {("a", 100.0): (at(9), 110.0, 2), ("a", 105.0): (at(9), 110.0, 2), (None, 100.0): (at(1), 100.0, 1)}


def test_any_range_is_answered_from_daily_sketches(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["x", None]), DAY + timedelta(draw.randrange(60)), None if draw.random() < 0.1 else f"s{draw.randrange(4000)}")
            for _ in range(20000)] + [("silent", DAY, None)] * 3
    daily = active_senders.daily_senders(spark.createDataFrame(rows, "corridor string, transfer_date date, customer_id string"))
    ranges = [(DAY, DAY), (DAY, DAY + timedelta(59)), (DAY + timedelta(7), DAY + timedelta(33)), (DAY - timedelta(99), DAY - timedelta(9)),
              (DAY + timedelta(10), DAY + timedelta(10)), (DAY, DAY)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in active_senders.active_senders(daily, ranges).collect()}
    want = {}
    for corridor, day, sender in rows:
        for first, last in set(ranges):
            if first <= day <= last:
                n, senders = want.get((corridor, first, last), (0, set()))
                want[corridor, first, last] = (n + 1, senders | {sender} - {None})
    assert set(found) == set(want) and found["silent", DAY, DAY] == (3, 0)
    for key, (n, senders) in want.items():
        assert found[key][0] == n and abs(found[key][1] - len(senders)) <= max(1, 0.05 * len(senders))


def test_month_ranges():
    ranges = active_senders.month_ranges(date(2023, 11, 20), date(2024, 2, 1))
    assert len(ranges) == 10 and ranges[0] == (date(2023, 11, 1), date(2023, 11, 30)) and (date(2023, 12, 1), date(2024, 2, 29)) in ranges
