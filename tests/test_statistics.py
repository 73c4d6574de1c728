"""Bootstrap intervals and level shifts against plain versions, on made-up numbers."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from remitflow.operators import concentration, intervals, level_shifts

STAGED = "transfer_id string, customer_id string, transfer_date date, corridor string, send_amount_gbp double"


def plain_share(volumes, fraction):
    volumes = np.sort(volumes)[::-1]
    return 100 * volumes[:max(1, int(fraction * len(volumes)))].sum() / volumes.sum()


def sent(spark, volumes):
    rows = [(str(i), f"c{i}", date(2024, 1, 1), "x", float(v)) for i, v in enumerate(volumes)]
    return spark.createDataFrame([*rows, ("n", None, None, "x", 1e6)], STAGED)


@pytest.mark.parametrize("own_bin", [4096, 50])
def test_intervals_match_plain_resampling(spark, monkeypatch, own_bin):
    monkeypatch.setattr(intervals, "OWN_BIN", own_bin)
    draw = np.random.default_rng(8)
    volumes = np.round(draw.pareto(1.5, 1500) * 100 + 1, 2)
    staged = sent(spark, volumes)
    got = intervals.concentration_intervals(staged).collect()
    assert got == intervals.concentration_intervals(staged.repartition(7)).collect()
    for row in got:
        shares = [plain_share(draw.choice(volumes, len(volumes)), row.top_pct / 100) for _ in range(4000)]
        low, high = np.percentile(shares, [2.5, 97.5])
        slack = max(0.1, (high - low) / 5)
        assert abs(row.low_pct - low) < slack and abs(row.high_pct - high) < slack
        exact = concentration.top_fraction_share(staged, row.top_pct / 100).first().top_share_pct
        assert row.top_share_pct == pytest.approx(exact, rel=1e-12)


def test_most_intervals_cover_the_share_of_the_whole_population(spark):
    # volumes of a known kind: the top tenth sends 1000 each, the rest 100 each, so it holds 100/190 of the volume
    draw, covered = np.random.default_rng(1), 0
    for _ in range(12):
        volumes = np.where(draw.random(400) < 0.1, 1000.0, 100.0)
        row = intervals.concentration_intervals(sent(spark, volumes), [10], 400).first()
        covered += row.low_pct - 1 <= 100 * 100 / 190 <= row.high_pct + 1
    assert covered >= 10


def test_no_volume_has_no_interval(spark):
    assert [tuple(r)[1:] for r in intervals.concentration_intervals(sent(spark, [0.0, 0.0])).collect()] == [(None,) * 3] * 3
    assert intervals.concentration_intervals(spark.createDataFrame([], STAGED)).count() == 3


def plain_levels(values, least, weight):
    """The best cuts by trying all of them."""
    n = len(values)
    if n < 2 * least:
        return [0]
    penalty = weight * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                options.append((cost + (k + 1) * penalty, k, [0, *cuts]))
    least_cost = min(o[0] for o in options)
    return min((k, cuts) for cost, k, cuts in options if cost <= least_cost + 1e-9)[1]


def test_cuts_match_trying_all_of_them():
    draw = np.random.default_rng(5)
    for turn in range(120):
        n = int(draw.integers(1, 19))
        values = draw.integers(0, 3, n).astype(float) if turn % 2 else np.repeat(draw.normal(0, 2, 9), 4)[:n] + draw.normal(0, 0.3, n)
        for weight in (0.5, 3.0):
            assert level_shifts.level_starts(values, 3, weight) == plain_levels(values, 3, weight), (values, weight)


def test_a_planted_shift_is_found_and_quiet_weeks_count(spark):
    draw, monday = random.Random(1), date(2024, 1, 1)
    rows = [("1", "a", monday + timedelta(7 * week + draw.randrange(7)), "busy", (100.0 if week < 20 else 300.0) + draw.random())
            for week in range(40) for _ in range(2)]
    rows += [("2", "a", monday + timedelta(7 * week), None, 50.0) for week in range(12)]
    found = {}
    for r in level_shifts.level_shifts(spark.createDataFrame(rows, STAGED)).orderBy("level_from").collect():
        found.setdefault(r.corridor, []).append((r.level_from, r.level_to, r.n_weeks, round(r.weekly_volume_gbp)))
    turn, end = monday + timedelta(140), monday + timedelta(279)
    assert found["busy"] == [(monday, turn - timedelta(1), 20, 201), (turn, end, 20, 601)]
    quiet = monday + timedelta(84)
    assert found[None] == [(monday, quiet - timedelta(1), 12, 50), (quiet, end, 28, 0)]
