"""Distributed positions, tiles and percent ranks against brute force."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from remitflow.operators.ranking import (
    ntile_from_position, value_groups, with_global_position, with_ntile, with_percent_rank)


def _ntile_brute(n: int, k: int) -> list[int]:
    q, r = divmod(n, k)
    out = []
    for tile in range(1, k + 1):
        out += [tile] * (q + (1 if tile <= r else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 11, 49, 103])
@pytest.mark.parametrize("k", [5, 10])
def test_ntile_from_position_matches_definition(spark, n, k):
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    got = [r[0] for r in df.orderBy("pos").select(ntile_from_position(F.col("pos"), n, k)).collect()]
    assert got == _ntile_brute(n, k)


def test_positions_follow_a_total_order_with_heavy_ties(spark):
    rng = random.Random(7)
    # a third of the rows share one value, so ties must spread over partitions
    rows = [(f"c{i}", 1 if i % 3 == 0 else rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "cid string, v long").repartition(8)
    positioned, n = with_global_position(df, [F.col("v").asc(), F.col("cid").asc()], "pos")
    got = {r.cid: r.pos for r in positioned.collect()}
    want = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert n == len(rows)
    assert got == want


def test_ntile_equals_window_ntile(spark):
    rng = random.Random(3)
    rows = [(str(rng.randint(0, 10 ** 6)), rng.choice([1, 1, 1, 2, 3, None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "cid string, f long")
    order = [F.col("f").asc_nulls_last(), F.col("cid").asc_nulls_last()]
    got = with_ntile(df, order, 5, "t").select("cid", "f", "t")
    want = df.select("cid", "f", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_percent_rank_ties_share_and_nulls_last(spark):
    rows = [("a", 100.0), ("b", 100.0), ("c", 50.0), ("d", 30.0), ("e", 20.0), ("f", None)]
    df = spark.createDataFrame(rows, "cid string, v double")
    ranked, n = with_percent_rank(df, "v", True, [F.col("cid").asc()])
    got = {r.cid: r.pct_rank for r in ranked.collect()}
    assert n == 6
    assert got == {"a": 0.0, "b": 0.0, "c": 0.4, "d": 0.6, "e": 0.8, "f": 1.0}


def test_single_row_has_percent_rank_zero(spark):
    df = spark.createDataFrame([("a", 5.0)], "cid string, v double")
    ranked, _ = with_percent_rank(df, "v", True, [F.col("cid").asc()])
    assert ranked.first().pct_rank == 0.0


def test_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    groups, _ = value_groups(df, "v", True, [F.col("id").asc()])
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" not in plan


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10 ** 6)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]))
def test_positions_property(spark, rows):
    df = spark.createDataFrame([(v, k) for v, k in rows], "v long, k long")
    positioned, n = with_global_position(df, [F.col("v").desc(), F.col("k").asc()], "pos")
    got = sorted((r.pos, r.v, r.k) for r in positioned.collect())
    want = [(i + 1, v, k) for i, (v, k) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])))]
    assert n == len(rows) and got == want


@pytest.mark.parametrize("accuracy", [3, 50, 10_000])
def test_group_medians_match_brute_force(spark, accuracy):
    import statistics

    from remitflow.operators.profiling import exact_median, group_medians

    rng = random.Random(accuracy)
    rows = [(f"g{rng.randint(0, 4)}", float(rng.choice([rng.randint(0, 30), 7, 7, 7])))
            for _ in range(700)] + [("g5", None), ("g6", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in group_medians(df, "g", "v", accuracy=accuracy).collect()}
    want = {}
    for g in {g for g, v in rows if v is not None}:
        want[g] = statistics.median([v for gg, v in rows if gg == g and v is not None])
    assert got == want
    median, n = exact_median(df, "v")
    assert n == 701 and median.first().median == statistics.median(
        [v for _, v in rows if v is not None])


def test_exact_median_of_nothing_is_null(spark):
    from remitflow.operators.profiling import exact_median

    median, n = exact_median(spark.createDataFrame([(None,)], "v double"), "v")
    assert n == 0 and median.first().median is None


def test_group_medians_fall_back_when_the_band_misses(spark, monkeypatch):
    import statistics

    from remitflow.operators import profiling

    monkeypatch.setattr(profiling, "_BAND_MARGIN_RANKS", 0.0)
    rng = random.Random(11)
    rows = [("a", float(rng.randint(0, 1000))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = profiling.group_medians(df, "g", "v", accuracy=2).first().median
    assert got == statistics.median([v for _, v in rows])
