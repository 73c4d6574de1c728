"""Known answers for the expression helpers, and brute-force checks of keyed draws."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from remitflow.functions.calendar import day_label, is_weekend, iso_dow
from remitflow.functions.keyed import keyed_bucket, keyed_uniform, keyed_unit
from remitflow.functions.money import money_mean, money_sum
from remitflow.functions.parsing import (
    canonical_customer_id, is_missing_customer, parse_line_timestamp)
from remitflow.functions.rounding import round_away, round_even, round_exact


def test_rounding_rules_differ_near_ties(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (0.025,)], "x double")
    rows = df.select(round_even(F.col("x"), 2).alias("even"), round_away(F.col("x"), 2).alias("away"),
                     round_exact(F.col("x"), 2).alias("exact")).collect()
    assert [r.even for r in rows] == [0.12, 1.0, 2.68, 0.02]
    assert [r.away for r in rows] == [0.13, 1.0, 2.68, 0.03]
    assert [r.exact for r in rows] == [round(v, 2) for v in (0.125, 1.005, 2.675, 0.025)]


def test_round_exact_matches_python_on_many_values(spark):
    values = [i / 7919.0 for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact(F.col("x"), 4)).collect()]
    assert got == [round(v, 4) for v in values]


def test_money_sum_is_exact_and_mean_counts_non_null(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (0.29,)], "x double")
    row = df.agg(money_sum(F.col("x")).alias("s"), money_mean(F.col("x")).alias("m")).first()
    assert row.s == 0.59
    assert row.m == 0.59 / 3


def _bucket_brute_force(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest(), 16) % 10_000


def test_keyed_bucket_equals_128_bit_modulus(spark):
    keys = [f"42:fee:{i} -> Ñandú {i * 7}" for i in range(300)] + ["", "42:spr:x"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_bucket(F.col("k"))).collect()]
    assert got == [_bucket_brute_force(k) for k in keys]


def test_tariff_draws_for_a_known_corridor(spark):
    df = spark.createDataFrame([("United Kingdom -> Nigeria",)], "corridor string")
    c = F.col("corridor")
    row = df.select(
        keyed_bucket(F.concat(F.lit("42:fee:"), c)).alias("bf"),
        keyed_bucket(F.concat(F.lit("42:min:"), c)).alias("bm"),
        keyed_bucket(F.concat(F.lit("42:spr:"), c)).alias("bs"),
        round_exact(keyed_uniform(F.concat(F.lit("fee:"), c), 0.004, 0.012), 4).alias("fee"),
        round_exact(keyed_uniform(F.concat(F.lit("min:"), c), 0.50, 2.00), 2).alias("floor"),
        round_exact(keyed_uniform(F.concat(F.lit("spr:"), c), 0.004, 0.015), 4).alias("spread"),
    ).first()
    assert (row.bf, row.bm, row.bs) == (6881, 2053, 991)
    assert (row.fee, row.floor, row.spread) == (0.0095, 0.81, 0.0051)


def test_keyed_unit_is_first_word_over_two_to_32(spark):
    keys = [f"42:dest:{i}" for i in range(100)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_unit(F.col("k"))).collect()]
    want = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 2 ** 32 for k in keys]
    assert got == want


def test_timestamp_layouts(spark):
    texts = ["2024-01-05 09:00:00", "1/5/2024 8:26", "12/31/2023 10:00", "31/12/2023 10:00",
             "junk", "", None, "n/a", "2024-02-30 10:00:00", "2024-1-05 09:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_line_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 9, 0), dt.datetime(2024, 1, 5, 8, 26),
                   dt.datetime(2023, 12, 31, 10, 0), None, None, None, None, None, None, None]


def test_customer_ids(spark):
    ids = ["20417.0", "20417", " 7.0 ", "NA", "", "  ", None, "12.9"]
    df = spark.createDataFrame([(i,) for i in ids], "c string")
    rows = df.select(canonical_customer_id(F.col("c")).alias("id"),
                     is_missing_customer(F.col("c")).alias("missing")).collect()
    assert [r.missing for r in rows] == [False, False, False, True, True, True, True, False]
    assert [r.id for r in rows][:3] == ["20417", "20417", "7"]
    assert rows[-1].id == "12"


def test_calendar_labels(spark):
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(iso_dow(F.col("d")).alias("n"), day_label(F.col("d")).alias("label"),
                     is_weekend(F.col("d")).alias("weekend")).collect()
    assert [r.label for r in rows] == ["3-Wednesday", "5-Friday", "7-Sunday"]
    assert [r.weekend for r in rows] == [False, False, True]


def test_ids_of_any_white_space_are_missing_and_others_are_stripped(spark):
    df = spark.createDataFrame([("\t",), (" \xa0\u2003\n",), ("NA\r",), ("\xa07.0\t",), ("a b ",)], "c string")
    found = df.select(is_missing_customer(F.col("c")).alias("m"), canonical_customer_id(F.col("c")).alias("c")).collect()
    assert [r.m for r in found] == [True, True, True, False, False] and [r.c for r in found[3:]] == ["7", "a b"]
