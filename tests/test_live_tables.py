"""Marts and concentration that a stream keeps current, against the batch jobs after every step.

Amounts, corrections and repeats are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.operators import concentration
from remitflow.sources.tables import TRANSFER_SCHEMA, read_table
from remitflow.sources.versions import TableSet
from remitflow.streaming import concentration as live_concentration
from remitflow.streaming import marts as live_marts
from remitflow.streaming.current import keep_current, read_transfer_stream
from remitflow.streaming.landed import stream_upsert_transfers

ARRIVING = T.StructType([*TRANSFER_SCHEMA.fields, T.StructField("arrival_seq", T.LongType())])


@pytest.fixture()
def transfers(spark, small_dir):
    return read_table(spark, small_dir, "transfers")


def arrive(df, source, number):
    """One more file in the landing folder."""
    df.coalesce(1).write.parquet(f"{source}-{number}")
    os.makedirs(source, exist_ok=True)
    part = next(f for f in os.listdir(f"{source}-{number}") if f.endswith(".parquet"))
    os.symlink(f"{source}-{number}/{part}", f"{source}/{number:03d}.parquet")


def rows(df, columns=None):
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


def test_bands_hold_the_volumes_between_their_bounds(spark):
    draw = random.Random(4)
    values = [0, 1, -1, 31, 32, 63, 64, 65, -64, 2 ** 40, *(draw.randrange(-10 ** 9, 10 ** 10) for _ in range(500))]
    found = spark.createDataFrame([(v,) for v in values], "v long").select("v", live_concentration.band_of(F.col("v"))).collect()
    assert all(low <= v <= high for v, band in found for low, high in [live_concentration.band_bounds(band)])
    in_order = [band for _, band in sorted(map(tuple, found))]
    assert in_order == sorted(in_order)


def test_a_replayed_batch_changes_nothing_even_after_merging(spark, transfers, scratch):
    source = f"{scratch}/in"
    for number in range(6):
        arrive(transfers.limit(20 + number), source, number)
    run = lambda: live_concentration.stream_volume_concentration(spark, source, f"{scratch}/out", f"{scratch}/ck")
    before = rows(run())
    # Spark runs the last batch again if the record that it was done is lost
    for name in ("5", ".5.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    assert rows(run()) == before and TableSet(spark, f"{scratch}/out").version == 6
    with pytest.raises(Exception, match="another checkpoint"):
        keep_current(read_transfer_stream(spark, source), f"{scratch}/out", f"{scratch}/ck2", live_concentration.add_volumes)


def test_merged_transfers_are_kept_in_the_table_alone(spark, transfers, scratch):
    first = transfers.dropDuplicates(["transfer_id"]).limit(50).withColumn("arrival_seq", F.lit(2).cast("long")).cache()
    older = first.withColumns({"arrival_seq": F.lit(1).cast("long"), "send_amount_gbp": F.lit(-1.0)})
    arrive(first, f"{scratch}/in", 1), arrive(older, f"{scratch}/in", 2)
    got = stream_upsert_transfers(spark, f"{scratch}/in", ARRIVING, f"{scratch}/out", f"{scratch}/ck")
    assert rows(got) == rows(first.drop("arrival_seq"))
    # Spark would keep every transfer in the executors' memory as well
    assert not os.path.exists(f"{scratch}/ck/state")
