"""Streams survive a stop and restart; exports and sketches stay within bounds."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_root
from remitflow.operators import ingest
from remitflow.sources.tables import TRANSFER_SCHEMA, read_table
from remitflow.sources.warehouse import multiset_equal
from remitflow.streaming import landed, lines

SMALL = "sf0.001"


def _land(spark, df, folder, n_files=4):
    """Write ``df`` as ``n_files`` files of consecutive rows; return the file paths."""
    ordered = df.withColumn("arrival_seq", F.monotonically_increasing_id())
    ordered.repartitionByRange(n_files, "arrival_seq").write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def test_upsert_keeps_last_arrival_and_ignores_replays(spark, scratch):
    # made-up rows: id 1 arrives twice with a corrected amount, id 2 is an exact repeat
    schema = T.StructType([*TRANSFER_SCHEMA.fields, T.StructField("arrival_seq", T.LongType())])
    base = [None] * len(TRANSFER_SCHEMA.fields)

    def row(tid, amount, seq):
        values = list(base)
        values[0], values[8], values[16] = tid, amount, 1
        return (*values, seq)

    batches = [[row("1", 10.0, 0), row("2", 5.0, 1)], [row("2", 5.0, 2), row("1", 12.5, 3)]]
    source = f"{scratch}/source"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/b{i}")
        _arrive([os.path.join(f"{scratch}/b{i}", f) for f in os.listdir(f"{scratch}/b{i}")
                 if f.endswith(".parquet")], source)
        got = landed.stream_upsert_transfers(spark, source, schema, f"{scratch}/t", f"{scratch}/ck")
    final = {r.transfer_id: r.send_amount_gbp for r in got.collect()}
    assert final == {"1": 12.5, "2": 5.0}


def test_line_stream_merges_late_lines(spark, scratch):
    lines_df = read_table(spark, os.path.join(data_root(), SMALL), "invoice_lines")
    files = _land(spark, lines_df, f"{scratch}/all")
    source = f"{scratch}/source"
    _arrive(files[:3], source)
    lines.stream_lines_to_transfers(spark, source, lines_df.schema, f"{scratch}/t", f"{scratch}/ck")
    _arrive(files[3:], source)
    got = lines.stream_lines_to_transfers(spark, source, lines_df.schema, f"{scratch}/t",
                                          f"{scratch}/ck")
    want = ingest.lines_to_transfers(ingest.clean_lines(ingest.to_canonical_lines(lines_df)))
    assert multiset_equal(got.select(*want.columns), want)
