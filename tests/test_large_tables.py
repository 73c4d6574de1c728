"""How work on large tables is dealt to tasks, and that tables being read stay when a job runs again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from remitflow.operators import ingest, marts, spreading


def most_in_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_tasks_hold_few_rows_however_well_they_compress(spark):
    rows = spark.range(40_000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    assert most_in_a_task(spreading.spread(rows, "k", rows_per_task=1000)) < 1300


@pytest.mark.parametrize("query", ["lines", "senders"])
def test_rows_are_spread_before_they_are_grouped(spark, small_dir, query):
    if query == "lines":
        found = ingest.duplicate_lines({"lines": spark.read.parquet(f"{small_dir}/invoice_lines.parquet")})
    else:
        found = marts.senders_multiple_corridors(spark.read.parquet(f"{small_dir}/transfers.parquet"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1
