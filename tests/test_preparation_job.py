"""The preparation job as a whole: headers, missing columns, CSV input, and what it leaves behind.

The extracts are altered copies of the test tables; nothing in them is real.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from remitflow.functions.parsing import canonical_customer_id
from remitflow.operators import concentration, marts
from remitflow.plans.preparation import augment_transfers, augment_transfers_job, preparation_profile
from remitflow.sources.tables import read_table


@pytest.fixture()
def raw_tables(spark, small_dir, scratch):
    """A function that copies the raw tables, with one change to the current extract."""
    def copy(change):
        for name in ("legacy_invoice_lines", "dest_weights", "country_currencies", "fx_rates", "invoice_lines"):
            df = spark.read.parquet(f"{small_dir}/{name}.parquet")
            (change(df) if name == "invoice_lines" else df).write.mode("overwrite").parquet(f"{scratch}/raw/{name}.parquet")
        return f"{scratch}/raw"
    return copy


def rows(df):
    return sorted(map(str, df.collect()))


def test_missing_column_stops_the_job_and_leaves_earlier_tables(spark, raw_tables, scratch):
    out = f"{scratch}/out"
    shared = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "materialized")
    intermediate = lambda: set(os.listdir(shared)) if os.path.isdir(shared) else set()
    earlier = intermediate()
    base = raw_tables(lambda df: df)
    before = rows(augment_transfers_job(spark, base, out).fact)
    with pytest.raises(ValueError, match=r"\['customer_id', 'price'\]"):
        augment_transfers_job(spark, raw_tables(lambda df: df.drop("CustomerID", "Price")), out)
    assert rows(spark.read.parquet(f"{out}/fct_transfers")) == before
    again = augment_transfers_job(spark, raw_tables(lambda df: df.withColumnRenamed("CustomerID", "Customer ID")), out)
    assert rows(again.fact) == before
    assert rows(spark.table("fct_transfers")) == before and os.path.isdir(f"{out}/csv/dim_fx")
    assert intermediate() == earlier
    assert again.profile["top_corridors"] and again.profile["n_top"] >= 1


def test_a_fact_in_use_stays_while_the_job_runs_again(spark, small_dir):
    kept = augment_transfers(spark, small_dir)
    n_rows = kept.count()
    assert preparation_profile(spark, small_dir).count() >= 11
    assert len(kept.collect()) == n_rows


def test_tables_must_have_their_declared_columns(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/tariffs.parquet").drop("fee_pct").write.parquet(f"{scratch}/tariffs.parquet")
    with pytest.raises(ValueError, match="fee_pct"):
        read_table(spark, scratch, "tariffs")


def test_large_customer_numbers_stay_apart(spark):
    df = spark.createDataFrame([("9007199254740993",), ("20417.0",), (" 7 ",), ("NA1",), ("-3.9",)], "c string")
    assert [r[0] for r in df.select(canonical_customer_id(F.col("c"))).collect()] == [
        "9007199254740993", "20417", "7", "NA1", "-3"]


STAGED = "transfer_id string, customer_id string, transfer_date date, corridor string, send_amount_gbp double"


def test_corridor_volume_includes_transfers_without_a_sender(spark):
    staged = spark.createDataFrame([("1", "a", None, "x", 60.0), ("2", None, None, "x", 40.0), ("3", "b", None, None, 5.0)], STAGED)
    row = concentration.corridor_concentration(staged).first()
    assert (row.n_senders, row.total_volume_gbp, row.top_1pct_volume_share) == (2, 100.0, 60.0)


def test_cohorts_show_months_without_returns(spark):
    day = lambda m: date(2024, m, 5)
    staged = spark.createDataFrame([("1", "a", day(1), "x", 1.0), ("2", "a", day(3), "x", 1.0), ("3", "b", day(2), "x", 1.0)], STAGED)
    found = [(r.cohort_month.month, r.months_since, r.n_active) for r in marts.sender_cohort_retention(staged).collect()]
    assert found == [(1, 0, 1), (1, 1, 0), (1, 2, 1), (2, 0, 1), (2, 1, 0)]
