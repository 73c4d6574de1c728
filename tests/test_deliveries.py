"""Tables that change together, and extracts loaded one after the other, against full rebuilds.

The small extracts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from remitflow.operators import pricing
from remitflow.plans import deliveries
from remitflow.plans.preparation import augment_transfers_job
from remitflow.sources.tables import read_table
from remitflow.sources.versions import TableSet

from oracle import assert_same_rows


def rows(df):
    return sorted(map(str, df.collect()))


def test_newest_row_of_a_key_wins_over_many_changes(spark, scratch):
    want = {}
    for turn in range(12):
        tables = TableSet(spark, f"{scratch}/set")
        new = {k % 40 if k % 40 else None: turn * 1000 + k for k in range(turn * 7, turn * 7 + (60 if turn == 0 else 5))}
        tables.change("t", spark.createDataFrame(list(new.items()), "k long, v long"), ["k"])
        tables.publish(turn=turn)
        want |= new
    tables = TableSet(spark, f"{scratch}/set")
    assert dict(map(tuple, tables.read("t").collect())) == want and tables.progress == {"turn": 11}
    assert len(tables._tables["t"]["layers"]) <= 5 and len(tables.unused_folders()) > 5


def test_amounts_can_be_taken_back(spark, scratch):
    tables = TableSet(spark, f"{scratch}/set")
    for change in ([("a", 5, 1), (None, 2, 1)], [("a", -5, 9), ("b", 1, 0)], [(None, 3, 4)]):
        tables.change("t", spark.createDataFrame(change, "k string, v long, t long"), ["k"], {"v": "sum", "t": "min"})
    assert {tuple(r) for r in tables.read("t").collect()} == {("a", 0, 1), (None, 5, 1), ("b", 1, 0)}


def test_nothing_changes_before_all_tables_are_published(spark, scratch):
    one = spark.createDataFrame([(1,)], "k long")
    first = TableSet(spark, f"{scratch}/set")
    first.replace("x", one), first.replace("y", one), first.publish()
    stopped = TableSet(spark, f"{scratch}/set")
    stopped.replace("x", one.withColumn("k", F.lit(2)))
    assert TableSet(spark, f"{scratch}/set").read("x").first().k == 1
    assert len(first.unused_folders()) == 1


def test_loading_in_turn_equals_a_full_rebuild(spark, small_dir):
    assert_same_rows(deliveries.load_next_extract(spark, small_dir), pricing.PRICE_TRANSFERS_SQL, small_dir)


LINES = "Invoice string, Quantity long, InvoiceDate string, Price double, CustomerID string, Country string"
FIRST = [("1", 1, "2024-03-01 10:00:00", 5.0, "7", "France"), ("2", 1, "2024-03-02 10:00:00", 6.0, "7", "France"),
         ("3", 1, "2024-03-03 10:00:00", 7.0, "8", "Spain"), ("4", 1, "2024-03-04 10:00:00", 8.0, "9", "Italy"),
         ("6", 2, "2024-03-05 10:00:00", 8.5, "8", "Norway")]
#: An earlier transfer of 7 from elsewhere, a line that hands 3 from 8 to 9, and one more line of 4, twice.
SECOND = [("5", 2, "2024-01-01 10:00:00", 9.0, "7", "Japan"), ("3", 1, "2024-01-03 10:00:00", 1.0, "9", "Spain"),
          ("4", 1, "2024-03-04 10:00:00", 2.0, "9", "Italy"), ("4", 1, "2024-03-04 10:00:00", 2.0, "9", "Italy"),
          ("C9", 1, "2024-03-04 10:00:00", 2.0, "10", "Italy")]


@pytest.fixture()
def parameters(spark, small_dir):
    return [read_table(spark, small_dir, name) for name in ("dest_weights", "country_currencies", "fx_rates")]


def rebuilt(spark, small_dir, folder, *extracts):
    """Tables of the full preparation job over the same lines."""
    for name in ("dest_weights", "country_currencies", "fx_rates"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    halves = [*extracts, []][:2]
    for name, lines in zip(("legacy_invoice_lines", "invoice_lines"), halves):
        spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/{name}.parquet")
    return augment_transfers_job(spark, folder, f"{folder}/out")


def test_changes_reach_all_affected_senders_and_no_others(spark, small_dir, scratch, parameters):
    load = lambda name, lines: deliveries.load_extract(
        spark, f"{scratch}/set", name, spark.createDataFrame(lines, LINES), *parameters)
    assert rows(load("a", FIRST).read("fct_transfers")) == rows(rebuilt(spark, small_dir, f"{scratch}/r1", FIRST).fact)
    tables, full = load("b", SECOND), rebuilt(spark, small_dir, f"{scratch}/r2", FIRST, SECOND)
    assert rows(tables.read("fct_transfers")) == rows(full.fact)
    assert rows(tables.read("dim_corridor")) == rows(full.dim_corridor) and rows(tables.read("dim_fx")) == rows(full.dim_fx)
    version = tables.version
    assert load("b", SECOND).version == version
    with pytest.raises(ValueError, match="customer_id"):
        deliveries.load_extract(spark, f"{scratch}/set", "c", spark.createDataFrame(FIRST, LINES).drop("CustomerID"), *parameters)
    assert TableSet(spark, f"{scratch}/set").version == version


def lost(*_, **__):
    raise RuntimeError("lost")


def test_a_stopped_load_starts_anew(spark, scratch, parameters, monkeypatch):
    first, second = (spark.createDataFrame(lines, LINES) for lines in (FIRST, SECOND))
    deliveries.load_extract(spark, f"{scratch}/set", "a", first, *parameters)
    before = rows(TableSet(spark, f"{scratch}/set").read("fct_transfers"))
    with monkeypatch.context() as stopped:
        stopped.setattr(TableSet, "publish", lost)
        with pytest.raises(RuntimeError, match="lost"):
            deliveries.load_extract(spark, f"{scratch}/set", "b", second, *parameters)
    assert rows(TableSet(spark, f"{scratch}/set").read("fct_transfers")) == before
    again = deliveries.load_extract(spark, f"{scratch}/set", "b", second, *parameters)
    straight = deliveries.load_extract(spark, f"{scratch}/other", "a", first, *parameters)
    straight = deliveries.load_extract(spark, f"{scratch}/other", "b", second, *parameters)
    assert rows(again.read("fct_transfers")) == rows(straight.read("fct_transfers")) != before


def test_new_rates_reprice_everything(spark, small_dir, scratch, parameters):
    weights, currencies, rates = parameters
    dearer = rates.withColumn("gbp_mid_rate", F.col("gbp_mid_rate") * 2)
    deliveries.load_extract(spark, f"{scratch}/set", "a", spark.createDataFrame(FIRST, LINES), weights, currencies, rates)
    after = deliveries.load_extract(spark, f"{scratch}/set", "b", spark.createDataFrame(SECOND, LINES), weights, currencies, dearer)
    fresh = deliveries.load_extract(spark, f"{scratch}/other", "ab", spark.createDataFrame(FIRST + SECOND, LINES),
                                    weights, currencies, dearer)
    assert rows(after.read("fct_transfers")) == rows(fresh.read("fct_transfers"))
