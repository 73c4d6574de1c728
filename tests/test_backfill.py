"""What a backfill changes in the transfer fact, by hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitflow.operators import changes, ingest
from remitflow.plans import backfill, raw
from remitflow.sources.tables import read_table

FACT = "transfer_id string, customer_id string, corridor string, send_amount_gbp double"


def as_tuples(df):
    return {tuple(r) for r in df.collect()}


def test_each_kind_of_change_is_counted(spark):
    published = spark.createDataFrame([
        ("1", "a", "x", 10.10), ("2", "a", "x", 20.20), ("3", "b", None, 5.0), ("4", "c", None, 1.0), ("5", "d", "x", 7.0)], FACT)
    rebuilt = spark.createDataFrame([
        ("1", "a", "x", 10.10), ("2", "a", "y", 20.30), ("3", "b", "y", 5.0), ("4", "c", None, 1.0),
        ("6", "a", "x", 0.10), ("7", "a", "x", 0.20), ("8", None, "x", None)], FACT)
    assert as_tuples(changes.fact_changes(published, rebuilt)) == {
        ("added", None, 3, 1, 0.3), ("removed", None, 1, 1, 7.0),
        ("changed", "corridor", 2, 2, 25.3), ("changed", "send_amount_gbp", 1, 1, 20.3)}
    assert as_tuples(changes.fact_changes(published, published)) == set()
    assert as_tuples(changes.fact_changes(published.limit(0), published)) == {("added", None, 5, 4, 43.3)}


def test_an_older_extract_moves_senders_to_their_first_country(spark, small_dir):
    """The older extract is made from the current one: one sender's invoices, a year earlier and from Ghana."""
    current = read_table(spark, small_dir, "invoice_lines").where("InvoiceDate LIKE '____-__-__ __:__:__'")
    weights, currencies, rates = (read_table(spark, small_dir, n) for n in ("dest_weights", "country_currencies", "fx_rates"))
    sender = "14096.0"
    older = current.where(F.col("CustomerID") == sender).withColumns({
        "Invoice": F.concat(F.lit("9"), "Invoice"), "Country": F.lit("Atlantis"),
        "InvoiceDate": F.concat(F.lit("2019"), F.substring("InvoiceDate", 5, 30))})
    found = {(r.change, r.column_name): r for r in backfill.backfill_changes(
        [current], [older], weights, currencies, rates).collect()}
    added = found["added", None]
    assert added.n_senders == 1 and added.n_transfers > 0 and ("removed", None) not in found
    assert all(r.n_senders == 1 and r.n_transfers == added.n_transfers for r in found.values() if r.column_name == "corridor")


def test_added_transfers_are_the_difference_between_the_facts(spark, small_dir):
    rows = backfill.rebuild_changes(spark, small_dir).collect()
    net = sum({"added": 1, "removed": -1}.get(r.change, 0) * r.n_transfers for r in rows)
    parameters = [read_table(spark, small_dir, n) for n in ("dest_weights", "country_currencies", "fx_rates")]
    alone = ingest.invoice_parts(ingest.union_extracts(read_table(spark, small_dir, "invoice_lines")))
    assert net == raw.price_transfers(spark, small_dir).count() - backfill.fact_from_parts(alone, *parameters).count()
