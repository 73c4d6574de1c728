"""Loading invoice-line extracts one after the other into a standing transfer fact.

The result always equals a full rebuild from all extracts loaded so far, but a load reads the
raw lines of its own extract only, and rewrites only what can change:

- transfers whose invoice has new lines;
- all transfers of senders whose origin country changes, because the destination, and with it the
  corridor, currency and prices, follows from the origin.

What earlier lines add to an invoice is kept in the table ``invoice_parts``, so an invoice that is
spread over several extracts becomes one transfer without reading the earlier extracts again.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import corridors, ingest, pricing
from remitflow.session import published_path
from remitflow.sources.scratch import intermediate_tables, materialize
from remitflow.sources.tables import read_table
from remitflow.sources.versions import TableSet, rows_within, rows_without

#: Columns of a transfer before it is labelled and priced.
TRANSFER_COLUMNS = ("transfer_id", "customer_id", "transfer_ts", "source_country", "send_amount_gbp", "n_line_items")


def _digest(df: DataFrame) -> str:
    """A text that changes with the rows of a small table, but not with their order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def load_extract(spark: SparkSession, folder: str, delivery: str, extract: DataFrame, weights: DataFrame,
                 country_currencies: DataFrame, fx_rates: DataFrame, seed: int = corridors.SEED) -> TableSet:
    """Add ``extract`` to the tables in ``folder`` under the name ``delivery``.

    Tables: ``fct_transfers``, ``dim_corridor``, ``dim_fx``, and ``invoice_parts``. They are
    created by the first load and all switch at once when a load is complete. A delivery that was loaded before changes
    nothing; one that was stopped midway starts anew. An extract without a required column
    stops the load before anything is written. If weights, currencies, rates or seed differ
    from those of the last load, every transfer is labelled and priced again.
    """
    lines = ingest.union_extracts(ingest.require_columns(extract, delivery))
    tables = TableSet(spark, folder)
    loaded = tables.progress.get("deliveries", [])
    if delivery in loaded:
        return tables
    settings = [seed, *map(_digest, (weights, country_currencies, fx_rates))]
    with intermediate_tables(spark):
        parts = materialize(ingest.invoice_parts(lines), "invoice-parts")
        every_part = parts
        if "invoice_parts" in tables:
            every_part = parts.unionByName(rows_within(tables.read("invoice_parts"), parts, ["invoice"]))
        arrived = materialize(ingest.transfers_from_parts(every_part), "arrived")
        changed, origins = arrived, corridors.sender_origins(arrived)
        if "fct_transfers" in tables:
            changed, origins = _affected(tables.read("fct_transfers").select(*TRANSFER_COLUMNS), arrived,
                                         everyone=settings != tables.progress.get("settings"))
        assignments = corridors.assign_destinations(origins, weights, seed)
        labelled = materialize(corridors.assign_corridors(changed, assignments, country_currencies), "labelled")
        dim_fx = pricing.fx_dimension(fx_rates)
        tariffs = materialize(corridors.corridor_tariffs(corridors.distinct_corridors(labelled), seed), "tariffs")
        tables.change("fct_transfers", pricing.price_transfers(labelled, tariffs, dim_fx), ["transfer_id"])
        tables.change("invoice_parts", parts, ["invoice", "customer_id", "country"],
                      {"t": "min", "cents": "sum", "n": "sum"})
        # a corridor can also lose its last transfer, so the dimension is read off the fact
        tables.replace("dim_corridor", corridors.corridor_tariffs(
            corridors.distinct_corridors(tables.read("fct_transfers")), seed))
        tables.replace("dim_fx", dim_fx)
        tables.publish(deliveries=[*loaded, delivery], settings=settings)
    return tables


def _affected(fact: DataFrame, arrived: DataFrame, everyone: bool) -> tuple[DataFrame, DataFrame]:
    """(transfers to label and price again, origins of their senders) once ``arrived`` has joined ``fact``.

    A new line can also hand an invoice to another sender, so the sender who had it is looked at too.
    """
    senders = materialize(
        arrived.select("customer_id").union(
            rows_within(fact, arrived, ["transfer_id"]).select("customer_id")).distinct(), "senders")
    theirs = fact if everyone else rows_within(fact, senders, ["customer_id"])
    theirs = materialize(theirs, "their-transfers")
    others = rows_without(theirs, arrived, ["transfer_id"])
    origins = materialize(corridors.sender_origins(others.unionByName(arrived)), "origins")
    if not everyone:
        before = corridors.sender_origins(theirs).withColumnRenamed("origin_country", "_before")
        moved = origins.join(before, "customer_id").where(~F.col("origin_country").eqNullSafe(F.col("_before")))
        others = rows_within(others, moved, ["customer_id"])
    return others.unionByName(arrived), origins


def load_next_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transfer fact after loading the older extract and then the current one into new tables."""
    folder = published_path(spark, "deliveries")
    parameters = [read_table(spark, base_dir, name) for name in ("dest_weights", "country_currencies", "fx_rates")]
    for name in ("legacy_invoice_lines", "invoice_lines"):
        tables = load_extract(spark, folder, name, read_table(spark, base_dir, name), *parameters)
    return tables.read("fct_transfers")
