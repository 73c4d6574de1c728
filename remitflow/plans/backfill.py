"""Review of a backfill: what the transfer fact would look like with an older extract, against the present one.

Nothing is published. Each extract's raw lines are read once: what they add to their invoices is
written, and both facts are made from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators import changes, corridors, ingest, pricing
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table


def fact_from_parts(parts: DataFrame, weights: DataFrame, country_currencies: DataFrame, fx_rates: DataFrame,
                    seed: int = corridors.SEED) -> DataFrame:
    """The priced transfer fact of invoice parts, without publishing it."""
    transfers = materialize(ingest.transfers_from_parts(parts), "transfers")
    assignments = corridors.assign_destinations(corridors.sender_origins(transfers), weights, seed)
    labelled = materialize(corridors.assign_corridors(transfers, assignments, country_currencies), "labelled")
    tariffs = materialize(corridors.corridor_tariffs(corridors.distinct_corridors(labelled), seed), "tariffs")
    return pricing.price_transfers(labelled, tariffs, pricing.fx_dimension(fx_rates))


def backfill_changes(current: list[DataFrame], older: list[DataFrame], weights: DataFrame,
                     country_currencies: DataFrame, fx_rates: DataFrame, seed: int = corridors.SEED) -> DataFrame:
    """What adding the extracts ``older`` would change in the fact made from ``current``."""
    def parts(extracts: list[DataFrame]) -> DataFrame:
        return materialize(ingest.invoice_parts(ingest.union_extracts(*extracts)), "invoice-parts")

    now, added = parts(current), parts(older)
    published, rebuilt = (fact_from_parts(reduce(DataFrame.unionByName, some), weights, country_currencies, fx_rates, seed)
                          for some in ([now], [now, added]))
    return changes.fact_changes(published, rebuilt)


def rebuild_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What backfilling the older extract would add, remove and change in the fact of the current one."""
    return backfill_changes([read_table(spark, base_dir, "invoice_lines")], [read_table(spark, base_dir, "legacy_invoice_lines")],
                            *(read_table(spark, base_dir, name) for name in ("dest_weights", "country_currencies", "fx_rates")))
