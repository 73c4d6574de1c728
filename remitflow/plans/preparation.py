"""The preparation job: raw invoice-line extracts to the priced transfer fact.

Steps: read the extracts with their own headers, stop before anything is
written if a required column is missing, map the headers, report lines in/kept/dropped and write the
dropped lines with their reason as a quarantine table, roll lines up
to transfers, draw destinations and corridors, draw tariffs, price, report
the integrity and activity profiles (they never fail the run), and write the fact and both
dimensions as tables and as CSV, replacing earlier output.

The transfers feed both the sender origins and the labelling join, and the
labelled transfers feed both the tariff draw and the pricing join, so each is
written once to the shared folder instead of being rebuilt from the raw lines.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators import concentration, corridors, customers, ingest, pricing, profiling
from remitflow.session import ensure_checkpoint_dir, published_path
from remitflow.sources.scratch import intermediate_tables, materialize
from remitflow.sources.csv_files import LATIN_1, read_extract_csv, write_csv
from remitflow.sources.tables import read_table
from remitflow.sources.warehouse import publish_table

log = logging.getLogger("remitflow.preparation")

EXTRACTS = ("invoice_lines", "legacy_invoice_lines")


@dataclass
class PreparationResult:
    """What the preparation job wrote and reported."""

    fact: DataFrame
    dim_corridor: DataFrame
    dim_fx: DataFrame
    audit: dict
    integrity: dict
    profile: dict


def prepare_transfers(spark: SparkSession, extracts: dict[str, DataFrame], weights: DataFrame,
                      country_currencies: DataFrame, fx_rates: DataFrame, out_dir: str,
                      seed: int = corridors.SEED, csv_dir: str | None = None
                      ) -> PreparationResult:
    """Run the whole preparation on already-read inputs and publish its tables."""
    ensure_checkpoint_dir(spark)
    for name, df in extracts.items():
        ingest.require_columns(df, name)
    lines = ingest.union_extracts(*extracts.values())

    audit = ingest.cleaning_audit(lines).first().asDict()
    log.info("lines in %(lines_in)s, kept %(lines_kept)s, dropped %(lines_dropped)s", audit)
    base = out_dir.rstrip("/")
    publish_table(ingest.line_rejections(lines), "quarantine_lines", f"{base}/quarantine_lines")

    transfers = materialize(ingest.transfers_from_lines(lines), "transfers")
    assignments = corridors.assign_destinations(corridors.sender_origins(transfers), weights, seed)
    labelled = corridors.assign_corridors(transfers, assignments, country_currencies)
    labelled = materialize(labelled, "labelled")

    # written once, as pricing and the dimension table both read the tariffs
    dim_corridor = materialize(corridors.corridor_tariffs(corridors.distinct_corridors(labelled), seed), "tariffs")
    dim_fx = pricing.fx_dimension(fx_rates)
    fact = pricing.price_transfers(labelled, dim_corridor, dim_fx)

    written_fact = publish_table(fact, "fct_transfers", f"{base}/fct_transfers")
    written_corridor = publish_table(dim_corridor, "dim_corridor", f"{base}/dim_corridor")
    written_fx = publish_table(dim_fx, "dim_fx", f"{base}/dim_fx")

    integrity = profiling.integrity_profile(written_fact, written_corridor).first().asDict()
    log.info("integrity: %s", integrity)

    staged = customers.stage_transfers(written_fact)
    profile = {
        **profiling.sender_activity_profile(written_fact).first().asDict(),
        **concentration.top_fraction_share(staged).first().asDict(),
        **profiling.median_fee_rate(written_fact).first().asDict(),
        "top_corridors": [row.asDict() for row in profiling.top_corridors(written_fact).collect()],
    }
    log.info("profile: %s", profile)

    csv_base = (csv_dir or f"{base}/csv").rstrip("/")
    for name, df in (("fct_transfers", written_fact), ("dim_corridor", written_corridor),
                     ("dim_fx", written_fx)):
        write_csv(df, f"{csv_base}/{name}")
    return PreparationResult(written_fact, written_corridor, written_fx, audit, integrity,
                             profile)


def augment_transfers_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          seed: int = corridors.SEED, csv_extracts: list[str] | None = None,
                          encoding: str = LATIN_1) -> PreparationResult:
    """Read the raw tables under ``base_dir`` and run the preparation.

    With ``csv_extracts`` the invoice lines come from those CSV files, each with
    its own header, instead of the Parquet extracts.
    """
    if csv_extracts:
        extracts = {path: read_extract_csv(spark, path, encoding) for path in csv_extracts}
    else:
        extracts = {name: read_table(spark, base_dir, name) for name in EXTRACTS}
    with intermediate_tables(spark):
        return prepare_transfers(
            spark, extracts, read_table(spark, base_dir, "dest_weights"),
            read_table(spark, base_dir, "country_currencies"), read_table(spark, base_dir, "fx_rates"),
            out_dir or published_path(spark, "prepared"), seed)


def augment_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published transfer fact, prepared from the raw extracts."""
    return augment_transfers_job(spark, base_dir).fact


#: Figures of the profile that describe the whole fact.
PROFILE_METRICS = ("n_senders", "median_transfers", "p90_transfers", "max_transfers", "pct_single", "top_share_pct",
                   "null_corridor_rows", "null_fx_rate_rows", "fee_below_floor_rows", "non_positive_amount_rows",
                   "median_fee_pct")


def preparation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the job reports of the fact it made, one row per figure; busiest corridors have their own."""
    made = augment_transfers_job(spark, base_dir)
    figures = made.integrity | made.profile
    rows = [(name, None, figures[name]) for name in PROFILE_METRICS]
    rows += [(name, top["corridor"], top[name]) for top in figures["top_corridors"]
             for name in ("n_transfers", "median_send_gbp")]
    return spark.createDataFrame([(name, corridor, None if value is None else float(value))
                                  for name, corridor, value in rows], "metric string, corridor string, value double")
