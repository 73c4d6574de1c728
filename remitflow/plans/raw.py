"""Reports over the raw invoice-line extracts and the preparation chain.

The chain is: stack extracts, clean lines, roll up to transfers, fix each
sender's origin, draw destinations, label corridors, draw tariffs, price.
Each function returns one stage of it (or a report on one stage) as a lazy
DataFrame, reading the tables from the folder it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import concentration, corridors, customers, ingest, pricing
from remitflow.session import ensure_checkpoint_dir, published_path
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table
from remitflow.sources.warehouse import publish_table

EXTRACTS = ("invoice_lines", "legacy_invoice_lines")

# Reference SQL (DuckDB): the marts computed on the fact prepared from raw lines.
RAW_LINES_CONCENTRATION_SQL = (f"WITH transfers AS ({pricing.PRICE_TRANSFERS_SQL}) "
                               f"SELECT * FROM ({concentration.VOLUME_CONCENTRATION_SQL})")
RAW_LINES_CUSTOMER_SCORES_SQL = (f"WITH transfers AS ({pricing.PRICE_TRANSFERS_SQL}) "
                                 f"SELECT * FROM ({customers.CUSTOMER_SCORES_SQL})")


def read_extracts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Both raw extracts, keyed by table name, with their stored headers."""
    return {name: read_table(spark, base_dir, name) for name in EXTRACTS}


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    extracts = read_extracts(spark, base_dir)
    for name, df in extracts.items():
        ingest.require_columns(df, name)
    return ingest.union_extracts(*extracts.values())


def _clean(spark, base_dir):
    return ingest.clean_lines(_lines(spark, base_dir))


def _transfers(spark, base_dir):
    return ingest.transfers_from_lines(_lines(spark, base_dir))


def _assignments(spark, base_dir, transfers=None):
    transfers = _transfers(spark, base_dir) if transfers is None else transfers
    return corridors.assign_destinations(corridors.sender_origins(transfers),
                                         read_table(spark, base_dir, "dest_weights"))


def _labelled(spark, base_dir):
    """Labelled transfers, written once: tariffs and pricing both read them."""
    ensure_checkpoint_dir(spark)
    # the transfers feed both the sender origins and the labelling join; Spark
    # does not reuse the line aggregation across the two, so write it once
    transfers = materialize(_transfers(spark, base_dir), "transfers")
    labelled = corridors.assign_corridors(transfers, _assignments(spark, base_dir, transfers),
                                          read_table(spark, base_dir, "country_currencies"))
    return materialize(labelled, "labelled")


def prepared_fact(spark: SparkSession, base_dir: str, labelled: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Priced fact, corridor dimension and currency dimension from raw lines."""
    labelled = _labelled(spark, base_dir) if labelled is None else labelled
    # written once: the join first counts the tariffs, and must not draw them from all transfers again
    tariffs = materialize(corridors.corridor_tariffs(corridors.distinct_corridors(labelled)), "tariffs")
    fx = pricing.fx_dimension(read_table(spark, base_dir, "fx_rates"))
    return pricing.price_transfers(labelled, tariffs, fx), tariffs, fx


def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header mapping of each extract."""
    return ingest.header_mapping(spark, read_extracts(spark, base_dir))


def require_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required-column check of each extract."""
    return ingest.column_check(spark, read_extracts(spark, base_dir))


def union_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both extracts stacked by canonical column name."""
    return _lines(spark, base_dir)


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, typed lines with sender id and line amount."""
    return _clean(spark, base_dir)


def line_rejections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dropped lines with the first rule they fail, written as the quarantine table.

    The table ``quarantine_lines`` is replaced under ``out_dir`` (default: the
    shared folder) and returned as read back.
    """
    location = f"{(out_dir or published_path(spark, 'quarantine')).rstrip('/')}/quarantine_lines"
    return publish_table(ingest.line_rejections(_lines(spark, base_dir)), "quarantine_lines",
                         location)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, kept and dropped."""
    return ingest.cleaning_audit(_lines(spark, base_dir))


def lines_to_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One transfer per invoice."""
    return _transfers(spark, base_dir)


def transfer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers and distinct senders from the lines."""
    return ingest.transfer_counts(_transfers(spark, base_dir))


def lines_country_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders whose kept lines show more than one country."""
    return ingest.country_changes_from_lines(_lines(spark, base_dir))


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines stored more than once within an extract."""
    return ingest.duplicate_lines(read_extracts(spark, base_dir))


def sender_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin country of each sender."""
    return corridors.sender_origins(_transfers(spark, base_dir))


def destination_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw intervals from the destination weights."""
    return corridors.destination_intervals(read_table(spark, base_dir, "dest_weights"))


def assign_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One destination per sender."""
    return _assignments(spark, base_dir)


def assign_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers labelled with destination, currencies and corridor."""
    return _labelled(spark, base_dir)


def distinct_corridors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct corridors of the labelled transfers."""
    return corridors.distinct_corridors(_labelled(spark, base_dir))


def corridor_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corridor dimension with drawn tariffs."""
    return corridors.corridor_tariffs(corridors.distinct_corridors(_labelled(spark, base_dir)))


def fx_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked currency dimension."""
    return pricing.fx_dimension(read_table(spark, base_dir, "fx_rates"))


def price_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17-column priced transfer fact from raw lines."""
    return prepared_fact(spark, base_dir)[0]


def _raw_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender metrics from raw lines. They need no price, so transfers are only labelled."""
    labelled = _labelled(spark, base_dir)
    return customers.customer_metrics(labelled.withColumn("transfer_date", F.to_date("transfer_ts")))


def raw_lines_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline concentration computed end to end from raw lines."""
    return concentration.volume_concentration(_raw_metrics(spark, base_dir))


def raw_lines_customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores computed end to end from raw lines."""
    return customers.customer_rfm(_raw_metrics(spark, base_dir))
