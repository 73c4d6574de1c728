"""Readers for the landed tables and the raw extracts.

Tables are Parquet files named after the table inside a folder the caller
passes in. Landed tables have a declared schema: a file that lacks one of its
columns stops the read, and values are cast to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSFER_SCHEMA = T.StructType([
    T.StructField("transfer_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transfer_ts", T.TimestampNTZType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("dest_country", T.StringType()),
    T.StructField("corridor", T.StringType()),
    T.StructField("send_currency", T.StringType()),
    T.StructField("dest_currency", T.StringType()),
    T.StructField("send_amount_gbp", T.DoubleType()),
    T.StructField("fee_gbp", T.DoubleType()),
    T.StructField("total_cost_gbp", T.DoubleType()),
    T.StructField("fx_mid_rate", T.DoubleType()),
    T.StructField("fx_spread", T.DoubleType()),
    T.StructField("customer_rate", T.DoubleType()),
    T.StructField("recipient_amount", T.DoubleType()),
    T.StructField("fx_margin_gbp", T.DoubleType()),
    T.StructField("n_line_items", T.LongType()),
])

TARIFF_SCHEMA = T.StructType([
    T.StructField("corridor", T.StringType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("dest_country", T.StringType()),
    T.StructField("dest_currency", T.StringType()),
    T.StructField("fee_pct", T.DoubleType()),
    T.StructField("min_fee_gbp", T.DoubleType()),
    T.StructField("fx_spread", T.DoubleType()),
])

FX_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("gbp_mid_rate", T.DoubleType()),
    T.StructField("as_of", T.StringType()),
])

SCHEMAS = {
    "transfers": TRANSFER_SCHEMA,
    "tariffs": TARIFF_SCHEMA,
    "fx_rates": FX_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name``; landed tables must have all columns of their declared schema.

    The stored schema is checked first: reading with the declared one would fill
    an absent column with nulls.
    """
    stored = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return stored
    missing = sorted(set(schema.names) - set(stored.columns))
    if missing:
        raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
    return stored.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def read_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed transfer fact, one row per delivered row."""
    return read_table(spark, base_dir, "transfers")
