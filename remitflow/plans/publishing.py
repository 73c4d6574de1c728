"""Landing and exporting the fact and its dimensions.

``load_warehouse_tables`` lands the transfer fact and both dimensions as
named tables and checks each against its source. ``csv_round_trip`` exports
them as CSV and proves the export loses nothing. Output goes under the given
folder, or under the session's shared checkpoint folder when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.session import published_path
from remitflow.sources.csv_files import read_csv, write_csv
from remitflow.sources.tables import SCHEMAS, read_table
from remitflow.sources.warehouse import multiset_equal, publish_table

# Landed table names and the source table each is loaded from.
WAREHOUSE_TABLES = (("fct_transfers", "transfers"), ("dim_corridor", "tariffs"),
                    ("dim_fx", "fx_rates"))


def land_tables(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Create or replace each named table and verify it against its source.

    Returns one row per table with the row count read back. Stops when a
    written table does not equal its source as a multiset.
    """
    rows = []
    for name, df in sources.items():
        written = publish_table(df, name, f"{out_dir.rstrip('/')}/{name}")
        if not multiset_equal(df, written):
            raise RuntimeError(f"table {name} does not match its source after writing")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def load_warehouse_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Land transfers, tariffs and FX rates as fct_transfers, dim_corridor, dim_fx."""
    out_dir = out_dir or published_path(spark, "warehouse")
    sources = {name: read_table(spark, base_dir, src) for name, src in WAREHOUSE_TABLES}
    return land_tables(spark, sources, out_dir)


#: Stands for null in exports that must read back unchanged, empty text included.
NULL_MARK = "\\N"


def export_round_trip(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as CSV, read it back with its schema and compare.

    One row per table: rows written, rows read, and whether the read rows
    equal the source as a multiset.
    """
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path, null_value=NULL_MARK)
        back = read_csv(spark, path, df.schema, null_value=NULL_MARK)
        rows.append((name, df.count(), back.count(), multiset_equal(df, back)))
    return spark.createDataFrame(
        rows, "table_name string, n_rows_written bigint, n_rows_read bigint, identical boolean")


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """CSV export of the fact and dimensions, proven lossless."""
    out_dir = out_dir or published_path(spark, "csv_export")
    tables = {name: read_table(spark, base_dir, name).select(
                  *[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
              for name in ("transfers", "tariffs", "fx_rates")}
    return export_round_trip(spark, tables, out_dir)


# Reference SQL (DuckDB): row counts of the landed tables.
LOAD_WAREHOUSE_TABLES_SQL = """
SELECT 'fct_transfers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM transfers
UNION ALL SELECT 'dim_corridor', CAST(count(*) AS BIGINT) FROM tariffs
UNION ALL SELECT 'dim_fx', CAST(count(*) AS BIGINT) FROM fx_rates
"""

# Reference SQL: a lossless export writes and reads every row.
CSV_ROUND_TRIP_SQL = """
SELECT 'transfers' AS table_name, CAST(count(*) AS BIGINT) AS n_rows_written,
       CAST(count(*) AS BIGINT) AS n_rows_read, true AS identical FROM transfers
UNION ALL SELECT 'tariffs', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), true FROM tariffs
UNION ALL SELECT 'fx_rates', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), true FROM fx_rates
"""
