"""Published tables and views.

Tables are written with ``saveAsTable`` at an explicit location, so a named
table in the session catalog points at files in a folder every executor can
reach. Writing replaces the table; running a job twice never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or replace table ``name`` stored at ``location``; return it read back.

    The read-back goes to the files just written, so a temporary view that
    happens to share the name cannot stand in for the table.
    """
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.read.parquet(location)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a view, without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between ``left`` and ``right``.

    Each side is tagged +1 / -1 and grouped on every column (nulls equal,
    NaN equal); a group that does not cancel out is a difference. Partial
    aggregation keeps repeated rows cheap.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("__rf_side"))
                  .unionByName(right.select(*cols, F.lit(-1).alias("__rf_side"))))
    return (tagged.groupBy(*cols).agg(F.sum("__rf_side").alias("__rf_balance"))
                  .where(F.col("__rf_balance") != 0))


def multiset_equal(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same rows the same number of times."""
    if left.columns != right.columns:
        return False
    return multiset_difference(left, right).limit(1).count() == 0


def table_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each named table, read back from the catalog."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
