"""The modelling job: landed transfers to staging, metrics, five marts and tests.

Staging and customer metrics are exposed as views (not stored). The metrics
feed two marts, so the marts read one copy written to the shared folder. The five
marts are written as tables, replacing earlier ones, and all 30 declared data
tests run on what was written; every test is reported, failures included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators import concentration, customers, marts, quality
from remitflow.session import ensure_checkpoint_dir, published_path
from remitflow.sources.scratch import materialize
from remitflow.sources.tables import read_table, read_transfers
from remitflow.sources.warehouse import publish_table, publish_view

MART_TABLES = ("dim_customer_rfm", "fct_volume_concentration", "fct_corridor_summary",
               "fct_seasonality_day_of_month", "fct_seasonality_weekday")


def build_marts_from(spark: SparkSession, transfers: DataFrame, tariffs: DataFrame,
                     fx: DataFrame, out_dir: str) -> DataFrame:
    """Build views and marts from the given inputs; return the quality report."""
    ensure_checkpoint_dir(spark)
    staged = publish_view(customers.stage_transfers(transfers), "stg_transfers")
    # the view is the lazy definition; the marts read one written copy of it
    metrics_view = publish_view(customers.customer_metrics(staged), "int_customer_metrics")
    metrics = materialize(metrics_view, "customer_metrics")

    built = {
        "dim_customer_rfm": customers.customer_rfm(metrics),
        "fct_volume_concentration": concentration.volume_concentration(metrics),
        "fct_corridor_summary": marts.corridor_summary(staged),
        "fct_seasonality_day_of_month": marts.seasonality_day_of_month(staged),
        "fct_seasonality_weekday": marts.seasonality_weekday(staged),
    }
    base = out_dir.rstrip("/")
    written = {name: publish_table(df, name, f"{base}/{name}") for name, df in built.items()}
    return quality.quality_report(
        transfers, tariffs, fx, staged, written["dim_customer_rfm"],
        written["fct_volume_concentration"], written["fct_corridor_summary"],
        written["fct_seasonality_day_of_month"], written["fct_seasonality_weekday"])


def build_marts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the modelling job on the landed tables under ``base_dir``."""
    return build_marts_from(spark, read_transfers(spark, base_dir),
                            read_table(spark, base_dir, "tariffs"),
                            read_table(spark, base_dir, "fx_rates"),
                            out_dir or published_path(spark, "marts"))
