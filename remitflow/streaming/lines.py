"""Stream invoice lines into transfers, merging late lines into their invoice.

Lines are cleaned as in batch and aggregated per invoice with Spark's
stateful streaming aggregation: the earliest line's sender and country (by
``min`` over (time, value)), the earliest time, the exact pence sum and the
line count are all mergeable, so a line arriving batches later simply updates
its invoice's state. Each batch upserts the touched transfers into a table
keyed by ``transfer_id``; progress and state live in the checkpoint, so a
restart neither loses nor double counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remitflow.operators.ingest import clean_lines, lines_to_transfers_one_pass, to_canonical_lines
from remitflow.sources.versions import TableSet
from remitflow.streaming.current import current_table, keep_current

TRANSFER_ROW_SCHEMA = T.StructType([
    T.StructField("transfer_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transfer_ts", T.TimestampNTZType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("send_amount_gbp", T.DoubleType()),
    T.StructField("n_line_items", T.LongType()),
])


def transfers_from_line_stream(lines: DataFrame) -> DataFrame:
    """The streaming plan: raw line stream to per-invoice transfer state."""
    return lines_to_transfers_one_pass(clean_lines(to_canonical_lines(lines)))


def read_line_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                     files_per_batch: int = 1) -> DataFrame:
    """Invoice-line files arriving in ``source_dir``, a few files per micro-batch."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def stream_lines_to_transfers(spark: SparkSession, source_dir: str, schema: T.StructType,
                              target_dir: str, checkpoint_dir: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Process all arrived line files, then return the current transfer table."""
    plan = transfers_from_line_stream(read_line_stream(spark, source_dir, schema, files_per_batch))
    keep_current(plan, target_dir, checkpoint_dir,
                 lambda tables, rows: tables.change("transfers", rows, ["transfer_id"]), "update")
    return current_transfers(spark, target_dir)


def current_transfers(spark: SparkSession, target_dir: str) -> DataFrame:
    """The transfer table as of the last committed batch."""
    return current_table(TableSet(spark, target_dir), "transfers", TRANSFER_ROW_SCHEMA)
