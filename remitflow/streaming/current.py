"""Tables that a stream keeps current, and the replay-safe step from one batch to the next.

A streaming job changes its tables once per micro-batch. The changes of a batch and the batch's
number are published in one step (see :mod:`remitflow.sources.versions`), so a batch that Spark
runs again after a stop finds its number there and changes nothing. That also holds
when its changes have since been merged into larger layers. Merging keeps the cost of a read or a
batch from growing with the number of batches before it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remitflow.operators.spreading import tasks_for
from remitflow.sources.scratch import intermediate_tables, materialize
from remitflow.sources.tables import TRANSFER_SCHEMA
from remitflow.sources.versions import TableSet, rows_without

ARRIVAL_COLUMN = "arrival_seq"


def read_transfer_stream(spark: SparkSession, source_dir: str, schema: T.StructType = TRANSFER_SCHEMA,
                         files_per_batch: int = 1) -> DataFrame:
    """Landed transfer files arriving in ``source_dir``."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def keep_current(rows: DataFrame, folder: str, checkpoint_dir: str,
                 change: Callable[[TableSet, DataFrame], None], output_mode: str = "append") -> TableSet:
    """Pass every batch of ``rows`` that is available now to ``change``, then return the tables.

    ``change`` gets the tables in ``folder`` and the batch's rows, and changes the tables; they are
    published when it returns. Progress lives in ``checkpoint_dir``; a later run resumes
    after the last batch. Tables belong to one checkpoint: a new one would count all rows again, so it needs a new folder.
    """
    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        tables = TableSet(spark, folder)
        stream = json.loads(spark.read.text(f"{checkpoint_dir}/metadata", wholetext=True).first()[0])["id"]
        if tables.progress.get("stream", stream) != stream:
            raise ValueError(f"{folder} is kept current by a stream with another checkpoint")
        if number <= tables.progress.get("batch", -1):
            return
        with intermediate_tables(spark):
            # a stateful batch must be worked out only once, as doing so updates its state
            arrived = materialize(batch, "batch")
            # a running stream keeps the number of tasks it began with, however large its tables grow
            with tasks_for(spark, tables.most_rows() + arrived.count()):
                change(tables, arrived)
        tables.publish(stream=stream, batch=number)

    query = (rows.writeStream.outputMode(output_mode)
                 .foreachBatch(handle)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return TableSet(rows.sparkSession, folder)


def current_table(tables: TableSet, name: str, schema: str | T.StructType) -> DataFrame:
    """The table as of the last batch, or no rows of ``schema`` if there has been none."""
    return tables.read(name) if name in tables else tables.spark.createDataFrame([], schema)


def first_seen(tables: TableSet, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``rows`` that the table doesn't hold yet; they are added to it."""
    found = rows.select(*keys).distinct()
    new = materialize(rows_without(found, tables.read(name), keys) if name in tables else found, "first-seen")
    tables.change(name, new, keys)
    return new
