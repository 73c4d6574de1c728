"""Large tables dealt to tasks of a bounded number of rows.

Spark sizes tasks by compressed bytes. Transfers and invoice lines compress to a few bytes a
row, so what counts as one small task can hold many millions of rows, all of which
an aggregate, sort or window then keeps in memory at once. Here the number of tasks follows from the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 1_500_000


def spread(df: DataFrame, *keys: str | Column, n_rows: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with rows of equal ``keys`` in the same task, and about ``rows_per_task`` rows in each.

    Groups and windows over these keys and further ones need no other shuffle. ``n_rows`` saves counting ``df``.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.repartition(max(-(-n_rows // rows_per_task), df.sparkSession.sparkContext.defaultParallelism), *keys)


@contextmanager
def tasks_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Deal what is shuffled in the block to enough tasks for ``n_rows``, or to as many as the session asks for, if more.

    This is for work with many joins and groups. Everything must be written before the block ends.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(usual), -(-n_rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
