"""Intermediate tables in the shared folder, to cut long lineages.

``materialize`` writes a frame once as Parquet under the session's shared
checkpoint folder and reads it back. Later jobs start from those files: a
lost executor costs a re-read, not a recomputation from the raw inputs, and
unlike ``DataFrame.checkpoint`` the plan is evaluated once, not twice.

A frame may be read long after the function that made it returned, so tables
stay until ``intermediate_tables``, which a job wraps around its work, ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from remitflow.session import work_path


_MARK = "_remitflow_materialized"

# Folders written inside each open ``intermediate_tables`` block, innermost last.
_open_blocks: list[list[str]] = []


@contextmanager
def intermediate_tables(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block when it ends.

    Everything the block returns must have been written elsewhere by then; with
    ``keep_last`` the table written last stays, for the block around this one.
    """
    written: list[str] = []
    _open_blocks.append(written)
    try:
        yield
    finally:
        _open_blocks.pop()
        if keep_last and written and _open_blocks:
            _open_blocks[-1].append(written[-1])
        for path in written[:-1] if keep_last else written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and return it read back.

    A frame that this function itself returned is passed through unchanged;
    any transformation of it yields a new frame, which is written again.
    """
    if getattr(df, _MARK, False):
        return df
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{label}-{uuid.uuid4().hex}")
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    setattr(written, _MARK, True)
    return written
