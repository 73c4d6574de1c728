"""Intake of CSV extracts from systems with their own headers and date layouts.

Fields may hold line breaks. Spark then reads each file in one task, so large deliveries should come
as many files; everything after the read is spread as usual.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators import ingest
from remitflow.sources.csv_files import read_extract_csv

log = logging.getLogger("remitflow.intake")


def ingest_extracts(spark: SparkSession, date_layouts: Mapping[str, Sequence[str]], encoding: str = "UTF-8") -> DataFrame:
    """Typed, cleaned lines of the CSV files or folders named in ``date_layouts``.

    Each has the layouts in which its dates are written, such as ``dd.MM.yyyy HH:mm:ss``; a
    date in any other form drops the line, so day and month are never swapped. The job stops before it reads any line if
    an extract lacks a required column, and reports how many lines it kept and dropped.
    """
    extracts = {path: ingest.require_columns(read_extract_csv(spark, path, encoding, multi_line=True), path)
                for path in date_layouts}
    lines = {path: ingest.union_extracts(extract) for path, extract in extracts.items()}
    audits = [ingest.cleaning_audit(lines[path], layouts).select(F.lit(path).alias("path"), "*")
              for path, layouts in date_layouts.items()]
    for row in reduce(DataFrame.unionByName, audits).collect():
        log.info("%(path)s: lines in %(lines_in)s, kept %(lines_kept)s, dropped %(lines_dropped)s", row.asDict())
    return reduce(DataFrame.unionByName, [ingest.clean_lines(lines[path], layouts) for path, layouts in date_layouts.items()])
