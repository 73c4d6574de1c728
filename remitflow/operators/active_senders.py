"""Distinct senders per corridor in any range of dates, from stored daily summaries.

Distinct counts of days can't be added up, so each corridor and day keeps a HyperLogLog sketch of its
senders beside the exact number of transfers. Sketches can be united without counting anyone twice. The
ranges asked for cut time into stretches; daily sketches are united once per stretch, and a range
unites its stretches, so overlapping ranges share the work.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the sketch's registers: a standard error of about 1.2%.
SKETCH_BITS = 13


def daily_senders(staged: DataFrame) -> DataFrame:
    """(corridor, date, transfers, sketch of senders): the summary that all ranges are answered from."""
    return staged.where("transfer_date IS NOT NULL").groupBy("corridor", "transfer_date").agg(
        F.count(F.lit(1)).alias("n_transfers"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("senders"))


def month_ranges(first: _dt.date, last: _dt.date) -> list[tuple[_dt.date, _dt.date]]:
    """Every run of one or more whole calendar months from that of ``first`` to that of ``last``."""
    starts = [_dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month + 1)]
    return [(a, b - _dt.timedelta(1)) for i, a in enumerate(starts) for b in starts[i + 1:]]


def active_senders(daily: DataFrame, ranges: Sequence[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Transfers and approximate distinct senders per corridor for each (first, last) date, both included.

    A corridor without transfers in a range has no row for it.
    """
    spark = daily.sparkSession
    cuts = sorted({day for first, last in ranges for day in (first, last + _dt.timedelta(1))})
    place = {day: i for i, day in enumerate(cuts)}
    wanted = spark.createDataFrame(
        [(first, last, place[first], place[last + _dt.timedelta(1)] - 1) for first, last in dict.fromkeys(ranges) if first <= last],
        "range_from date, range_to date, first int, last int").select(
        "range_from", "range_to", F.explode(F.sequence("first", "last")).alias("stretch"))
    stretches = spark.createDataFrame(
        [(i, day, end) for i, (day, end) in enumerate(zip(cuts, cuts[1:]))], "stretch int, start date, end date").select(
        "stretch", F.explode(F.sequence("start", F.date_sub("end", 1))).alias("transfer_date"))
    united = [F.sum("n_transfers").alias("n_transfers"), F.hll_union_agg("senders").alias("senders")]
    # one row per date asked for: bounded by the calendar, not by the data
    per_stretch = daily.join(F.broadcast(stretches), "transfer_date").groupBy("corridor", "stretch").agg(*united)
    return per_stretch.join(wanted, "stretch").groupBy("corridor", "range_from", "range_to").agg(*united).select(
        "corridor", "range_from", "range_to", "n_transfers",
        F.coalesce(F.hll_sketch_estimate("senders"), F.lit(0)).alias("approx_n_senders"))
