"""The headline concentration, kept current without sorting all senders.

Beside each sender's volume, the job keeps how many senders lie in each volume band. Bands are
narrow: each power of two of pence is cut into 32. When a sender's total moves, the
sender leaves one band and enters another. There are at most a few thousand bands, so the
share of the top p percent is read off them, but for the one band in which the cut falls. That band
is split into ever finer ranges, each step counting only the senders within the range, until the
cut lies between two volumes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.functions.money import to_minor_units
from remitflow.operators.concentration import DEFAULT_CUTS, shares_row
from remitflow.operators.customers import stage_transfers
from remitflow.sources.scratch import materialize
from remitflow.sources.versions import TableSet, rows_within
from remitflow.streaming.current import keep_current, read_transfer_stream

#: Bits of a volume that tell its band; the first bit is always set.
BAND_BITS = 6
#: Ranges that a band is split into at each step.
SPLIT = 1024


def band_of(cents: Column) -> Column:
    """Number of the volume band, rising with the volume; null without a volume."""
    size = F.abs(cents)
    bits = F.length(F.bin(size))
    band = bits * 64 + F.call_function("shiftright", size, F.greatest(bits - BAND_BITS, F.lit(0)))
    return F.when(cents < 0, -band).otherwise(band)


def band_bounds(band: int) -> tuple[int, int]:
    """Least and greatest pence of a band."""
    bits, top = divmod(abs(band), 64)
    shift = max(bits - BAND_BITS, 0)
    low, high = top << shift, ((top + 1) << shift) - 1
    return (low, high) if band >= 0 else (-high, -low)


def add_volumes(tables: TableSet, rows: DataFrame) -> None:
    """Add a batch of transfers to their senders' volumes, and move the senders between bands."""
    amount = F.col("send_amount_gbp")
    added = materialize(stage_transfers(rows).groupBy("customer_id").agg(
        F.sum(to_minor_units(amount)).alias("cents")), "added")
    here = lambda df, sign: df.select(band_of(F.col("cents")).alias("band"), F.lit(sign).alias("senders"), "cents")
    before = None
    if "senders" in tables:
        before = materialize(rows_within(tables.read("senders"), added, ["customer_id"]), "before")
    tables.change("senders", added, ["customer_id"], {"cents": "sum"})
    moves = here(rows_within(tables.read("senders"), added, ["customer_id"]), 1)
    if before is not None:
        moves = moves.unionByName(here(before, -1))
    tables.change("bands", moves.groupBy("band").agg(
        F.sum("senders").alias("senders"), F.sum(F.col("senders") * F.coalesce("cents", F.lit(0))).alias("cents")),
        ["band"], {"senders": "sum", "cents": "sum"})
    tables.replace("volume_concentration", concentration_now(tables))


def _cut(groups: Iterable[tuple[int, int, int]], above: int, limit: float) -> tuple[int | None, int, int]:
    """(group in which the cut falls, senders above it, pence above it) for groups from the largest volume down.

    A volume is in the top share if fewer than ``limit`` senders have a greater one, so the cut falls in the
    last group that begins before the limit.
    """
    volume, found = 0, (None, above, 0)
    for group, senders, cents in groups:
        if above >= limit:
            break
        found = (group, above, volume)
        above, volume = above + senders, volume + cents
    return found


def top_cents(senders: DataFrame, bands: Sequence[tuple[int, int, int]], n_senders: int, cut: float) -> int:
    """Pence sent by the senders whose percent rank by volume is below ``cut``."""
    # percent rank = senders with a greater volume / (all senders - 1)
    limit = next_above(cut, n_senders)
    group, above, total = _cut(bands, 0, limit)
    if group is None:
        return total
    low, high = band_bounds(group)
    while True:
        width = -(-(high - low + 1) // SPLIT)
        place = F.floor((F.col("cents") - F.lit(low)) / F.lit(width)).cast("long") if width > 1 else F.col("cents") - F.lit(low)
        found = senders.where(F.col("cents").between(low, high)).groupBy(place.alias("place")).agg(
            F.count(F.lit(1)), F.sum("cents")).collect()
        group, above, more = _cut(sorted(map(tuple, found), reverse=True), above, limit)
        total += more
        if width == 1:
            return total + next(cents for place, _, cents in found if place == group)
        low, high = low + group * width, min(low + (group + 1) * width - 1, high)


def next_above(cut: float, n_senders: int) -> int:
    """The least number of greater senders whose percent rank, as a double, is not below ``cut``."""
    limit = max(int(cut * (n_senders - 1)) - 1, 0)
    while n_senders > 1 and limit / (n_senders - 1) < cut:
        limit += 1
    return max(limit, 1)


def concentration_now(tables: TableSet, cuts: Sequence[float] = DEFAULT_CUTS) -> DataFrame:
    """The headline row for the senders and bands in ``tables``."""
    bands = [tuple(r) for r in tables.read("bands").where("senders <> 0").select("band", "senders", "cents").collect()]
    n, total = sum(b[1] for b in bands), sum(b[2] for b in bands)
    # senders without any amount come last and add nothing
    ranked = sorted((b for b in bands if b[0] is not None), reverse=True)
    senders = tables.read("senders").where("cents IS NOT NULL")
    tops = [top_cents(senders, ranked, n, cut) for cut in cuts] if n else []
    return shares_row(tables.spark, n, total if ranked else None, tops, cuts)


def stream_volume_concentration(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Keep the share of the top senders current; return the row once caught up."""
    rows = read_transfer_stream(spark, source_dir, files_per_batch=files_per_batch)
    return keep_current(rows, out_dir, checkpoint_dir, add_volumes).read("volume_concentration")
