"""Exact global rankings without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` makes Spark move every row
into one task. For sender tables with hundreds of millions of rows that task
becomes the whole job. This module computes the same positions in parallel:

1. Range-partition the rows on the full sort key (Spark samples the key to
   pick boundaries) and sort each partition. Ties on the leading value are
   split across partitions by the trailing tie-breaker, so a value held by a
   third of all rows still spreads over many tasks.
2. Tag each row with its partition and its index inside the partition, then
   write the tagged rows once to the shared folder, so later jobs see exactly
   the same layout and a lost executor cannot change it.
3. Count rows per partition. Only this table, one row per partition, reaches
   the driver; it turns into per-partition offsets.
4. Position = offset of the partition + index inside it + 1.

``NTILE`` and ``PERCENT_RANK`` follow from the position and the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import small_side
from remitflow.session import ensure_checkpoint_dir
from remitflow.sources.scratch import materialize

_PART = "__rf_part"
_MONO = "__rf_mono"


def with_global_position(df: DataFrame, order: Sequence[Column],
                         name: str = "position") -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in ``order`` over the whole frame.

    ``order`` should be a total order (end it with a unique key) for the
    positions to be reproducible; any order gives a valid numbering of the
    materialised rows. Returns the frame and its row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = list(order)
    # the range partitioner samples its input in a job of its own; caching the
    # input lets that job and the shuffle share one evaluation of the upstream
    cached_before = df.storageLevel.useMemory or df.storageLevel.useDisk
    source = df if cached_before else df.persist(StorageLevel.MEMORY_AND_DISK)
    laid_out = (source.repartitionByRange(*order)
                      .sortWithinPartitions(*order)
                      .select("*", F.spark_partition_id().alias(_PART),
                              F.monotonically_increasing_id().alias(_MONO)))
    laid_out = materialize(laid_out, "positions")
    if not cached_before:
        source.unpersist()
    counts = {row[0]: row[1] for row in
              laid_out.groupBy(_PART).agg(F.count(F.lit(1))).collect()}
    offsets: list[int] = []
    total = 0
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(part, 0)
    # monotonically_increasing_id is (partition << 33) + index in partition
    index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PART) + 1)
    else:
        offset = F.lit(0)
    positioned = laid_out.withColumn(name, (offset + index + F.lit(1)).cast("long"))
    return positioned.drop(_PART, _MONO), total


def ntile_from_position(position: Column, n_rows: int, k: int) -> Column:
    """``NTILE(k)`` over ``n_rows`` ordered rows, from a 1-based position.

    The first ``n_rows mod k`` tiles hold one row more than the rest.
    """
    q, r = divmod(n_rows, k)
    i = position - F.lit(1)
    big = F.lit(r * (q + 1))
    head = F.floor(i / F.lit(q + 1)) + F.lit(1)
    if q == 0:
        return head.cast("long")
    tail = F.lit(r) + F.floor((i - big) / F.lit(q)) + F.lit(1)
    return F.when(i < big, head).otherwise(tail).cast("long")


def with_ntile(df: DataFrame, order: Sequence[Column], k: int,
               name: str) -> DataFrame:
    """Add ``NTILE(k) OVER (ORDER BY order)`` as column ``name``."""
    pos_col = f"__rf_pos_{name}"
    positioned, n = with_global_position(df, order, pos_col)
    return positioned.withColumn(name, ntile_from_position(F.col(pos_col), n, k)).drop(pos_col)


def _groups_of(positioned: DataFrame, value: str, pos: str,
               extra_aggs: Sequence[Column] = ()) -> DataFrame:
    return positioned.groupBy(value).agg(
        F.min(pos).alias("rank"), F.count(F.lit(1)).alias("group_rows"), *extra_aggs)


def _ordered_by_value(df: DataFrame, value: str, descending: bool,
                      tiebreak: Sequence[Column]) -> tuple[DataFrame, int]:
    v = F.col(value)
    lead = v.desc_nulls_last() if descending else v.asc_nulls_last()
    return with_global_position(df, [lead, *tiebreak], "__rf_pos")


def value_groups(df: DataFrame, value: str, descending: bool,
                 tiebreak: Sequence[Column], extra_aggs: Sequence[Column] = ()
                 ) -> tuple[DataFrame, int]:
    """One row per distinct ``value`` with its SQL ``RANK`` and group size.

    ``rank`` is 1 plus the number of rows whose value comes strictly earlier
    (greater when ``descending``); nulls sort last and tie with each other.
    The group table is usually far smaller than the input and carries any
    extra aggregates the caller needs, so shares can be computed without
    joining ranks back to every row.
    """
    positioned, n = _ordered_by_value(df, value, descending, tiebreak)
    return _groups_of(positioned, value, "__rf_pos", extra_aggs), n


def with_percent_rank(df: DataFrame, value: str, descending: bool,
                      tiebreak: Sequence[Column], name: str = "pct_rank"
                      ) -> tuple[DataFrame, int]:
    """Add SQL ``PERCENT_RANK``: (rank - 1) / (N - 1), 0 when N = 1.

    Ties share a rank. The rank of each distinct value is joined back to the
    positioned rows on the value with null-safe equality; adaptive execution
    broadcasts the group table when it is small and splits a hot value when
    it is not.
    """
    positioned, n = _ordered_by_value(df, value, descending, tiebreak)
    groups = _groups_of(positioned, value, "__rf_pos").select(
        F.col(value).alias("__rf_value"), "rank")
    joined = positioned.join(groups, positioned[value].eqNullSafe(groups["__rf_value"]), "inner")
    denom = float(n - 1) if n > 1 else None
    pct = ((F.col("rank") - F.lit(1)).cast("double") / F.lit(denom)) if denom else F.lit(0.0)
    return joined.withColumn(name, pct).drop("__rf_value", "rank", "__rf_pos"), n


def with_ntiles(df: DataFrame, key: str,
                tiles: Sequence[tuple[str, str, bool, int]]) -> DataFrame:
    """Several ``NTILE`` columns from one distributed sort.

    ``tiles`` holds ``(name, value column, descending, k)``; each orders by
    the numeric value (nulls last) and then by ``key`` ascending (nulls
    last), which must be unique. The orderings are stacked into one narrow
    table tagged by ordering number, with descending values negated, so a
    single range-partitioned sort positions all of them; ordering ``i`` holds
    positions ``i*N+1 .. (i+1)*N``. The positions are pivoted back per key
    and joined to ``df`` on the key, null keys matching.
    """
    stacked = None
    for i, (_, value, descending, _) in enumerate(tiles):
        v = F.col(value).cast("double")
        part = df.select(F.lit(i).alias("__rf_o"), F.col(value).isNull().alias("__rf_vnull"),
                         (-v if descending else v).alias("__rf_v"),
                         F.col(key).isNull().alias("__rf_knull"), F.col(key).alias("__rf_k"))
        stacked = part if stacked is None else stacked.unionByName(part)
    order = [F.col(c).asc() for c in ("__rf_o", "__rf_vnull", "__rf_v", "__rf_knull", "__rf_k")]
    positioned, total = with_global_position(stacked, order, "__rf_pos")
    n = total // len(tiles) if tiles else 0
    within = F.col("__rf_pos") - F.col("__rf_o").cast("long") * F.lit(n)
    pivoted = positioned.groupBy("__rf_k").agg(*[
        F.max(F.when(F.col("__rf_o") == i, within)).alias(f"__rf_p{i}")
        for i in range(len(tiles))])
    cols = [ntile_from_position(F.col(f"__rf_p{i}"), n, k).alias(name)
            for i, (name, _, _, k) in enumerate(tiles)]
    scored = pivoted.select("__rf_k", *cols)
    joined = df.join(scored, df[key].eqNullSafe(scored["__rf_k"]), "inner")
    return joined.drop("__rf_k")


def ntiles_per_group(df: DataFrame, group: str, key: str,
                     tiles: Sequence[tuple[str, str, bool, int]]) -> DataFrame:
    """``NTILE`` columns within each group, for all groups from one distributed sort.

    ``tiles`` and ties are as in :func:`with_ntiles`; ``key`` is unique within a group. Returns
    (group, key, one column per tile). A group of any size spreads over many tasks: the
    sort key starts with the group and the ordering, and a row's position within its
    ordering follows from the group's size and start. One row per group is broadcast after its count is checked.
    """
    ordering = F.array(*(
        F.struct(F.lit(i).alias("o"), F.col(value).isNull().alias("vnull"),
                 (-F.col(value).cast("double") if descending else F.col(value).cast("double")).alias("v"))
        for i, (_, value, descending, _) in enumerate(tiles)))
    stacked = df.select(group, F.col(key).isNull().alias("__rf_knull"), F.col(key).alias("__rf_k"), F.inline(ordering))
    positioned, _ = with_global_position(stacked, [F.col(c).asc() for c in (group, "o", "vnull", "v", "__rf_knull", "__rf_k")],
                                         "__rf_pos")
    bounds = positioned.groupBy(F.col(group).alias("__rf_g")).agg(
        F.min("__rf_pos").alias("__rf_start"), (F.count(F.lit(1)) / F.lit(len(tiles))).cast("long").alias("__rf_n"))
    placed = positioned.join(small_side(bounds), F.col(group) == F.col("__rf_g"))
    index = F.col("__rf_pos") - F.col("__rf_start") - F.col("o") * F.col("__rf_n")

    def tile(k: int) -> Column:
        # the first n mod k tiles hold one row more than the rest
        size, longer = F.floor(F.col("__rf_n") / F.lit(k)), F.col("__rf_n") % F.lit(k)
        head = longer * (size + F.lit(1))
        return F.when(index < head, F.floor(index / (size + F.lit(1))) + F.lit(1)).otherwise(
            longer + F.floor((index - head) / size) + F.lit(1)).cast("long")

    return placed.groupBy(group, F.col("__rf_k").alias(key)).agg(*(
        F.max(F.when(F.col("o") == i, tile(k))).alias(name) for i, (name, _, _, k) in enumerate(tiles)))
