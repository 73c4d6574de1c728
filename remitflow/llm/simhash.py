"""SimHash near-duplicate groups, found by pigeonring filtering.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most three. The bits are cut into 16 segments on a ring. If two fingerprints
differ in at most ``d`` bits, some segment starts a chain in which the first
``l`` segments differ in at most ``l * d / 16`` bits, for every ``l``. With
``d = 3`` the first five segments of the chain are equal, and the next five
differ in one bit at most, so their first two or their last three are equal
too. Fingerprints that agree on such a set of segments are candidates; those
whose chain breaks a budget are pruned, and the full bit distance decides.

Only distinct fingerprints are compared. Crowded candidate lists are cut into
blocks and compared block against block, so one task never holds a whole list,
and a task reports a spanning forest of the links it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.components import components
from remitflow.operators.joins import large_side
from remitflow.sources.scratch import materialize

SEGMENTS, WIDTH = 16, 4
#: Most fingerprints of one candidate list that are compared at once.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    else:
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = [digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle)))]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(octets), 65536):
        ones += np.unpackbits(octets[start:start + 65536], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3, keep: list[str] = ()) -> DataFrame:
    """(id, fp, kept columns) of every row; fp is the fingerprint as a signed 64-bit integer."""
    names = ["id", "fp", *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py() or b"", shingle) for x in batch.column(1)],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values), *batch.columns[2:]], names)

    kind = docs.schema[id_col].dataType.simpleString()
    more = "".join(f", `{n}` {docs.schema[n].dataType.simpleString()}" for n in keep)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("_text"), *keep).mapInArrow(
        run, f"id {kind}, fp bigint{more}")


def chain_keys(distance: int) -> list[tuple[int, int]]:
    """(mask, start) of every set of segments on which linked fingerprints can agree."""
    if not 0 <= distance <= 3:
        raise ValueError("the bit distance must be 0 to 3")
    keys = []
    for start in range(SEGMENTS):
        for parts in ((0, 1, 2, 3, 4, 5, 6), (0, 1, 2, 3, 4, 7, 8, 9)):
            mask = sum(0xF << (WIDTH * ((start + p) % SEGMENTS)) for p in parts)
            keys.append((mask, start))
    return keys


def chain_holds(difference: np.ndarray, start: int, distance: int) -> np.ndarray:
    """True where every chain from segment ``start`` keeps its share of the distance."""
    turned = difference if start == 0 else (
        (difference >> np.uint64(WIDTH * start)) | (difference << np.uint64(64 - WIDTH * start)))
    good = np.ones(difference.shape, dtype=bool)
    for length in (5, 10, 15, 16):
        mask = np.uint64((1 << (WIDTH * length)) - 1)
        good &= np.bitwise_count(turned & mask) <= length * distance // SEGMENTS
    return good


def _forest(left: np.ndarray, right: np.ndarray, start: int, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two blocks of fingerprints (or within one)."""
    nodes = np.unique(np.concatenate([left, right]))
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links, at_right = [], np.searchsorted(nodes, right)
    for a, i in zip(left, np.searchsorted(nodes, left)):
        difference = right ^ a
        near = np.flatnonzero(chain_holds(difference, start, distance))
        near = near[np.bitwise_count(difference[near]) <= distance]
        for j in at_right[near]:
            x, y = root(int(i)), root(int(j))
            if x != y:
                parent[y] = x
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b) between distinct fingerprints ``fp``: enough links to join every linked group."""
    masks = [F.struct(F.lit(i).alias("key"), F.col("fp").bitwiseAND(
        F.lit(np.uint64(mask).astype(np.int64).item())).alias("part"))
        for i, (mask, _) in enumerate(chain_keys(distance))]
    starts = [start for _, start in chain_keys(distance)]
    listed = prints.select("fp", F.explode(F.array(*masks)).alias("k")).select("fp", "k.key", "k.part")
    crowds = (listed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), "fp"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    paired = (listed.join(large_side(crowds), ["key", "part"]).select("key", "part", "fp", own.alias("own"),
                                                          F.explode(others).alias("pair"))
              .groupBy("key", "part", "pair")
              .agg(F.collect_list(F.struct("own", "fp")).alias("members")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            offsets = batch.column("members").offsets.to_numpy()
            members = batch.column("members").values
            own_block = members.field("own").to_numpy()
            values = members.field("fp").to_numpy().view(np.uint64)
            keys = batch.column("key").to_numpy()
            for i, key in enumerate(keys):
                part = slice(offsets[i], offsets[i + 1])
                side, fps = own_block[part], values[part]
                left = fps[side == side.min()]
                right = fps[side == side.max()]
                found += _forest(left, right, starts[key], distance)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return paired.select("key", "members").mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3, keep: list[str] = ()) -> DataFrame:
    """One row per input row: its id, ``fingerprint``, ``component_id``, ``group_key`` and kept columns.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null or empty text has fingerprint zero and links like any other.
    Rows that repeat stay, each with its group; a null id never names a group
    unless all ids in it are null. Where ids repeat, ``group_key`` still tells
    groups apart.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle, keep), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    groups = components(links(distinct.select("fp"), distance))
    grouped = distinct.join(large_side(groups), distinct.fp == groups.node, "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("component"))
    named = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    answer = grouped.join(large_side(named), "component").select("fp", "component_id", F.col("component").alias("group_key"))
    return prints.join(large_side(answer), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "group_key", *keep)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group: the one with the smallest id, a null id coming last."""
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.xxhash64(id_col, text_col).alias("_key"))
    groups = near_duplicates(keyed, "_id", "_text", shingle, distance, ["_key"])
    first = groups.groupBy("group_key").agg(F.min(F.struct(
        F.col("_id").isNull().alias("last"), F.col("_id"), F.col("_key"))).alias("first")).select("first._key")
    return keyed.select("_row", "_key").join(large_side(first), "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
