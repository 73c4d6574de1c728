"""Compression of vectors to short codes: the number of the nearest codebook entry for each part.

Vectors are put on a whole-number grid and cut into equal parts; each part
position has its own codebook, refined by rounds of assignment and averaging.

Distances are worked out on a trie over the distinct parts of a block of vectors:
one level per dimension, one leaf per distinct part, weighted by how often the
part occurs. A node holds the distances of its prefix to all entries, and its children
add one dimension to them, so parts with a common prefix share that work. The walk
goes depth first down to subtrees that are small enough to finish level by
level, so memory stays bounded. Leaves take the nearest entry and add their
weighted sums. Only these sums, one row per entry, are shuffled and brought back.

Odd input: vectors that are null or hold null or non-finite entries are left out, as
are vectors of another length than most. Repeated rows count each time. Among equally
near entries the first wins; first vectors with the same id are ordered by their entries.
With fewer vectors than entries there are as many entries as vectors. A
length that the number of parts doesn't divide is filled up with zeros. An empty table
gives an empty result. Other columns may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.vectors import matrix, usable
from remitflow.operators.joins import small_side
from remitflow.sources.scratch import materialize

#: Grid steps per unit.
STEPS = 256
#: Leaves that are finished at once.
SUBTREE = 8192
#: Vectors per trie; Arrow batches are joined up to this size, so that more parts share prefixes.
BLOCK = 65536


def parts_of(column: pa.Array, parts: int) -> np.ndarray:
    """Grid numbers of a batch of vectors: part position x vector x dimension within the part."""
    numbers = np.floor(matrix(column) * STEPS).astype(np.int64)
    numbers = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % parts)))
    return numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)


def nearest(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry, and squared distance to it, of distinct parts in lexicographic order."""
    chosen, distance = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    last = leaves.shape[1] - 1

    def visit(start: int, stop: int, level: int, reached: np.ndarray) -> None:
        """Finish the leaves below one node, whose prefix has ``reached`` these distances."""
        if stop - start > SUBTREE and level < last:
            values, firsts = np.unique(leaves[start:stop, level], return_index=True)
            for value, low, high in zip(values, firsts, [*firsts[1:], stop - start]):
                visit(start + low, start + high, level + 1, reached + (value - entries[:, level]) ** 2)
            return
        for low in range(start, stop, SUBTREE):
            below = leaves[low:min(low + SUBTREE, stop)]
            node, shared = np.zeros(len(below), dtype=np.int64), reached[None]
            opens = np.zeros(len(below), dtype=bool)
            opens[0] = True
            for column in range(level, last + 1):
                opens[1:] |= below[1:, column] != below[:-1, column]
                heads = np.flatnonzero(opens)
                shared = shared[node[heads]] + (below[heads, column, None] - entries[:, column]) ** 2
                node = np.cumsum(opens) - 1
            best = shared.argmin(axis=1)
            chosen[low:low + len(below)] = best[node]
            distance[low:low + len(below)] = shared[np.arange(len(best)), best][node]

    if len(leaves):
        visit(0, len(leaves), 0, np.zeros(len(entries), dtype=np.int64))
    return chosen, distance


def distinct_parts(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of each row among them, and how often each occurs."""
    order = np.lexsort(part.T[::-1])
    ordered = part[order]
    opens = np.ones(len(part), dtype=bool)
    opens[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(part), dtype=np.int64)
    place[order] = np.cumsum(opens) - 1
    return ordered[opens], place, np.diff(np.flatnonzero(np.append(opens, True)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """Parts of the vectors with the smallest ids: part position x entry x dimension within the part."""
    first = vectors.select(vector_col, id_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    return parts_of(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts) if first else np.zeros((parts, 0, 1))


def refined(vectors: DataFrame, vector_col: str, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the floored mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + width), dtype=np.int64)
        for block in _blocks(batches):
            for position, part in enumerate(parts_of(block.column(0), parts)):
                leaves, _, weight = distinct_parts(part)
                chosen, _ = nearest(leaves, codebooks[position])
                np.add.at(total[position], chosen, np.column_stack([weight, leaves * weight[:, None]]))
        position, entry = np.nonzero(total[:, :, 0])
        found = total[position, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), *map(pa.array, np.ascontiguousarray(found.T))], names)

    sums = [f"s{i}" for i in range(width)]
    names = ["position", "entry", "n", *sums]
    added = vectors.select(vector_col).mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    result = codebooks.copy()
    for row in added.groupBy("position", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).collect():
        result[row["position"], row["entry"]] = [row[s] // row["n"] for s in sums]
    return result


def codebooks_text(codebooks: np.ndarray) -> str:
    """All numbers by part position, entry and place within the part, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def encode(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
           keep: list[str] = ()) -> DataFrame:
    """(id, kept columns, code, error): entry numbers in part order as hex, and the squared distance to them."""
    parts = len(codebooks)
    names = [id_col, *keep]
    fields = ", ".join(f"`{n}` {vectors.schema[n].dataType.simpleString()}" for n in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            codes, error = np.empty((len(block), parts), dtype=np.uint8), np.zeros(len(block), dtype=np.int64)
            for position, part in enumerate(parts_of(block.column(0), parts)):
                leaves, place, _ = distinct_parts(part)
                chosen, distance = nearest(leaves, codebooks[position])
                codes[:, position] = chosen[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays(
                [*block.columns[1:], pa.array([row.tobytes().hex() for row in codes]), pa.array(error)],
                [*names, "code", "error"])

    return vectors.select(F.col(vector_col).alias("_vector"), *names).mapInArrow(
        run, f"{fields}, code string, error long")


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) of every usable row.

    ``entries`` is at most 256. ``label_error`` is the sum of errors over all rows with the same label.
    """
    vectors = usable(rows.select(id_col, vector_col, label_col), vector_col)
    codebooks = first_codebooks(vectors, id_col, vector_col, parts, entries)
    for _ in range(rounds if codebooks.shape[1] else 0):
        codebooks = refined(vectors, vector_col, codebooks)
    coded = materialize(encode(vectors, codebooks, id_col, vector_col, [label_col]), "vector-codes")
    by_label = small_side(coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    return coded.join(by_label, coded[label_col].eqNullSafe(by_label["_label"])).select(
        id_col, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
