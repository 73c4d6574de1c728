"""BPE encoding and decoding through a table of distinct words.

White space separates words in this family of vocabularies and never enters a
piece, so a text's ids are its words' ids in order. Spark splits all texts into
words, and every distinct word is encoded once. The commonest words form a
bounded table that travels to the tasks. All others are brought together by
word, encoded, and joined back to their texts by position. Decoding joins ids
with the vocabulary's id-to-piece table.

Odd input: null text is empty text, with no ids and an empty decoded text.
Repeated rows are encoded alike, each on its own. Long texts are encoded whole.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.text import arrow_words
from remitflow.operators.joins import large_side
from remitflow.sources.scratch import materialize

#: Most words that travel to the tasks: up to 64 characters long, and longer ones up to 8,192. Below 2^24 in all.
COMMON = {64: 1_000_000, 8192: 1000}
#: Where a rare word stands: the two hashes of its row, and its position in the text.
PLACE = np.dtype([("a", "<i8"), ("b", "<i2"), ("at", "<i4")])
#: Texts whose words are looked up at once, and texts whose ids are put together at once.
LOOKED_UP, BATCH = 2500, 1000


@lru_cache(maxsize=1)
def tokenizer(vocabulary: str):
    """The tokenizer of a vocabulary's JSON text, kept for the next task of this process."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(vocabulary)
    found.no_truncation()
    found.no_padding()
    return found


def pieces(vocabulary: str) -> pa.Array:
    """The id-to-piece table: the piece of every id, null where an id is unused."""
    known = {i: p for p, i in tokenizer(vocabulary).get_vocab(with_added_tokens=True).items()}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_string())


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in ``lists.flatten()``, and where the last one ends."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _stretches(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sizes[i]`` values from ``first[i]`` on, for all i in one array, and where each i starts in it."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)], ends


def encoded_words(words: pa.Array, vocabulary: str) -> pa.ListArray:
    """Token ids of each word. Equal neighbours are encoded once."""
    runs = pc.run_end_encode(words)
    coded = tokenizer(vocabulary).encode(runs.values.to_pylist(), is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(coded.word_ids, dtype=np.int64), minlength=len(runs.values))
    lists = _lists(np.array(coded.ids, dtype=np.int32), np.concatenate([[0], np.cumsum(sizes)]))
    ends = runs.run_ends.to_numpy()
    return lists.take(pa.array(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))))


@dataclass
class CommonWords:
    """Ids of the commonest words: ``ids[start[i]:start[i + 1]]`` for word i."""

    words: pa.Array
    ids: np.ndarray
    start: np.ndarray

    def places(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All words, each text's first position, and each word's number here; others have the number after the last."""
        words, offsets = arrow_words(texts)
        return words, offsets, pc.fill_null(pc.index_in(words, value_set=self.words), len(self.words)).to_numpy()

    def ids_of(self, numbers: np.ndarray, offsets: np.ndarray, others: pa.ListArray) -> pa.ListArray:
        """Each text's ids from its words' numbers; ``others`` has the ids of the words that aren't common, in order."""
        starts = _offsets(others)
        first, sizes = np.append(self.start[:-1], 0)[numbers], np.append(np.diff(self.start), 0)[numbers]
        other = numbers == len(self.words)
        first[other], sizes[other] = len(self.ids) + starts[:-1], np.diff(starts)
        ids, ends = _stretches(np.concatenate([self.ids, others.flatten().to_numpy()]), first, sizes)
        return _lists(ids, ends[offsets])


def common_words(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 most: dict[int, int] = COMMON) -> CommonWords:
    """The most frequent words of all texts, each encoded once. Their number and their length are bounded.

    Words that no batch of texts holds twice are not frequent, so they are not shuffled to be counted. A text that
    a batch holds several times counts once in it, so that repeated documents don't fill the table with their rare words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(arrow_words(pc.unique(batch.column(0)))[0])
            found = found.filter(pc.greater(found.field(1), 1))
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, encoded_words(batch.column(0), shared.value)], ["word", "n", "ids"])

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counts = docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    table = materialize(counts.mapInArrow(encode_all, "word string, n bigint, ids array<int>"), "word-ids")
    parts, shortest = [], 0
    for longest, rows in most.items():
        fits = F.length("word").between(shortest, longest)
        parts.append(table.filter(fits).orderBy(F.desc("n"), "word").limit(rows).select("word", "ids").toArrow())
        shortest = longest + 1
    found = pa.concat_tables(parts)
    words = pa.concat_arrays([pa.array([], pa.large_string()), *found["word"].cast(pa.large_string()).chunks])
    sizes = pc.list_value_length(found["ids"]).to_numpy()
    del parts
    pa.default_memory_pool().release_unused()
    return CommonWords(words, pc.list_flatten(found["ids"]).to_numpy().astype(np.int32),
                       np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows. What the last one needed goes back to the system before the next."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()


def _packed(positions: np.ndarray, ids: pa.ListArray, unit: np.dtype) -> pa.Array:
    """Each word's position and ids as bytes: 4 for the position, highest first so that bytes sort by it, then the ids."""
    starts, head = _offsets(ids), 4 // unit.itemsize
    first = starts[:-1] + head * np.arange(len(ids))
    values = np.empty(starts[-1] + head * len(ids), unit)
    is_id = np.ones(len(values), bool)
    for i, part in enumerate(positions.astype(">u4").view(unit).reshape(-1, head).T):
        values[first + i], is_id[first + i] = part, False
    values[is_id] = ids.flatten().to_numpy()
    ends = np.append(first, len(values)) * unit.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def _unpacked(packed: pa.Array, unit: np.dtype) -> pa.ListArray:
    """The ids of each word that ``_packed`` wrote."""
    sizes = pc.binary_length(packed).to_numpy() // unit.itemsize
    values, head = np.frombuffer(b"".join(packed.to_pylist()), unit), 4 // unit.itemsize
    ids, starts = _stretches(values, np.cumsum(sizes) - sizes + head, sizes - head)
    return _lists(ids.astype(np.int32), starts)


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, fields: dict[str, str],
             finish: Callable[[pa.ListArray], list[pa.Array]], common: dict[int, int]) -> DataFrame:
    """(id, fields): ``finish`` of every text's ids.

    Texts travel as the compressed numbers of their words. The numbers' lower bytes come
    first, then the middle and the higher ones, as these compress well.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(common_words(docs, vocabulary, text_col, common))
    shared_vocabulary = context.broadcast(vocabulary)
    unit = np.dtype(np.uint16 if len(pieces(vocabulary)) <= 1 << 16 else np.uint32)
    kind = docs.schema[id_col].dataType.simpleString()
    # Two hashes tell rows apart; rows equal in id and text may share them, as their ids are equal too. They travel with
    # every rare word, so they are short: 80 bits, which any two of a billion rows share with a chance below one in a million.
    texts = docs.select(F.col(text_col).alias("_text"), F.xxhash64(id_col, text_col).alias("_a"),
                        F.shiftright(F.hash(text_col, id_col), 16).cast("smallint").alias("_b"), F.col(id_col).alias("_id"))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, LOOKED_UP):
            rows = np.zeros(batch.num_rows, PLACE)
            rows["a"], rows["b"] = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            rows, first = np.unique(rows, return_index=True)
            words, offsets, numbers = shared.value.places(batch.column(0).take(pa.array(first)))
            at = np.flatnonzero(numbers == len(shared.value.words))
            owner = np.searchsorted(offsets, at, side="right") - 1
            places = rows[owner]
            places["at"] = at - offsets[owner]
            # One column of bytes takes less room in the shuffle than three of numbers.
            ends = np.arange(len(at) + 1, dtype=np.int32) * PLACE.itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(places)]),
                 words.take(pa.array(at)).cast(pa.string())], ["place", "word"])

    def encode_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column(0).to_pylist()), PLACE)
            ids = encoded_words(batch.column(1), shared_vocabulary.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places["a"]), pa.array(places["b"]), _packed(places["at"], ids, unit)], ["_a", "_b", "word"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=12, write_checksum=False).compress
        for batch in _slices(batches, LOOKED_UP):
            _, offsets, numbers = shared.value.places(batch.column(0))
            octets = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([compress(octets[start:end].T.tobytes())
                                               for start, end in pairwise(offsets)], pa.binary())],
                ["_a", "_b", "_id", "_numbers"])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in _slices(batches, BATCH):
            octets = [np.frombuffer(decompress(x), np.uint8).reshape(3, -1) for x in batch.column(1).to_pylist()]
            low, middle, high = np.concatenate(octets, axis=1).astype(np.int64)
            offsets = np.cumsum([0, *(x.shape[1] for x in octets)])
            ids = shared.value.ids_of(low + (middle << 8) + (high << 16), offsets,
                                      _unpacked(batch.column(2).flatten(), unit))
            yield pa.RecordBatch.from_arrays([batch.column(0), *finish(ids)], [id_col, *fields])

    found = (texts.select("_text", "_a", "_b").mapInArrow(rare, "place binary, word string")
             .hint("rebalance", "word").sortWithinPartitions("word")
             .mapInArrow(encode_rare, "_a bigint, _b smallint, word binary")
             # Single rows take less room in the shuffle than partly collected sets.
             .repartition("_a", "_b").groupBy("_a", "_b").agg(F.sort_array(F.collect_set("word")).alias("words")))
    numbered = texts.mapInArrow(number, f"_a bigint, _b smallint, _id {kind}, _numbers binary")
    return numbered.join(large_side(found), ["_a", "_b"], "left").select("_id", "_numbers", "words").mapInArrow(
        complete, ", ".join(f"`{n}` {t}" for n, t in ({id_col: kind} | fields).items()))


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
           common: dict[int, int] = COMMON) -> DataFrame:
    """(id, ids): the token ids of every text. ``vocabulary`` is the tokenizer's JSON text."""
    return _encoded(docs, vocabulary, id_col, text_col, {"ids": "array<int>"}, lambda ids: [ids], common)


def joined(lists: pa.ListArray, table: pa.Array) -> pa.Array:
    """Each list of ids as its entries in ``table``, joined by spaces."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(_offsets(lists)), table.take(lists.flatten())),
                          pa.scalar(" ", pa.large_string()))


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, decoded): the pieces of every row's ids joined by spaces, as this vocabulary names no decoder."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                names_of, ids = batch.slice(start, BATCH).columns
                yield pa.RecordBatch.from_arrays(
                    [names_of, joined(pc.fill_null(ids, []), shared.value).cast(pa.string())], [id_col, "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, decoded string")


def digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
            common: dict[int, int] = COMMON) -> DataFrame:
    """Number of tokens of every text, and SHA-256 of its ids and of its decoded text."""
    to_piece = pieces(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(
        (pa.array([str(i) for i in range(len(to_piece))], pa.large_string()), to_piece))

    def sha(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in texts.cast(pa.large_binary())], pa.string())

    def finish(ids: pa.ListArray) -> list[pa.Array]:
        return [pc.list_value_length(ids).cast(pa.int64()), *(sha(joined(ids, table)) for table in shared.value)]

    return _encoded(docs, vocabulary, id_col, text_col,
                    {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, finish, common)
