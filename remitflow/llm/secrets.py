"""Secret scan: known secret shapes, and strings that compression finds novel.

Three shapes are always reported: assignments to secret-like names, access keys
and long hexadecimal strings. Besides, every long string that starts soon after a
sensitive word, on the same line or a later one, is measured: how many bytes does
it add when it is compressed together with the text around it, by a compressor
primed with the corpus's frequent identifiers? A name or a sentence adds few
bytes; a random key adds nearly all its own. Incompressible ones are reported as kind ``novel``, and so are private
key blocks, from their first line to their end line.

Odd input: null text is empty text and has no spans. Repeated rows are scanned
alike. An empty table gives an empty result. Long texts are scanned whole, in time that
grows with their length, however many secrets they hold. When secrets are replaced, other columns
may have any names. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.text import text_or_empty, words_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "novel"]

#: Words after which a random string is likely a secret.
SENSITIVE = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"api-key", b"credential",
             b"private key", b"private_key", b"bearer ", b"authorization", b"access_key", b"access key"]
CONTEXT = re.compile("|".join(re.escape(w.decode()) for w in SENSITIVE), re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
#: A private key from its first to its end line; without an end line, as far as lines look like a key.
KEY_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----(?:(?:(?!-----).)*-----END \1-----"
    r"|(?:\s++[A-Za-z-]++: [^\n]*+)*+(?:(?:\s|\\n)++[A-Za-z0-9+/=]{16,}+(?![^\s\\]))+"
    r"(?:(?:\s|\\n)++[A-Za-z0-9+/]++={1,2})?)", re.DOTALL)
#: Characters after a sensitive word in which a candidate may start.
REACH = 60
#: Compressed bytes per character from which a candidate counts as random.
NOVELTY = 0.55
#: Entries of the identifier dictionary.
IDENTIFIERS = 4000


def identifiers(docs: DataFrame, text_col: str = "text", most: int = IDENTIFIERS) -> bytes:
    """The most frequent names of all texts, the commonest last, as a compression dictionary.

    Only plain names of 3 to 30 letters and underscores enter, so a secret that
    is copied often can't make itself compressible.
    """
    names = docs.select(F.explode(words_of(text_or_empty(text_col))).alias("name")).groupBy("name").count()
    top = (names.filter(F.col("name").rlike(r"^[A-Za-z_]{3,30}$"))
           .orderBy(F.desc("count"), "name").limit(most).collect())
    return " ".join(row["name"] for row in reversed(top)).encode()


class NoveltyMeter:
    """Marginal compressed size of strings, given what surrounds them."""

    def __init__(self, dictionary: bytes):
        import zstandard

        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if len(dictionary) >= 8:
            primed.precompute_compress(level=3)
            self.compressor = zstandard.ZstdCompressor(dict_data=primed)
        else:
            self.compressor = zstandard.ZstdCompressor(level=3)

    def added(self, text: str, start: int, end: int) -> int:
        """Bytes that ``text[start:end]`` adds to its compressed surroundings."""
        before, after = text[max(0, start - 200):start], text[end:end + 200]
        size = lambda part: len(self.compressor.compress(part.encode("utf-8", "replace")))
        return size(before + after + text[start:end]) - size(before + after)


class Taken:
    """The stretches of a text that spans cover, overlapping ones merged."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        """True if any span has a character in ``start`` to ``end``."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def find(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, added bytes) of all spans, by start and then kind."""
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    small = text.encode("utf-8", "replace").lower()
    if any(word in small for word in SENSITIVE):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 3, m.end()) for m in KEY_BLOCK.finditer(text)]
        known, last = Taken([(s, e) for s, _, e in spans]), 0
        found = CANDIDATE.search(text)
        for context in CONTEXT.finditer(text):
            last = max(last, context.end())
            # A candidate that lies further on is kept for the next sensitive word, not searched again.
            while found and (found.start() < last or found.start() < context.end() + REACH):
                if found.start() >= last:
                    last = found.end()
                    if (not known.overlaps(found.start(), found.end())
                            and meter.added(text, found.start(), found.end()) >= NOVELTY * len(found[0])):
                        spans.append((found.start(), 3, found.end()))
                found = CANDIDATE.search(text, last)
    return [(s, k, e, meter.added(text, s, e)) for s, k, e in sorted(spans)]


def scan(docs: DataFrame, dictionary: bytes, id_col: str = "doc_id", text_col: str = "text",
         keep: list[str] = ()) -> DataFrame:
    """(id, kept columns, spans): every span's kind, start, end and added compressed bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)
    names = [id_col, *keep]
    fields = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = None
        for batch in batches:
            meter = meter or NoveltyMeter(shared.value)
            spans = [[{"kind": KINDS[k], "start": s, "end": e, "added": added}
                      for s, k, e, added in find(text.as_py() or "", meter)] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(spans, pa.list_(span))], [*names, "spans"])

    return docs.select(F.col(text_col).alias("_text"), *names).mapInArrow(
        run, f"{fields}, spans array<struct<kind:string,start:int,end:int,added:int>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with ``mark`` in place of each span; spans that overlap an earlier one only extend it."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, dictionary: bytes, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every reported span replaced by ``mark``; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = None
        for batch in batches:
            meter = meter or NoveltyMeter(shared.value)
            texts = [text and without(text, [(s, e) for s, _, e, _ in find(text, meter)], mark)
                     for text in batch.column(place).to_pylist()]
            columns = batch.columns
            columns[place] = pa.array(texts, batch.schema.types[place])
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
