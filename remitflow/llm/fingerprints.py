"""Document fingerprints from closed syncmers.

The words of a text are its words. Each run of four words (a k-mer) holds three
overlapping pairs of words (the inner substrings). The k-mer is an anchor when the pair with the smallest hash
is the first or the last one. Whether a k-mer is chosen depends on nothing
outside it, so a passage that two texts share gives both the same anchors,
wherever it stands. The fingerprint is all anchors with their positions. Likeness
(Jaccard) and the places that two texts share are computed from it exactly. All
steps are column expressions.

Odd input: null text is empty text, whose fingerprint is the empty array; two
empty fingerprints are alike (1.0), an empty and another one are not (0.0). A
text too short for a k-mer is its own single anchor. Equal texts always have
equal fingerprints. An empty table gives an empty result. Long texts are read whole, and ids may
be as sparse as they like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from remitflow.llm.text import let, text_or_empty, words_of


def anchors(text: Column) -> Column:
    """Closed syncmers of a text as an array of (at, anchor), ``at`` counting words from 0."""
    def chosen(pairs: Column) -> Column:
        spots = F.transform(F.slice(pairs, F.lit(1), F.size(pairs) - 2), lambda first, i: F.when(
            F.least(first, F.get(pairs, i + 2)) <= F.get(pairs, i + 1),
            F.struct(i.alias("at"), F.xxhash64(first, F.get(pairs, i + 2)).alias("anchor"))))
        return F.filter(spots, lambda x: x.isNotNull())

    def from_words(words: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(words).alias("anchor")))
        none = F.array().cast("array<struct<at:int,anchor:bigint>>")
        pairs = F.transform(F.slice(words, F.lit(1), F.size(words) - 1),
                            lambda u, i: F.xxhash64(u, F.get(words, i + 1)))
        return F.when(F.size(words) == 0, none).when(F.size(words) < 4, whole).otherwise(
            let(pairs, chosen))

    return let(words_of(text), from_words)


def as_text(prints: Column) -> Column:
    """A fingerprint as text: ``at:anchor`` of all anchors in order, joined by spaces."""
    return F.array_join(F.transform(prints, lambda x: F.concat_ws(":", x["at"].cast("string"), x["anchor"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors that two fingerprints have in common, 0 to 1."""
    both = F.size(F.array_union(a["anchor"], b["anchor"]))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a["anchor"], b["anchor"])) / both)


def _numbered(prints: Column, side: int) -> Column:
    """Anchors in order as (anchor, nth, side, at), ``nth`` counting an anchor's places in the text from 0."""
    def number(placed: Column) -> Column:
        anchor = lambda i: F.get(placed, i)["anchor"]
        firsts = F.filter(F.transform(placed, lambda _, i: F.when((i == 0) | (anchor(i) != anchor(i - 1)), i)),
                          lambda i: i.isNotNull())
        return let(firsts, lambda starts: F.flatten(F.transform(starts, lambda start, j: F.transform(
            F.sequence(start, F.coalesce(F.get(starts, j + 1), F.size(placed)) - 1),
            lambda i: F.struct(anchor(i).alias("anchor"), (i - start).alias("nth"), F.lit(side).alias("side"),
                               F.get(placed, i)["at"].alias("at"))))))

    return let(F.sort_array(F.transform(prints, lambda x: F.struct(x["anchor"], x["at"]))), number)


def _matches_by_sorting(a: Column, b: Column) -> Column:
    """Matches of two fingerprints, found by sorting the anchors of both."""
    def neighbours(merged: Column) -> Column:
        pairs = F.transform(merged, lambda x, i: F.when(
            (x["anchor"] == F.get(merged, i + 1)["anchor"]) & (x["nth"] == F.get(merged, i + 1)["nth"]),
            F.struct(x["at"].alias("at"), F.get(merged, i + 1)["at"].alias("other"))))
        return F.sort_array(F.filter(pairs, lambda x: x.isNotNull()))

    return F.when(F.arrays_overlap(a["anchor"], b["anchor"]), let(
        F.sort_array(F.concat(_numbered(a, 0), _numbered(b, 1))), neighbours)).otherwise(
        F.array().cast("array<struct<at:int,other:int>>"))


def matches(a: Column, b: Column) -> Column:
    """Places of the anchors that two fingerprints share, as an array of (at, other) by ``at``.

    An anchor's first place in one text is matched with its first place in the
    other, its second with the second, and so on. As long as both texts have the same anchors in the same
    order, each is therefore matched with its counterpart; only what follows has to be sorted.
    """
    differs = F.array_position(F.transform(a, lambda x, i: x["anchor"].eqNullSafe(F.get(b, i)["anchor"])), F.lit(False))

    def from_start(same: Column) -> Column:
        start = F.transform(F.slice(a, F.lit(1), same), lambda x, i: F.struct(
            x["at"].alias("at"), F.get(b, i)["at"].alias("other")))
        rest = F.struct(*(F.slice(x, same + 1, F.size(x)).alias(side) for x, side in ((a, "a"), (b, "b"))))
        return F.concat(start, let(rest, lambda r: _matches_by_sorting(r["a"], r["b"])))

    return let(F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int"), from_start)


def range_starts(ranks: DataFrame, ranges: int) -> str:
    """JSON list of the first ``rank`` of each of at most ``ranges`` ranges that hold about as many rows each."""
    firsts = (ranks.repartitionByRange(ranges, "rank").groupBy(F.spark_partition_id())
              .agg(F.min("rank").alias("rank")))
    return firsts.agg(F.to_json(F.sort_array(F.collect_list("rank")))).first()[0]


def with_next(docs: DataFrame, id_col: str, text_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``fingerprint``, and ``next`` and ``next_fingerprint`` of the document that follows by ascending id.

    The last document is followed by the first. Null ids come last; rows that
    share an id are ordered by the hash of their text. Rows are cut into ranges of
    about equal size, however ids are spread, by default as many as the session
    has shuffle partitions. Every range is ordered by itself and also gets a copy of the next
    range's first row, so no task sees the whole table. Anchors are worked out once per row.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"))
    ranked = docs.select(id_col, text_col, rank.alias("rank"))
    kind = docs.schema[id_col].dataType.simpleString()
    starts = F.from_json(F.lit(range_starts(ranked.select("rank"), ranges)),
                         f"array<struct<last:boolean,id:{kind},tie:bigint>>")

    def homes(own: Column) -> Column:
        """The row's own range; for the first row of a range, the one before it as well."""
        before = F.when(own > 1, own - 1).otherwise(F.size(starts))
        return F.when(F.get(starts, own - 1) == F.col("rank"), F.array(
            F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest")),
        )).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))

    own = F.size(F.filter(starts, lambda start: start <= F.col("rank")))
    placed = (ranked.select(id_col, text_col, "rank", F.explode(let(own, homes)).alias("home"))
              .select(id_col, text_col, "rank", "home.*").repartition(ranges, "range")
              .withColumn("fingerprint", anchors(F.col(text_col))))
    order = Window.partitionBy("range").orderBy("guest", "rank")
    return (placed.withColumn("following", F.lead(F.struct(F.col(text_col).alias("text"), "fingerprint")).over(order))
            .filter(~F.col("guest")).select(id_col, text_col, "fingerprint", F.col("following.text").alias("next"),
                                            F.col("following.fingerprint").alias("next_fingerprint")))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and show how the fingerprint follows an edit.

    The edited text replaces the last quarter of a document by the start of the
    next document. ``near_edited`` is its likeness to the original and
    ``near_next`` the likeness of the original to the next document;
    ``edited_matches`` and ``next_matches`` are the places that they share.
    """
    known = docs.select(F.col(id_col), text_or_empty(text_col).alias("_text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = (with_next(known, id_col, "_text")
              .withColumn("n_chars", F.length("_text").cast("bigint"))
              .withColumn("_edited", F.concat(
                  F.substring(F.col("_text"), F.lit(1), (F.col("n_chars") - quarter).cast("int")),
                  F.substring(F.col("next"), F.lit(1), quarter))))
    own, following = F.col("fingerprint"), F.col("next_fingerprint")
    compared = let(anchors(F.col("_edited")), lambda changed: F.struct(
        changed.alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"), likeness(own, following).alias("near_next"),
        matches(own, changed).alias("edited_matches"), matches(own, following).alias("next_matches")))
    return edited.select(id_col, "n_chars", F.sha2(F.col("_edited"), 256).alias("edited_sha256"), "fingerprint",
                         compared.alias("_compared")).select(id_col, "n_chars", "edited_sha256", "fingerprint", "_compared.*")
