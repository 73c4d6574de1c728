"""Mix overlapping sources to target weights by minimum-cost flow.

The same text can lie in several sources. Documents are added up by membership
pattern: the set of sources that hold their text. A flow then routes words from
patterns to the sources' quotas. Using a pattern's distinct words once is cheap
and every further use costs more (a convex cost), so a mix repeats as little as
its targets allow. Seeded draws finally pick whole documents, so that each
pattern gives each source what the flow says.

Odd input: null text has size 0 and is never taken. Documents without a source
form one source, which comes last. Repeated rows are separate rows of one text.
An empty table gives an empty result. Long texts are taken whole or not at all. Equal draws
are possible only for rows equal in id and text. Other columns may have any names.
"""

from __future__ import annotations

import itertools
from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.llm.text import text_or_empty
from remitflow.operators.joins import large_side
from remitflow.sources.scratch import materialize

WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all sizes, and the most often that a word may be taken.
TOTAL, MOST = 1.5, 2.0
#: Ranges of the seeded draw; documents are put in order within one range only.
DRAWS = 1024


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
            most: float = MOST) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    share ``total`` times all sizes. A target stops at ``most`` times its
    source's size; what is over is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, itertools.cycle(weights)))
    found, open_names, left = {}, set(names), total * sum(sizes.values())
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if unit * weight[s] > most * sizes[s]}
        if not full:
            return found | {s: unit * weight[s] for s in open_names}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(found[s] for s in full)
        open_names -= full
    return found


def route(distinct: dict[int, float], limits: dict[tuple[int, str], float],
          quotas: dict[str, float]) -> dict[tuple[int, str], float]:
    """Words that each pattern gives each source, at the least cost of repetition.

    ``distinct`` has a pattern's distinct words and ``limits`` the most it can
    give a source. Patterns are opened for one use of their words, then two,
    three and so on. At each step the flow is made as large as it can be, which
    may move earlier flow to other sources but never takes any back. So no
    word is used once more while another one could do with fewer uses. Beyond 16
    uses, steps grow to a sixteenth of the uses so far, which bounds their number.
    """
    flow, used, left = defaultdict(float), defaultdict(float), dict(quotas)
    gives_to, fed_by = defaultdict(list), defaultdict(list)
    for pattern, source in sorted(limits):
        gives_to[pattern].append(source)
        fed_by[source].append(pattern)
    small = 1e-6 * max([1.0, *quotas.values()])

    def way(start: int, closed: set[str]) -> list[tuple[int, str]] | None:
        """Shortest way to an open quota: give a source, take another pattern's words back from it, ..."""
        giver, taken_from, queue = {}, {start: None}, deque([start])
        while queue:
            pattern = queue.popleft()
            for source in gives_to[pattern]:
                if source in giver or source in closed or limits[pattern, source] - flow[pattern, source] <= small:
                    continue
                giver[source] = pattern
                if left[source] > small:
                    steps = [(pattern, source)]
                    while taken_from[pattern] is not None:
                        source = taken_from[pattern]
                        steps += [(pattern, source), (giver[source], source)]
                        pattern = giver[source]
                    return steps
                for other in fed_by[source]:
                    if other not in taken_from and flow[other, source] > small:
                        taken_from[other] = source
                        queue.append(other)
        closed.update(giver)  # nothing that this search reached leads to an open quota at this step
        return None

    most = {p: sum(limits[p, s] for s in gives_to[p]) for p in gives_to}
    uses, usable = 1, list(gives_to)
    while usable and any(x > small for x in left.values()):
        closed: set[str] = set()
        for pattern in usable:
            while (room := distinct[pattern] * uses - used[pattern]) > small and (steps := way(pattern, closed)):
                amount = min(room, left[steps[0][1]], *(limits[x] - flow[x] for x in steps[::2]),
                             *(flow[x] for x in steps[1::2]))
                for i, step in enumerate(steps):
                    flow[step] += -amount if i % 2 else amount
                used[pattern] += amount
                left[steps[0][1]] -= amount
        usable = [p for p in usable if most[p] > distinct[p] * uses > 0]
        uses += max(1, uses // 16)
    return dict(flow)


def _picked(rows: DataFrame, group: list[str]) -> DataFrame:
    """Add ``picked``: in the order of ``_draw``, rows of each group until their sizes reach ``need``.

    The order is found in two steps, so no task holds a whole group: sums over
    ranges of draws first, then rows within each range.
    """
    rows = rows.withColumn("_range", F.pmod("_draw", F.lit(DRAWS)))
    sums = rows.groupBy(*group, "_range").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1))
    sums = sums.select(*group, "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_range").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(within) - F.col("size") / 2
    return (rows.join(sums, [*group, "_range"])
            .withColumn("picked", (F.col("size") > 0) & (middle <= F.col("need"))).drop("_range", "_before"))


def _corrected(rows: DataFrame, wanted: dict[str, float]) -> DataFrame:
    """Add or drop copies of documents smaller than a source's remaining error, in seeded order."""
    taken = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("n")).collect()}
    errors = rows.sparkSession.createDataFrame(
        [(s, float(wanted[s] - n)) for s, n in taken.items()], "_source string, error double")
    error, copies = F.col("error"), F.col("copies")
    able = (F.col("size") <= F.abs(error)) & F.when(error > 0, copies < int(MOST)).otherwise(copies > 0)
    judged = rows.join(F.broadcast(errors), "_source").withColumn("need", F.when(able, F.abs(error)))
    changed = _picked(judged.filter(able), ["_source"]).withColumn(
        "copies", copies + F.when(F.col("picked"), F.signum(error).cast("int")).otherwise(0))
    return changed.drop("picked", "need", "error").unionByName(judged.filter(~able).drop("need", "error"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        keep: list[str] = (), seed: int = 42) -> DataFrame:
    """(id, kept columns, size, source_size, target, taken, copies) for every document.

    ``size`` counts words. The mix takes a document ``copies`` times, at most
    twice, which makes ``taken`` words.
    """
    text = text_or_empty(text_col)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col), *keep, source.alias("_source"), F.unhex(F.md5(text)).alias("_text"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("size"))
        .withColumn("_draw", F.xxhash64(F.lit(seed), id_col, "_text")), "document-sizes")
    held = rows.groupBy("_text", "_source").agg(F.sum("size").alias("words"), F.max("size").alias("size"))
    sizes = {r["_source"]: r["words"] for r in rows.groupBy("_source").agg(F.sum("size").alias("words")).collect()}
    named = {s[1:] if s else None: n for s, n in sizes.items()}
    wanted = {"" if s is None else "=" + s: x for s, x in targets(named).items()}

    members = held.groupBy("_text").agg(
        F.sort_array(F.collect_list(F.struct("_source", "words"))).alias("in"), F.max("size").alias("size"))
    patterns = materialize(members.select(
        "_text", "size", F.md5(F.to_json("in._source")).alias("_pattern"), F.explode("in").alias("own")).select(
        "_text", "own._source", "own.words", "size", "_pattern"), "patterns")
    found = patterns.groupBy("_pattern", "_source").agg(
        F.sum("words").alias("words"), F.sum("size").alias("size")).collect()
    number = {p: i for i, p in enumerate(sorted({r["_pattern"] for r in found}))}
    flow = route({number[r["_pattern"]]: float(r["size"]) for r in found},
                 {(number[r["_pattern"]], r["_source"]): MOST * r["words"] for r in found}, wanted)

    # Broadcast, as a shuffle by pattern and source would put a large source into one task.
    spark = docs.sparkSession
    shares = []
    for r in found:
        words = flow.get((number[r["_pattern"]], r["_source"]), 0.0)
        whole = int(words / r["words"] + 1e-9) if r["words"] else 0
        shares.append((r["_pattern"], r["_source"], whole, max(0.0, words - whole * r["words"])))
    rates = spark.createDataFrame(shares, "_pattern string, _source string, copies int, need double")
    drawn = _picked(rows.join(large_side(patterns.select("_text", "_source", "_pattern")), ["_text", "_source"])
                    .join(F.broadcast(rates), ["_pattern", "_source"]), ["_pattern", "_source"])
    drawn = drawn.withColumn("copies", F.col("copies") + (F.col("picked") & (F.col("copies") < int(MOST))).cast("int"))
    drawn = drawn.drop("picked", "need", "_pattern", "_text")
    for _ in range(3):
        drawn = _corrected(materialize(drawn, "drawn"), wanted)
    goals = spark.createDataFrame([(s, sizes[s], float(wanted[s])) for s in sizes],
                                  "_source string, source_size bigint, target double")
    return drawn.join(F.broadcast(goals), "_source").select(
        id_col, *keep, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          seed: int = 42) -> DataFrame:
    """The mix itself: every document as often as the mix takes it.

    Rows equal in id, text and source are told apart by number only, so each
    gets the copies of all of them shared out evenly.
    """
    keyed = docs.select(
        F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_content"),
        F.col(source_col).alias("_origin"), F.xxhash64(id_col, text_col, source_col).alias("_key"))
    copies = mix(keyed, "_id", "_content", "_origin", ["_key"], seed).groupBy("_key").agg(
        F.round(F.avg("copies")).cast("int").alias("_copies")).filter("_copies > 0")
    return (keyed.select("_row", "_key").join(large_side(copies), "_key")
            .select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*"))
