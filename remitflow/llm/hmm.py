"""Hidden Markov language model.

The tokens of a text are its words and one end. The commonest words are symbols
of their own and all others share one symbol, inside which a word has its share
of the corpus counts; so the model gives every text, with unknown words too, a
proper probability. Latent states are trained by Baum-Welch: tasks run the
forward and backward recursions over their texts, and only expected counts per
symbol are added up across partitions. Each pass takes documents that no other
pass saw and adds their expected counts to those of the passes before it, so the
final model rests on all training documents.

Scoring runs the scaled forward recursion over the whole text. Counts of common
words travel with the model; rarer words are joined to the full count table, so
no table that grows with the corpus is sent to every task.

Odd input: null text is empty text and has one token, the end. A document
without an id is used for training. Repeated rows count as often as they occur.
With no training documents all counts are zero, and every score is still finite.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.text import arrow_words
from remitflow.operators.joins import large_side
from remitflow.sources.scratch import materialize

STATES = 8
#: Words with a symbol of their own.
SYMBOLS = 16_384
#: Words whose counts travel with the model (includes the symbols).
COMMON = 200_000
#: Tokens that training looks at in one go; states are carried over by their overall share.
STRETCH = 64
#: Shares of the training documents, in 32nds, that the passes take.
PASSES = [(0, 2), (2, 4), (4, 8), (8, 16), (16, 32)]


@dataclass
class WordCounts:
    """Counts of the commonest words, and totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    symbols: int
    ends: int
    tokens: int
    distinct: int

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All words, each text's first position, and each word's row here (-1: not common)."""
        words, offsets = arrow_words(texts, lower=True)
        rows = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        return words, offsets, rows


@dataclass
class Model:
    """Start, transition and emission probabilities; symbol 0 is the end, 1 any word without a symbol."""

    start: np.ndarray
    share: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def symbols_of(rows: np.ndarray, offsets: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts with an end after each, and each text's first position."""
    codes = np.where((rows >= 0) & (rows < symbols), rows + 2, 1)
    return np.insert(codes, offsets[1:], 0), offsets + np.arange(len(offsets))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts, A-Z in lower case; ends are counted under the null word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = arrow_words(batch.column(0), lower=True)
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([found.field(0).cast(pa.string()), pa.nulls(1, pa.string())]),
                 pa.concat_arrays([found.field(1), pa.array([batch.num_rows], pa.int64())])], ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def common_counts(counts: DataFrame, symbols: int = SYMBOLS, common: int = COMMON) -> WordCounts:
    """The ``common`` most frequent words, and the totals."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v"),
                       F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0)).alias("ends")).first()
    top = counts.filter("word is not null").orderBy(F.desc("n"), "word").limit(common).toArrow()
    return WordCounts(top["word"].combine_chunks().cast(pa.large_string()),
                      top["n"].to_numpy().astype(np.int64), symbols, total["ends"], total["n"], total["v"])


def first_model(counts: WordCounts, seed: int = 7) -> Model:
    """States that prefer to stay, each with its own random view of the corpus frequencies."""
    own = counts.counts[:counts.symbols]
    usual = np.zeros(counts.symbols + 2)
    usual[2:2 + len(own)] = own
    usual[0], usual[1] = counts.ends, max(0, counts.tokens - counts.ends - own.sum())
    usual = (usual + 1) / (usual + 1).sum()
    emits = usual * np.random.default_rng(seed).gamma(1.0, size=(STATES, len(usual)))
    moves = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(moves, 0.9)
    even = np.full(STATES, 1 / STATES)
    return Model(even, even, moves, emits / emits.sum(axis=1, keepdims=True))


def expected_counts(model: Model, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (per symbol and state) of a batch of texts."""
    sizes = np.diff(offsets)
    parts = -(-sizes // STRETCH)
    order = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(offsets[:-1], parts) + order * STRETCH
    lengths = np.minimum(STRETCH, np.repeat(offsets[1:], parts) - begins)
    starts, moves = np.zeros(STATES), np.zeros((STATES, STATES))
    emits = np.zeros((len(model.emits[0]), STATES))
    table = np.ascontiguousarray(model.emits.T)
    for low in range(0, len(begins), 4096):
        at, size, first = begins[low:low + 4096], lengths[low:low + 4096], order[low:low + 4096] == 0
        longest = int(size.max())
        inside = np.arange(longest)[:, None] < size
        seen = np.where(inside, codes[np.minimum(at + np.arange(longest)[:, None], len(codes) - 1)], -1)
        likely = np.where(inside[..., None], table[seen], 1.0)
        forward, scale = np.empty_like(likely), np.empty(likely.shape[:2])
        before = np.where(first[:, None], model.start, model.share)
        for t in range(longest):
            now = (before if t == 0 else forward[t - 1] @ model.moves) * likely[t]
            scale[t] = now.sum(axis=1)
            forward[t] = now / scale[t][:, None]
        after = np.ones_like(before)
        state = np.empty_like(forward)
        state[-1] = forward[-1]
        for t in range(longest - 2, -1, -1):
            ahead = likely[t + 1] * after / scale[t + 1][:, None]
            valid = inside[t + 1]
            moves += model.moves * (forward[t][valid].T @ ahead[valid])
            after = np.where(valid[:, None], ahead @ model.moves.T, 1.0)
            state[t] = forward[t] * after
        starts += state[0][first].sum(axis=0)
        flat = seen[inside]
        for k in range(STATES):
            emits[:, k] += np.bincount(flat, state[..., k][inside], len(emits))
    return starts, moves, emits


def count_expected(model: Model, counts: WordCounts, docs: DataFrame, text_col: str) -> np.ndarray:
    """Expected emissions, moves and starts of all ``docs``, added up per symbol across partitions."""
    shared = docs.sparkSession.sparkContext.broadcast((model, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = shared.value
        total = np.zeros((height, STATES))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                _, offsets, rows = words.split(batch.column(0).slice(start, 2000))
                starts, moves, emits = expected_counts(known, *symbols_of(rows, offsets, words.symbols))
                total += np.concatenate([emits, moves, starts[None]])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, k]) for k in range(STATES))], names)

    height = counts.symbols + 2 + STATES + 1
    names = ["row", *(f"s{k}" for k in range(STATES))]
    summed = docs.select(text_col).mapInArrow(run, "row bigint, " + ", ".join(f"{n} double" for n in names[1:]))
    found = summed.groupBy("row").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow()
    total = np.zeros((height, STATES))
    total[found["row"].to_numpy()] = np.stack([found[n].to_numpy() for n in names[1:]], axis=1)
    return total


def estimate(total: np.ndarray, prior: Model) -> Model:
    """The model that expected counts give, with a small part of ``prior``."""
    emits, moves, starts = total[:-STATES - 1].T, total[-STATES - 1:-1] + 0.1, total[-1] + 0.1
    share = emits.sum(axis=1) + 0.1
    usual = prior.emits.mean(axis=0)
    emits = emits + 20 * usual / usual.sum()
    return Model(starts / starts.sum(), share / share.sum(), moves / moves.sum(axis=1, keepdims=True),
                 emits / emits.sum(axis=1, keepdims=True))


def learn(counts: WordCounts, training: DataFrame, text_col: str = "text") -> Model:
    """Baum-Welch over slices of the training documents, whose expected counts add up."""
    model = prior = first_model(counts)
    share, total = F.pmod(F.xxhash64(text_col), F.lit(32)), 0.0
    for low, high in PASSES:
        total = total + count_expected(model, counts, training.filter((share >= low) & (share < high)), text_col)
        model = estimate(total, prior)
    return model


def log_likelihood(model: Model, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 probability of each text's symbols: the scaled forward recursion over all its tokens."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    begins, running = offsets[:-1][order], -np.sort(-sizes)
    left = len(sizes) - np.searchsorted(running[::-1], np.arange(running[0] if len(running) else 0), side="right")
    table = np.ascontiguousarray(model.emits.T)
    total, state = np.zeros(len(sizes)), None
    for t, n in enumerate(left):
        state = (np.tile(model.start, (n, 1)) if t == 0 else state[:n] @ model.moves) * table[codes[begins[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(sizes))
    result[order] = total
    return result


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          symbols: int = SYMBOLS, common: int = COMMON) -> DataFrame:
    """Learn from ``training`` and score ``docs``; both need ``text_col``.

    ``symbols`` words have a symbol of their own; ``common`` words' counts travel with the model.

    ``score`` is the model's log10 probability of the text. ``base_score`` is
    that of single tokens with one added to every count. ``n_known`` counts
    tokens seen in training and ``train_tokens`` all training tokens.
    """
    table = materialize(word_counts(training, text_col), "word-counts")
    counts = common_counts(table, symbols, common)
    model = learn(counts, training, text_col)
    own = int(counts.counts[:symbols].sum())
    other = np.log10(counts.tokens - counts.ends - own + max(0, counts.distinct - symbols - 1) + 1)
    base = np.log10(counts.tokens + counts.distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, counts))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value
        logs = np.append(np.log10(counts.counts + 1.0), 0.0)
        for batch in batches:
            words, offsets, rows = counts.split(batch.column(1))
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
            rare = rows < 0
            before = np.concatenate([[0], np.cumsum(rare)])[offsets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offsets) + 1), pa.array(sums(~rare)),
                pa.array(sums(logs[rows])), pa.array(sums(np.where(rows >= symbols, logs[rows], 0.0))),
                pa.array(sums(rare | (rows >= symbols))),
                pa.array(log_likelihood(model, *symbols_of(rows, offsets, symbols))),
                pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(rare)).cast(pa.string()))],
                [id_col, "n", "known", "logs", "other_logs", "others", "likelihood", "rare"])

    passed = docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n bigint, known bigint, logs double, other_logs double, others bigint, "
             "likelihood double, rare array<string>")
    passed = materialize(passed.withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = passed.select("_row", F.explode("rare").alias("word")).join(
        large_side(table.filter("word is not null")), "word")
    rare = rare.groupBy("_row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    known, logs = F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return passed.drop("rare").join(large_side(rare), "_row", "left").select(
        id_col, F.col("n").alias("n_tokens"),
        (F.col("known") + known + int(counts.ends > 0)).alias("n_known"),
        F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + logs + float(np.log10(counts.ends + 1)) - F.col("n") * float(base)).alias("base_score"),
        (F.col("likelihood") + F.col("other_logs") + logs - F.col("others") * float(other)).alias("score"))
