"""Quality classifier trained from weak labels.

Simple labellers look at symbols, shouting, repetition, navigation, letters and
sentence ends, and each finds fault or doesn't. Expectation-maximisation over
the counts of all vote patterns estimates how often each labeller is right,
without any true labels. The posterior of each pattern then labels a bounded sample, on
which a linear scorer over hashed byte trigrams and measures is fitted. Every
document gets its score from that scorer.

Odd input: null text is empty text. A text without words is
rejected with score 0. Repeated rows count and score alike. An empty table
gives an empty result. Long texts are read whole. Other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>{}^~\\"
LABELLERS = ["symbols", "shouting", "repetition", "navigation", "letters", "sentences"]
BINS, GRAM_BINS = 10, 2048
#: Below so many words, letters and sentence ends say nothing about a text.
FEW_WORDS = 30
#: Most documents in the scorer's training sample.
SAMPLE_ROWS = 4000


def measures(text: bytes) -> np.ndarray:
    """One share between 0 and 1 per labeller."""
    words = text.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    upper, small = counts[65:91].sum(), counts[97:123].sum()
    letters, visible = upper + small + counts[128:].sum(), max(counts[33:].sum(), 1)
    return np.array([
        min(1.0, counts[list(SYMBOLS)].sum() / visible * 4),
        upper / max(upper + small, 1),
        sum(map(bytes.__eq__, words[1:], words)) / n,
        min(1.0, words.count(b"|") / n * 2),
        letters / visible if n >= FEW_WORDS else 1.0,
        min(1.0, (text.count(b". ") + text.count(b".\n") + text.endswith(b".")) / n * 5) if n >= FEW_WORDS else 1.0])


def votes(shares: np.ndarray) -> np.ndarray:
    """1 where a labeller finds fault, else 0, for rows of measures."""
    symbols, shouting, repetition, navigation, letters, sentences = shares.T
    return np.stack([symbols > 0.2, shouting > 0.5, repetition > 0.2, navigation > 0.1,
                     letters < 0.6, sentences < 0.01], axis=1).astype(np.int64)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being good for every vote pattern, by expectation-maximisation.

    Bad texts rarely have all faults at once, so there is one bad class per
    labeller beside the good class. Each class has its own rate of every vote,
    which is the labeller's accuracy on it.
    """
    faults = patterns.sum(axis=1, keepdims=True)
    belief = np.concatenate([np.where(faults > 0, 0.02, 0.98),
                             np.where(faults > 0, 0.98 * patterns / np.maximum(faults, 1), 0.02 / patterns.shape[1])], axis=1)
    for _ in range(rounds):
        log = np.zeros(belief.shape)
        for side, weight in enumerate((belief * counts[:, None]).T):
            log[:, side] = np.log(weight.sum() + 0.01)
            for column in patterns.T:
                seen = np.bincount(column, weight, 2) + 0.01
                log[:, side] += np.log(seen / seen.sum())[column]
        belief = np.exp(log - log.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
    return belief[:, 0]


def features(text: bytes, shares: np.ndarray) -> np.ndarray:
    """Hashed byte trigrams (square roots, unit length) and one bin per measure."""
    raw = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    grams = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) >> 21
    found = np.sqrt(np.bincount(grams, minlength=GRAM_BINS)).astype(np.float32)
    found /= max(float(np.linalg.norm(found)), 1.0)
    bins = np.zeros((len(shares), BINS), dtype=np.float32)
    bins[np.arange(len(shares)), np.minimum((shares * BINS).astype(int), BINS - 1)] = 1
    return np.concatenate([found, bins.ravel()])


@dataclass
class QualityModel:
    """Weights of the hashed features, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good, for rows of features."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def fit(rows: np.ndarray, belief: np.ndarray, passes: int = 1000, decay: float = 1e-5) -> QualityModel:
    """Logistic regression on soft labels by full-batch gradient descent."""
    weights, bias = np.zeros(rows.shape[1], dtype=np.float32), 0.0
    for _ in range(passes):
        error = (1 / (1 + np.exp(-(rows @ weights + bias))) - belief) / len(rows)
        weights -= 4 * (error.astype(np.float32) @ rows + np.float32(decay) * weights)
        bias -= 4 * error.sum()
    return QualityModel(weights, bias)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the votes of all documents, then fit the scorer on ``sample_rows`` of them."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** len(LABELLERS), dtype=np.int64)
        for batch in batches:
            shares = np.array([measures(x.as_py() or b"") for x in batch.column(0)]).reshape(-1, len(LABELLERS))
            total += np.bincount(votes(shares) @ base, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    base = 2 ** np.arange(len(LABELLERS))
    texts = docs.select(F.col(text_col).cast("binary").alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    counted = texts.select("text").mapInArrow(vote, "pattern bigint, n bigint").groupBy("pattern").agg(
        F.sum("n").alias("n")).toPandas().sort_values("pattern")
    codes, counts = counted["pattern"].to_numpy(), counted["n"].to_numpy()
    if not len(codes):
        return QualityModel(np.zeros(GRAM_BINS + BINS * len(LABELLERS)), 0.0)
    belief = dict(zip(codes, posteriors(codes[:, None] // base % 2, counts)))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(0)]
            shares = np.array([measures(x) for x in texts]).reshape(-1, len(LABELLERS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes(shares) @ base),
                 # half precision is enough to learn from, and halves what the driver holds
                 pa.array([features(t, s).astype(np.float16).tobytes() for t, s in zip(texts, shares)], pa.binary()),
                 batch.column(1)], ["pattern", "row", "draw"])

    share = min(1.0, sample_rows / counts.sum())
    drawn = texts.filter(F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = drawn.mapInArrow(prepare, "pattern bigint, row binary, draw bigint").orderBy("draw").limit(
        2 * sample_rows).toArrow()
    rows = np.stack([np.frombuffer(row.as_buffer(), dtype=np.float16) for row in sample["row"]]).astype(np.float32)
    patterns = sample["pattern"].to_pylist()
    del sample
    return fit(rows, np.array([belief[pattern] for pattern in patterns]))


def scores(texts: list[bytes], model: QualityModel) -> np.ndarray:
    """The model's score of every text; 0 for texts without words."""
    found = np.zeros(len(texts))
    for start in range(0, len(texts), 500):
        found[start:start + 500] = model.score(np.stack([features(t, measures(t)) for t in texts[start:start + 500]]))
    found[[not t.strip() for t in texts]] = 0
    return found


def judge(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """(id, quality, kept): the score of every document, and whether it passes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores([x.as_py() or b"" for x in batch.column(0)], shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found), pa.array(found >= threshold)],
                                             [id_col, "quality", "kept"])

    return docs.select(F.col(text_col).cast("binary").alias("_text"), id_col).mapInArrow(
        run, f"`{id_col}` {kind}, quality double, kept boolean")


def accepted(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch.column(place)]
            yield batch.filter(pa.array(scores(texts, shared.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)
