"""Language identification in two steps: first the family, then the language within it.

Texts are compared by hashed runs of one to three bytes of their lower-cased letters.
Linear support vector machines are trained for each pair of families, and for each
pair of languages of one family, so that a machine for close relatives only
learns what tells these two apart. A text goes to the family with most wins, then
to the language with most wins in it; margins break ties.

The machines are fitted on a bounded sample of at most ``sample_texts`` texts, the same number
for each of the ``most_languages`` commonest languages. Copies count once in it. To recognise
short texts, the machines also learn from short passages of these texts.
Prediction reads whole texts, and nothing but texts.

Odd input: null text and text without any letter is undetermined (``und``, score 0).
Repeated rows get the same prediction. Rows without a language are not learned from.
Without any labelled text everything is undetermined; with one language, all texts with
letters are in it. An empty table gives an empty result. Very long texts are
read whole, in linear time. Other columns may have any names.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Languages by family, as ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "Germanic": ["af", "da", "de", "en", "fo", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "Romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Uralic": ["et", "fi", "hu"],
    "Turkic": ["az", "kk", "tr", "uz"],
    "Indo-Aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Semitic": ["ar", "he", "mt"],
    "Malayic": ["id", "ms"],
}
UNDETERMINED = "und"
#: Hash bins of byte runs, and the bytes that each extra training passage of a text holds.
BINS, PASSAGES = 4096, (40, 200)
#: ASCII characters that are no letters read as a space.
_LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def features(text: bytes) -> np.ndarray:
    """Hashed runs of one to three letters of a lower-cased text: square roots of counts, with length 1."""
    raw = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", dtype=np.uint8).astype(np.uint32)
    # a space after a space would only measure punctuation
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]
    pairs = raw[:-1] * np.uint32(257) + raw[1:]
    runs = (raw, pairs + np.uint32(1 << 10), pairs[:-1] * np.uint32(263) + raw[2:] + np.uint32(1 << 20))
    found = np.zeros(BINS)
    for run in runs:
        found += np.bincount((run * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BINS)
    found = np.sqrt(found)
    return (found / max(np.linalg.norm(found), 1.0)).astype(np.float32)


def support_vector_machine(rows: np.ndarray, side: np.ndarray, passes: int = 150, cost: float = 30.0) -> np.ndarray:
    """Weights and bias (last) that separate rows of ``side`` 1 from rows of side -1.

    Both sides weigh alike. The squared hinge loss is minimised by accelerated gradient descent.
    """
    rows = np.column_stack([rows, np.ones(len(rows), dtype=np.float32)])
    share = np.where(side > 0, 1 / max((side > 0).sum(), 1), 1 / max((side < 0).sum(), 1)).astype(np.float32) * cost
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    step = 1 / (1 + 4 * 2 * cost)
    for turn in range(passes):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        moved = ahead - np.float32(step) * (ahead - 2 * (share * side * short) @ rows)
        ahead = moved + np.float32(turn / (turn + 3)) * (moved - weights)
        weights = moved
    return weights


@dataclass
class PairwiseVote:
    """One machine per pair of names; the name that wins most pairs is chosen."""

    names: list[str]
    machines: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the chosen name, confidence) of each row; the confidence is that of the closest pair won."""
        if len(self.names) == 1:
            return np.zeros(len(rows), dtype=int), np.ones(len(rows))
        margins = np.zeros((len(self.names), len(self.names), len(rows)))
        for (i, j), machine in self.machines.items():
            margins[i, j] = rows @ machine[:-1] + machine[-1]
            margins[j, i] = -margins[i, j]
        best = ((margins > 0).sum(axis=1) + np.tanh(margins.sum(axis=1)) / 4).argmax(axis=0)
        won = margins[best, :, np.arange(len(rows))]
        won[np.arange(len(rows)), best] = np.inf
        return best, 1 / (1 + np.exp(-3 * np.clip(won.min(axis=1), -10, 10)))


def fit_pairs(rows: np.ndarray, labels: np.ndarray) -> PairwiseVote:
    """A machine for every pair of different labels."""
    names = sorted(set(labels))
    vote = PairwiseVote(names)
    for i, j in itertools.combinations(range(len(names)), 2):
        chosen = (labels == names[i]) | (labels == names[j])
        vote.machines[i, j] = support_vector_machine(
            rows[chosen], np.where(labels[chosen] == names[i], 1, -1).astype(np.float32))
    return vote


@dataclass
class LanguageModel:
    """Vote between families, and between the languages of each family."""

    families: PairwiseVote
    languages: dict[str, PairwiseVote]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(language, score) of each row of features."""
        place, score = self.families.choose(rows)
        names = np.empty(len(rows), dtype=object)
        for number, family in enumerate(self.families.names):
            inside = place == number
            if inside.any():
                best, sure = self.languages[family].choose(rows[inside])
                names[inside] = np.array(self.languages[family].names, dtype=object)[best]
                score[inside] *= sure
        return names, score


def passages(text: bytes) -> Iterator[bytes]:
    """The text, and a short passage of it of each length in ``PASSAGES``, from its middle."""
    yield text
    for size in PASSAGES:
        if len(text) > 2 * size:
            yield text[len(text) // 2:len(text) // 2 + size]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = 800,
          most_languages: int = 200) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs``; None if there are none with letters."""
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).orderBy(
        F.desc("n"), "lang").limit(most_languages).collect()
    if not texts:
        return None
    per_language = max(sample_texts // len(texts), 1)
    # a little more than the wanted share, so that the limit below and not chance decides for common languages
    drawn = F.create_map(*itertools.chain.from_iterable(
        (F.lit(r["lang"]), F.lit(min(1 << 30, int(1.25 * per_language / r["n"] * (1 << 30)) + 1))) for r in texts))[F.col("lang")]
    sample = labelled.filter(F.pmod("draw", F.lit(1 << 30)) < drawn).dropDuplicates(["lang", "draw"])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, draw, features(part).astype(np.float16).tobytes())
                    for lang, draw, text in zip(*(c.to_pylist() for c in batch.columns))
                    for part in passages(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.binary()))] if rows else
                [pa.array([], t) for t in (pa.string(), pa.int64(), pa.binary())], ["lang", "draw", "row"])

    rows = sample.select("lang", "draw", F.lower("text").cast("binary")).mapInArrow(
        prepare, "lang string, draw long, row binary").toPandas().sort_values(["lang", "draw", "row"])
    order = rows.groupby("lang")["draw"].rank("dense")
    rows = rows[order <= per_language]
    values = np.frombuffer(b"".join(rows["row"]), dtype=np.float16).reshape(len(rows), BINS).astype(np.float32)
    languages = rows["lang"].to_numpy()
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families = np.array([family_of.get(lang, lang) for lang in languages], dtype=object)
    return LanguageModel(fit_pairs(values, families), {
        family: fit_pairs(values[families == family], languages[families == family]) for family in set(families)})


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the predicted language of every row, and how sure it is, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.when(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lower(F.col(text_col).cast("string")).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            written = np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False)) if shared.value else []
            for start in range(0, len(written), 500):
                some = written[start:start + 500]
                rows = np.stack([features(batch.column(1)[int(i)].as_py()) for i in some])
                names[some], scores[some] = shared.value.predict(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text.alias("_text")).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
