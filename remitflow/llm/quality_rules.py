"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

Lines fail for navigation (several ``|`` or ``>`` separators), for symbols or
shouting, for consisting mostly of boilerplate phrases, and for ending without sentence punctuation
when they are long enough to be prose. A document is kept when enough of its
text survives. Everything is column expressions, so it stays in the JVM.

Odd input: null text is empty text. Empty text has no words and is rejected.
Repeated rows are judged alike, each on its own; no row is ever added or lost.
An empty table gives an empty result. Long texts are judged whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.text import let, text_or_empty, words_of

#: Phrases of page furniture. A line that mostly consists of them is not content.
BOILERPLATE = [
    "cookie policy", "privacy policy", "terms of use", "terms of service", "terms and conditions", "all rights reserved",
    "accept all cookies", "accept cookies", "we use cookies", "enable javascript", "click here", "read more", "learn more",
    "sign in", "sign up", "log in", "log out", "forgot your password", "create an account", "subscribe to our newsletter",
    "lorem ipsum", "skip to content", "skip to main content", "back to top", "share this", "follow us", "contact us",
    "about us", "add to cart", "leave a comment", "previous post", "next post", "related articles",
]
FURNITURE = rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 50


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in the text.

    Windows are compared by a 64-bit hash. Equal ones become neighbours by
    sorting, so the work grows as n log n even where one phrase fills the text.
    """
    none = F.array().cast("array<bigint>")

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def repeated_starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = let(placed, lambda s: F.transform(F.filter(s, lambda x, i: (
            (i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(
                F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["at"]))
        return F.sort_array(twice)

    def count(windows: Column) -> Column:
        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, F.lit(0).cast("bigint")).otherwise(
            let(repeated_starts(windows), covered))

    def windows(w: Column) -> Column:
        return F.when(F.size(w) >= 3, F.transform(
            F.slice(w, F.lit(1), F.size(w) - 2),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))).otherwise(none)

    return let(let(words, windows), count)


def line_passes(line: Column) -> Column:
    """True if a line with words reads as content."""
    symbols = F.regexp_count(line, F.lit(r"[#*$%&|<>{}]")) * 20 > F.length(line)
    navigation = line.rlike(r"(?: [|>»·] [^|>»·]*){3}")
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}{3}")
    letters = lambda text: F.regexp_count(text, F.lit(r"\p{L}"))
    furniture = line.rlike(FURNITURE) & (2 * letters(F.regexp_replace(line, FURNITURE, "")) < letters(line))
    unfinished = (F.length(line) > 60) & ~F.right(line, F.lit(6)).rlike(
        r"""[.!?:;…。！？]["'”’»)\]]*\s*$""")
    return ~(symbols | navigation | shouted | furniture | unfinished)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; lines without words go too."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return F.array_join(F.filter(lines, line_passes), "\n")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, the cleaned text and the verdict for every document.

    ``base_failed`` marks texts that are too short or mostly repeated phrases.
    ``kept`` also asks that at most half of the text was in failing lines; ``cleaned`` holds the surviving lines.
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select(F.col(id_col), text_or_empty(text_col).alias("_text")).select(
        id_col,
        let(words_of(text), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"))).alias("_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[ \t-\r]"))).cast("bigint").alias("word_chars"),
        F.length(text).alias("_length"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        clean_lines(text).alias("cleaned"))
    n_words, repeats = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (repeats * 100 > n_words * MAX_REPEAT_PERCENT)
    survived = F.length("cleaned") * 100 >= F.col("_length") * (100 - MAX_LOST_PERCENT)
    return counted.select(
        id_col, n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        repeats.alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & survived).alias("kept"), "cleaned")
