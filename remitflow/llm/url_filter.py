"""URL filter: logistic regression on hashed character n-grams of host and path.

The model is trained from a small labelled table of URLs, which the caller may
supply; ``default_labels`` builds one. Explicit host-and-path rules come first,
and the model decides the rest.

Odd input: a null URL, or one without ``://``, has an empty host and path; no
rule fits it and the model judges the empty text. Repeated rows get equal
verdicts. An empty table gives an empty result. Long URLs are read whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that unwanted sites carry, and names of ordinary ones.
UNWANTED = """
    spam spammer link-farm content-farm casino casino-bonus online-casino poker slots jackpot roulette blackjack
    betting sports-bet bookmaker gambling lottery-win viagra cialis pills diet-pills pharmacy-deals
    weight-loss-fast steroids porn porno xxx sex sexcams webcam-girls adult adult-video escort escorts hookup nude
    hentai fetish milf malware phishing spyware trojan ransomware botnet keylogger free-money easy-money fast-cash get-rich
    make-money-fast win-prize claim-prize gift-card-free clickbait click-here crack-keygen keygen warez serial-crack
    torrent-crack free-download-crack cheap-loans payday payday-loans instant-loan debt-relief forex-signals binary-options
    crypto-doubler bitcoin-giveaway pump-coin replica-watches fake-id cheap-essays buy-followers buy-likes seo-backlinks
    ads adserver ad-tracker popup-ads tracking-pixel banner-ads doorway parked-domain miracle-cure
""".split()
WANTED = """
    news daily-news library science garden museum recipes travel weather history university docs community health sports
    music photo school research village books knitting training clothing theatre weathering northern shipping gathering
    reading painting station nation other thought mathematics fishing building teaching government parliament council
    hospital doctor dentist veterinary charity church mosque temple forum wiki encyclopedia dictionary translation grammar
    language literature poetry novel author publisher magazine journal archive gallery artist design architecture
    engineering machine electronics computer software developer python database network security mobile camera cooking
    bakery restaurant coffee wine cheese vegetables farming tractor forest mountain river ocean sailing cycling running
    football tennis swimming chess puzzle games toys children parents family wedding furniture kitchen bathroom plumbing
    heating insurance bank savings pension tax accounting lawyer court police fire-brigade railway airport bus-timetable
    maps geography climate energy solar water recycling animals birds insects flowers trees astronomy physics chemistry
    biology medicine nursing psychology philosophy sociology economics statistics election democracy culture festival
    concert orchestra guitar piano cinema film radio podcast television hotel camping hiking beach island castle heritage
""".split()
#: A site name in each of these places gives one labelled URL.
SHAPES = ["http://{}.example.com/en/12", "https://www.{}.example.org/de/7.html", "https://blog.my{}.example.net/es/41?page=2",
          "http://m.{}-online.example.com/en/900", "https://the-{}-place.example.org/it/5"]

BITS = 20
GRAMS = (4, 5, 6)


def default_labels() -> pd.DataFrame:
    """A small labelled table: ``url``, ``blocked`` (1 or 0) and the ``site`` that the URL names."""
    rows = [(shape.format(name), blocked, name) for names, blocked in ((UNWANTED, 1), (WANTED, 0))
            for name in names for shape in SHAPES]
    return pd.DataFrame(rows, columns=["url", "blocked", "site"])


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def grams(host: str, path: str) -> np.ndarray:
    """Distinct hashed character n-grams; digits count as one character class."""
    found = set()
    for part, text in (("h", host), ("p", path)):
        text = "^" + "".join("0" if c.isdigit() else c for c in text) + "$"
        found.update(part + text[i:i + n] for n in GRAMS for i in range(len(text) - n + 1))
    return np.array([zlib.crc32(g.encode()) & ((1 << BITS) - 1) for g in found], dtype=np.int64)


@dataclass
class UrlModel:
    """Weights of the hashed n-grams, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, host: str, path: str) -> float:
        """Probability that the URL is unwanted."""
        found = grams(host, path)
        total = self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias
        return float(1 / (1 + np.exp(-total)))


def fit(labels: pd.DataFrame, passes: int = 1000, decay: float = 1e-5) -> UrlModel:
    """Fit by gradient descent on the whole table (``host``, ``path``, ``blocked``); both classes weigh alike."""
    rows = [grams(h, p) for h, p in zip(labels["host"], labels["path"])]
    size = np.array([len(r) for r in rows])
    used, flat = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), size)
    value = 1 / np.sqrt(size)[owner]
    truth = labels["blocked"].to_numpy(dtype=float)
    share = np.where(truth == 1, 1 / max(truth.sum(), 1), 1 / max((1 - truth).sum(), 1))
    weights, bias = np.zeros(len(used)), 0.0
    for _ in range(passes):
        total = np.bincount(owner, weights[flat] * value, len(rows)) + bias
        error = (1 / (1 + np.exp(-total)) - truth) * share
        weights -= 10 * (np.bincount(flat, error[owner] * value, len(used)) + decay * weights)
        bias -= error.sum()
    every = np.zeros(1 << BITS)
    every[used] = weights
    return UrlModel(every, bias)


def held_out_scores(labels: pd.DataFrame, folds: int = 4) -> np.ndarray:
    """Score of every row by a model that saw no URL of the row's ``site``."""
    fold = np.array([zlib.crc32(site.encode()) % folds for site in labels["site"]])
    found = np.full(len(labels), 0.5)
    for k in np.unique(fold):
        if (fold != k).any():
            model = fit(labels[fold != k])
            found[fold == k] = [model.score(h, p) for h, p in zip(labels["host"][fold == k], labels["path"][fold == k])]
    return found


def train(labels: pd.DataFrame, false_blocks: float = 0.02) -> UrlModel:
    """Fit on the table, and set the bias so that few ordinary sites are blocked.

    Sites held out from fitting show how the model scores names that it has never seen. The bias
    is moved so that a share of ``false_blocks`` of the ordinary ones among them scores over one half.
    """
    model = fit(labels)
    ordinary = held_out_scores(labels)[labels["blocked"].to_numpy() == 0]
    if len(ordinary):
        edge = np.quantile(ordinary, 1 - false_blocks)
        model.bias -= float(np.log(edge / (1 - edge)))
    return model


def train_on_urls(labels: DataFrame, most: int = 20_000) -> UrlModel:
    """Fit on a table of ``url``, ``blocked`` and, if it has one, ``site``; ``most`` bounds the rows brought to the driver."""
    host = host_of(F.col("url"))
    site = F.coalesce("site", host) if "site" in labels.columns else host
    table = labels.select(host.alias("host"), path_of(F.col("url")).alias("path"), "blocked", site.alias("site"))
    return train(table.limit(most).toPandas())


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest (action, host, path) rule that fits, as struct(rule, verdict); null if none does.

    A rule covers its host and all subdomains, for paths that start with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for action, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(action).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, model: UrlModel, rules: list[tuple[str, str, str]] = (),
          id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Host, path, fitting rule, ``score`` and ``verdict`` (allow or block) of every row."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in parts:
            yield pd.Series([shared.value.score(h, p) for h, p in zip(host, path)], dtype="float64")

    host, path = F.col("host"), F.col("path")
    split = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    scored = split.withColumn("score", score(host, path)).withColumn("_rule", rule_for(host, path, rules))
    return scored.select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "score")
