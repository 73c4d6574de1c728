"""The corpus pipeline from documents to token ids, on documents and credentials made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from remitflow.llm import bpe, queries

KEY = "Zk3vQ9xT7LmW2pRs8YbN4cHd"
WORDS = "river stone garden lamp window orchard paper cloud ferry market road bridge the of a and to in was near".split()


def prose(seed: int, sentences: int = 12) -> str:
    draw = random.Random(seed)
    return " ".join(" ".join(draw.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


def test_pipeline_drops_copies_and_secrets_and_keeps_the_rest(spark, scratch):
    rows = [(i, prose(i), "ab"[i % 2], "x", 1) for i in range(200)]
    rows += [(200 + i, prose(7), "a", "x", 1) for i in range(5)]
    rows += [(300, prose(300) + f" The password: {KEY} is old.", "b", "x", 1), (301, None, None, None, None), (302, "", "a", "x", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    ids = corpus_pipeline.run(spark, scratch)
    decoded = bpe.decode(ids, queries.vocabulary()).collect()
    found = {r.doc_id for r in decoded}
    assert len(found & {7, *range(200, 205)}) <= 1 and not found & {301, 302}
    assert not any(KEY in r.decoded.replace("</w>", "").replace(" ", "") for r in decoded)
    # Sources a and b weigh 5 and 2. Both have about 100 documents, of which 1.5 times as many words are taken:
    # twice all of a, where its target stops, and the rest from b.
    taken = {source: sum(r.doc_id % 2 == odd for r in decoded if r.doc_id < 200) for source, odd in (("a", 0), ("b", 1))}
    assert abs(taken["a"] - 200) <= 6 and abs(taken["b"] - 100) <= 6


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
