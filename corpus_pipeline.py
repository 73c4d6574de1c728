"""Corpus preparation: from raw documents to token ids for training.

Stages run in order, each on all documents that the one before it kept. Every
stage's result is written to the shared folder and read again, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import bpe, mixing, quality_model, secrets, simhash
from remitflow.llm.queries import documents, vocabulary
from remitflow.sources.scratch import intermediate_tables, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.accepted(docs, quality_model.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    hidden = secrets.redact(docs, secrets.identifiers(docs))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, vocabulary()).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mix", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the token ids."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        with intermediate_tables(spark, keep_last=True):
            docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
