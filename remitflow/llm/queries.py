"""Each operator applied to its whole table, as a function of ``(spark, tables_dir)``.

Results are compact: counts, digests and verdicts per document or page. The
operators' modules return the texts, spans, ids and models themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import (
    bpe, fingerprints, hmm, language, licenses, mixing, quality_model, quality_rules, secrets, simhash, url_filter,
    vector_codes, whitening)

#: Sites that are always allowed or blocked: action, host, start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def vocabulary(path: str | None = None) -> str:
    """A tokenizer's JSON text; by default the word-level BPE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a digest of the ones with a known shape."""
    docs = documents(spark, tables_dir)
    found = secrets.scan(docs, secrets.identifiers(docs))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    shaped = F.filter(spans, lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(shaped), 256).alias("base_sha256"),
                        secrets.spans_text(spans).alias("spans"), count("novel"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    return mixing.mix(documents(spark, tables_dir)).drop("copies")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states, and the licence sentences they were read from."""
    return licenses.scan(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and decoded text."""
    return bpe.digests(documents(spark, tables_dir), vocabulary())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(documents(spark, tables_dir)).drop("group_key")


def held_out(id_column: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """True for the documents that a model doesn't learn from: one fold in ``folds``, by default a seventh."""
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.pmod(F.crc32(name.cast("binary")), F.lit(folds)) == fold


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a hidden Markov model and under single-word counts."""
    docs = documents(spark, tables_dir)
    scored = hmm.score(docs, docs.filter(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of each document, learned from weak labels."""
    docs = documents(spark, tables_dir)
    return quality_model.judge(docs, quality_model.train(docs))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how near it stays to an edited text and to the next document."""
    compared = fingerprints.compare_with_edits(documents(spark, tables_dir))
    return compared.withColumns({name: fingerprints.as_text(F.col(name)) for name in ("fingerprint", "edited_fingerprint")})


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and word counts of each document, and whether it is kept after line cleaning."""
    return quality_rules.judge(documents(spark, tables_dir)).drop("cleaned")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or else by the URL model."""
    model = url_filter.train_on_urls(spark.createDataFrame(url_filter.default_labels()))
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return url_filter.judge(pages, model, URL_RULES)


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of embedding vectors."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code, its squared error, and the error summed over its label."""
    return vector_codes.compress(embeddings(spark, tables_dir))


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of each vector, one row per component."""
    white = whitening.whiten(embeddings(spark, tables_dir))
    return white.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"),
        "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
        "identity_error")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs, unseen = documents(spark, tables_dir), held_out(folds=5, fold=0)
    predicted = language.identify(docs.withColumn("_id", F.struct("doc_id", unseen.alias("held_out"))),
                                  language.train(docs.filter(~unseen)), "_id")
    return predicted.select("_id.doc_id", "_id.held_out", "lang_pred", "score")
