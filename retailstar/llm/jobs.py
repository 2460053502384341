"""Runnable corpus jobs: each takes the session and the folder of a delivery
with the tables ``documents``, ``labels`` and ``benchmark``, and covers every
row and the whole of every text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, brown, decontaminate, exact, licenses, near, pii, quality, shards, substring, toxicity
from retailstar.llm.text import held_out, read_table

#: Kinds whose spans make up the comparable base of a personal-data report.
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts per kind, a digest of the base spans
    and all spans as ``kind:start:end``, plus the values with their scores."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))

    def joined(kinds) -> F.Column:
        spans = F.concat(*(F.col(k) for k in kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    names = [k.name for k in pii.KINDS]
    return found.select("doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(joined(BASE_KINDS), 256).alias("base_sha256"), joined(names).alias("spans"),
                        F.concat(*map(F.col, names)).alias("found"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many stand in passages that occur earlier in the
    corpus, and a digest of the text without them."""
    left = substring.drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, a digest of their ids and one of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near-duplicates it belongs to and whether it stays."""
    return near.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question, re-parameterised ones included."""
    return decontaminate.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, or whose notice it carries."""
    return licenses.license_texts(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document. A fifth of the documents is held out: their labels are never learned."""
    docs, held = read_table(spark, folder, "documents"), held_out(5, 0)
    model = quality.fit(docs, read_table(spark, folder, "labels"), held)
    return quality.score_quality(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many copies there are."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text under a class-based bigram model of the corpus,
    beside that of word frequencies alone. A seventh of the documents is held out."""
    held = held_out(7, 2)
    scored = brown.score_texts(read_table(spark, folder, "documents"), held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document. A third of the documents is held out: their labels are never learned."""
    docs, held = read_table(spark, folder, "documents"), held_out(3, 1)
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), held)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, each shard with the corpus's mixture
    of sources and, give or take one, the same number of documents."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                                         F.crc32(text).alias("text_crc32"))
    return shards.assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"), "source")
