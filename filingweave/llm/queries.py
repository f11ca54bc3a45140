"""The corpus operators applied to the tables ``documents``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingweave.llm import (
    byte_bpe, language_id, near_duplicates, packing, quality_rules, resampling, secret_scan, sharding, url_filter,
    vector_duplicates, vector_graph,
)

SHARDS = 8

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    rows = quality_rules.ledger(_table(spark, sf_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STRICT).alias("kept"), "failed")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard once there is one more."""
    raw = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(sized, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every tokenised document, with its place in the packed sequences."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_id")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode(_table(spark, sf_dir, "documents"), ranks, with_decoded=True)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 per cent of their three-word shingles or more in common."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, percent=85)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's credentials: counts by kind, a digest of the strong ones, and all spans."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents"))
    def count(kind: int) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{kind.name}") for k, kind in enumerate(secret_scan.STRONG)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(F.col("strong")), 256).alias("base_sha256"),
                        secret_scan.written(F.concat("strong", "linked")).alias("spans"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, deciding URL rule and verdict."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), url_filter.rule_table(spark, URL_RULES))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, among all."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_graph.search(vector_graph.build_index(vectors), vectors.where("vec_id % 50 = 0"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's near copies under its label: how many, and the group that they form."""
    return vector_duplicates.near_vectors(_table(spark, sf_dir, "embeddings"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language from its text, its declared language and its source."""
    docs = _table(spark, sf_dir, "documents")
    return language_id.identify(docs, language_id.fit_profiles(docs), declared="lang", host="source")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's language from its text, markup, host and address suffix."""
    host = url_filter.host_of(F.col("url"))
    pages = _table(spark, sf_dir, "pages").select(
        "page_id", F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1).alias("declared"), host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ").alias("text"))
    profiles = language_id.fit_profiles(_table(spark, sf_dir, "documents"))
    return language_id.identify(pages, profiles, "page_id", declared="declared", host="host", suffix="suffix")


def document_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's importance weight for good text, and the share of documents drawn by it.

    The share drawn is that of good documents among the labelled ones.
    """
    labels = _table(spark, sf_dir, "labels")
    good = F.col("quality") == 1
    share = labels.agg(F.avg(F.when(good, 1.0).otherwise(0.0)).alias("share")).first()["share"] or 0.0
    return resampling.importance(_table(spark, sf_dir, "documents"), labels.where(good & (F.col("toxic") == 0)), share)
