"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, as written to Parquet,
and returns them with the same columns; the last returns the packed pieces. A null
text counts as an empty one, which the first stage drops. Further columns are kept, whatever
their names. An empty table gives no pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingweave.llm import language_id, near_duplicates, packing, quality_rules, secret_scan
from filingweave.llm.joins import sized, unused, without
from filingweave.sources.store import RunStore, new_run_id, shared_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, garbled and repetitive documents; short ones may stay."""
    return quality_rules.keep_passing(docs, quality_rules.SHORT_ALLOWED)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language stays in doubt after text, declaration and source are weighed."""
    found = language_id.identify(docs, language_id.fit_profiles(docs), declared="lang", host="source")
    return without(docs, found.where("NOT kept"), "doc_id")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document.

    Rows with the same id but different texts are different documents.
    """
    key = unused(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    repeated = sized(keyed.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key))
    # Only repeated rows are shuffled.
    single = keyed.join(repeated, key, "left_anti").unionByName(
        keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    return without(single, near_duplicates.near_duplicates(keyed, key).where("NOT kept"), key).drop(key)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = secret_scan.mask_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("language ID", known_languages),
    ("near duplicates", one_of_each),
    ("secret scan", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; each result is written to the shared folder."""
    store, run_id = RunStore(spark, f"{shared_dir(spark)}/corpus"), new_run_id()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        store.write(stage(spark, docs, sf_dir), f"stage_{number}", run_id)
        docs = store.read(f"stage_{number}", run_id)
    return docs
