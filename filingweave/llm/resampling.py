"""Selection of training text by importance resampling.

Xie et al., "Data Selection for Language Models via Importance Resampling" (2023):
two generative models over hashed word n-grams, one of wanted text and one of all
text, give each document a log importance weight. Adding Gumbel noise and taking the
largest k sums draws k documents without replacement in proportion to the weights.

Words that come again within a few words are counted as one marker, and a word's
outline (capitals, symbols, closing marks) as a gram of its own, so that monotone or
garbled text differs from prose that uses the same words.

A null or blank text has no n-grams and weight 0; it is never selected. Noise depends
on the key and the seed, so a rerun selects the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.llm.hashing import mixed, word_hashes, word_places
from filingweave.sources.store import ensure_checkpoint_dir

BUCKETS = 1 << 14
#: Labelled documents that the model of wanted text is fitted on, at most about.
SAMPLE_ROWS = 20_000
_NEAR = 8
_SYMBOLS = np.zeros(256, np.uint64)
for _code, _marks in enumerate((b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 1):
    _SYMBOLS[list(_marks)] = _code


def gram_buckets(text: str | None) -> np.ndarray:
    """The hashed one- and two-word grams of a text, and those of its words' outlines."""
    raw, starts, ends = word_places(text)
    words = word_hashes(raw, starts, ends)
    if not len(words):
        return np.zeros(0, np.int64)
    again = np.zeros(len(words), bool)
    for back in range(1, min(_NEAR, len(words) - 1) + 1):
        again[back:] |= words[back:] == words[:-back]
    words = np.where(again, np.uint64(1), words)
    first, middle, last = (_SYMBOLS[raw[at]] for at in (starts, (starts + ends) // 2, ends - 1))
    outline = (first * np.uint64(8) + last) * np.uint64(8) + middle + np.uint64(2)
    pairs = [mixed(x[:-1] * np.uint64(3) + mixed(x[1:])) for x in (words, outline)]
    return (mixed(np.concatenate([words, *pairs])) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(rows: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts of ``rows``: one count per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                total += np.bincount(gram_buckets(value.as_py()), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "count"])

    found = rows.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(
        F.sum("count").alias("count")).toPandas()
    out = np.zeros(BUCKETS)
    out[found["bucket"].to_numpy(np.int64)] = found["count"].to_numpy(np.float64)
    return out


def cut_of_largest(values: DataFrame, count: int, bins: int = 1_000, few: int = 5_000) -> tuple[float, int] | None:
    """The ``(value, key)`` of the row in place ``count`` when ordered by ``value`` downwards, then ``key``.

    Halving the range by counts in equal bins needs a few light passes and no
    global sort; only the last few rows reach the driver. None if there are fewer.
    """
    span = values.agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").alias("n")).first()
    lo, hi, inside = span["lo"], span["hi"], span["n"]
    if not 0 < count <= inside:
        return None
    while inside > few and hi > lo:
        width = (hi - lo) / bins
        at = F.least(F.floor((F.col("value") - lo) / width), F.lit(bins - 1))
        rows = values.where(F.col("value").between(lo, hi)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).orderBy(F.desc("bin")).collect()
        for row in rows:
            if count <= row["n"]:
                break
            count -= row["n"]
        if row["n"] == inside and (row["lo"], row["hi"]) == (lo, hi):
            break
        lo, hi, inside = row["lo"], row["hi"], row["n"]
    last = values.where(F.col("value").between(lo, hi)).orderBy(F.desc("value"), "key").limit(count).collect()[-1]
    return last["value"], last["key"]


def importance(docs: DataFrame, wanted: DataFrame, share: float, key: str = "doc_id", text: str = "text",
               seed: int = 0, sample: int = SAMPLE_ROWS) -> DataFrame:
    """``key, log_weight, noisy_weight, kept``: ``kept`` marks the drawn ``share`` of all documents.

    ``wanted``: the keys of documents known to be as wished; about ``sample`` of them
    are used. The other model is counted over all documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    part = int(min(1.0, sample / max(1, wanted.count())) * (1 << 30))
    chosen = wanted.select(F.col(key).alias("key")).where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < part).distinct()
    # Bounded by ``sample``, so it may be sent to every task.
    target = _counts(given.join(F.broadcast(chosen), "key", "left_semi"))
    raw = _counts(given)
    logs = (np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))).astype(np.float64)
    schema = T.StructType([given.schema["key"], T.StructField("log_weight", T.DoubleType()), T.StructField("grams", T.LongType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_buckets(value.as_py()) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([float(logs[x].sum()) for x in found], pa.float64()),
                                              pa.array([len(x) for x in found], pa.int64())], names=schema.names)

    uniform = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.when(F.col("grams") > 0, F.col("log_weight") - F.log(-F.log(uniform)))
    drawn = given.mapInArrow(weigh, schema).select("key", "log_weight", noisy.alias("value")).checkpoint()
    total = drawn.count()
    cut = cut_of_largest(drawn, min(math.ceil(share * total), drawn.where("value IS NOT NULL").count()))
    kept = F.lit(False) if cut is None else F.coalesce(
        (F.col("value") > cut[0]) | ((F.col("value") == cut[0]) & (F.col("key") <= cut[1])), F.lit(False))
    return drawn.select(F.col("key").alias(key), "log_weight", F.col("value").alias("noisy_weight"), kept.alias("kept"))
