"""Language identification that weighs a text against what surrounds it.

The posterior of each language is the product of

* the text's likelihood under byte-trigram profiles,
* how often texts of that language declare what this one declares (such as the
  ``lang`` attribute of a page), and
* the prior of its host, smoothed towards the prior of its address suffix, which in
  turn is smoothed towards that of the whole corpus.

Declarations and hosts are counted over all rows by grouped aggregation. Only the
profiles are fitted on a bounded sample of labelled rows, drawn language by language, so
that rare ones have a profile too.

These weigh the known languages against each other. Text in another language, or in
none, fits all profiles badly: its trigrams are far less likely than those of labelled
text, even under the best profile. Whatever surrounds it, it has no known language and
is not kept. The shorter a text, the worse it may fit, and codes such as numbers and
keys do not count against the words around them.

A missing declaration, host or suffix says nothing. A null or blank text has no
language and is not kept. Repeated rows each get their result; an empty table gives
an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.llm.joins import looked_up
from filingweave.llm.workers import thrifty
from filingweave.sources.store import ensure_checkpoint_dir

BINS = 1 << 15
_CODE = re.compile(r"\S*\d\S*")
#: Labelled rows that the profiles are fitted on, at most about.
SAMPLE_ROWS = 20_000
#: Trigrams overlap and repeat: a text counts as this many independent ones at most.
EVIDENCE = 60
#: How far a text's mean log-probability per trigram may lie below that of labelled text,
#: and how much further in all, which matters in short texts.
MISFIT, SHORT_MISFIT = 4.3, 30.0
#: How many documents a wider prior weighs as.
SMOOTHING = 20.0


def _bins(text: str | None) -> np.ndarray:
    raw = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


@dataclass(frozen=True)
class Profiles:
    """``weights``: the log-probability of each trigram bin in each language; ``usual``: its mean over labelled text."""

    languages: tuple[str, ...]
    weights: np.ndarray
    usual: np.ndarray

    def fit(self, text: str) -> np.ndarray:
        """The text's mean log-probability per trigram in each language."""
        return self.weights[_bins(text)].mean(axis=0, dtype=np.float64)

    def knows(self, text: str, fit: np.ndarray) -> bool:
        """Whether the text, or what it holds besides codes, is like labelled text of some language."""
        if (self.usual - fit).min() <= MISFIT + SHORT_MISFIT / len(text):
            return True
        words = _CODE.sub(" ", text).strip()
        return 0 < len(words) < len(text) and self.knows(words, self.fit(words))


def fit_profiles(rows: DataFrame, text: str = "text", label: str = "lang", sample: int = SAMPLE_ROWS) -> Profiles:
    """Profiles of all languages in ``label``, each from an equal part of a random ``sample`` of the labelled rows."""
    labelled = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 30)).alias("place"))
    sizes = labelled.groupBy("label").agg(F.count("*").alias("rows"), F.min("place").alias("first")).collect()
    # At least the first text of each language.
    most = [(r["label"], max(r["first"], int(sample / len(sizes) / r["rows"] * (1 << 30)))) for r in sizes]
    limits = F.broadcast(rows.sparkSession.createDataFrame(most, "label string, most long"))
    chosen = labelled.join(limits, "label").where("place <= most").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for label_, text_ in zip(batch.column("label"), batch.column("text"), strict=True):
                held.setdefault(label_.as_py(), np.zeros(BINS, np.int64))
                held[label_.as_py()] += np.bincount(_bins(text_.as_py()), minlength=BINS)
        for name, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(counts[some])],
                                             names=["label", "bin", "count"])

    # At most BINS rows a language.
    found = chosen.mapInArrow(thrifty(count), "label string, bin long, count long").groupBy("label", "bin").agg(
        F.sum("count").alias("count")).toPandas()
    languages = tuple(sorted(found["label"].unique()))
    counts = np.zeros((BINS, len(languages)))
    counts[found["bin"].to_numpy(np.int64), [languages.index(x) for x in found["label"]]] = found["count"].to_numpy(np.float64)
    # New trigrams are as likely as they were in the sample, so a language with little text does not attract all odd ones.
    total, kinds = counts.sum(axis=0), (counts > 0).sum(axis=0)
    weights = np.log((counts + kinds / BINS) / (total + kinds))
    return Profiles(languages, weights.astype(np.float32), (counts * weights).sum(axis=0) / total)


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _shares(counts: Column, wider: Column) -> Column:
    """Counts as shares, smoothed towards the ``wider`` group's."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, wider, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify(rows: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text", declared: str | None = None,
             host: str | None = None, suffix: str | None = None, least: float = 0.5) -> DataFrame:
    """``key, language, confidence, kept``; ``kept`` where the text's language is known and the confidence reaches ``least``."""
    ensure_checkpoint_dir(rows.sparkSession)
    names = profiles.languages
    if not names:
        return rows.select(key, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    part = {n: F.coalesce(F.col(c).cast("string"), F.lit("")) if c else F.lit("") for n, c in
            (("declared", declared), ("host", host), ("suffix", suffix))}
    given = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), *(c.alias(n) for n, c in part.items()))
    schema = T.StructType([*given.drop("text").schema, T.StructField("scores", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for value in batch.column("text"):
                line = value.as_py()
                fit = profiles.fit(line) if line and not line.isspace() else None
                known = fit is not None and profiles.knows(line, fit)
                scores.append(((fit - fit.max()) * min(EVIDENCE, len(line))).tolist() if known else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-1]),
                                              pa.array(scores, pa.list_(pa.float64()))], names=schema.names)

    scored = given.mapInArrow(thrifty(score), schema).checkpoint()
    counts = F.array(*(F.count(F.when(_best(F.col("scores")) == k, 1)).cast("double") for k in range(len(names))))
    even = F.array(*[F.lit(1 / len(names))] * len(names))
    borne = F.count("*").alias("borne")
    hosts = scored.groupBy("host", "suffix").agg(counts.alias("counts"), borne)

    def summed(*by: str) -> DataFrame:
        return hosts.groupBy(*by).agg(F.array(*(F.sum(F.col("counts")[k]) for k in range(len(names)))).alias("wide"))

    everywhere = np.array(summed().first()["wide"] or [0.0] * len(names), np.float64)
    prior = (everywhere + 1) / (everywhere.sum() + len(names))
    corpus = F.array(*(F.lit(float(p)) for p in prior))
    by_suffix = summed("suffix").select("suffix", F.when(F.col("suffix") == "", corpus).otherwise(_shares(F.col("wide"), corpus)).alias("wider"))
    priors = hosts.join(by_suffix, "suffix").select("host", "suffix", "borne", F.when(
        F.col("host") == "", F.col("wider")).otherwise(_shares(F.col("counts"), F.col("wider"))).alias("prior"))
    # How likely each language's texts are to declare this value.
    declares = scored.groupBy("declared").agg(counts.alias("counts"), borne).select("declared", "borne", F.when(
        F.col("declared") == "", even).otherwise(F.zip_with("counts", F.array(*(F.lit(float(n)) for n in everywhere)),
                                                             lambda n, all_: (n + 1) / (all_ + len(names)))).alias("says"))
    joined = looked_up(looked_up(scored, priors, ["host", "suffix"], "borne"), declares, ["declared"], "borne")
    weights = F.zip_with(F.transform("scores", F.exp), F.zip_with("prior", "says", lambda a, b: a * b), lambda a, b: a * b)
    fused = joined.select("key", weights.alias("weights"))
    sure = F.coalesce(F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    return fused.select(F.col("key").alias(key), F.get(F.array(*map(F.lit, names)), _best(F.col("weights"))).alias("language"),
                        sure.alias("confidence"), (sure >= least).alias("kept"))
