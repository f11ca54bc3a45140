"""Allow and block rules for URLs, matched through hashed host and path expressions.

A rule is ``host/path``: it covers its host and every subdomain, for paths that
start with the rule's path. Each URL is expanded into the host suffixes and path
prefixes that the rule table has lengths for. The expressions meet the rules in
an equi-join on the first hex digits of their SHA-256 digests; the full digests
then confirm a match, and the longest matching rule decides (block before allow
between equally long ones).

A URL without ``://``, or a null one, has an empty host and path. It matches no
rule and gets the default verdict. Repeated URLs and rows each get their result;
an empty page or rule table is fine. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``rule, action`` from pairs such as ``("example.org/es/", "block")``."""
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action")) for rule, action in rules))
    return spark.range(1).select(F.inline(rows))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for every page; ``rule`` is null where none matches.

    Only the distinct lengths of the rules (labels of the host, characters of the
    path) reach the driver; they are bounded by the longest host name and path
    in the rule table, not by its number of rules.
    """
    cut = F.instr("rule", "/")
    shaped = rules.where(F.length("rule") > 0).select(
        "rule", "action", F.when(cut > 0, F.substring("rule", F.lit(1), cut - 1)).otherwise(F.col("rule")).alias("host"))
    shaped = shaped.select("rule", "action", _labels(F.col("host")).alias("labels"),
                           (F.length("rule") - F.length("host")).alias("chars"))
    lengths = [(r["labels"], r["chars"]) for r in shaped.select("labels", "chars").distinct().collect()]
    known = shaped.select(F.sha2("rule", 256).alias("digest"), "rule", "action").withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS))

    urls = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    def fits(k: int, n: int) -> Column:
        return (_labels(F.col("host")) >= k) & (F.length("path") >= n)

    expressions = F.array_compact(F.array(F.lit(None).cast("string"), *(
        F.when(fits(k, n), F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n))) for k, n in lengths)))
    asked = urls.select("host", "path").where("host != ''").distinct().select(
        "host", "path", F.explode(expressions).alias("expression"))
    asked = asked.select("host", "path", F.sha2("expression", 256).alias("full")).withColumn(
        "prefix", F.substring("full", 1, PREFIX_DIGITS))
    matches = asked.join(known, "prefix").where(F.col("full") == F.col("digest"))
    best = matches.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), F.col("action") == "block", "rule", "action")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))
