"""Names that mean one company: spellings merged into one node, and likely misspellings listed for review.

Spellings differ in full and half width, spaces, case, and notes in brackets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave.functions.identity import edge_id
from filingweave.operators.dedupe import dedupe
from filingweave.rules import LISTED

_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
#: Notes on a former name or on what a name includes, up to the closing bracket or the end.
_NOTE = r"\((?:原|含)[^)]*(?:\)|\z)"
#: Relations that keep one edge per report year.
_YEARLY = ("company_supplierof_company", "company_customerof_company")


def plain_form(name: Column) -> Column:
    """What all spellings of a name have in common."""
    narrow = F.regexp_replace(F.translate(name, _WIDE, _ASCII), r"\p{IsWhite_Space}+", "")
    lower = F.translate(narrow, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lower, _NOTE, "")


def company_aliases(companies: DataFrame) -> DataFrame:
    """``uid, name, canonical_uid, aliases`` for each company node; ``aliases`` counts its group.

    The listed company with the lowest code stands for its group; without one, the node with the
    shortest name, then the one that sorts first. A name without a plain form is alone.
    """
    plain = plain_form(F.col("name"))
    keyed = companies.select("uid", "name", "isipo", "code", F.when(plain != "", plain).otherwise(F.concat(F.lit("\0"), "uid")).alias("plain"))
    listed = F.col("isipo").eqNullSafe(F.lit(LISTED))
    rank = F.struct((~listed).alias("unlisted"), F.when(listed, F.col("code")).alias("code"),
                    F.when(~listed, F.length("name")).alias("length"), "name", "uid")
    groups = keyed.groupBy("plain").agg(F.min(rank)["uid"].alias("canonical_uid"), F.count(F.lit(1)).alias("aliases"))
    return keyed.join(groups, "plain").select("uid", "name", "canonical_uid", "aliases")


def repointed(edges: DataFrame, relation: str, moved: DataFrame) -> DataFrame:
    """``edges`` of a relation with company ends moved from ``uid`` to ``canonical_uid``; ``moved`` has a row per moved node.

    Where edges meet that way, the one of the highest rank stays, and edges get the id of their new ends.
    """
    labels, out = relation.split("_"), edges.withColumn("moved", F.lit(False))
    for end, label in (("startnode", labels[0]), ("endnode", labels[-1])):
        if label == "company":
            new = moved.select(F.col("uid").alias(end), "canonical_uid")
            out = out.join(new, end, "left").withColumn("moved", F.col("moved") | F.col("canonical_uid").isNotNull()).withColumn(
                end, F.coalesce("canonical_uid", end)).drop("canonical_uid")
    key = ["startnode", "endnode", *(["reportdate"] if relation in _YEARLY else [])]
    first = [F.col("order").asc_nulls_last()] if "order" in edges.columns else []
    if "ratio" in edges.columns:
        first.append(F.col("ratio").desc_nulls_last())
    best = dedupe(out, key, [*first, F.col("uid").asc()])
    return best.withColumn("uid", F.when(F.col("moved"), edge_id(relation, *map(F.col, key))).otherwise(F.col("uid"))).select(edges.columns)


def misspelt_names(companies: DataFrame) -> DataFrame:
    """Pairs of company nodes whose names differ by one character inserted, deleted or replaced.

    ``name_a, name_b, uid_a, uid_b, code``, the name that sorts first being ``a``; pairs of two
    listed companies are left out, and ``code`` is the listed one's. Names are compared as they
    are. ``companies`` is read several times, so pass a written table.

    Two names differ by a replacement if they agree once both lose the character at the same
    place, and by an insertion if one, losing a character, is the other. So names meet in
    equi-joins on hashes of what is left of them, and only pairs that belong in the result (or
    whose 64-bit hashes collide, which a comparison removes) ever meet.
    """
    names = companies.select("name", F.struct("name", "uid", F.when(F.col("isipo") == LISTED, F.col("code")).alias("code")).alias("node"))
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name")))
    shorter = names.select("name", "node", F.explode(places).alias("place")).select(
        "node", "place", F.xxhash64(F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)"))).alias("left_over"))
    replaced = shorter.select("place", "left_over", F.col("node").alias("a")).join(
        shorter.select("place", "left_over", F.col("node").alias("b")), ["place", "left_over"]).filter("a.name < b.name")
    inserted = names.select(F.xxhash64("name").alias("left_over"), F.col("node").alias("a")).join(
        shorter.select("left_over", F.col("node").alias("b")).distinct(), "left_over")
    swapped = F.col("a.name") > F.col("b.name")
    pairs = replaced.select("a", "b").unionByName(inserted.select(
        F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("b")))
    unlisted = F.col("a.code").isNull() | F.col("b.code").isNull()
    return pairs.filter(unlisted & (F.levenshtein("a.name", "b.name", 1) == 1)).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.uid").alias("uid_a"), F.col("b.uid").alias("uid_b"),
        F.coalesce("a.code", "b.code").alias("code"))
