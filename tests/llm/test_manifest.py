"""The Merkle manifest against one built by hand, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from filingweave.llm import manifest

SCHEMA = "doc_id long, text string, lang string, tree string, `row` int"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests: list[str], run: int) -> tuple[str, list[str]]:
    """The last node, and each leaf's siblings on the way to it."""
    proofs, under = [""] * len(digests), [[k] for k in range(len(digests))]
    while len(digests) > 1:
        above, merged = [], []
        for at in range(0, len(digests), run):
            part = digests[at:at + run]
            for k in range(len(part)):
                for leaf in under[at + k]:
                    proofs[leaf] += "".join(part[:k] + part[k + 1:])
            above.append(_digest(*part))
            merged.append(sum(under[at:at + run], []))
        digests, under = above, merged
    return digests[0], proofs


@pytest.mark.parametrize("run", [2, 3])
def test_manifest_equals_one_built_by_hand(spark, run):
    langs = ["en", "en", None, "en", "de", "", "en", "é"]
    rows = [(k, None if k % 9 == 4 else f"té {k}" * (k % 3), langs[k % 8], "x", k) for k in range(41)] + [(None, "no id", "zz", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.manifest(frame, ["doc_id", "text", "lang"], "doc_id", "lang", keep=["tree", "row"], run=run)
    found = found.withColumn("siblings", manifest.siblings(F.col("proof"))).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()

    def leaf(row: tuple) -> str:
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0])) for lang in {r[2] for r in rows}}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf(r) for r in groups[lang]], run) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order], run)
    expected = {r[0]: (leaf(r), trees[lang][0], root, proof + up, r[4])
                for lang, up in zip(order, above, strict=True) for r, proof in zip(groups[lang], trees[lang][1], strict=True)}
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["siblings"], r["row"]) for r in found} == expected
    assert {r["folded"] for r in found} == {root}


def test_any_change_breaks_a_proof_and_repeated_rows_keep_theirs(spark):
    frame = spark.createDataFrame([(1, "a", "en", "", 0)] * 3 + [(2, "b", "en", "", 0)], SCHEMA)
    found = manifest.manifest(frame, ["text"], "doc_id", "lang")
    other = manifest.leaf_digest(F.lit("c"))
    got = found.select("root", manifest.folded(F.col("leaf"), F.col("proof")).alias("good"), manifest.folded(other, F.col("proof")).alias("bad")).collect()
    assert len(got) == 4 and all(r["good"] == r["root"] != r["bad"] for r in got)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), ["text"], "doc_id", "lang").isEmpty()
