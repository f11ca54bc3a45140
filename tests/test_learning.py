"""Held-out accuracy of the learned classifiers and the shape of their output."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from filingweave import tasks
from filingweave.plans.learning import infer_missing_industry
from filingweave.plans.sql_checks import CLEAN_COUNTERPARTIES_SQL
from support import duck, rows


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _held_out(key: str) -> bool:
    return hashlib.md5(key.encode("utf-8")).hexdigest()[0] in "0123"


def test_entity_kind_accuracy_and_coverage(spark, sf):
    out = tasks.learn_entity_kind(spark, sf).cache()
    test = rows(out.filter("split = 'test'").select("name", "truth", "kind", "score"))
    expected_test = duck(sf, """SELECT DISTINCT name, label FROM graph_nodes
                                WHERE label IN ('company', 'person')""")
    assert sorted((n, t) for n, t, _, _ in test) == sorted(
        (n, t) for n, t in expected_test if _held_out(n))
    accuracy = sum(k == t for _, t, k, _ in test) / len(test)
    assert accuracy >= 0.95
    assert all(0.0 <= s <= 1.0 and (s >= 0.5) == (k == "company") for _, _, k, s in test)
    applied = {r[0] for r in rows(out.filter("split = 'apply'").select("name"))}
    assert applied == {r[0] for r in duck(sf, f"SELECT DISTINCT mc FROM ({CLEAN_COUNTERPARTIES_SQL})")}
    assert out.filter("split = 'apply'").filter(F.col("truth").isNotNull()).count() == 0


def test_industry_accuracy_and_coverage(spark, sf):
    out = rows(tasks.infer_missing_industry(spark, sf))
    current = duck(sf, """SELECT gpdm, hymc FROM (
        SELECT *, row_number() OVER (PARTITION BY gpdm ORDER BY exported_at DESC, source_file DESC) rn
        FROM disclosure_sheet WHERE regexp_matches(gpdm, '^[0-9]{6}\\.(SZ|SH|BJ)$')) WHERE rn = 1""")
    labelled = {g: h.split("-", 1)[0] for g, h in current
                if h is not None and "-" in h and h != "--"}
    trained = {lab for g, lab in labelled.items() if not _held_out(g)}
    test = {g: (t, p) for g, split, t, p in out if split == "test"}
    apply = {g for g, split, t, p in out if split == "apply"}
    assert set(test) == {g for g in labelled if _held_out(g)}
    assert apply == {g for g, h in current if h is None or h == "--"}
    assert all(t == labelled[g] for g, (t, _) in test.items())
    assert all(p in trained for _, _, _, p in out)
    assert sum(t == p for t, p in test.values()) / len(test) >= 0.6


def test_industry_of_a_company_without_products_follows_its_scope(spark):
    # Invented companies: the product or, without one, the scope tells the industry.
    known = [(f"{i:06}.SZ", product, f"销售；{scope}。", f"{industry}-其他")
             for i in range(40) for product, scope, industry in [
                 [("水泵", "机械加工", "制造业"), ("稻米", "粮食种植", "农业"), (None, "粮食种植", "农业")][i % 3]]]
    asked = [("900001.SZ", None, "销售；粮食种植。", None), ("900002.SZ", None, "销售；机械加工", "--"),
             ("900003.SZ", "热水泵", None, None), ("900004.SZ", None, None, None)]
    current = spark.createDataFrame(known + asked, "gpdm string, zycp string, jyfw string, hymc string")
    found = {r["gpdm"]: r["predicted"] for r in infer_missing_industry(current).where("split = 'apply'").collect()}
    assert [found[f"90000{i}.SZ"] for i in (1, 2, 3)] == ["农业", "制造业", "制造业"]
    assert found["900004.SZ"] in ("农业", "制造业")
