"""Name cleaning and entity kinds on hand-worked vectors, and plan shape checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingweave.functions.identity import counterparty_is_company, kind, shareholder_is_company
from filingweave.functions.names import clean_names
from filingweave.rules import NameRules
from filingweave.plans import staging
from filingweave.plans.build import graph_from_sheet
from filingweave.sources.tables import read_sheet

# Counterparty cells and the entity names they clean to. All names are made up for the test.
VECTORS = [
    (None, []),
    ("null", []),
    ("12345", []),
    ("A公司", []),
    ("AB公司", ["AB公司"]),
    ("第一大客户", []),
    ("前五名合计", []),
    ("第2名", ["第2名"]),
    ("华山钢铁有限公司（原华山铁厂）", ["华山钢铁有限公司"]),
    ("华山钢铁有限公司(原华山铁厂)", ["华山钢铁有限公司(原华山铁厂)"]),
    ("华山注塑有限公司", ["华山"]),
    ("华山科技（包头）有限公司", ["华山科技"]),
    ("甲:华山集团:其他", ["华山集团"]),
    ("客户：东海贸易有限公司", ["东海贸易有限公司"]),
    ("供应商一", []),
    ("同一实际控制人张三", ["同一张三"]),
    ("华山集团及其下属子公司", ["华山集团"]),
    ("华山集团及其下属单位", ["华山集团及其"]),
    ("东海电子公司", ["东海电"]),
    ("张三、李四/Acme Trading Ltd.", ["张三", "李四", "Acme Trading Ltd."]),
    ("华山集团/4", ["华山集团", "4"]),
    ("供应商二", []),
    ("3M", []),
    ("供应商A", []),
    ("供应商 A", ["A"]),
]


def _clean(spark, cells, rules=NameRules()):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, mc string")
    out = {}
    for r in clean_names(df, "mc", rules).collect():
        out.setdefault(r["i"], []).append(r["mc"])
    return [out.get(i, []) for i in range(len(cells))]


def test_cleaning_vectors(spark):
    got = _clean(spark, [c for c, _ in VECTORS])
    for (cell, expected), names in zip(VECTORS, got):
        assert sorted(names) == sorted(expected), cell


def test_trim_first_drops_spaced_stoplist_names(spark):
    assert _clean(spark, ["供应商 A"], NameRules(trim_first=True)) == [[]]


# Names made up for the test: (name, bytes, as counterparty, as shareholder).
KINDS = [
    ("张三", 6, "person", "person"),
    ("华山集团", 12, "person", "person"),
    ("华山公司", 12, "person", "company"),
    ("华山钢铁厂", 15, "company", "company"),
    ("Acme Inc.", 9, "person", "company"),
    ("Acmebank", 8, "person", "company"),
    ("Acme Bank", 9, "person", "person"),
    ("Alexandra Smith", 15, "company", "company"),
]


def test_kind_rules(spark):
    df = spark.createDataFrame([(k[0],) for k in KINDS], "name string")
    name = F.col("name")
    got = df.select("name", F.octet_length(name), kind(counterparty_is_company(name)),
                    kind(shareholder_is_company(name))).collect()
    assert sorted(tuple(r) for r in got) == sorted(KINDS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_and_cleaning_stay_in_the_jvm_without_extra_shuffles(spark, data_root):
    sheet = read_sheet(spark, f"{data_root}/sf0.001")
    tables = graph_from_sheet(sheet)
    for name in staging.STAGING_BUILDERS:
        plan = _plan(tables.staging[name])
        assert "Python" not in plan and "ArrowEval" not in plan, name
        # Only the current-sheet reduction shuffles.
        assert plan.count("Exchange hashpartitioning") <= 1, name
    cleaned = _plan(tables.cleaned)
    assert "Python" not in cleaned
    # One current-sheet reduction per branch (customers, suppliers), each over
    # only that branch's columns; cleaning itself adds no shuffle.
    assert cleaned.count("Exchange hashpartitioning") <= 2
    for relation in ("company_supplierof_company", "person_chairmanof_company"):
        assert "Python" not in _plan(tables.edges[relation])


def test_scan_prunes_columns(spark, data_root):
    sheet = read_sheet(spark, f"{data_root}/sf0.001")
    plan = _plan(staging.product_info(sheet.filter(F.col("gpdm").isNotNull())))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<gpdm:string,zycp:string>" in scan
