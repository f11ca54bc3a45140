"""Workbooks and graph files held in tables, company aliases and rule options, on data made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from filingweave import schemas
from filingweave.functions.identity import entity_id
from filingweave.operators.graph import PropertyGraph
from filingweave.plans import aliases, cleaning, jobs, network, staging
from filingweave.plans.sheet import is_stock_code
from filingweave.rules import BuildOptions
from filingweave.sources.store import RunStore, new_run_id
from support import rows
from test_sources import _xlsx


def _workbook(path, companies: list[dict], leave_out: tuple[str, ...] = ()) -> bytes:
    """Invented companies under the exports' headers, in reversed order, with escaped line breaks and a footer note."""
    headers = [(text, name) for text, name in reversed(schemas.WORKBOOK_HEADERS.items()) if name not in leave_out]
    _xlsx(path, [[*(text.replace("\r", "_x000D_") for text, _ in headers), "备注"],
                 *([company.get(name) for _, name in headers] for company in companies),
                 [None] * headers.index(("证券代码", "gpdm")) + ["数据来源：示例"]] if "gpdm" not in leave_out else [["备注"]])
    return path.read_bytes()


def test_workbooks_in_any_state_are_staged(spark, tmp_path):
    first = [{"gpdm": "000001.SZ", "gsmc": "旧名公司", "clrq": "19910403"}, {"gpdm": "000002.SZ", "gsmc": "乙公司", "zczb": "很多"}]
    again = [{"gpdm": "000001.SZ", "gsmc": "甲公司", "kh2019_1": "王五公司", "khbl2019_1": 12.5}, {"gpdm": "000001.SZ", "gsmc": "甲公司集团"}]
    good = _workbook(tmp_path / "a.xlsx", first)
    files = [("e/a.xlsx", 1, good), ("e/b.xlsx", 2, _workbook(tmp_path / "b.xlsx", again)), ("e/cut.xlsx", 3, good[:len(good) // 2]),
             ("e/less.xlsx", 4, _workbook(tmp_path / "c.xlsx", first, ("zycp", "hymc"))), ("e/empty.xlsx", 5, b"")]
    table = spark.createDataFrame([(p, dt.datetime(2021, 1, day), c) for p, day, c in files], "path string, modified_at timestamp_ntz, content binary")
    store, run = RunStore(spark, str(tmp_path / "store")), new_run_id()
    assert sorted(rows(jobs.import_workbooks(table, store, run))) == [
        ("e/a.xlsx", "loaded", [], 2, 1), ("e/b.xlsx", "loaded", [], 2, 1), ("e/cut.xlsx", "unreadable", [], 0, 0),
        ("e/empty.xlsx", "unreadable", [], 0, 0), ("e/less.xlsx", "incomplete", ["hymc", "zycp"], 0, 0)]
    staged = jobs.staged_tables(store, run)
    assert set(staged) == set(staging.STAGING_BUILDERS)
    assert sorted(rows(staged["company_basic_info"].select("gpdm", "gsmc", "zczb"))) == [
        ("000001.SZ", "甲公司集团", None), ("000002.SZ", "乙公司", None)]
    assert {(r["path"], r["reason"] is None) for r in store.read("rejected_files", run).collect()} == {
        ("e/cut.xlsx", False), ("e/empty.xlsx", False), ("e/less.xlsx", True)}


def test_graph_files_keep_every_property(spark, tmp_path):
    """Both encodings, quoted tabs, line breaks and quotes, repeated nodes, and edges without an end."""
    files = {
        "graph/company/part-1.csv": 'uid\tname\tnote\nc1\t甲公司\t"two\nlines\tand ""quotes"""\nc1\t甲公司\t\n'.encode(),
        "graph/company/part-2.csv": "uid\tname\t网址\nc2\t乙公司\twww.example\n".encode("gbk"),
        "graph/person/part-1.csv": "uid\tname\np1\t张三\nc1\t不是公司\n".encode(),
        "graph/company_supplierof_company/part-1.csv": b"uid\tstartnode\tendnode\tratio\ne1\tc1\tc2\t 5\ne2\tc1\tc9\t\ne3\tp1\tc9\t1\ne4\tc1\t\t\n",
        "graph/person_legalof_company/part-1.csv": b"uid\tstartnode\tendnode\ne5\tp1\tc2",
        "graph/product/part-1.csv": b"",
    }
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    store = RunStore(spark, str(tmp_path / "store"))
    found = sorted(rows(jobs.load_graph_files(table, store)), key=repr)
    assert found == sorted([
        ("node", "company", "c1", None, None, ["name=甲公司", 'note=two\nlines\tand "quotes"']), ("node", "company", "c1", None, None, ["name=甲公司"]),
        ("node", "company", "c2", None, None, ["name=乙公司", "网址=www.example"]), ("node", "person", "p1", None, None, ["name=张三"]),
        ("node", "person", "c1", None, None, ["name=不是公司"]),
        ("edge", "company_supplierof_company", "e1", "c1", "c2", ["ratio= 5"]), ("edge", "person_legalof_company", "e5", "p1", "c2", [])], key=repr)
    edges = store.read("edges", store.latest_run()).filter("status != 'loaded'")
    assert dict(rows(edges.select("uid", "status"))) == {"e2": "missing_end", "e3": "missing_both", "e4": "missing_end"}


def test_spellings_of_a_company_become_one(spark):
    names = [("甲公司（原乙公司）集团", "否", None), ("甲公司 集团", "否", None), ("甲公司集团", "是", "000002.SZ"), ("甲　公司集团(含子公司)", "是", "000001.SZ"),
             ("ＡBC Ltd(原", "否", None), ("abcltd", "否", None), ("ab cltd", "否", None), ("（原名）", "否", None), ("(含", "否", None), ("丙", "否", None)]
    nodes = spark.createDataFrame(names, "name string, isipo string, code string").withColumn("uid", entity_id("name"))
    uid = dict(rows(nodes.select("name", "uid")))
    found = {r["name"]: (r["canonical_uid"], r["aliases"]) for r in aliases.company_aliases(nodes).collect()}
    expected = {n: (uid["甲　公司集团(含子公司)"], 4) for n, _, _ in names[:4]} | {n: (uid["abcltd"], 3) for n, _, _ in names[4:7]} | {
        n: (uid[n], 1) for n, _, _ in names[7:]}
    assert found == expected
    moved = aliases.company_aliases(nodes).filter("uid != canonical_uid").select("uid", "canonical_uid")
    left = nodes.join(moved, "uid", "left_anti")
    assert aliases.company_aliases(left).filter("uid != canonical_uid OR aliases > 1").isEmpty()
    links = [("e1", uid["甲公司 集团"], uid["丙"], "2019", 2, 5.0), ("e2", uid["甲公司集团"], uid["丙"], "2019", 1, 9.0), ("e3", uid["丙"], uid["丙"], "2019", 1, 1.0)]
    edges = spark.createDataFrame(links, "uid string, startnode string, endnode string, reportdate string, order int, ratio double")
    merged = aliases.repointed(edges, "company_supplierof_company", moved)
    assert sorted(rows(merged.select("startnode", "ratio"))) == sorted([(uid["甲　公司集团(含子公司)"], 9.0), (uid["丙"], 1.0)])
    assert sorted(rows(aliases.repointed(merged, "company_supplierof_company", moved))) == sorted(rows(merged))


def test_partners_may_be_judged_like_shareholders(spark):
    cleaned = spark.createDataFrame([("supplier", "华公司", "1", 2019, 1, 1.0), ("customer", "华公司", "1", 2018, 1, 1.0), ("customer", "王五", "2", 2019, 1, 1.0)],
                                    "role string, mc string, gpdm string, bgnd int, order int, bl double")
    assert [(r["name"], r["mentions"], r["companies"]) for r in cleaning.kind_changes(cleaned).collect()] == [("华公司", 2, 1)]
    from filingweave.plans.edges import company_supplierof_company, person_supplierof_company
    basic = spark.createDataFrame([("1", "上市公司")], "gpdm string, gsmc string")
    for options, people in ((BuildOptions(), 1), (BuildOptions(partners_as_holders=True), 0)):
        assert person_supplierof_company(cleaned, basic, options).count() == people
        assert company_supplierof_company(cleaned, basic, options).count() == 1 - people


def test_a_line_break_is_no_part_of_a_stock_code(spark):
    codes = spark.createDataFrame([("000001.SZ",), ("000001.SZ\n",), ("x000001.SZ",)], "gpdm string")
    assert rows(codes.filter(is_stock_code("gpdm"))) == [("000001.SZ",)]


@pytest.mark.parametrize("own", [30.0, 90.0])
def test_a_company_does_not_control_itself(spark, own):
    edges = [("1", "company_shareholderof_company", "c1", "c1", own), ("2", "company_shareholderof_company", "c2", "c1", 25.0)]
    graph = PropertyGraph(spark.createDataFrame([("company", "c1"), ("company", "c2")], "label string, uid string"),
                          spark.createDataFrame(edges, "uid string, relation string, startnode string, endnode string, ratio double"))
    assert rows(network.ultimate_controller(graph)) == [("c1", "c2", "company", 1)]
