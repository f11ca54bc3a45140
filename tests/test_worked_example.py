"""A sheet of two invented companies, with every staging, node and edge row worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from filingweave.plans.build import graph_from_sheet
from filingweave.schemas import SHEET_SCHEMA
from support import assert_same, rows

A, B = "000001.SZ", "600001.SH"
PUMPS, FUND, TRADER, STEEL = "甲水泵股份有限公司", "乙投资有限公司", "丙贸易有限公司", "丁钢铁有限公司"
DAY = dt.datetime(2020, 1, 1)

SHEET = [
    {"gpdm": A, "gsmc": PUMPS, "clrq": 20010203.0, "fddbr": "王一", "zycp": "水泵、阀门", "hymc": "制造业-泵业",
     "hydm": "C-C34", "dsz": "王一", "gsds": "王一,李二", "zjl": "李二", "gsjs": "赵三",
     "gdmc": f"{FUND};孙四", "gdcg1": 10.0, "gdcg2": 1.0, "gdcgbl1": 20.0, "gdcgbl2": 2.0,
     "kh2019_1": f"客户:{TRADER}", "khbl2019_1": 30.0, "kh2019_2": "周五", "khbl2019_2": 3.0,
     "gys2018_2": "孙四", "gysbl2018_2": 5.0, "gys2019_1": "孙四", "gysbl2019_1": 6.0,
     "gys2019_2": f"{STEEL}（含税）", "gysbl2019_2": 4.0, "exported_at": DAY, "source_file": "b.xlsx"},
    {"gpdm": B, "gsmc": FUND, "zycp": "水泵", "exported_at": DAY, "source_file": "b.xlsx"},
    # An older export of the first company, and a footer note.
    {"gpdm": A, "gsmc": "旧名有限公司", "dsz": "钱六", "exported_at": DAY - dt.timedelta(1), "source_file": "a.xlsx"},
    {"gpdm": "数据来源", "exported_at": DAY, "source_file": "b.xlsx"},
]


def uid(*parts: str) -> str:
    return hashlib.md5("".join(parts).encode()).hexdigest()


STAGED = {
    "company_basic_info": (["gpdm", "gsmc", "clrq", "fddbr"],
                           [(A, PUMPS, dt.date(2001, 2, 3), "王一"), (B, FUND, None, None)]),
    "keydirector_info": (["gpdm", "zwdm", "name"], [
        (A, "dsz", "王一"), (A, "gsds", "王一"), (A, "gsds", "李二"), (A, "zjl", "李二"), (A, "gsjs", "赵三")]),
    "shareholder_info": (["gpdm", "order", "name", "gdcg", "gdcgbl"],
                         [(A, 0, FUND, 10.0, 20.0), (A, 1, "孙四", 1.0, 2.0)]),
    "customer_info": (["gpdm", "mc", "bgnd", "order", "bl"],
                      [(A, f"客户:{TRADER}", 2019, 1, 30.0), (A, "周五", 2019, 2, 3.0)]),
    "supplier_info": (["gpdm", "mc", "bgnd", "order", "bl"], [
        (A, "孙四", 2018, 2, 5.0), (A, "孙四", 2019, 1, 6.0), (A, f"{STEEL}（含税）", 2019, 2, 4.0)]),
    "industry_info": (["gpdm", "hymc1", "hydm1", "hymc2", "hydm2"],
                      [(A, "制造业", "C", "泵业", "C34"), (B, None, None, None, None)]),
    "product_info": (["gpdm", "zycp"], [(A, "水泵"), (A, "阀门"), (B, "水泵")]),
}
NODES = {
    "company": (["uid", "name", "isipo", "code", "exchange"], [
        (uid(PUMPS), PUMPS, "是", A, "深交所"), (uid(FUND), FUND, "是", B, "上交所"),
        (uid(TRADER), TRADER, "否", None, None), (uid(STEEL), STEEL, "否", None, None)]),
    "person": (["uid", "name"], [(uid(A, name), name) for name in ("王一", "李二", "赵三", "孙四", "周五")]),
    "product": (["uid", "name"], [(uid("水泵"), "水泵"), (uid("阀门"), "阀门")]),
    "industry": (["uid", "name", "code", "upper_name", "upper_code"], [(uid("泵业"), "泵业", "C34", "制造业", "C")]),
}
# Holders count from 0, customers and suppliers from 1.
HOLDING, TRADE = ["order", "amount", "ratio"], ["reportdate", "order", "ratio"]
EDGES = {
    "person_shareholderof_company": (HOLDING, [(uid(A, "孙四"), uid(PUMPS), 1, 1.0, 2.0)]),
    "company_shareholderof_company": (HOLDING, [(uid(FUND), uid(PUMPS), 0, 10.0, 20.0)]),
    # Years collapse for people: the latest stays.
    "person_supplierof_company": (TRADE, [(uid(A, "孙四"), uid(PUMPS), "2019", 1, 6.0)]),
    "person_customerof_company": (TRADE, [(uid(A, "周五"), uid(PUMPS), "2019", 2, 3.0)]),
    "company_supplierof_company": (TRADE, [(uid(STEEL), uid(PUMPS), "2019", 2, 4.0)]),
    "company_customerof_company": (TRADE, [(uid(TRADER), uid(PUMPS), "2019", 1, 30.0)]),
    # A chair who is also a director is the chair.
    "person_chairmanof_company": (["title"], [
        (uid(A, "王一"), uid(PUMPS), "董事长"), (uid(A, "李二"), uid(PUMPS), "董事")]),
    "person_executiveof_company": (["title"], [(uid(A, "赵三"), uid(PUMPS), "监事")]),
    "person_managerof_company": (["title"], [(uid(A, "李二"), uid(PUMPS), "总经理")]),
    "person_legalof_company": ([], [(uid(A, "王一"), uid(PUMPS))]),
    "company_hasproductof_product": ([], [
        (uid(PUMPS), uid("水泵")), (uid(PUMPS), uid("阀门")), (uid(FUND), uid("水泵"))]),
    "company_hasindustryof_industry": ([], [(uid(PUMPS), uid("泵业"))]),
}


@pytest.fixture(scope="module")
def graph(spark):
    return graph_from_sheet(spark.createDataFrame(
        [tuple(row.get(name) for name in SHEET_SCHEMA.names) for row in SHEET], SHEET_SCHEMA))


@pytest.mark.parametrize("name", STAGED)
def test_staging_table(graph, name):
    columns, expected = STAGED[name]
    assert_same(rows(graph.staging[name].select(columns)), expected, name)


@pytest.mark.parametrize("label", NODES)
def test_node_table(graph, label):
    columns, expected = NODES[label]
    assert_same(rows(graph.nodes[label].select(columns)), expected, label)


@pytest.mark.parametrize("relation", EDGES)
def test_edge_table(graph, relation):
    columns, expected = EDGES[relation]
    assert_same(rows(graph.edges[relation].select("startnode", "endnode", *columns)), expected, relation)
