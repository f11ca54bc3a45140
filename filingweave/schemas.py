"""Declared schemas for every table the graph build reads or writes.

Schemas are declared once here and kept from end to end: the wide sheet is
read against ``SHEET_SCHEMA``, staging and graph tables are produced with the
column order and types below, and sinks write them unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
DATE = T.DateType()
TS = T.TimestampNTZType()

YEARS = (2017, 2018, 2019)
RANKS = (1, 2, 3, 4, 5)
HOLDER_SLOTS = 10

# Descriptive company columns of the sheet, in export order.
BASIC_COLUMNS = (
    "gpdm", "gpjc", "gpywjc", "ssb", "cxzt", "gsmc", "gssx", "clrq", "zczb",
    "fddbr", "jyfw", "zycp", "sf", "cs", "zcdz", "bgdz", "xydm", "hymc", "hydm",
)
# Officer role columns; each holds names joined by an ASCII comma.
ROLE_COLUMNS = ("dsz", "zjl", "dshms", "dldsxr", "dldslr", "gsds", "gsjs", "gsgg")


def _basic_type(name: str) -> T.DataType:
    return D if name in ("clrq", "zczb") else S


def _sheet_fields() -> list[T.StructField]:
    fields = [T.StructField(c, _basic_type(c)) for c in BASIC_COLUMNS]
    fields += [T.StructField(c, S) for c in ROLE_COLUMNS]
    fields.append(T.StructField("gdmc", S))
    fields += [T.StructField(f"gdcg{i}", D) for i in range(1, HOLDER_SLOTS + 1)]
    fields += [T.StructField(f"gdcgbl{i}", D) for i in range(1, HOLDER_SLOTS + 1)]
    for prefix in ("kh", "gys"):
        fields += [T.StructField(f"{prefix}{y}_{r}", S) for y in YEARS for r in RANKS]
        fields += [T.StructField(f"{prefix}bl{y}_{r}", D) for y in YEARS for r in RANKS]
    fields += [
        T.StructField("source_file", S),
        T.StructField("exported_at", TS),
        T.StructField("received_at", TS),
    ]
    return fields


SHEET_SCHEMA = T.StructType(_sheet_fields())

# The sheet's columns that workbooks hold; the others tell where a row came from.
WORKBOOK_COLUMNS = T.StructType([f for f in SHEET_SCHEMA if f.name not in ("source_file", "exported_at", "received_at")])


def _workbook_headers() -> dict[str, str]:
    """Header text of the workbook exports by the sheet column that it names."""
    latest = "\r\n[交易日期] 最新"
    headers = {
        "证券代码": "gpdm", "股票简称": "gpjc", "股票英文简称": "gpywjc", "上市板": "ssb", "证券存续状态": "cxzt",
        "公司中文名称": "gsmc", f"公司属性{latest}收盘日": "gssx", "成立日期": "clrq", "注册资本\r\n[单位] 元": "zczb",
        "法定代表人": "fddbr", "经营范围": "jyfw", "主营产品名称": "zycp", "省份": "sf", "城市": "cs",
        "注册地址": "zcdz", "办公地址": "bgdz", "统一社会信用代码": "xydm",
        f"所属证监会行业名称{latest}收盘日\r\n[行业级别] 全部明细": "hymc",
        f"所属证监会行业代码{latest}收盘日\r\n[行业级别] 全部明细": "hydm",
        f"董事长{latest}": "dsz", f"总经理{latest}": "zjl", f"董事会秘书{latest}": "dshms",
        "公司独立董事(现任)": "dldsxr", "公司独立董事(历任)": "dldslr",
        "公司董事": "gsds", "公司监事": "gsjs", "公司高管": "gsgg",
        "大股东名称\r\n[日期] 最新\r\n[大股东排名] 前10名": "gdmc",
    }
    for rank in range(1, HOLDER_SLOTS + 1):
        place = f"\r\n[日期] 最新\r\n[大股东排名] 第{rank}名\r\n[单位]"
        headers |= {f"大股东持股数量{place} 股": f"gdcg{rank}", f"大股东持股比例{place} %": f"gdcgbl{rank}"}
    for year in YEARS:
        for rank in RANKS:
            place = f"\r\n[报告期] {year}年报\r\n[大股东排名] 第{rank}名"
            sorted_by = "↓" if (year, rank) == (2019, 1) else ""  # the exports are sorted by this column
            headers |= {
                f"大客户名称{place}": f"kh{year}_{rank}", f"大客户销售收入占比{place}\r\n[单位] %{sorted_by}": f"khbl{year}_{rank}",
                f"大供应商名称{place}": f"gys{year}_{rank}", f"大供应商采购金额占比{place}\r\n[单位] %": f"gysbl{year}_{rank}",
            }
    return headers


WORKBOOK_HEADERS = _workbook_headers()

COMPANY_BASIC_INFO = T.StructType(
    [T.StructField(c, DATE if c == "clrq" else _basic_type(c)) for c in BASIC_COLUMNS]
)
KEYDIRECTOR_INFO = T.StructType(
    [T.StructField("gpdm", S), T.StructField("zwdm", S), T.StructField("name", S)]
)
SHAREHOLDER_INFO = T.StructType([
    T.StructField("gpdm", S), T.StructField("order", I), T.StructField("name", S),
    T.StructField("gdcg", D), T.StructField("gdcgbl", D),
])
TRADE_INFO = T.StructType([
    T.StructField("gpdm", S), T.StructField("mc", S), T.StructField("bgnd", I),
    T.StructField("order", I), T.StructField("bl", D),
])
INDUSTRY_INFO = T.StructType([
    T.StructField("gpdm", S), T.StructField("hymc1", S), T.StructField("hydm1", S),
    T.StructField("hymc2", S), T.StructField("hydm2", S),
])
PRODUCT_INFO = T.StructType([T.StructField("gpdm", S), T.StructField("zycp", S)])
CLEANED_COUNTERPARTY = T.StructType([
    T.StructField("role", S), T.StructField("mc", S), T.StructField("gpdm", S),
    T.StructField("bgnd", I), T.StructField("order", I), T.StructField("bl", D),
])

STAGING_SCHEMAS = {
    "company_basic_info": COMPANY_BASIC_INFO,
    "keydirector_info": KEYDIRECTOR_INFO,
    "shareholder_info": SHAREHOLDER_INFO,
    "customer_info": TRADE_INFO,
    "supplier_info": TRADE_INFO,
    "industry_info": INDUSTRY_INFO,
    "product_info": PRODUCT_INFO,
}

# Node tables, one per label.
COMPANY = T.StructType([
    T.StructField("uid", S), T.StructField("name", S), T.StructField("isipo", S),
    T.StructField("code", S), T.StructField("exchange", S), T.StructField("type", S),
    T.StructField("opendate", DATE), T.StructField("scope", S),
    T.StructField("regcapamount", D), T.StructField("regcapcurrency", S),
    T.StructField("enterprisestatus", S), T.StructField("province", S),
    T.StructField("city", S), T.StructField("regaddress", S), T.StructField("oaaddress", S),
])
PERSON = T.StructType([
    T.StructField("uid", S), T.StructField("name", S), T.StructField("sex", S),
    T.StructField("age", S), T.StructField("resume", S),
])
PRODUCT = T.StructType(
    [T.StructField("uid", S), T.StructField("name", S), T.StructField("describe", S)]
)
INDUSTRY = T.StructType([
    T.StructField("uid", S), T.StructField("name", S), T.StructField("code", S),
    T.StructField("upper_name", S), T.StructField("upper_code", S),
])
NODE_SCHEMAS = {"company": COMPANY, "person": PERSON, "product": PRODUCT, "industry": INDUSTRY}

# Edge tables; the first three columns are uid, startnode, endnode.
_EDGE_HEAD = [T.StructField("uid", S), T.StructField("startnode", S), T.StructField("endnode", S)]
HOLDING_EDGE = T.StructType(_EDGE_HEAD + [
    T.StructField("reportdate", S), T.StructField("order", I),
    T.StructField("amount", D), T.StructField("ratio", D),
])
TRADE_EDGE = T.StructType(_EDGE_HEAD + [
    T.StructField("reportdate", S), T.StructField("order", I), T.StructField("ratio", D),
])
OFFICE_EDGE = T.StructType(_EDGE_HEAD + [
    T.StructField("startdate", S), T.StructField("enddate", S), T.StructField("title", S),
])
PLAIN_EDGE = T.StructType(_EDGE_HEAD + [T.StructField("reportdate", S)])

EDGE_SCHEMAS = {
    "person_shareholderof_company": HOLDING_EDGE,
    "person_supplierof_company": TRADE_EDGE,
    "person_customerof_company": TRADE_EDGE,
    "person_chairmanof_company": OFFICE_EDGE,
    "person_executiveof_company": OFFICE_EDGE,
    "person_managerof_company": OFFICE_EDGE,
    "person_legalof_company": PLAIN_EDGE,
    "company_shareholderof_company": HOLDING_EDGE,
    "company_supplierof_company": TRADE_EDGE,
    "company_customerof_company": TRADE_EDGE,
    "company_hasproductof_product": PLAIN_EDGE,
    "company_hasindustryof_industry": PLAIN_EDGE,
}

# Property columns shared by every label in the stored node table.
NODE_PROPERTIES = (
    "name", "isipo", "code", "exchange", "type", "opendate", "scope", "regcapamount",
    "regcapcurrency", "enterprisestatus", "province", "city", "regaddress", "oaaddress",
    "upper_name", "upper_code",
)
STORED_NODES = T.StructType(
    [T.StructField("uid", S), T.StructField("label", S)]
    + [f for f in COMPANY.fields if f.name in NODE_PROPERTIES]
    + [T.StructField("upper_name", S), T.StructField("upper_code", S),
       T.StructField("load_batch", L), T.StructField("loaded_at", TS)]
)
EDGE_PROPERTIES = ("reportdate", "order", "amount", "ratio", "title", "startdate", "enddate")
STORED_EDGES = T.StructType(
    _EDGE_HEAD[:1] + [T.StructField("relation", S)] + _EDGE_HEAD[1:] + [
        T.StructField("reportdate", S), T.StructField("order", I),
        T.StructField("amount", D), T.StructField("ratio", D),
        T.StructField("title", S), T.StructField("startdate", S), T.StructField("enddate", S),
        T.StructField("load_batch", L), T.StructField("loaded_at", TS),
    ]
)
OFFICER_RECORDS = T.StructType([
    T.StructField("record_id", L), T.StructField("gpdm", S), T.StructField("name", S),
    T.StructField("sex", S), T.StructField("birthdate", DATE), T.StructField("title", S),
    T.StructField("startdate", DATE), T.StructField("enddate", DATE), T.StructField("resume", S),
    T.StructField("announced_at", TS),
])
