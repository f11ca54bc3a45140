"""Sources and sinks: workbooks, TSV round trips, and versioned job output."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import types as T

from filingweave.plans import jobs
from filingweave.schemas import SHEET_SCHEMA
from filingweave.sources.delimited import read_tsv, write_tsv
from filingweave.sources.store import RunStore, new_run_id
from filingweave.sources.tables import read_sheet
from filingweave.sources.workbooks import read_workbooks
from support import rows

_CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
       'package/2006/content-types"/>')
_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
       '<sheets><sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def _letters(column):
    return (_letters(column // 26 - 1) if column >= 26 else "") + chr(65 + column % 26)


def _xlsx(path, table):
    shared: list[str] = []
    body = []
    for i, row in enumerate(table, start=1):
        cells = "".join(_cell(f"{_letters(j)}{i}", v, shared) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    strings = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", _CT)
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", strings)


def test_workbooks_drop_footers_and_rename(spark, tmp_path):
    # Two small workbooks with invented companies and a footer note each.
    folder = tmp_path / "exports"
    folder.mkdir()
    header = ["证券代码", "公司名称", "成立日期"]
    _xlsx(folder / "a.xlsx", [header, ["000001.SZ", "甲公司", 19910403.0], ["000002.SZ", None, None],
                              ["数据来源：示例", None, None]])
    _xlsx(folder / "b.xlsx", [header, ["600000.SH", "乙公司", 20000101.0], ["注：示例", None, None]])
    schema = T.StructType([T.StructField("gpdm", T.StringType()), T.StructField("gsmc", T.StringType()),
                           T.StructField("clrq", T.DoubleType())])
    df = read_workbooks(spark, str(folder), schema,
                        headers={"证券代码": "gpdm", "公司名称": "gsmc", "成立日期": "clrq"}, skip_footer=1)
    got = sorted((r[0], r[1], r[2], r[3].rsplit("/", 1)[-1]) for r in rows(df))
    assert got == [("000001.SZ", "甲公司", 19910403.0, "a.xlsx"), ("000002.SZ", None, None, "a.xlsx"),
                   ("600000.SH", "乙公司", 20000101.0, "b.xlsx")]
    timed = read_workbooks(spark, str(folder), schema,
                           headers={"证券代码": "gpdm", "公司名称": "gsmc", "成立日期": "clrq"},
                           skip_footer=1, file_time_columns=("exported_at", "received_at"))
    assert timed.columns == ["gpdm", "gsmc", "clrq", "source_file", "exported_at", "received_at"]
    assert timed.filter("exported_at IS NULL OR received_at IS NULL").count() == 0


def test_workbooks_are_staged(spark, tmp_path):
    # An invented company in a workbook with a footer note.
    folder = tmp_path / "exports"
    folder.mkdir()
    company = {"gpdm": "000001.SZ", "gsmc": "甲公司", "clrq": 19910403.0, "zycp": "水泵、阀门", "dsz": "王一",
               "gdmc": "乙公司;孙四", "gdcg1": 10.0}
    header = [name for name in SHEET_SCHEMA.names if name not in ("source_file", "exported_at", "received_at")]
    _xlsx(folder / "a.xlsx", [header, [company.get(name) for name in header], ["数据来源：示例"]])
    store, run = RunStore(spark, str(tmp_path / "staging")), new_run_id()
    counts = dict(rows(jobs.stage_workbooks(spark, str(folder), store, skip_footer=1, run_id=run)))
    assert counts == {"company_basic_info": 1, "keydirector_info": 1, "shareholder_info": 2, "customer_info": 0,
                      "supplier_info": 0, "industry_info": 1, "product_info": 2}
    staged = jobs.staged_tables(store, run)
    assert rows(staged["company_basic_info"].select("gpdm", "gsmc", "clrq")) == [
        ("000001.SZ", "甲公司", dt.date(1991, 4, 3))]
    assert sorted(rows(staged["shareholder_info"])) == [
        ("000001.SZ", 0, "乙公司", 10.0, None), ("000001.SZ", 1, "孙四", None, None)]


def test_tsv_round_trip_is_lossless(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType()), T.StructField("d", T.DateType())])
    data = [(1, "  padded  ", 1.5, dt.date(2019, 1, 2)), (2, "", None, None), (3, None, -0.1, None),
            (4, "tab\there", 1e300, None), (5, 'quote " inside', 2.0, None),
            (6, "line\nbreak\r\nmore", 3.0, None), (7, "\\N", 4.0, None), (8, "\\back", 5.0, None),
            (9, "华山 集团", 6.0, None)]
    df = spark.createDataFrame(data, schema)
    path = str(tmp_path / "t")
    write_tsv(df, path)
    back = read_tsv(spark, path, schema)
    assert sorted(rows(back), key=repr) == sorted(data, key=repr)
    headers = [p.read_text(encoding="utf-8").split("\n", 1)[0]
               for p in (tmp_path / "t").glob("part-*.csv")]
    assert headers and all(h == '"k"\t"s"\t"x"\t"d"' for h in headers)


def test_jobs_commit_runs_and_reruns_agree(spark, data_root, tmp_path):
    sheet = read_sheet(spark, f"{data_root}/sf0.001")
    stage, tables, graph = jobs.stores(spark, str(tmp_path / "base"))
    assert stage.latest_run() is None
    summaries = []
    edge_rows = []
    for _ in range(2):
        run = new_run_id()
        jobs.stage_disclosures(sheet, stage, run)
        assert stage.latest_run() == run
        build_run = new_run_id()
        summaries.append(sorted(rows(jobs.build_graph_tables(jobs.staged_tables(stage, run), tables,
                                                             run_id=build_run))))
        _, edges = jobs.graph_table_frames(tables, build_run)
        edge_rows.append(sorted(rows(edges["company_supplierof_company"])))
    assert summaries[0] == summaries[1]
    assert edge_rows[0] == edge_rows[1] and edge_rows[0]
    assert {name for name, _ in summaries[0]} == set(jobs.GRAPH_TABLES)


def test_load_graph_counts_rejects(spark, tmp_path):
    nodes = {"company": spark.createDataFrame([("c1", "甲"), ("c2", "乙")], "uid string, name string"),
             "person": spark.createDataFrame([("p1", "张三")], "uid string, name string")}
    edges = {
        "person_shareholderof_company": spark.createDataFrame(
            [("e1", "p1", "c1"), ("e2", "p9", "c1")], "uid string, startnode string, endnode string"),
        "company_supplierof_company": spark.createDataFrame(
            [("e3", "c1", "c2"), ("e4", "c1", "c9"), ("e5", "c8", "c9")],
            "uid string, startnode string, endnode string"),
    }
    store = RunStore(spark, str(tmp_path / "graph"))
    out = {r[0]: (r[1], r[2], r[3]) for r in rows(jobs.load_graph(nodes, edges, store))}
    assert out == {"company": ("node", 2, 0), "person": ("node", 1, 0),
                   "person_shareholderof_company": ("edge", 1, 1),
                   "company_supplierof_company": ("edge", 1, 2)}
    rejected = {r["uid"]: r["status"] for r in jobs.rejected_edges(store, store.latest_run()).collect()}
    assert rejected == {"e2": "missing_start", "e4": "missing_end", "e5": "missing_both"}


def test_export_of_all_sixteen_tables_reads_back_unchanged(spark, data_root):
    from filingweave import tasks
    out = rows(tasks.export_graph_tsv(spark, f"{data_root}/sf0.001"))
    assert len(out) == 16
    assert all(same for _, _, same in out)
    built = dict(rows(tasks.build_graph_tables(spark, f"{data_root}/sf0.001")))
    assert all(built[name] == count for name, count, _ in out)
