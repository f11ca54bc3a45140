"""Behaviour options of the graph build, the guarded delete and client records."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from filingweave import schemas, tasks
from filingweave.operators.graph import GraphConstraintError, PropertyGraph
from filingweave.plans import jobs, stored
from filingweave.plans.build import graph_from_sheet
from filingweave.plans.sheet import current_sheet
from filingweave.rules import BuildOptions
from filingweave.sources.store import RunStore
from filingweave.sources.tables import read_graph_edges, read_graph_nodes, read_sheet
from support import rows


@pytest.fixture(scope="module")
def sheet(spark, data_root):
    return read_sheet(spark, f"{data_root}/sf0.01")


def test_current_independent_directors_get_board_edges_on_request(sheet):
    default = graph_from_sheet(sheet).edges["person_chairmanof_company"]
    wider = graph_from_sheet(sheet, BuildOptions(include_current_independent=True)).edges[
        "person_chairmanof_company"]
    titles = {r[0] for r in rows(wider.select("title").distinct())}
    assert "现任独立董事" in titles
    assert "现任独立董事" not in {r[0] for r in rows(default.select("title").distinct())}
    assert wider.count() > default.count()


def test_person_trade_edges_per_year_on_request(sheet):
    collapsed = graph_from_sheet(sheet).edges["person_supplierof_company"]
    per_year = graph_from_sheet(sheet, BuildOptions(per_year=True)).edges["person_supplierof_company"]
    assert collapsed.groupBy("startnode", "endnode").count().filter("count > 1").count() == 0
    assert per_year.count() >= collapsed.count()
    assert per_year.select("startnode", "endnode").distinct().count() == collapsed.count()


def test_person_holders_keep_every_company_on_request(sheet):
    one = graph_from_sheet(sheet).nodes["person"]
    every = graph_from_sheet(sheet, BuildOptions(keep_all_holders=True)).nodes["person"]
    assert every.count() >= one.count()
    assert one.join(every, "uid", "left_anti").count() == 0


def test_guarded_delete_refuses_attached_nodes(spark, data_root):
    graph = tasks._stored(spark, f"{data_root}/sf0.01")
    with pytest.raises(GraphConstraintError):
        graph.delete_nodes("industry", detach=False)
    report = rows(tasks.delete_nodes_guarded(spark, f"{data_root}/sf0.01"))
    assert len(report) == 1 and report[0][2] > 0 and report[0][3] == 0
    lonely = graph.delete_edges("company_hasindustryof_industry")
    assert lonely.delete_nodes("industry", detach=False).nodes.filter(
        F.col("label") == "industry").count() == 0


def test_records_hold_exactly_the_set_properties(spark, data_root):
    nodes = read_graph_nodes(spark, f"{data_root}/sf0.01")
    merged = stored.merge_nodes(nodes)
    records = stored.export_records(merged)
    by_key = {(r["label"], r["uid"]): r for r in merged.collect()}
    for label, uid, record in rows(records):
        parsed = json.loads(record)
        node = by_key[(label, uid)]
        assert parsed["label"] == label and parsed["uid"] == uid
        expected = {p: node[p] for p in schemas.NODE_PROPERTIES if node[p] is not None}
        expected = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in expected.items()}
        assert parsed["properties"] == expected


def test_refused_delete_is_logged_and_writes_nothing(spark, data_root, tmp_path, caplog):
    graph = PropertyGraph.from_stored(read_graph_nodes(spark, f"{data_root}/sf0.001"),
                                      read_graph_edges(spark, f"{data_root}/sf0.001"))
    store = RunStore(spark, str(tmp_path / "graph"))
    refused = jobs.delete_unattached(graph, "industry", store).first()
    assert refused["attached"] > 0 and refused["deleted"] == 0
    assert [r.levelname for r in caplog.records if "not deleted" in r.getMessage()] == ["ERROR"]
    assert store.latest_run() is None
    free = graph.delete_edges("company_hasindustryof_industry")
    done = jobs.delete_unattached(free, "industry", store).first()
    assert done["deleted"] == done["nodes"] > 0
    assert store.read("nodes", store.latest_run()).where("label = 'industry'").count() == 0


def test_sheet_check_passes_on_the_current_rows_that_break_no_rule(spark, data_root, tmp_path):
    given = read_sheet(spark, f"{data_root}/odd")
    out = jobs.check_sheet(given, RunStore(spark, str(tmp_path / "checked")))
    failed = {(r["gpdm"], r["source_file"]) for r in out["quarantine"].collect()}
    current = [(r["gpdm"], r["source_file"]) for r in current_sheet(given).collect()]
    passed = [(r["gpdm"], r["source_file"]) for r in out["passed"].collect()]
    assert passed and sorted(passed) == sorted(row for row in current if row not in failed)


def test_one_table_reads_only_its_own_columns_of_the_sheet(spark, data_root):
    plan = tasks.industry_nodes(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = {column for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for column in re.findall(r"(\w+):", schema)}
    assert read == {"gpdm", "source_file", "exported_at", "hymc", "hydm"}
