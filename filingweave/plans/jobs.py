"""Whole jobs that write: staging, graph tables, the graph load and TSV export.

Each job writes into a ``RunStore`` (fresh folders per run, then a commit
manifest), and the next job reads the committed tables back. Reading the
written tables is what cuts the lineage between stages: after a lost
executor Spark recomputes at most one stage's work, and every table is
built once and scanned many times instead of being recomputed by each
consumer.

Store roots under one ``base`` folder:

* ``staging``: the current sheet, the quarantine list and the seven staging tables;
* ``tables``: cleaned counterparties, four node tables and twelve edge tables;
* ``graph``: the loaded property graph (nodes by label; edges by status and relation);
* ``tsv``: tab-separated exports for bulk graph loaders.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.operators.dedupe import dedupe
from filingweave.operators.graph import PropertyGraph, edge_rows, node_rows
from filingweave.plans import aliases, build, staging, stored
from filingweave.plans.sheet import current_sheet, is_stock_code, passed_rows, validate_sheet
from filingweave.rules import DEFAULT_OPTIONS, BuildOptions
from filingweave.sources.delimited import read_tsv, write_tsv
from filingweave.sources.graph_files import read_graph_files
from filingweave.sources.store import RunStore, new_run_id
from filingweave.sources.workbooks import decode_files, read_workbooks

LOG = logging.getLogger(__name__)
STAGING_TABLES = tuple(staging.STAGING_BUILDERS)
CLEANED_TABLES = ("cleaned_supplier", "cleaned_customer")
GRAPH_TABLES = CLEANED_TABLES + build.LABELS + build.RELATIONS


def _counted(store: RunStore, tables: Mapping[str, str], run_id: str) -> dict[str, tuple[int, str]]:
    """Row counts of several written tables of one run, in one Spark job.

    The scans select no data columns, so only row-group metadata is read.
    """
    spark = store.spark
    parts = [store.read(name, run_id).select(F.lit(name).alias("table_name")) for name in tables]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = {r["table_name"]: r["n"] for r in union.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    return {name: (int(counts.get(name, 0)), path) for name, path in tables.items()}


def _summary(manifest: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return manifest.filter(F.col("table_name").isin(list(names))).select("table_name", "row_count")


# Stage 1 ---------------------------------------------------------------------

def check_sheet(sheet: DataFrame, store: RunStore, run_id: str | None = None) -> dict[str, DataFrame]:
    """Write ``quarantine`` (rows that break a rule) and ``passed`` (current rows that break none); read back."""
    run_id = run_id or new_run_id()
    paths = {"quarantine": store.write(validate_sheet(sheet), "quarantine", run_id)}
    quarantine = store.read("quarantine", run_id)
    paths["passed"] = store.write(passed_rows(sheet, quarantine), "passed", run_id)
    store.commit(run_id, _counted(store, paths, run_id))
    return {"quarantine": quarantine, "passed": store.read("passed", run_id)}


def stage_disclosures(sheet: DataFrame, store: RunStore, run_id: str | None = None) -> DataFrame:
    """Write the current sheet, its quarantine list and the seven staging tables.

    ``sheet`` is the raw disclosure sheet read against its declared schema.
    The current sheet (one shuffle on ``gpdm``) is written once and the
    staging tables are narrow projections of that written table. Returns one
    row per staging table: ``table_name, row_count``.
    """
    run_id = run_id or new_run_id()
    paths = {"quarantine": store.write(validate_sheet(sheet), "quarantine", run_id),
             "current_sheet": store.write(current_sheet(sheet), "current_sheet", run_id)}
    current = store.read("current_sheet", run_id)
    for name in STAGING_TABLES:
        paths[name] = store.write(staging.STAGING_BUILDERS[name](current), name, run_id)
    return _summary(store.commit(run_id, _counted(store, paths, run_id)), STAGING_TABLES)


def stage_workbooks(spark: SparkSession, folder: str, store: RunStore,
                    headers: Mapping[str, str] | None = None, skip_footer: int = 3,
                    run_id: str | None = None) -> DataFrame:
    """Stage a folder of workbook exports: decode them, then ``stage_disclosures``.

    ``headers`` maps workbook header text to sheet column names. Export and
    arrival times are the workbook files' modification times.
    """
    sheet = read_workbooks(spark, folder, schemas.WORKBOOK_COLUMNS, headers, skip_footer,
                           file_time_columns=("exported_at", "received_at"))
    return stage_disclosures(sheet, store, run_id)


def import_workbooks(files: DataFrame, store: RunStore, run_id: str | None = None) -> DataFrame:
    """Stage workbooks held in a table (``path, modified_at, content``), whatever state they are in.

    Files that can't be read or lack a needed column are written to ``rejected_files`` with the
    reason. The current sheet takes each company's row from the file changed last, then the
    greatest path, then furthest down; the seven staging tables are made from it. Returns a row
    per file: ``path, status, missing, companies, kept``.
    """
    run_id = run_id or new_run_id()
    paths = {"workbook_rows": store.write(
        decode_files(files, schemas.WORKBOOK_COLUMNS, schemas.WORKBOOK_HEADERS), "workbook_rows", run_id)}
    decoded = store.read("workbook_rows", run_id)
    told = decoded.filter("row = 0").select("path", "status", "reason", "missing")
    paths["rejected_files"] = store.write(told.filter("status != 'loaded'"), "rejected_files", run_id)
    companies = decoded.filter(F.col("row") > 0).filter(is_stock_code("gpdm"))
    latest = dedupe(companies, ["gpdm"], [F.col(c).desc() for c in ("modified_at", "path", "row")])
    paths["current_sheet"] = store.write(latest.drop("status", "reason", "missing", "row"), "current_sheet", run_id)
    current = store.read("current_sheet", run_id)
    for name in STAGING_TABLES:
        paths[name] = store.write(staging.STAGING_BUILDERS[name](current), name, run_id)
    store.commit(run_id, _counted(store, paths, run_id))
    found = companies.groupBy("path").agg(F.count(F.lit(1)).alias("companies"))
    kept = current.groupBy("path").agg(F.count(F.lit(1)).alias("kept"))
    return told.join(found, "path", "left").join(kept, "path", "left").select(
        "path", "status", "missing", F.coalesce("companies", F.lit(0)).alias("companies"), F.coalesce("kept", F.lit(0)).alias("kept"))


def load_graph_files(files: DataFrame, store: RunStore, run_id: str | None = None) -> DataFrame:
    """Load delimited node and edge files held in a table (``path, content``) as a graph with all their properties.

    Every edge line is written with its ``status``: loaded, or which of its ends no file
    describes. Returns the nodes and loaded edges: ``kind, name, uid, startnode, endnode, props``.
    """
    run_id = run_id or new_run_id()
    paths = {"lines": store.write(read_graph_files(files), "lines", run_id)}
    lines = store.read("lines", run_id)
    nodes = lines.filter("kind = 'node'").select(F.col("name").alias("label"), "uid", "properties")
    edges = lines.filter("kind = 'edge'").withColumnRenamed("name", "relation").drop("kind")
    paths["nodes"] = store.write(nodes, "nodes", run_id)
    paths["edges"] = store.write(PropertyGraph(nodes, edges).edge_status(edges), "edges", run_id)
    store.commit(run_id, _counted(store, paths, run_id))
    loaded = store.read("edges", run_id).filter("status = 'loaded'")
    props = F.transform(F.array_sort(F.map_entries("properties")), lambda p: F.concat(p["key"], F.lit("="), p["value"]))
    none = F.lit(None).cast("string")
    return store.read("nodes", run_id).select(
        F.lit("node").alias("kind"), F.col("label").alias("name"), "uid", none.alias("startnode"), none.alias("endnode"),
        props.alias("props")).unionByName(loaded.select(
            F.lit("edge").alias("kind"), F.col("relation").alias("name"), "uid", "startnode", "endnode", props.alias("props")))


def merge_aliases(tables: build.GraphTables, store: RunStore, run_id: str | None = None) -> DataFrame:
    """Write the graph's company and edge tables with one company for all spellings of a name.

    Returns every company node with its canonical one: ``uid, name, canonical_uid, aliases``.
    """
    run_id = run_id or new_run_id()
    paths = {"aliases": store.write(aliases.company_aliases(tables.nodes["company"]), "aliases", run_id)}
    found = store.read("aliases", run_id)
    moved = found.filter("uid != canonical_uid").select("uid", "canonical_uid")
    paths["company"] = store.write(tables.nodes["company"].join(moved, "uid", "left_anti"), "company", run_id)
    for relation in build.RELATIONS:
        paths[relation] = store.write(aliases.repointed(tables.edges[relation], relation, moved), relation, run_id)
    store.commit(run_id, _counted(store, paths, run_id))
    return found


def staged_tables(store: RunStore, run_id: str) -> dict[str, DataFrame]:
    """The seven staging tables of a committed staging run, typed as declared."""
    return {
        name: store.spark.read.schema(schemas.STAGING_SCHEMAS[name]).parquet(
            store.path(name, run_id))
        for name in STAGING_TABLES
    }


# Stage 2 ---------------------------------------------------------------------

def build_graph_tables(staged: Mapping[str, DataFrame], store: RunStore,
                       options: BuildOptions = DEFAULT_OPTIONS,
                       run_id: str | None = None) -> DataFrame:
    """Write the cleaned counterparties, four node tables and twelve edge tables.

    The cleaned tables are written first and read back, so the node and edge
    builders share one cleaning pass. Edge ids are hashes of each edge's
    key, so a rerun (or a second sink) holds identical rows.
    """
    run_id = run_id or new_run_id()
    tables = build.graph_tables(staged, options)
    paths: dict[str, str] = {}
    for name in CLEANED_TABLES:
        role = name.split("_", 1)[1]
        paths[name] = store.write(tables.cleaned_role(role), name, run_id)
    cleaned = store.read(CLEANED_TABLES[0], run_id).unionByName(store.read(CLEANED_TABLES[1], run_id))
    tables = build.graph_tables(staged, options, cleaned=cleaned)
    for label in build.LABELS:
        paths[label] = store.write(tables.nodes[label], label, run_id)
    for relation in build.RELATIONS:
        paths[relation] = store.write(tables.edges[relation], relation, run_id)
    return _summary(store.commit(run_id, _counted(store, paths, run_id)), GRAPH_TABLES)


def graph_table_frames(store: RunStore, run_id: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Node tables by label and edge tables by relation of a committed build run."""
    spark = store.spark
    nodes = {label: spark.read.schema(schemas.NODE_SCHEMAS[label]).parquet(store.path(label, run_id))
             for label in build.LABELS}
    edges = {rel: spark.read.schema(schemas.EDGE_SCHEMAS[rel]).parquet(store.path(rel, run_id))
             for rel in build.RELATIONS}
    return nodes, edges


# Stage 3 ---------------------------------------------------------------------

def load_graph(nodes: Mapping[str, DataFrame], edges: Mapping[str, DataFrame], store: RunStore,
               run_id: str | None = None) -> DataFrame:
    """Full refresh of the property graph from node and edge tables.

    The new graph is written as a new run and replaces the old one when it
    commits. Nodes are written by label. Every edge row is written once with
    its ``status`` (``loaded`` or the missing side), partitioned by status and
    relation, so the graph's edges are the ``status=loaded`` partitions and
    the rejected rows sit beside them. Returns ``name, kind, loaded,
    rejected`` for every label and relation, zero counts included.
    """
    run_id = run_id or new_run_id()
    spark = store.spark
    node_frames = [node_rows(label, df) for label, df in nodes.items()]
    all_nodes = node_frames[0]
    for df in node_frames[1:]:
        all_nodes = all_nodes.unionByName(df, allowMissingColumns=True)
    written: dict[str, tuple[int, str]] = {}
    path = store.write(all_nodes, "nodes", run_id, partition_by=["label"])
    graph_nodes = store.read("nodes", run_id)
    written["nodes"] = (graph_nodes.count(), path)

    edge_frames = [edge_rows(rel, df) for rel, df in edges.items()]
    all_edges = edge_frames[0]
    for df in edge_frames[1:]:
        all_edges = all_edges.unionByName(df, allowMissingColumns=True)
    checked = PropertyGraph(graph_nodes.select("label", "uid"), all_edges).edge_status(all_edges)
    checked = checked.hint("rebalance", "status", "relation")  # else every task writes a file for each of them
    path = store.write(checked, "edges", run_id, partition_by=["status", "relation"])
    written["edges"] = (store.read("edges", run_id).count(), path)
    store.commit(run_id, written)

    node_counts = graph_nodes.groupBy(F.col("label").alias("name")).agg(
        F.count(F.lit(1)).alias("loaded"), F.lit(0).cast("long").alias("rejected"))
    edge_counts = store.read("edges", run_id).groupBy(F.col("relation").alias("name")).agg(
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") != "loaded").alias("rejected"))
    names = spark.createDataFrame(
        [(label, "node") for label in nodes] + [(rel, "edge") for rel in edges], "name string, kind string")
    counts = node_counts.unionByName(edge_counts)
    out = names.join(counts, "name", "left")
    return out.select(
        "name", "kind",
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def loaded_graph(store: RunStore, run_id: str) -> PropertyGraph:
    """The graph of a committed load run: nodes and the loaded edges."""
    nodes = store.read("nodes", run_id)
    edges = store.read("edges", run_id).filter(F.col("status") == "loaded").drop("status")
    return PropertyGraph(nodes, edges)


def rejected_edges(store: RunStore, run_id: str) -> DataFrame:
    """Edge rows a load run dropped, with the missing side in ``status``."""
    return store.read("edges", run_id).filter(F.col("status") != "loaded")


def refresh_graph(spark: SparkSession, sheet: DataFrame, base: str,
                  options: BuildOptions = DEFAULT_OPTIONS) -> DataFrame:
    """One run from the raw sheet to a loaded graph: staging, build, load.

    Each stage commits before the next reads it; any failure raises and
    leaves the previously committed graph current. A rerun starts new runs
    of every stage and gives the same graph.
    """
    stage_store, table_store, graph_store = stores(spark, base)
    stage_run = new_run_id()
    stage_disclosures(sheet, stage_store, stage_run)
    build_run = new_run_id()
    build_graph_tables(staged_tables(stage_store, stage_run), table_store, options, build_run)
    nodes, edges = graph_table_frames(table_store, build_run)
    return load_graph(nodes, edges, graph_store)


def stores(spark: SparkSession, base: str) -> tuple[RunStore, RunStore, RunStore]:
    base = base.rstrip("/")
    return (RunStore(spark, f"{base}/staging"), RunStore(spark, f"{base}/tables"),
            RunStore(spark, f"{base}/graph"))


# Export ------------------------------------------------------------------------

def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows (nulls equal to nulls), checked in one Spark job."""
    return a.exceptAll(b).unionByName(b.exceptAll(a)).isEmpty()


def export_graph_tsv(tables: Mapping[str, DataFrame], schemas_by_name: Mapping[str, object],
                     store: RunStore, run_id: str | None = None) -> DataFrame:
    """Write each table as a folder of headed UTF-8 TSV files and check the read-back.

    Returns ``table_name, row_count, same`` where ``same`` says the folder
    read back with the table's schema equals the table as a multiset.
    """
    run_id = run_id or new_run_id()
    spark = store.spark
    results = []
    written: dict[str, tuple[int, str]] = {}
    for name, df in tables.items():
        path = store.path(name, run_id)
        write_tsv(df, path)
        back = read_tsv(spark, path, schemas_by_name[name])
        count = back.count()
        results.append((name, count, multiset_equal(df, back)))
        written[name] = (count, path)
    store.commit(run_id, written)
    return spark.createDataFrame(results, "table_name string, row_count bigint, same boolean")


# Stored graph versions -----------------------------------------------------------

def write_graph(graph: PropertyGraph, store: RunStore, run_id: str | None = None) -> PropertyGraph:
    """Write a graph version (nodes by label, edges by relation), commit it, and read it back."""
    run_id = run_id or new_run_id()
    paths = {table: store.write(df, table, run_id, partition_by=[part])
             for table, df, part in (("nodes", graph.nodes, "label"), ("edges", graph.edges, "relation"))}
    store.commit(run_id, _counted(store, paths, run_id))
    return PropertyGraph(store.read("nodes", run_id), store.read("edges", run_id))


def delete_unattached(graph: PropertyGraph, label: str, store: RunStore) -> DataFrame:
    """Remove a label's nodes and write the graph, unless any of them has an edge: ``label, nodes, attached, deleted``.

    A refusal is logged as an error and writes nothing.
    """
    report = stored.delete_nodes_guarded(graph, label)
    found = report.first()
    if found["attached"]:
        LOG.error("%s nodes not deleted: %d of %d have edges", label, found["attached"], found["nodes"])
    else:
        write_graph(graph.delete_nodes(label, detach=True), store)
    return graph.nodes.sparkSession.createDataFrame([found], report.schema)


def write_checked_edges(checked: DataFrame, store: RunStore, run_id: str | None = None) -> DataFrame:
    """Write edges with their load ``status`` (loaded ones and rejects side by side); read back."""
    run_id = run_id or new_run_id()
    path = store.write(checked, "checked_edges", run_id, partition_by=["status"])
    store.commit(run_id, {"checked_edges": (store.read("checked_edges", run_id).count(), path)})
    return store.read("checked_edges", run_id)


def write_tables(tables: Mapping[str, DataFrame], store: RunStore,
                 run_id: str | None = None) -> dict[str, DataFrame]:
    """Write named tables as one committed run; returns each table read back."""
    run_id = run_id or new_run_id()
    paths = {name: store.write(df, name, run_id) for name, df in tables.items()}
    store.commit(run_id, _counted(store, paths, run_id))
    return {name: store.read(name, run_id) for name in tables}
