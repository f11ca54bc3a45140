"""Jobs over the stored graph: the node sightings and edges of earlier loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.operators.graph import (
    LINK_KEY, NODE_KEY, PropertyGraph, end_label, latest_sightings, merge_links, merge_sightings, node_rows,
    start_label,
)
from filingweave.plans.build import GraphTables

DEFAULT_BATCH = 5
DEFAULT_LOADED_AT = dt.datetime(2021, 1, 1)
MERGED_NODE_COLUMNS = ("uid", "label", *schemas.NODE_PROPERTIES)


def sightings_batch(tables: GraphTables, labels: Sequence[str], batch: int,
                    loaded_at: dt.datetime) -> DataFrame:
    """Newly built nodes of ``labels`` as sightings of one load."""
    out = None
    for label in labels:
        rows = node_rows(label, tables.nodes[label]).select(
            *[c for c in ("uid", "label", *schemas.NODE_PROPERTIES)],
            F.lit(batch).cast("long").alias("load_batch"),
            F.lit(loaded_at.isoformat(" ")).cast("timestamp_ntz").alias("loaded_at"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def add_nodes(graph_nodes: DataFrame, tables: GraphTables, batch: int = DEFAULT_BATCH,
              loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Append the built company nodes to the stored node table, without deduplicating."""
    new = sightings_batch(tables, ["company"], batch, loaded_at)
    return graph_nodes.unionByName(new.select(graph_nodes.columns))


def add_edges(graph_nodes: DataFrame, graph_edges: DataFrame) -> DataFrame:
    """Every distinct stored edge with its load status against the stored nodes."""
    graph = PropertyGraph(graph_nodes.select("label", "uid"), graph_edges)
    edges = graph_edges.dropDuplicates(["uid"]).select("uid", "relation", "startnode", "endnode")
    return graph.edge_status(edges).select("uid", "relation", "startnode", "endnode", "status")


def delete_nodes_detach(graph: PropertyGraph, label: str | None = "product") -> DataFrame:
    """Members left per label and relation after removing ``label`` nodes and their edges."""
    return graph.delete_nodes(label, detach=True).counts()


def delete_nodes_guarded(graph: PropertyGraph, label: str = "industry") -> DataFrame:
    """Report of a guarded delete: nodes, attached nodes and how many were deleted.

    ``PropertyGraph.delete_nodes(label, detach=False)`` raises when
    ``attached`` is not 0; this report is what a caller shows either way.
    """
    nodes = graph.nodes.filter(F.col("label") == label).select(
        F.lit(1).alias("n"), F.lit(0).alias("a"))
    attached = graph.attached_nodes(label).select(F.lit(0).alias("n"), F.lit(1).alias("a"))
    totals = nodes.unionByName(attached).agg(
        F.count_if(F.col("n") == 1).alias("nodes"), F.count_if(F.col("a") == 1).alias("attached"))
    return totals.select(
        F.lit(label).alias("label"), "nodes", "attached",
        F.when(F.col("attached") == 0, F.col("nodes")).otherwise(F.lit(0)).cast("long").alias("deleted"),
    )


def delete_edges_by_type(graph: PropertyGraph,
                         relation: str = "company_hasproductof_product") -> DataFrame:
    return graph.delete_edges(relation).counts()


def scan_nodes(graph: PropertyGraph, label: str = "company", n: int = 100) -> DataFrame:
    return graph.scan(label, {"uid": "uid", "name": "company_name", "code": "stock_code"}, n)


def triplets(graph: PropertyGraph, relation: str = "company_shareholderof_company") -> DataFrame:
    return graph.triplets(relation, ["name", "isipo"], ["name", "code"], ["order", "ratio"])


def named(graph: PropertyGraph, label: str, name: str) -> DataFrame:
    return graph.nodes.filter((F.col("label") == label) & (F.col("name") == name)).select("uid")


HUB = "华夏能源网络集团有限公司"


def neighbors(graph: PropertyGraph, name: str = HUB, relation: str = "company_customerof_company",
              direction: str = "out") -> DataFrame:
    return graph.neighbors(named(graph, "company", name), relation, direction)


def paths(graph: PropertyGraph, name: str = HUB,
          steps: Sequence[tuple[str, str]] = (("company_customerof_company", "out"),
                                              ("company_supplierof_company", "in"))) -> DataFrame:
    return graph.paths(named(graph, "company", name), steps)


def subgraph(graph_nodes: DataFrame, graph_edges: DataFrame, name: str = "中原重型装备集团有限公司") -> DataFrame:
    """Distinct elements of every edge that touches the company named ``name``.

    The few nodes that ever had that name are sent to every task, so that only edges that touch
    them are shuffled to drop repeats and to look up their ends.
    """
    companies = graph_nodes.filter(F.col("label") == "company")
    ever = companies.filter(F.col("name") == name).select("uid").distinct()
    sightings = companies.join(F.broadcast(ever), "uid", "left_semi")
    x = F.broadcast(named(PropertyGraph(latest_sightings(sightings), graph_edges), "company", name))
    at_start = graph_edges.filter(start_label(F.col("relation")) == "company").join(
        x.withColumnRenamed("uid", "startnode"), "startnode", "left_semi")
    at_end = graph_edges.filter(end_label(F.col("relation")) == "company").join(
        x.withColumnRenamed("uid", "endnode"), "endnode", "left_semi")
    graph = PropertyGraph.from_stored(graph_nodes, at_start.unionByName(at_end))
    sub = graph.subgraph(graph.edges)
    return sub.edges.select(F.lit("edge").alias("kind"), F.col("relation").alias("name"), "uid") \
        .unionByName(sub.nodes.select(F.lit("node").alias("kind"), F.col("label").alias("name"), "uid"))


def merge_nodes(graph_nodes: DataFrame) -> DataFrame:
    merged = merge_sightings(graph_nodes)
    return merged.select(*MERGED_NODE_COLUMNS, "sightings", "first_seen", "last_seen")


def merge_edges(graph_edges: DataFrame) -> DataFrame:
    return merge_links(graph_edges).select(
        "uid", *LINK_KEY, "order", "amount", "ratio", "title", "startdate", "enddate",
        "loaded_at", "loads")


def export_records(merged_nodes: DataFrame) -> DataFrame:
    """Nodes as JSON records ``{label, uid, properties}``; null properties are left out."""
    props = F.struct(*[F.col(p) for p in schemas.NODE_PROPERTIES])
    record = F.to_json(F.struct("label", "uid", props.alias("properties")),
                       {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"})
    return merged_nodes.select("label", "uid", record.alias("record"))


def updated_nodes(graph_nodes: DataFrame, tables: GraphTables, batch: int = DEFAULT_BATCH,
                  loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Stored sightings plus the newly built nodes, merged; later non-null values win."""
    new = sightings_batch(tables, ("company", "person", "product", "industry"), batch, loaded_at)
    merged = merge_sightings(graph_nodes.unionByName(new.select(graph_nodes.columns)))
    return merged.select("label", "uid", *schemas.NODE_PROPERTIES, "last_seen")


def new_links(tables: GraphTables, loaded_at: dt.datetime = DEFAULT_LOADED_AT,
              batch: int = DEFAULT_BATCH) -> DataFrame:
    """The built edges of all twelve relations in the stored edge layout."""
    out = None
    for relation, df in tables.edges.items():
        rows = df.select(
            "uid", F.lit(relation).alias("relation"), "startnode", "endnode",
            *[(F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c)
              for c, t in (("reportdate", "string"), ("order", "int"), ("amount", "double"),
                           ("ratio", "double"), ("title", "string"), ("startdate", "string"),
                           ("enddate", "string"))],
            F.lit(batch).cast("long").alias("load_batch"),
            F.lit(loaded_at.isoformat(" ")).cast("timestamp_ntz").alias("loaded_at"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def updated_edges(graph_edges: DataFrame, tables: GraphTables,
                  loaded_at: dt.datetime = DEFAULT_LOADED_AT, batch: int = DEFAULT_BATCH,
                  ) -> DataFrame:
    """Stored links kept as they are; a built edge is added only for a new link.

    The anti-join matches links null-safely on ``reportdate``.
    """
    stored = merge_edges(graph_edges)
    new = new_links(tables, loaded_at, batch)
    cond = [new[k].eqNullSafe(stored[k]) for k in LINK_KEY]
    fresh = new.join(stored.select(*LINK_KEY), cond, "left_anti")
    fresh = fresh.select(*[c for c in stored.columns if c != "loads"], F.lit(1).cast("long").alias("loads"))
    return stored.unionByName(fresh)


def change_counts(before_nodes: DataFrame, after_nodes: DataFrame,
                  before_edges: DataFrame, after_edges: DataFrame) -> DataFrame:
    """Nodes and edges created or deleted, and node properties whose value changed.

    Full outer joins on the node key and the link key; a property counts as
    set when both versions have the node and the values differ null-safely.
    """
    b = before_nodes.select(*NODE_KEY, *[F.col(p).alias(f"b_{p}") for p in schemas.NODE_PROPERTIES],
                            F.lit(True).alias("_b"))
    a = after_nodes.select(*NODE_KEY, *[F.col(p).alias(f"a_{p}") for p in schemas.NODE_PROPERTIES],
                           F.lit(True).alias("_a"))
    j = b.join(a, list(NODE_KEY), "full_outer")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    changed = sum(
        F.when(both & ~F.col(f"a_{p}").eqNullSafe(F.col(f"b_{p}")), 1).otherwise(0)
        for p in schemas.NODE_PROPERTIES
    )
    node_flags = j.select(
        F.col("_b").isNull().cast("long").alias("nodes_created"),
        F.col("_a").isNull().cast("long").alias("nodes_deleted"),
        changed.cast("long").alias("properties_set"),
        F.lit(0).cast("long").alias("relationships_created"),
        F.lit(0).cast("long").alias("relationships_deleted"),
    )
    bk = before_edges.select(*[F.col(k).alias(f"b_{k}") for k in LINK_KEY], F.lit(True).alias("_b"))
    ak = after_edges.select(*[F.col(k).alias(f"a_{k}") for k in LINK_KEY], F.lit(True).alias("_a"))
    cond = [bk[f"b_{k}"].eqNullSafe(ak[f"a_{k}"]) for k in LINK_KEY]
    edge_flags = bk.join(ak, cond, "full_outer").select(
        F.lit(0).cast("long").alias("nodes_created"),
        F.lit(0).cast("long").alias("nodes_deleted"),
        F.lit(0).cast("long").alias("properties_set"),
        F.col("_b").isNull().cast("long").alias("relationships_created"),
        F.col("_a").isNull().cast("long").alias("relationships_deleted"),
    )
    cols = ("nodes_created", "nodes_deleted", "properties_set", "relationships_created",
            "relationships_deleted")
    return node_flags.unionByName(edge_flags).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
