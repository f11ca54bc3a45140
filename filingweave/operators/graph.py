"""A property graph held as two DataFrames, and the operators on it.

Nodes are one table keyed by ``(label, uid)``; edges are one table keyed by
``uid`` with a ``relation`` named ``<from>_<type>_<to>``, whose first and last
words are the endpoint labels. Every operator is a set-based join or
aggregation: there is no index and no per-row lookup. ``PropertyGraph`` is
immutable; a change returns a new graph.

Endpoint checks are semi-joins on ``(label, uid)``. A hub node (a customer
group that starts a tenth of all edges) makes one join key hot; the node
side holds exactly one row per key, so adaptive execution splits the hot
partition of the edge side without replicating anything large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave import schemas
from filingweave.operators.reshape import conform

NODE_KEY = ("label", "uid")
LINK_KEY = ("relation", "startnode", "endnode", "reportdate")


class GraphConstraintError(RuntimeError):
    """A change that would leave the graph inconsistent was refused."""


def start_label(relation: Column) -> Column:
    return F.substring_index(relation, "_", 1)


def end_label(relation: Column) -> Column:
    return F.substring_index(relation, "_", -1)


def edge_type(relation: Column) -> Column:
    """The middle word of ``<from>_<type>_<to>``."""
    return F.split_part(relation, F.lit("_"), F.lit(2))


def node_rows(label: str, df: DataFrame) -> DataFrame:
    """One label's node table in the shared node layout, followed by any further properties it has."""
    props = schemas.T.StructType([f for f in schemas.STORED_NODES.fields
                                  if f.name in ("uid",) + schemas.NODE_PROPERTIES])
    further = [c for c in df.columns if c not in (*props.names, "label")]
    body = conform(df, schemas.T.StructType([*props, *(df.schema[c] for c in further)]))
    return body.select("uid", F.lit(label).alias("label"), *schemas.NODE_PROPERTIES, *further)


def edge_rows(relation: str, df: DataFrame) -> DataFrame:
    """One relation's edge table in the shared edge layout, followed by any further properties it has."""
    layout = schemas.T.StructType([f for f in schemas.STORED_EDGES.fields
                                   if f.name not in ("load_batch", "loaded_at")])
    further = [df.schema[c] for c in df.columns if c not in (*layout.names, "load_batch", "loaded_at")]
    return conform(df.withColumn("relation", F.lit(relation)), schemas.T.StructType([*layout, *further]))


def latest_sightings(nodes: DataFrame) -> DataFrame:
    """One row per ``(label, uid)``: the sighting with the latest load time, then batch."""
    w = Window.partitionBy(*NODE_KEY).orderBy(F.col("loaded_at").desc(), F.col("load_batch").desc())
    return nodes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


@dataclass(frozen=True)
class PropertyGraph:
    nodes: DataFrame
    edges: DataFrame

    # Construction ------------------------------------------------------------

    @staticmethod
    def empty(spark) -> "PropertyGraph":
        node_cols = [f for f in schemas.STORED_NODES.fields if f.name not in ("load_batch", "loaded_at")]
        edge_cols = [f for f in schemas.STORED_EDGES.fields if f.name not in ("load_batch", "loaded_at")]
        return PropertyGraph(
            spark.createDataFrame([], T.StructType(node_cols)),
            spark.createDataFrame([], T.StructType(edge_cols)),
        )

    @staticmethod
    def from_stored(graph_nodes: DataFrame, graph_edges: DataFrame) -> "PropertyGraph":
        """The stored graph: latest sighting per node, one row per edge uid, endpoints present.

        Rows with equal ``uid`` are copies, so their relation and ends can be part of the key by
        which repeats are dropped: a later filter on them then applies before the shuffle. Any
        sighting proves that a node exists, so endpoints are looked up without ordering them.
        """
        edges = graph_edges.dropDuplicates(["uid", "relation", "startnode", "endnode"])
        known = PropertyGraph(graph_nodes.select(*NODE_KEY), edges).valid_edges()
        return PropertyGraph(latest_sightings(graph_nodes), known.edges)

    # Edges whose endpoints exist ---------------------------------------------

    def _with_labels(self, edges: DataFrame) -> DataFrame:
        return edges.withColumn("_start_label", start_label(F.col("relation"))).withColumn(
            "_end_label", end_label(F.col("relation")))

    def valid_edges(self) -> "PropertyGraph":
        """Keep only edges whose start and end nodes exist (two semi-joins)."""
        e = self._semi(self._with_labels(self.edges), "start", "startnode")
        e = self._semi(e, "end", "endnode")
        return PropertyGraph(self.nodes, e.drop("_start_label", "_end_label"))

    def _semi(self, e: DataFrame, side: str, col: str) -> DataFrame:
        keys = self.nodes.select(F.col("label").alias("_k_label"), F.col("uid").alias("_k_uid"))
        cond = (e[f"_{side}_label"] == keys["_k_label"]) & (e[col] == keys["_k_uid"])
        return e.join(keys, cond, "left_semi")

    def edge_status(self, edges: DataFrame) -> DataFrame:
        """Each edge with ``status``: loaded, missing_start, missing_end or missing_both."""
        e = self._with_labels(edges)
        keys = self.nodes.select("label", "uid").distinct()
        s = keys.select(F.col("label").alias("_sl"), F.col("uid").alias("_su"),
                        F.lit(True).alias("_has_start"))
        t = keys.select(F.col("label").alias("_el"), F.col("uid").alias("_eu"),
                        F.lit(True).alias("_has_end"))
        e = e.join(s, (e["_start_label"] == s["_sl"]) & (e["startnode"] == s["_su"]), "left")
        e = e.join(t, (e["_end_label"] == t["_el"]) & (e["endnode"] == t["_eu"]), "left")
        has_s = F.coalesce(F.col("_has_start"), F.lit(False))
        has_e = F.coalesce(F.col("_has_end"), F.lit(False))
        status = (F.when(has_s & has_e, "loaded").when(has_e, "missing_start")
                  .when(has_s, "missing_end").otherwise("missing_both"))
        return e.withColumn("status", status).drop(
            "_sl", "_su", "_el", "_eu", "_has_start", "_has_end", "_start_label", "_end_label")

    # Loading ----------------------------------------------------------

    def add_nodes(self, label: str, df: DataFrame) -> "PropertyGraph":
        """Append a label's rows as nodes, without deduplicating."""
        return PropertyGraph(self.nodes.unionByName(node_rows(label, df), allowMissingColumns=True),
                             self.edges)

    def add_edges(self, relation: str, df: DataFrame) -> tuple["PropertyGraph", DataFrame]:
        """Load a relation's rows, keeping those whose endpoints exist.

        Returns the new graph and the rejected rows with their ``status``.
        """
        checked = self.edge_status(edge_rows(relation, df))
        loaded = checked.filter(F.col("status") == "loaded").drop("status")
        rejected = checked.filter(F.col("status") != "loaded")
        return (PropertyGraph(self.nodes, self.edges.unionByName(loaded, allowMissingColumns=True)),
                rejected)

    # Deletes -----------------------------------------------------------

    def delete_nodes(self, label: str | None = None, detach: bool = True) -> "PropertyGraph":
        """Remove a label's nodes (all nodes when ``label`` is None).

        With ``detach`` the edges that touch them go too; without it the call
        fails when any of those nodes still has an edge.
        """
        if label is None:
            doomed_nodes = F.lit(True)
            touches = F.lit(True)
        else:
            doomed_nodes = F.col("label") == label
            touches = (start_label(F.col("relation")) == label) | (end_label(F.col("relation")) == label)
        if not detach and self.attached(label) > 0:
            raise GraphConstraintError(f"nodes of {label!r} still have edges")
        return PropertyGraph(self.nodes.filter(~doomed_nodes), self.edges.filter(~touches))

    def attached(self, label: str | None) -> int:
        """Number of ``label`` nodes that are an endpoint of at least one edge."""
        return self.attached_nodes(label).count()

    def attached_nodes(self, label: str | None) -> DataFrame:
        ends = self.edges.select(start_label(F.col("relation")).alias("label"),
                                 F.col("startnode").alias("uid")).unionByName(
            self.edges.select(end_label(F.col("relation")).alias("label"),
                              F.col("endnode").alias("uid")))
        nodes = self.nodes if label is None else self.nodes.filter(F.col("label") == label)
        if label is not None:
            ends = ends.filter(F.col("label") == label)
        return nodes.select("label", "uid").join(ends.distinct(), ["label", "uid"], "left_semi")

    def delete_edges(self, relation: str) -> "PropertyGraph":
        """Remove every edge of one relation; nodes stay."""
        return PropertyGraph(self.nodes, self.edges.filter(F.col("relation") != relation))

    # Lookup ----------------------------------------------------------------------

    def counts(self) -> DataFrame:
        """Members per label and per relation: ``name, kind, count``."""
        n = self.nodes.groupBy(F.col("label").alias("name")).agg(F.count(F.lit(1)).alias("count"))
        e = self.edges.groupBy(F.col("relation").alias("name")).agg(F.count(F.lit(1)).alias("count"))
        return n.select("name", F.lit("node").alias("kind"), "count").unionByName(
            e.select("name", F.lit("edge").alias("kind"), "count"))

    def scan(self, label: str, columns: dict[str, str], limit: int) -> DataFrame:
        """The ``limit`` nodes of a label with the smallest uid, projected and renamed.

        ``orderBy().limit()`` plans as a distributed top-k: every partition keeps
        its own best ``limit`` rows and only those reach the final merge.
        """
        rows = self.nodes.filter(F.col("label") == label).orderBy("uid").limit(limit)
        return rows.select([F.col(src).alias(dst) for src, dst in columns.items()])

    def triplets(self, relation: str, start_cols: Sequence[str], end_cols: Sequence[str],
                 edge_cols: Sequence[str]) -> DataFrame:
        """Each edge with its start node's and end node's properties."""
        e = self.edges.filter(F.col("relation") == relation)
        s = self.nodes.filter(F.col("label") == relation.split("_")[0]).select(
            F.col("uid").alias("startnode"), *[F.col(c).alias(f"src_{c}") for c in start_cols])
        t = self.nodes.filter(F.col("label") == relation.split("_")[-1]).select(
            F.col("uid").alias("endnode"), *[F.col(c).alias(f"dst_{c}") for c in end_cols])
        out = e.join(s, "startnode").join(t, "endnode")
        return out.select(
            "uid", F.col("startnode").alias("src_uid"), *[f"src_{c}" for c in start_cols],
            edge_type(F.col("relation")).alias("type"), F.col("endnode").alias("dst_uid"),
            *[f"dst_{c}" for c in end_cols], *edge_cols,
        )

    def neighbors(self, start: DataFrame, relation: str, direction: str = "out") -> DataFrame:
        """Distinct nodes one typed hop from ``start`` (a frame of uids), with edge counts."""
        near, far = ("startnode", "endnode") if direction == "out" else ("endnode", "startnode")
        far_label = relation.split("_")[-1 if direction == "out" else 0]
        e = self.edges.filter(F.col("relation") == relation)
        hops = e.join(start.select(F.col("uid").alias(near)).distinct(), near, "left_semi")
        reached = hops.groupBy(F.col(far).alias("uid")).agg(F.count(F.lit(1)).alias("edges"))
        names = self.nodes.filter(F.col("label") == far_label).select("uid", "name")
        return reached.join(names, "uid").select("uid", "name", "edges").orderBy("name", "uid")

    def paths(self, start: DataFrame, steps: Sequence[tuple[str, str]]) -> DataFrame:
        """Walk a fixed list of (relation, direction) steps from ``start``; no edge twice.

        One join per step between the frontier (keyed by its last node) and the
        step's edges. Paths are arrays of node and edge uids in walk order.
        """
        frontier = start.select(
            F.col("uid").alias("start"), F.col("uid").alias("_at"),
            F.array(F.col("uid")).alias("nodes"), F.array().cast("array<string>").alias("edges"),
        )
        for relation, direction in steps:
            near, far = ("startnode", "endnode") if direction == "out" else ("endnode", "startnode")
            e = self.edges.filter(F.col("relation") == relation).select(
                F.col(near).alias("_at"), F.col(far).alias("_next"), F.col("uid").alias("_edge"))
            frontier = frontier.join(e, "_at").filter(~F.array_contains("edges", F.col("_edge")))
            frontier = frontier.select(
                "start", F.col("_next").alias("_at"),
                F.array_append("nodes", F.col("_next")).alias("nodes"),
                F.array_append("edges", F.col("_edge")).alias("edges"),
            )
        return frontier.select(
            "start", F.col("_at").alias("finish"), "nodes", "edges",
            F.size("edges").cast("int").alias("length"),
        )

    def subgraph(self, edges: DataFrame) -> "PropertyGraph":
        """The distinct edges of a result and the nodes at their ends."""
        e = edges.dropDuplicates(["uid", "relation", "startnode", "endnode"])
        ends = e.select(start_label(F.col("relation")).alias("label"),
                        F.col("startnode").alias("uid")).unionByName(
            e.select(end_label(F.col("relation")).alias("label"), F.col("endnode").alias("uid"))
        ).distinct()
        return PropertyGraph(self.nodes.join(ends, ["label", "uid"], "left_semi"), e)


def merge_sightings(sightings: DataFrame, properties: Sequence[str] = schemas.NODE_PROPERTIES,
                    ) -> DataFrame:
    """One row per ``(label, uid)``; each property from its latest non-null sighting.

    One aggregation with map-side combine: ``max_by`` over the load order,
    taken only where the property is set. Load times are counted as a small set,
    since a distinct count would shuffle all properties twice. Merging the output
    again is a no-op.
    """
    order = F.struct("loaded_at", "load_batch")
    aggs = [F.max_by(F.col(p), F.when(F.col(p).isNotNull(), order)).alias(p) for p in properties]
    return sightings.groupBy(*NODE_KEY).agg(
        *aggs,
        F.size(F.collect_set("loaded_at")).cast("long").alias("sightings"),
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
    )


def merge_links(edges: DataFrame) -> DataFrame:
    """The edge counterpart of ``merge_sightings``: one row per link.

    The first-loaded edge of a link (then the smallest uid) is kept.
    """
    cols = [c for c in edges.columns if c not in LINK_KEY and c != "load_batch"]
    first = F.min_by(F.struct(*cols), F.struct("loaded_at", "uid")).alias("_first")
    merged = edges.groupBy(*LINK_KEY).agg(first, F.size(F.collect_set("uid")).cast("long").alias("loads"))
    return merged.select("_first.uid", *LINK_KEY, *[f"_first.{c}" for c in cols if c != "uid"],
                         "loads")
