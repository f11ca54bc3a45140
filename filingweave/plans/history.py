"""The stored graph through time: a dated history of every node, and the graph as of any moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.operators.graph import NODE_KEY, PropertyGraph


def node_history(graph_nodes: DataFrame) -> DataFrame:
    """One row per period in which a node's properties stay the same, with ``valid_from`` and ``valid_to``.

    At any time, a property has the value of the latest sighting until then that sets it. A
    period lasts from the sighting that begins it until the next one that changes something;
    the last is open (``valid_to`` is null).
    """
    loads = Window.partitionBy(*NODE_KEY).orderBy("loaded_at")
    state = graph_nodes.dropDuplicates([*NODE_KEY, "loaded_at"]).select(
        *NODE_KEY, "loaded_at", F.struct(*(F.last(p, ignorenulls=True).over(loads).alias(p) for p in schemas.NODE_PROPERTIES)).alias("state"))
    periods = state.withColumn("earlier", F.lag("state").over(loads)).filter(~F.col("state").eqNullSafe(F.col("earlier")))
    return periods.select(*NODE_KEY, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(loads).alias("valid_to"), "state.*")


def graph_at(history: DataFrame, graph_edges: DataFrame, moment: dt.datetime) -> PropertyGraph:
    """The graph as the loads up to ``moment`` had left it: each node's state, and the distinct edges between nodes."""
    at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    nodes = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    edges = graph_edges.filter(F.col("loaded_at") <= at).dropDuplicates(["uid"])
    return PropertyGraph(nodes.drop("valid_from", "valid_to"), edges).valid_edges()
