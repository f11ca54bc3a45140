"""Streaming count of stored edges per load: distinct edges and newly seen links.

Edge rows may be delivered more than once (equal ``uid``, identical rows).
The first query drops repeats with Spark's streaming deduplication and
counts distinct edges per relation and load. Its state is the set of all
uids seen: an edge that is first delivered late still counts, and a repeat
never does.

The second query keeps, per link ``(relation, startnode, endnode,
reportdate)``, the earliest ``(loaded_at, load_batch)`` seen; a link counts
as new in the load where it was first seen. That state is one row per link,
as large as the graph itself and independent of how often edges are
reloaded. Both states therefore live on disk, not on the executors' heaps.

Both append the keys each micro-batch changed, tagged with the batch id,
to change logs; a replayed batch appends identical rows and readers take
the latest batch per key, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingweave import schemas
from filingweave.streaming.sheet import STATE_PARTITIONS, _append_changes, latest_of_changes, state_kept

LINK = ("relation", "startnode", "endnode", "reportdate")


def read_edge_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Edge rows arriving as Parquet files in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.STORED_EDGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def distinct_edges(rows: DataFrame) -> DataFrame:
    """Rows with repeated uids dropped.

    Every uid is remembered, without a watermark: an edge may be delivered for
    the first time long after newer ones, and it still counts.
    """
    return rows.dropDuplicates(["uid"])


def edges_per_load(rows: DataFrame) -> DataFrame:
    return distinct_edges(rows).groupBy("relation", "load_batch").agg(
        F.count(F.lit(1)).alias("edges"))


def first_sightings(rows: DataFrame) -> DataFrame:
    """Per link, the earliest ``(loaded_at, load_batch)`` seen so far.

    A null ``reportdate`` is one value of the key, as in grouping.
    """
    return rows.groupBy(*LINK).agg(F.min(F.struct("loaded_at", "load_batch")).alias("first"))


def start_edge_sightings(rows: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None,
                         state_partitions: int = STATE_PARTITIONS) -> list[StreamingQuery]:
    trigger = trigger or {"availableNow": True}
    with state_kept(rows.sparkSession, state_partitions):
        counts = (edges_per_load(rows).writeStream.outputMode("update")
                  .foreachBatch(_append_changes(f"{out}/edges"))
                  .option("checkpointLocation", f"{checkpoint}/edges").trigger(**trigger).start())
        links = (first_sightings(rows).writeStream.outputMode("update")
                 .foreachBatch(_append_changes(f"{out}/links"))
                 .option("checkpointLocation", f"{checkpoint}/links").trigger(**trigger).start())
    return [counts, links]


def current_sightings(spark: SparkSession, out: str) -> DataFrame:
    """``relation, load_batch, edges, new_links`` from the two change logs."""
    edges = latest_of_changes(spark.read.parquet(f"{out}/edges"), ["relation", "load_batch"])
    links = spark.read.parquet(f"{out}/links")
    # The latest emission of a link holds its earliest sighting; a min over all
    # emissions gives the same and needs no ordering.
    firsts = links.groupBy(*LINK).agg(F.min("first").alias("first"))
    new = firsts.groupBy("relation", F.col("first.load_batch").alias("load_batch")).agg(
        F.count(F.lit(1)).alias("new_links"))
    out = edges.join(new, ["relation", "load_batch"], "full_outer")
    return out.select("relation", "load_batch",
                      F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
                      F.coalesce("new_links", F.lit(0)).cast("long").alias("new_links"))
