"""One record per listed company with all that the graph knows about it, ready for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave.operators.graph import PropertyGraph, end_label, start_label
from filingweave.rules import LISTED

#: Title of the person at the start of a legalof edge, which carries none.
LEGAL_TITLE = "法定代表人"
LISTS = ("industries", "products", "officers", "holders", "holdings", "partners")


def _entries(relation: Column) -> Column:
    """What an edge adds to the lists of its ends: ``uid, list, entry`` each."""

    def entry(end: str, name: str, *value: Column | str) -> Column:
        return F.struct(F.col(end).alias("uid"), F.lit(name).alias("list"), F.concat_ws(":", *value).alias("entry"))

    def partner(role: str) -> Column:
        return F.array(entry("endnode", "partners", F.lit(role), "reportdate", F.col("order").cast("string"), "start_name"))

    kind = F.split_part(relation, F.lit("_"), F.lit(2))
    holder = entry("endnode", "holders", "start_name")
    return (F.when(kind == "hasindustryof", F.array(entry("startnode", "industries", "end_name")))
            .when(kind == "hasproductof", F.array(entry("startnode", "products", "end_name")))
            .when(kind.isin("chairmanof", "executiveof", "managerof"), F.array(entry("endnode", "officers", "title", "start_name")))
            .when(kind == "legalof", F.array(entry("endnode", "officers", F.lit(LEGAL_TITLE), "start_name")))
            .when(relation == "company_shareholderof_company", F.array(holder, entry("startnode", "holdings", "end_name")))
            .when(kind == "shareholderof", F.array(holder))
            .when(kind == "supplierof", partner("supplier"))
            .when(kind == "customerof", partner("customer")))


def company_dossiers(graph: PropertyGraph) -> DataFrame:
    """``uid, name, code`` of each listed company, and sorted lists of distinct entries from its edges.

    ``industries, products, holders, holdings`` hold names, ``officers`` hold ``title:name`` and
    ``partners`` hold ``role:year:rank:name``. A list without entries is empty. ``graph`` has
    only edges between nodes it has.
    """
    names = graph.nodes.select("label", "uid", "name")
    starts = names.select(F.col("label").alias("start_label"), F.col("uid").alias("startnode"), F.col("name").alias("start_name"))
    ends = names.select(F.col("label").alias("end_label"), F.col("uid").alias("endnode"), F.col("name").alias("end_name"))
    edges = graph.edges.withColumn("start_label", start_label(F.col("relation"))).withColumn("end_label", end_label(F.col("relation")))
    named = edges.join(starts, ["start_label", "startnode"]).join(ends, ["end_label", "endnode"])
    listed = graph.nodes.filter((F.col("label") == "company") & (F.col("isipo") == LISTED)).select("uid", "name", "code")
    entries = named.select(F.inline(_entries(F.col("relation")))).join(listed, "uid", "left_semi")
    lists = entries.groupBy("uid").agg(*(
        F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("entry")))).alias(name) for name in LISTS))
    return listed.join(lists, "uid", "left").select(
        "uid", "name", "code", *(F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in LISTS))
