"""Analyses of the stored graph's company network: groups, control, rank, reach.

All four read the stored graph as ``PropertyGraph.from_stored`` gives it
(latest sighting per node, one row per edge uid, endpoints present) and run
one of the iterative algorithms of ``filingweave.operators.algorithms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.functions.identity import entity_id
from filingweave.operators.algorithms import (
    absorbed_shares, bfs_hops, cascade, connected_components, follow_parents, pagerank, reach_estimates, strong_components,
)
from filingweave.operators.dedupe import dedupe
from filingweave.operators.graph import PropertyGraph, merge_links, start_label

HOLDING = "company_shareholderof_company"
TRADE = ("company_supplierof_company", "company_customerof_company")
HOLDINGS = ("company_shareholderof_company", "person_shareholderof_company")


def _links(graph: PropertyGraph, relations: tuple[str, ...]) -> DataFrame:
    return graph.edges.filter(F.col("relation").isin(list(relations))).select(
        F.col("startnode").alias("src"), F.col("endnode").alias("dst"))


def corporate_groups(graph: PropertyGraph) -> DataFrame:
    """Connected groups of company nodes linked by shareholdings, direction ignored.

    ``uid, group_uid, group_size``: the group's least uid and its number of
    company nodes. Companies without a holding link form a group of one.
    """
    companies = graph.nodes.filter(F.col("label") == "company").select("uid")
    groups = connected_components(companies, _links(graph, (HOLDING,)))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "uid", F.col("component").alias("group_uid"), F.col("group_size").cast("long"))


def holdings(graph: PropertyGraph) -> DataFrame:
    """Company and person shareholding edges, one per holder and company: the latest loaded, then the largest uid.

    What a company holds in itself doesn't count.
    """
    holds = graph.edges.filter(F.col("relation").isin(list(HOLDINGS)) & (F.col("startnode") != F.col("endnode")))
    if "loaded_at" not in holds.columns:
        holds = holds.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    return dedupe(holds, ["startnode", "endnode"],
                  [F.col("loaded_at").desc_nulls_last(), F.col("uid").desc()])


def top_holders(graph: PropertyGraph, min_ratio: float = 20.0) -> DataFrame:
    """Each company's largest holder with at least ``min_ratio`` percent: ``child, parent, parent_label``.

    Ties in ratio go to the smallest holder uid.
    """
    holds = holdings(graph).filter(F.col("ratio") >= F.lit(min_ratio))
    top = dedupe(holds, ["endnode"], [F.col("ratio").desc(), F.col("startnode").asc()])
    return top.select(F.col("endnode").alias("child"), F.col("startnode").alias("parent"),
                      start_label(F.col("relation")).alias("parent_label"))


def ultimate_controller(graph: PropertyGraph, min_ratio: float = 20.0) -> DataFrame:
    """Follow each company's top holder upwards to the holder at the top of the chain.

    ``uid, controller, controller_label, depth``: the last node reached and
    the number of steps. Only companies have holders, so a walk ends at a
    person, at a company without a top holder, or before it would come back
    to a node it has already visited (holding loops).
    """
    walks = follow_parents(top_holders(graph, min_ratio))
    return walks.select("uid", F.col("last").alias("controller"),
                        F.col("last_label").alias("controller_label"),
                        F.col("depth").cast("int").alias("depth"))


def trade_pagerank(graph: PropertyGraph, damping: float = 0.85) -> DataFrame:
    """PageRank of companies over supplier and customer links, as stored."""
    return pagerank(_links(graph, TRADE), damping=damping)


def hops_from(graph: PropertyGraph, name: str) -> DataFrame:
    """Fewest trade or holding links from the company named ``name`` to every company it reaches."""
    start = graph.nodes.filter((F.col("label") == "company") & (F.col("name") == name)).select("uid")
    hops = bfs_hops(_links(graph, TRADE + (HOLDING,)), start)
    return hops.select("uid", F.col("hops").cast("int").alias("hops"))


def circular_holdings(graph: PropertyGraph) -> DataFrame:
    """Companies that hold shares in each other, directly or through others: ``uid, ring_uid, ring_size``."""
    rings = strong_components(_links(graph, (HOLDING,)))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "component").select("uid", F.col("component").alias("ring_uid"), "ring_size")


def beneficial_owners(graph: PropertyGraph, least: float = 5.0) -> DataFrame:
    """Who ultimately has ``least`` percent or more of each company: ``company, owner, owner_label, share``.

    An owner is a person or company in which nobody holds shares. Its share adds up all chains
    of holdings that lead to the company, circular ones included, and is exact to 0.0001
    percentage points. Ratios that are not finite and above 0 don't count; where a company's
    ratios sum to over 100, they are scaled down to 100.
    """
    held = holdings(graph).filter((F.col("ratio") > 0) & (F.col("ratio") < float("inf"))).select(
        F.col("startnode").alias("src"), F.col("endnode").alias("dst"), "ratio", start_label(F.col("relation")).alias("label"))
    totals = held.groupBy("dst").agg(F.greatest(F.sum("ratio"), F.lit(100.0)).alias("total"))
    shares = absorbed_shares(held.join(totals, "dst").select("src", "dst", (F.col("ratio") / F.col("total")).alias("weight")))
    labels = held.groupBy("src").agg(F.min("label").alias("owner_label"))
    return shares.filter(F.col("weight") * 100 >= F.lit(least)).join(labels, "src").select(
        F.col("dst").alias("company"), F.col("src").alias("owner"), "owner_label", (F.col("weight") * 100).alias("share"))


def companies_within(graph: PropertyGraph, links: int = 3) -> DataFrame:
    """About how many companies each company's trouble reaches within so many trade or holding links: ``uid, companies``."""
    companies = graph.nodes.filter(F.col("label") == "company")
    reached = reach_estimates(companies, _links(graph, TRADE + (HOLDING,)), links)
    return reached.select("uid", F.col("reached").cast("double").alias("companies"))


def failure_cascade(graph_edges: DataFrame, name: str, year: str = "2019", least: float = 15.0) -> DataFrame:
    """Every company that fails after the company ``name``, and in which round.

    The end of a trade edge discloses which percentage of its purchases or revenue its start
    makes up. A company fails once suppliers, or customers, that make up ``least`` percent have
    failed. Returns ``uid, round, lost_purchases, lost_revenue`` after the last round.
    """
    trade = merge_links(graph_edges.filter(F.col("relation").isin(list(TRADE)) & (F.col("reportdate") == year)))
    links = trade.filter((F.col("ratio") > 0) & (F.col("startnode") != F.col("endnode"))).select(
        F.col("startnode").alias("src"), F.col("endnode").alias("dst"), F.col("relation").alias("kind"), F.col("ratio").alias("weight"))
    start = graph_edges.sparkSession.range(1).select(entity_id(F.lit(name)).alias("uid"))
    failed = cascade(links, start, least)
    lost = (F.coalesce(F.col("lost")[relation], F.lit(0.0)).alias(alias)
            for relation, alias in zip(TRADE, ("lost_purchases", "lost_revenue"), strict=True))
    return failed.select("uid", "round", *lost)


def group_trade_exposure(graph: PropertyGraph) -> DataFrame:
    """Share of each company's disclosed trade that stays inside its shareholding group.

    Per disclosing company (the trade edge's end), role and report year:
    ``total_ratio`` sums the disclosed percents, ``group_ratio`` those of
    counterparties in the company's own corporate group, and ``group_share``
    is their quotient (null when nothing was disclosed). Groups come from
    ``corporate_groups``; both ends of a stored trade edge are company nodes.
    """
    groups = corporate_groups(graph).select("uid", "group_uid")
    trade = graph.edges.filter(F.col("relation").isin(list(TRADE))).select(
        F.when(F.col("relation") == TRADE[0], F.lit("supplier")).otherwise(F.lit("customer")).alias("role"),
        "startnode", "endnode", "reportdate", "ratio")
    joined = trade.join(groups.select(F.col("uid").alias("startnode"), F.col("group_uid").alias("g_start")),
                        "startnode").join(
        groups.select(F.col("uid").alias("endnode"), F.col("group_uid").alias("g_end")), "endnode")
    inside = F.col("g_start") == F.col("g_end")
    out = joined.groupBy(F.col("endnode").alias("uid"), "role", "reportdate").agg(
        F.sum("ratio").alias("total_ratio"),
        F.coalesce(F.sum(F.when(inside, F.col("ratio"))), F.lit(0.0)).alias("group_ratio"),
        F.count_if(inside).alias("group_edges"),
        F.count(F.lit(1)).alias("edges"))
    share = F.when(F.col("total_ratio") > 0, F.col("group_ratio") / F.col("total_ratio"))
    return out.select("uid", "role", "reportdate", "edges", "group_edges", "total_ratio",
                      "group_ratio", share.alias("group_share"))
