"""Analyses over the built graph tables: concentration, reach, cross-holdings, trade loops.

All are joins on composite keys or aggregations with map-side combine, so a
hub counterparty that appears in a tenth of all rows is reduced per map
partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingweave.plans.build import GraphTables


def supplier_concentration(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Dependence on the largest counterparties per company, role and report year.

    Uses the raw staging rows (unsplit names), so no percent is counted twice.
    """
    rows = customers.select("gpdm", F.lit("customer").alias("role"), "bgnd", "bl").unionByName(
        suppliers.select("gpdm", F.lit("supplier").alias("role"), "bgnd", "bl"))
    return rows.groupBy("gpdm", "role", "bgnd").agg(
        F.count(F.lit(1)).alias("named"),
        F.count("bl").alias("with_percent"),
        F.max("bl").alias("top1"),
        F.sum("bl").alias("top5"),
    )


def _trade_edges(tables: GraphTables) -> DataFrame:
    s = tables.edges["company_supplierof_company"].withColumn("role", F.lit("supplier"))
    c = tables.edges["company_customerof_company"].withColumn("role", F.lit("customer"))
    return s.unionByName(c)


def counterparty_reach(tables: GraphTables) -> DataFrame:
    """Distinct listed companies each counterparty company trades with, per role and year.

    A trade edge is unique per ``(startnode, endnode, reportdate)``, so
    counting edges counts distinct companies. A plain count combines on the
    map side; a distinct count would first shuffle every (counterparty,
    company) pair, and a hub counterparty makes that one hot group.
    """
    reach = _trade_edges(tables).groupBy("startnode", "role", "reportdate").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("ratio").alias("mean_ratio"))
    names = tables.nodes["company"].select(F.col("uid").alias("startnode"), "name")
    return reach.join(names, "startnode", "left").select(
        "startnode", "name", "role", "reportdate", "companies", "mean_ratio")


def cross_holdings(tables: GraphTables) -> DataFrame:
    """Pairs of companies holding shares in each other, and self-holdings.

    A self-join on the composite key (start, end) = (end', start'): no single
    node is a join key, so hubs do not skew it.
    """
    e = tables.edges["company_shareholderof_company"].select("startnode", "endnode", "ratio")
    back = e.select(F.col("startnode").alias("b_start"), F.col("endnode").alias("b_end"),
                    F.col("ratio").alias("b_in_a"))
    pairs = e.join(back, (e["startnode"] == back["b_end"]) & (e["endnode"] == back["b_start"]))
    pairs = pairs.filter(F.col("startnode") <= F.col("endnode")).select(
        F.col("startnode").alias("a"), F.col("endnode").alias("b"),
        F.col("ratio").alias("a_in_b"), "b_in_a")
    names = tables.nodes["company"].select("uid", "name")
    out = pairs.join(names.select(F.col("uid").alias("a"), F.col("name").alias("a_name")), "a", "left")
    out = out.join(names.select(F.col("uid").alias("b"), F.col("name").alias("b_name")), "b", "left")
    return out.select("a", "b", "a_name", "b_name", "a_in_b", "b_in_a")


def two_way_trade(tables: GraphTables) -> DataFrame:
    """Counterparties that both supply and buy from one company in one year."""
    key = ["startnode", "endnode", "reportdate"]
    s = tables.edges["company_supplierof_company"].select(*key, F.col("ratio").alias("supplier_ratio"))
    c = tables.edges["company_customerof_company"].select(*key, F.col("ratio").alias("customer_ratio"))
    both = s.join(c, key)
    names = tables.nodes["company"].select(F.col("uid").alias("startnode"),
                                           F.col("name").alias("counterparty_name"))
    return both.join(names, "startnode", "left").select(
        F.col("startnode").alias("counterparty"), F.col("endnode").alias("company"), "reportdate",
        "counterparty_name", "supplier_ratio", "customer_ratio")


def listed_counterparties(tables: GraphTables) -> DataFrame:
    """Trade edges whose counterparty is itself a listed company, by stock code."""
    listed = tables.nodes["company"].filter(F.col("isipo") == "是").select("uid", "code")
    e = _trade_edges(tables)
    out = e.join(listed.select(F.col("uid").alias("startnode"),
                               F.col("code").alias("counterparty_code")), "startnode")
    companies = tables.nodes["company"].select(F.col("uid").alias("endnode"),
                                               F.col("code").alias("company_code"))
    out = out.join(companies, "endnode", "left")
    return out.select("role", "counterparty_code", "company_code", "reportdate", "order", "ratio")


def interlocking_officers(keydirectors: DataFrame, min_companies: int = 2) -> DataFrame:
    """Officer names serving at ``min_companies`` or more listed companies.

    One row per such name and company: ``name, gpdm, roles`` (the sorted
    distinct role columns the name fills there) and ``companies``, the
    number of listed companies with that name among their officers. Names
    are compared exactly, so two people with one name count as one.
    A very common name is only counted, never collected, per company.
    """
    named = keydirectors.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    per_company = named.groupBy("name", "gpdm").agg(F.array_sort(F.collect_set("zwdm")).alias("roles"))
    spread = per_company.groupBy("name").agg(F.count(F.lit(1)).alias("companies")).filter(
        F.col("companies") >= min_companies)
    return per_company.join(spread, "name").select("name", "gpdm", "roles", "companies")


def counterparty_churn(cleaned: DataFrame) -> DataFrame:
    """How each company's disclosed counterparties change from one report year to the next.

    For every company, role and pair of consecutive years in which the
    company disclosed that role in both years, one row per counterparty name
    seen in either year: ``change`` is ``appeared``, ``disappeared``,
    ``rank_changed`` or ``unchanged``, with the best rank in each year
    (``from_order``, ``to_order``; null where absent). One full outer join
    on (company, role, name, year): no pairs are formed within a company.
    """
    ranked = cleaned.groupBy("gpdm", "role", "bgnd", "mc").agg(F.min("order").alias("order"))
    years = ranked.select("gpdm", "role", "bgnd").distinct()
    pairs = years.select("gpdm", "role", F.col("bgnd").alias("from_year")).join(
        years.select("gpdm", "role", (F.col("bgnd") - 1).alias("from_year")), ["gpdm", "role", "from_year"])
    before = ranked.select("gpdm", "role", "mc", F.col("bgnd").alias("from_year"),
                           F.col("order").alias("from_order"))
    after = ranked.select("gpdm", "role", "mc", (F.col("bgnd") - 1).alias("from_year"),
                          F.col("order").alias("to_order"))
    both = before.join(after, ["gpdm", "role", "mc", "from_year"], "full_outer").join(
        pairs, ["gpdm", "role", "from_year"])
    change = (F.when(F.col("from_order").isNull(), F.lit("appeared"))
              .when(F.col("to_order").isNull(), F.lit("disappeared"))
              .when(F.col("from_order") != F.col("to_order"), F.lit("rank_changed"))
              .otherwise(F.lit("unchanged")))
    return both.select(
        "gpdm", "role", F.col("from_year").cast("int").alias("from_year"),
        (F.col("from_year") + 1).cast("int").alias("to_year"), "mc", change.alias("change"),
        "from_order", "to_order")


def shareholder_concentration(shareholders: DataFrame) -> DataFrame:
    """How concentrated each listed company's ownership is among its disclosed top holders.

    Per ``gpdm`` with at least one named holder: ``holders`` (named list
    entries), ``with_percent`` (those with a percent), ``top1``, ``top3`` and
    ``top10`` (sums of the largest one, three and ten percents) and ``hhi``,
    the Herfindahl index of the disclosed percents as fractions (sum of
    squares, 0 to 1). Percent sums are null when no percent is disclosed.
    The ranking window is per company and holds at most its listed holders.
    """
    named = shareholders.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    w = Window.partitionBy("gpdm").orderBy(F.col("gdcgbl").desc_nulls_last(), F.col("order").asc())
    ranked = named.withColumn("_rank", F.row_number().over(w))
    pct = F.col("gdcgbl")
    return ranked.groupBy("gpdm").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count(pct).alias("with_percent"),
        F.max(pct).alias("top1"),
        F.sum(F.when(F.col("_rank") <= 3, pct)).alias("top3"),
        F.sum(F.when(F.col("_rank") <= 10, pct)).alias("top10"),
        F.sum((pct / 100.0) * (pct / 100.0)).alias("hhi"),
    )
