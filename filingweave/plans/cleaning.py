"""Cleaned counterparties and the person/company split of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.functions.identity import (
    counterparty_is_company, entity_id, kind, shareholder_is_company,
)
from filingweave.functions.names import clean_names
from filingweave.rules import KindRules, NameRules

ROLES = ("customer", "supplier")


def clean_trade(trade: DataFrame, role: str, rules: NameRules = NameRules()) -> DataFrame:
    """Clean one raw trade table into entity names: ``role, mc, gpdm, bgnd, order, bl``.

    Narrow: filters, projections and one ``explode``; no UDF and no shuffle.
    """
    cleaned = clean_names(trade.select("mc", "gpdm", "bgnd", "order", "bl"), "mc", rules)
    return cleaned.select(F.lit(role).alias("role"), "mc", "gpdm", "bgnd", "order", "bl")


def clean_counterparties(
    customers: DataFrame, suppliers: DataFrame, rules: NameRules = NameRules()
) -> DataFrame:
    """Both raw trade tables cleaned, tagged with their role."""
    return clean_trade(customers, "customer", rules).unionByName(
        clean_trade(suppliers, "supplier", rules)
    )


def kind_changes(cleaned: DataFrame, rules: KindRules = KindRules()) -> DataFrame:
    """Counterparties that the shareholder rule turns from people into companies: ``name, uid, mentions, companies``."""
    name = F.col("mc")
    changed = cleaned.filter(~counterparty_is_company(name, rules) & shareholder_is_company(name, rules))
    return changed.groupBy(name.alias("name")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("gpdm").alias("companies")).select(
        "name", entity_id(F.col("name")).alias("uid"), "mentions", "companies")


def counterparty_kinds(
    cleaned: DataFrame, shareholders: DataFrame, rules: KindRules = KindRules()
) -> DataFrame:
    """Each distinct cleaned counterparty or shareholder name under both kind rules.

    A single aggregation on the name; map-side partial aggregation collapses
    hot names (large customer groups, custodians) before the shuffle.
    """
    names = cleaned.select(F.col("mc").alias("name"), F.lit(1).alias("cp"), F.lit(0).alias("sh"))
    holders = shareholders.filter(F.col("name").isNotNull()).select(
        "name", F.lit(0).alias("cp"), F.lit(1).alias("sh")
    )
    seen = names.unionByName(holders).groupBy("name").agg(
        F.max("cp").alias("cp"), F.max("sh").alias("sh")
    )
    name = F.col("name")
    source = (
        F.when((F.col("cp") == 1) & (F.col("sh") == 1), F.lit("both"))
        .when(F.col("cp") == 1, F.lit("counterparty"))
        .otherwise(F.lit("shareholder"))
    )
    return seen.select(
        "name",
        F.octet_length(name).cast("int").alias("bytes"),
        kind(counterparty_is_company(name, rules)).alias("as_counterparty"),
        kind(shareholder_is_company(name, rules)).alias("as_shareholder"),
        source.alias("source"),
    )
