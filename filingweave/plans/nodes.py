"""Node tables, one DataFrame per label, unique on ``uid``.

Kinds are pure functions of a name, so no join against a kinds
table is needed: each candidate row is classified where it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.functions.identity import (
    entity_id, exchange_of, partner_is_company, scoped_id, shareholder_is_company,
)
from filingweave.operators.dedupe import dedupe
from filingweave.operators.reshape import conform
from filingweave.rules import (
    DEFAULT_OPTIONS, LISTED, NAME_ONLY, REGISTERED_CURRENCY, BuildOptions,
)


def listed_companies(basic: DataFrame) -> DataFrame:
    """Listed companies with their attributes; the lowest code wins per legal name."""
    rows = basic.filter(F.col("gsmc").isNotNull()).select(
        entity_id(F.col("gsmc")).alias("uid"),
        F.col("gsmc").alias("name"),
        F.lit(LISTED).alias("isipo"),
        F.col("gpdm").alias("code"),
        exchange_of(F.col("gpdm")).alias("exchange"),
        F.col("gssx").alias("type"),
        F.col("clrq").alias("opendate"),
        F.col("jyfw").alias("scope"),
        F.col("zczb").alias("regcapamount"),
        F.lit(REGISTERED_CURRENCY).alias("regcapcurrency"),
        F.col("cxzt").alias("enterprisestatus"),
        F.col("sf").alias("province"),
        F.col("cs").alias("city"),
        F.col("zcdz").alias("regaddress"),
        F.col("bgdz").alias("oaaddress"),
    )
    return dedupe(rows, ["uid"], [F.col("code").asc()])


def company_nodes(
    basic: DataFrame, cleaned: DataFrame, shareholders: DataFrame,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Listed companies plus name-only companies met as counterparties or holders.

    Name-only candidates are reduced to distinct names first (partial
    aggregation), then an anti-join drops those that are listed.
    """
    listed = listed_companies(basic)
    kinds = options.kinds
    trade_names = cleaned.filter(partner_is_company(F.col("mc"), options)).select(
        F.col("mc").alias("name")
    )
    holder_names = shareholders.filter(
        F.col("name").isNotNull() & shareholder_is_company(F.col("name"), kinds)
    ).select("name")
    names = trade_names.unionByName(holder_names).distinct()
    name_only = names.select(entity_id(F.col("name")).alias("uid"), "name").join(
        listed.select("uid"), "uid", "left_anti"
    )
    name_only = conform(name_only, schemas.COMPANY, {"isipo": NAME_ONLY})
    return conform(listed, schemas.COMPANY).unionByName(name_only)


def person_nodes(
    keydirectors: DataFrame, basic: DataFrame, cleaned: DataFrame, shareholders: DataFrame,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Officers, legal representatives, person counterparties and holders.

    A person is scoped to one listed company (``md5(gpdm || name)``). Person
    shareholders keep only their lowest ``gpdm`` per name unless
    ``keep_all_holders`` is set; that reduction is an aggregation with
    map-side combine, safe for very common names.
    """
    kinds = options.kinds
    officers = keydirectors.select("gpdm", "name")
    legal = basic.select("gpdm", F.col("fddbr").alias("name"))
    trade = cleaned.filter(~partner_is_company(F.col("mc"), options)).select(
        "gpdm", F.col("mc").alias("name")
    )
    holders = shareholders.filter(
        F.col("name").isNotNull() & ~shareholder_is_company(F.col("name"), kinds)
    ).select("gpdm", "name")
    if not options.keep_all_holders:
        holders = holders.groupBy("name").agg(F.min("gpdm").alias("gpdm"))
    candidates = officers.unionByName(legal).unionByName(trade).unionByName(holders)
    people = candidates.filter(F.col("name").isNotNull()).select(
        scoped_id(F.col("gpdm"), F.col("name")).alias("uid"), "name"
    ).distinct()
    return conform(people, schemas.PERSON)


def product_nodes(products: DataFrame) -> DataFrame:
    """One node per distinct product name (the empty name included)."""
    names = products.filter(F.col("zycp").isNotNull()).select(F.col("zycp").alias("name")).distinct()
    return conform(names.select(entity_id(F.col("name")).alias("uid"), "name"), schemas.PRODUCT)


def industry_nodes(industries: DataFrame) -> DataFrame:
    """One node per child industry; parents are properties, not nodes."""
    rows = industries.filter(F.col("hymc2").isNotNull()).select(
        entity_id(F.col("hymc2")).alias("uid"),
        F.col("hymc2").alias("name"),
        F.col("hydm2").alias("code"),
        F.col("hymc1").alias("upper_name"),
        F.col("hydm1").alias("upper_code"),
    )
    best = dedupe(rows, ["uid"], [
        F.col("code").asc_nulls_last(), F.col("upper_name").asc_nulls_last(),
        F.col("upper_code").asc_nulls_last(),
    ])
    return conform(best, schemas.INDUSTRY)
