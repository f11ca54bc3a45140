"""Edge tables: one builder per relation ``<from>_<type>_<to>``.

Every builder follows the same shape: filter the staging rows, attach the
disclosing company's legal name, derive the endpoint ids, keep one edge per
dedupe key with a total order and give it a stable id. Person and company
edges point to the disclosing company; product and industry edges point
from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave import schemas
from filingweave.functions.identity import (
    decode, edge_id, entity_id, partner_is_company, precedence, scoped_id,
    shareholder_is_company,
)
from filingweave.operators.dedupe import attach_company, dedupe
from filingweave.operators.reshape import conform
from filingweave.rules import (
    BOARD_TITLES, CURRENT_INDEPENDENT, DEFAULT_OPTIONS, MANAGER_TITLES, SUPERVISOR_TITLES,
    BuildOptions,
)


def finish(
    rows: DataFrame, relation: str, key: Sequence[str], prefer: Sequence[Column] | None,
) -> DataFrame:
    """Keep one row per key, add the edge id and project onto the relation's schema.

    Without ``prefer`` every row of a key is identical, so a distinct over the
    projected columns (hash aggregation with map-side combine) suffices.
    """
    schema = schemas.EDGE_SCHEMAS[relation]
    body = schemas.T.StructType(schema.fields[1:])
    if prefer is None:
        best = conform(rows, body).dropDuplicates(list(key))
    else:
        best = conform(dedupe(rows, list(key), list(prefer)), body)
    ids = edge_id(relation, *[F.col(k) for k in key])
    return best.select(ids.alias("uid"), *[F.col(f.name) for f in schema.fields[1:]])


def _to_company() -> Column:
    return entity_id(F.col("gsmc")).alias("endnode")


def person_shareholderof_company(
    shareholders: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Person holders to the companies they hold; lowest position per pair."""
    rows = shareholders.filter(
        F.col("name").isNotNull() & ~shareholder_is_company(F.col("name"), options.kinds)
    )
    rows = attach_company(rows, basic).select(
        scoped_id(F.col("gpdm"), F.col("name")).alias("startnode"), _to_company(),
        "order", F.col("gdcg").alias("amount"), F.col("gdcgbl").alias("ratio"),
    )
    return finish(rows, "person_shareholderof_company", ["startnode", "endnode"],
                  [F.col("order").asc()])


def company_shareholderof_company(
    shareholders: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Company holders to the companies they hold, loops included."""
    rows = shareholders.filter(
        F.col("name").isNotNull() & shareholder_is_company(F.col("name"), options.kinds)
    )
    rows = attach_company(rows, basic).select(
        entity_id(F.col("name")).alias("startnode"), _to_company(), "gpdm",
        "order", F.col("gdcg").alias("amount"), F.col("gdcgbl").alias("ratio"),
    )
    return finish(rows, "company_shareholderof_company", ["startnode", "endnode"],
                  [F.col("order").asc(), F.col("gpdm").asc()])


def _person_trade(
    cleaned: DataFrame, basic: DataFrame, role: str, relation: str, options: BuildOptions,
) -> DataFrame:
    rows = cleaned.filter(
        (F.col("role") == role) & ~partner_is_company(F.col("mc"), options)
    )
    rows = attach_company(rows, basic).select(
        scoped_id(F.col("gpdm"), F.col("mc")).alias("startnode"), _to_company(),
        F.col("bgnd").cast("string").alias("reportdate"), "order", F.col("bl").alias("ratio"),
    )
    key = ["startnode", "endnode"] + (["reportdate"] if options.per_year else [])
    return finish(rows, relation, key, [
        F.col("reportdate").desc(), F.col("order").asc(), F.col("ratio").desc_nulls_last(),
    ])


def person_supplierof_company(
    cleaned: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Person suppliers, collapsed across years: the latest year wins."""
    return _person_trade(cleaned, basic, "supplier", "person_supplierof_company", options)


def person_customerof_company(
    cleaned: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Person customers, collapsed across years: the latest year wins."""
    return _person_trade(cleaned, basic, "customer", "person_customerof_company", options)


def _company_trade(
    cleaned: DataFrame, basic: DataFrame, role: str, relation: str, options: BuildOptions,
) -> DataFrame:
    rows = cleaned.filter(
        (F.col("role") == role) & partner_is_company(F.col("mc"), options)
    )
    rows = attach_company(rows, basic).select(
        entity_id(F.col("mc")).alias("startnode"), _to_company(), "gpdm",
        F.col("bgnd").cast("string").alias("reportdate"), "order", F.col("bl").alias("ratio"),
    )
    return finish(rows, relation, ["startnode", "endnode", "reportdate"], [
        F.col("order").asc(), F.col("ratio").desc_nulls_last(), F.col("gpdm").asc(),
    ])


def company_supplierof_company(
    cleaned: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Company suppliers, one edge per report year."""
    return _company_trade(cleaned, basic, "supplier", "company_supplierof_company", options)


def company_customerof_company(
    cleaned: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Company customers, one edge per report year."""
    return _company_trade(cleaned, basic, "customer", "company_customerof_company", options)


def _office(
    keydirectors: DataFrame, basic: DataFrame, relation: str,
    titles: Sequence[tuple[str, str]],
) -> DataFrame:
    codes = tuple(code for code, _ in titles)
    rows = keydirectors.filter(F.col("zwdm").isin(list(codes)) & F.col("name").isNotNull())
    rows = attach_company(rows, basic).select(
        scoped_id(F.col("gpdm"), F.col("name")).alias("startnode"), _to_company(),
        decode(F.col("zwdm"), tuple(titles)).alias("title"),
        precedence(F.col("zwdm"), codes).alias("_rank"),
    )
    return finish(rows, relation, ["startnode", "endnode"], [F.col("_rank").asc()])


def person_chairmanof_company(
    keydirectors: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """The whole board; a chair also listed as director is titled chair.

    Current independent directors get no edge unless
    ``include_current_independent`` is set.
    """
    titles = list(BOARD_TITLES)
    if options.include_current_independent:
        titles.append(CURRENT_INDEPENDENT)
    return _office(keydirectors, basic, "person_chairmanof_company", titles)


def person_executiveof_company(
    keydirectors: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Supervisors (the relation keeps its established name, executive)."""
    return _office(keydirectors, basic, "person_executiveof_company", SUPERVISOR_TITLES)


def person_managerof_company(
    keydirectors: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """General manager, board secretary and senior managers, in that precedence."""
    return _office(keydirectors, basic, "person_managerof_company", MANAGER_TITLES)


def person_legalof_company(basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Legal representative to company, from the same sheet row; no join."""
    rows = basic.filter(F.col("fddbr").isNotNull() & F.col("gsmc").isNotNull()).select(
        scoped_id(F.col("gpdm"), F.col("fddbr")).alias("startnode"), _to_company(),
    )
    return finish(rows, "person_legalof_company", ["startnode", "endnode"], None)


def company_hasproductof_product(
    products: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Listed company to each product it names; repeats give one edge."""
    rows = attach_company(products.filter(F.col("zycp").isNotNull()), basic).select(
        entity_id(F.col("gsmc")).alias("startnode"), entity_id(F.col("zycp")).alias("endnode"),
    )
    return finish(rows, "company_hasproductof_product", ["startnode", "endnode"], None)


def company_hasindustryof_industry(
    industries: DataFrame, basic: DataFrame, options: BuildOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Listed company to its child industry."""
    rows = attach_company(industries.filter(F.col("hymc2").isNotNull()), basic).select(
        entity_id(F.col("gsmc")).alias("startnode"), entity_id(F.col("hymc2")).alias("endnode"),
    )
    return finish(rows, "company_hasindustryof_industry", ["startnode", "endnode"], None)



def product_hasindustryof_industry(products: DataFrame, industries: DataFrame) -> DataFrame:
    """Product to the child industry most common among the companies that name it.

    Each company has one vote per product; ties go to the industry whose name sorts first.
    """
    known = industries.filter(F.col("hymc2").isNotNull() & (F.col("hymc2") != "-")).select("gpdm", "hymc2")
    votes = products.filter(F.col("zycp").isNotNull()).distinct().join(known, "gpdm").groupBy("zycp", "hymc2").agg(
        F.count("*").alias("votes"))
    # The least of (minus votes, name) has the most votes and then the first name.
    best = votes.groupBy("zycp").agg(F.min(F.struct((-F.col("votes")).alias("votes"), "hymc2")).alias("best"))
    rows = best.select(entity_id(F.col("zycp")).alias("startnode"), entity_id(F.col("best.hymc2")).alias("endnode"))
    return rows.select(edge_id("product_hasindustryof_industry", F.col("startnode")).alias("uid"), "startnode", "endnode",
                       F.lit(None).cast("string").alias("reportdate"))
