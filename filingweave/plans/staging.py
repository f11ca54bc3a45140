"""Stage 1: the seven staging tables, each ``f(current sheet) -> DataFrame``.

Every function here is a projection plus at most one generator over the
current sheet, so staging adds no shuffle beyond the current-sheet
reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.functions.dates import parse_compact_date
from filingweave.operators.reshape import (
    melt_lists, split_hierarchy, split_to_rows, unpivot_families, zip_list_with_columns,
)
from filingweave.schemas import BASIC_COLUMNS, HOLDER_SLOTS, RANKS, ROLE_COLUMNS, YEARS


def company_basic_info(sheet: DataFrame) -> DataFrame:
    """Nineteen company attributes, with the founding date parsed."""
    return sheet.select(
        [parse_compact_date("clrq").alias(c) if c == "clrq" else F.col(c) for c in BASIC_COLUMNS]
    )


def keydirector_info(sheet: DataFrame) -> DataFrame:
    """One row per company, role column and name split on the ASCII comma."""
    return melt_lists(sheet, ["gpdm"], ROLE_COLUMNS, ",", name_col="zwdm", value_col="name")


def shareholder_info(sheet: DataFrame) -> DataFrame:
    """Top-ten holders split on ``;``, paired by position with shares and percent."""
    families = {
        "gdcg": [f"gdcg{i}" for i in range(1, HOLDER_SLOTS + 1)],
        "gdcgbl": [f"gdcgbl{i}" for i in range(1, HOLDER_SLOTS + 1)],
    }
    out = zip_list_with_columns(sheet, ["gpdm"], "gdmc", ";", families, pos="order")
    return out.select("gpdm", "order", F.col("gdmc").alias("name"), "gdcg", "gdcgbl")


def _trade_info(sheet: DataFrame, name_prefix: str, pct_prefix: str) -> DataFrame:
    slots = [
        ({"bgnd": y, "order": r}, {"mc": f"{name_prefix}{y}_{r}", "bl": f"{pct_prefix}{y}_{r}"})
        for y in YEARS for r in RANKS
    ]
    out = unpivot_families(sheet, ["gpdm"], slots, anchor="mc")
    return out.select(
        "gpdm", "mc", F.col("bgnd").cast("int").alias("bgnd"),
        F.col("order").cast("int").alias("order"), "bl",
    )


def customer_info(sheet: DataFrame) -> DataFrame:
    """Top five customers per year 2017-2019 with percent of revenue."""
    return _trade_info(sheet, "kh", "khbl")


def supplier_info(sheet: DataFrame) -> DataFrame:
    """Top five suppliers per year 2017-2019 with percent of purchases."""
    return _trade_info(sheet, "gys", "gysbl")


def industry_info(sheet: DataFrame) -> DataFrame:
    """Two-level industry name and code; ``--`` is removed from the code first."""
    hymc1, hymc2 = split_hierarchy(F.col("hymc"), "-")
    hydm1, hydm2 = split_hierarchy(F.replace(F.col("hydm"), F.lit("--"), F.lit("")), "-")
    return sheet.select(
        "gpdm", hymc1.alias("hymc1"), hydm1.alias("hydm1"),
        hymc2.alias("hymc2"), hydm2.alias("hydm2"),
    )


def product_info(sheet: DataFrame) -> DataFrame:
    """One row per product named in the ``、``-joined product list."""
    return split_to_rows(sheet, "zycp", "、", keep=["gpdm"])


STAGING_BUILDERS = {
    "company_basic_info": company_basic_info,
    "keydirector_info": keydirector_info,
    "shareholder_info": shareholder_info,
    "customer_info": customer_info,
    "supplier_info": supplier_info,
    "industry_info": industry_info,
    "product_info": product_info,
}


def staging_tables(current: DataFrame) -> dict[str, DataFrame]:
    """All seven staging tables from one current sheet."""
    return {name: build(current) for name, build in STAGING_BUILDERS.items()}

