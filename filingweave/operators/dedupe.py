"""Set operations and deduplication.

``dedupe`` keeps one row per key with a total order, so results never depend
on partitioning. It is a ``row_number() == 1`` window: Spark plans a partial
``WindowGroupLimit`` before the shuffle, so a hot key sends at most one row
per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; absent columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def dedupe(df: DataFrame, keys: Sequence[str | Column], prefer: Sequence[Column]) -> DataFrame:
    """One row per key, the first by ``prefer`` (which should be a total order)."""
    w = Window.partitionBy(*keys).orderBy(*prefer)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def attach_company(df: DataFrame, basic: DataFrame, cols: Sequence[str] = ("gsmc",)) -> DataFrame:
    """Inner equi-join on ``gpdm`` with listed companies that have a legal name.

    The join strategy is left to the planner: with AQE the runtime size of
    the company side decides between broadcast and a sort-merge join.
    """
    companies = basic.filter(F.col("gsmc").isNotNull()).select("gpdm", *cols)
    return df.join(companies, "gpdm", "inner")
