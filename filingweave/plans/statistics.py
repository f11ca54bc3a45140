"""Summaries of the cleaned and staged trade tables: distinct counts, quantiles,
heavy counterparties and companies with similar supply bases.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++
and the Greenwald-Khanna summary behind ``percentile_approx``): each map
task builds a small sketch per group and only sketches are shuffled, so a
group holding a third of all rows costs no more than any other. Heavy
counterparties are counted exactly with map-side combine, which already
reduces a hot name to one partial count per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct counts: 1%, so a 5%
# error would be a five-sigma event.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_counterparties(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct counterparty names per role and report year."""
    return cleaned.groupBy("role", "bgnd").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("mc", rsd).cast("double").alias("distinct_names"),
    )


def approx_ratio_quantiles(customers: DataFrame, suppliers: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of disclosed percents per role and year."""
    rows = customers.select(F.lit("customer").alias("role"), "bgnd", "bl").unionByName(
        suppliers.select(F.lit("supplier").alias("role"), "bgnd", "bl"))
    q = F.percentile_approx("bl", list(QUANTILES), accuracy)
    out = rows.filter(F.col("bl").isNotNull()).groupBy("role", "bgnd").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("role", "bgnd", "n", *[F.col("_q")[i].alias(name)
                                            for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_counterparties(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names filling at least ``min_share`` of their role's cleaned rows, with the share.

    Counts are exact. The per-role totals are one row per role, so joining
    them back is a join against a table of two rows.
    """
    per_name = cleaned.groupBy("role", "mc").agg(F.count(F.lit(1)).alias("f"))
    totals = cleaned.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.join(F.broadcast(totals), "role").select(
        "role", "mc", (F.col("f") / F.col("n")).alias("share"))
    return out.filter(F.col("share") >= F.lit(min_share))


def similar_supply_bases(supplier_edges: DataFrame, threshold: float = 0.5,
                         min_suppliers: int = 3) -> DataFrame:
    """Pairs of companies whose supplier sets have Jaccard similarity of at least ``threshold``.

    Exact all-pairs similarity join with prefix filtering (Bayardo et al.,
    "Scaling Up All Pairs Similarity Search", 2007). Suppliers are ordered
    rarest first; two sets with Jaccard >= t must share a supplier among the
    first ``|S| - ceil(t * |S|) + 1`` of each, so candidate pairs come only
    from those prefixes. A supplier of very many companies sorts last and
    rarely sits in a prefix, so it spawns no quadratic blow-up, yet pairs
    that share it are still found through their other suppliers or, when it
    is in their prefix, through it. Candidates are then verified exactly on
    the full sets, which are small (a company discloses at most a few
    suppliers per year).

    ``supplier_edges`` has ``startnode`` (supplier) and ``endnode`` (company).
    Returns ``a, b, jaccard`` with ``a < b``.
    """
    members = supplier_edges.select(F.col("endnode").alias("c"), F.col("startnode").alias("s")).distinct()
    sizes = members.groupBy("c").agg(F.count(F.lit(1)).alias("size")).filter(
        F.col("size") >= min_suppliers)
    members = members.join(sizes, "c")
    freq = members.groupBy("s").agg(F.count(F.lit(1)).alias("df"))
    members = members.join(freq, "s")
    # Integer prefix length: size - ceil(t * size) + 1, computed without rounding trouble.
    need = F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9))
    ranked = members.withColumn("pos", F.row_number().over(Window.partitionBy("c").orderBy("df", "s")))
    prefix = ranked.filter(F.col("pos") <= F.col("size") - need + 1).select("c", "s", "size")
    left = prefix.select(F.col("c").alias("a"), "s", F.col("size").alias("size_a"))
    right = prefix.select(F.col("c").alias("b"), "s", F.col("size").alias("size_b"))
    candidates = left.join(right, "s").filter(
        (F.col("a") < F.col("b"))
        & (F.col("size_b") >= F.lit(threshold) * F.col("size_a") - F.lit(1e-9))
        & (F.col("size_a") >= F.lit(threshold) * F.col("size_b") - F.lit(1e-9))
    ).select("a", "b").distinct()
    sets = members.groupBy("c").agg(F.array_sort(F.collect_set("s")).alias("set"))
    pairs = candidates.join(sets.select(F.col("c").alias("a"), F.col("set").alias("set_a")), "a") \
        .join(sets.select(F.col("c").alias("b"), F.col("set").alias("set_b")), "b")
    inter = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - inter
    out = pairs.select("a", "b", (inter / union).alias("jaccard"))
    return out.filter(F.col("jaccard") >= F.lit(threshold) - F.lit(1e-12))


def shared_holder_pairs(holding_edges: DataFrame, min_ratio: float = 5.0,
                        min_shared: int = 2) -> DataFrame:
    """Pairs of companies with at least ``min_shared`` (two or more) large holders in common.

    A large holder of a company holds at least ``min_ratio`` percent of it
    (``holding_edges``: ``startnode`` holder, ``endnode`` company, ``ratio``),
    so a company has at most ``100 / min_ratio`` of them and few pairs of
    them. Companies are joined on such pairs of holders: whatever meets is a
    result, and a custodian that many companies share adds no work by itself.
    Companies with ``n`` holders in common meet ``n * (n - 1) / 2`` times,
    which gives ``n``. Returns ``a, b, shared`` with ``a < b``.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be 2 or more")
    members = holding_edges.filter(F.col("ratio") >= F.lit(min_ratio)).groupBy(F.col("endnode").alias("c")).agg(
        F.array_sort(F.collect_set("startnode")).alias("holders"))
    duos = members.select("c", F.posexplode("holders").alias("at", "first"), "holders").select(
        "c", "first", F.explode(F.slice("holders", F.col("at") + 2, F.size("holders"))).alias("second"))
    met = duos.withColumnRenamed("c", "a").join(duos.withColumnRenamed("c", "b"), ["first", "second"]).filter(
        F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    shared = F.round((1 + F.sqrt(1 + 8 * F.col("n"))) / 2).cast("long")
    return met.select("a", "b", shared.alias("shared")).filter(F.col("shared") >= F.lit(min_shared))
