"""A Merkle manifest of a dataset: one digest that changes with any value, and a short proof for each row.

Rows are leaves, ordered within their group. Each level pairs neighbouring nodes by a
self-join on computed sibling indices (``index XOR 1`` where runs hold two nodes, slot
offsets otherwise), and the node in slot zero of a run emits the parent. Each group's
last node is its subroot; the subroots, ordered by group, form one more tree above.

A digest is the lower-case hex SHA-256 of its inputs one after the other, in which
digests appear as hex text. A run of one node still gets a parent. Digests travel as
32 bytes.

Leaves are numbered by sorting them over all tasks, so a group may hold any share of
the rows. Each level is half as large as the one below and is written to the shared
checkpoint folder; proofs are then handed down from the root, a join per level.

A null value, group or order is a value of its own and sorts first. Rows with equal
order are ordered by their digest; rows that are equal throughout get equal proofs or
neighbouring ones. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingweave.sources.store import RunStore, new_run_id, shared_dir

def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and itself; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _written(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read back.

    A checkpoint would also hand on what the planner has inferred about the rows, which
    grows with every level until it fills the driver.
    """
    store, run = RunStore(rows.sparkSession, f"{shared_dir(rows.sparkSession)}/manifest"), new_run_id()
    store.write(rows, "nodes", run)
    return store.read("nodes", run)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``index``, gapless from 0 in each ``tree`` by ``order`` and ``digest``, and the tree's ``size``."""
    leaves = _written(leaves.withColumn("copy", F.monotonically_increasing_id()))
    order = ["tree", "order", "digest", "copy"]
    placed = _written(leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("order", "copy").withColumn(
        "place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    # A task holds neighbouring trees, so there are about as many rows here as tasks and trees.
    counts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("tree", "part", F.sum("rows").over(whole).alias("size"),
                           (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(shifts, ["tree", "part"]).withColumn("index", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _levels(nodes: DataFrame, run: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level's ``tree, index, around``, and each tree's last node as ``tree, digest, height``.

    ``around`` holds the node's slot in its run (one byte) and the digests of the others in the run.
    """
    at = _written(nodes.select("tree", "index", "size", "digest"))
    most, levels = at.agg(F.max("size")).first()[0] or 0, []
    tops = at.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    while most > 1:
        at = at.where("size > 1").withColumn("slot", F.pmod("index", F.lit(run)).cast("int"))
        met = at
        for step in range(1, run):
            sibling = F.col("index").bitwiseXOR(F.lit(1)) if run == 2 else (
                F.col("index") - F.col("slot") + F.pmod(F.col("slot") + step, F.lit(run)))
            other = at.select(F.col("tree").alias("its_tree"), F.col("index").alias("its_index"), F.col("digest").alias(f"other_{step}"))
            met = met.join(other, (F.col("tree") == F.col("its_tree")) & (sibling == F.col("its_index")), "left").drop(
                "its_tree", "its_index")
        # In the order of slots: siblings whose offset wraps around come first.
        wraps = [F.col("slot") + step >= run for step in range(1, run)]
        others = F.array_compact(F.array(*(F.when(w, F.col(f"other_{k}")) for k, w in enumerate(wraps, 1)),
                                         *(F.when(~w, F.col(f"other_{k}")) for k, w in enumerate(wraps, 1))))
        around = F.aggregate(others, F.unhex(F.lpad(F.hex("slot"), 2, "0")), lambda seen, digest: F.concat(seen, digest))
        met = _written(met.select("tree", "index", "size", "digest", "slot", around.alias("around")))
        levels.append(met.select("tree", "index", "around"))
        parent = F.sha2(F.concat(_hex("digest"), F.substring(_hex("around"), 3, 64 * run)), 256)
        at = met.where("slot = 0").select("tree", F.floor(F.col("index") / run).alias("index"),
                                          F.ceil(F.col("size") / run).alias("size"), F.unhex(parent).alias("digest"))
        most = -(-most // run)
        tops = tops.unionByName(at.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return levels, tops


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, run: int) -> DataFrame:
    """``leaves`` with ``subroot`` and ``proof``; ``tops``: each tree's ``height, subroot`` and its proof above."""
    tops = tops.withColumn("index", F.lit(0).cast("long"))
    above = tops.where(F.col("height") == len(levels)).drop("height")
    for height in range(len(levels) - 1, -1, -1):
        # Trees may be complete at any height.
        up = above.withColumnsRenamed({"tree": "its_tree", "index": "its_index"})
        level = levels[height] if height else leaves.join(levels[0], ["tree", "index"], "left")
        if height == 0:
            up = up.unionByName(tops.where("height = 0").drop("height").withColumnsRenamed({"tree": "its_tree", "index": "its_index"}))
        parent = (F.col("tree") == F.col("its_tree")) & (F.floor(F.col("index") / run) == F.col("its_index"))
        proof = F.when(F.col("around").isNull(), F.col("proof")).otherwise(F.concat(F.array("around"), "proof"))
        found = level.join(up, parent).withColumn("proof", proof).drop("around", "its_tree", "its_index")
        above = found.unionByName(tops.where(F.col("height") == height).drop("height")) if height else found
        if height:
            above = _written(above)
    return above if levels else leaves.join(above, ["tree", "index"])


def manifest(rows: DataFrame, values: Sequence[str], order: str, group: str, keep: Sequence[str] = (), run: int = 2) -> DataFrame:
    """``order``, the columns in ``keep``, ``leaf, subroot, root`` (hex text) and ``proof`` for each row.

    ``values``: the columns that a leaf's digest covers, in this order. ``run``: how many
    nodes share a parent. ``proof`` is for :func:`folded` and :func:`siblings`.
    """
    if not 2 <= run <= 256:
        raise ValueError("a run holds 2 to 256 nodes")
    names = list(dict.fromkeys([order, *keep]))
    leaves = _numbered(rows.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col(f"`{order}`").alias("order"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.unhex(leaf_digest(*(F.col(f"`{c}`") for c in values))).alias("digest")))
    levels, tops = _levels(leaves, run)
    tops = _written(tops)
    groups = _numbered(tops.select(F.col("tree").alias("order"), F.lit("").alias("tree"), "digest",
                                   F.struct("tree", "height").alias("row")))
    upper, last = _levels(groups, run)
    root = last.first()
    nothing = F.array().cast("array<binary>")
    last = last.select("tree", "height", F.col("digest").alias("subroot"), nothing.alias("proof"))
    proven = _written(_proven(groups, upper, last, run).select("row.tree", "row.height", F.col("digest").alias("subroot"), "proof"))
    found = _proven(leaves, levels, proven, run)
    return found.select("row.*", _hex("digest").alias("leaf"), _hex("subroot").alias("subroot"),
                        F.lit(root and root["digest"].hex()).cast("string").alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""

    def up(digest: Column, around: Column) -> Column:
        slot = F.conv(F.hex(F.substring(around, 1, 1)), 16, 10).cast("int")
        others = F.substring(_hex(around), 3, 1 << 30)
        return F.sha2(F.concat(F.substring(others, F.lit(1), 64 * slot), digest, F.substring(others, 64 * slot + 1, F.lit(1 << 30))), 256)

    return F.aggregate(proof, leaf, up)


def siblings(proof: Column) -> Column:
    """The digests in a proof as hex text, level by level, each from left to right."""
    return F.array_join(F.transform(proof, lambda around: F.substring(_hex(around), 3, 1 << 30)), "")
