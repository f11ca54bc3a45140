"""Near-duplicate vectors, found exactly by products of 8-bit tiles.

Two vectors of one label are linked when their cosine reaches a threshold. Equal
vectors are one member throughout. The members of a label are dealt to blocks, and
every two blocks of a label meet in one task, which works through them tile by tile:

1. Unit vectors are rounded to 8-bit codes with a scale of their own, and the length of
   each rounding error is kept.
2. A tile's products of codes are sums of small integers, exact in single precision.
   By the Cauchy-Schwarz inequality the true cosine lies within
   ``|error a| + |rounded a| * |error b|`` of the rounded one.
3. Pairs that are surely above or below the threshold are settled. Only those between
   are computed again, in double precision on the original vectors.

A task returns the number of links of each of its members, and as many links as join
its groups, never all pairs. So the result grows with the table, while the products
grow with the square of a label's distinct vectors, spread evenly over tasks.

Vectors without a label, and those that are null, all zero, or hold null or non-finite
components, are linked with nothing; so are vectors of different lengths. Keys are
integers and unique: vectors that share a key end up in one component. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.llm.joins import looked_up, sized
from filingweave.llm.near_duplicates import grouped_links
from filingweave.llm.vector_graph import takes_part
from filingweave.llm.workers import thrifty_group
from filingweave.sources.store import ensure_checkpoint_dir

#: Vectors of a block, of a tile within it, and of small labels that one task compares.
BLOCK_ROWS, TILE_ROWS, GROUP_ROWS = 8_192, 2_048, 4_096
#: Pairs computed again at once.
_AT_ONCE = 65_536
#: More than double precision can lose.
_SLACK = 1e-9


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the scale of each, and the lengths of its rounded vector and its error."""
    scale = np.abs(unit).max(axis=1) / 127
    code = np.rint(unit / scale[:, None]).astype(np.int8)
    rounded = code * scale[:, None]
    return code, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of codes; 1,024 of them add up to less than 2**24, so single precision holds them exactly."""
    total = a[:, :1024].astype(np.float32) @ b[:, :1024].astype(np.float32).T
    for at in range(1024, a.shape[1], 1024):
        total = total + (a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T).astype(np.float64)
    return total


def linked_tile(a: tuple, b: tuple, vectors_a: np.ndarray, vectors_b: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of two tiles have a cosine of ``least`` or more, as a matrix; ``a`` and ``b`` as from :func:`codes`."""
    near = _products(a[0], b[0]) * a[1][:, None] * b[1]
    off = a[3][:, None] + a[2][:, None] * b[3] + _SLACK
    linked = near - off >= least
    rows, columns = np.nonzero((near + off >= least) & ~linked)
    for at in range(0, len(rows), _AT_ONCE):
        i, j = rows[at:at + _AT_ONCE], columns[at:at + _AT_ONCE]
        x, y = vectors_a[i], vectors_b[j]
        cosine = np.einsum("nd,nd->n", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        linked[i, j] = cosine >= least
    return linked


def _joined(label: np.ndarray, linked: np.ndarray, at_a: int, at_b: int) -> list[tuple[int, int]]:
    """The links of a tile that join groups of ``label``, which is updated."""
    out = []
    for i in np.flatnonzero(linked.any(axis=1)):
        mates = at_b + np.flatnonzero(linked[i])
        groups, first = np.unique(label[mates], return_index=True)
        new = groups != label[at_a + i]
        if new.any():
            out += [(at_a + i, m) for m in mates[first[new]]]
            label[np.isin(label, groups)] = label[at_a + i]
    return out


def _compare(vectors: np.ndarray, copies: np.ndarray, split: int, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The links of each vector, weighted by ``copies``, and those that join groups.

    The first ``split`` vectors are compared with the others, or all with each other if it is 0.
    """
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so no product overflows
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    count, label, joins = np.zeros(len(vectors), np.int64), np.arange(len(vectors)), []
    known, tiles = codes(unit), [*range(0, split or len(vectors), TILE_ROWS)]
    for i in tiles:
        a = slice(i, min(i + TILE_ROWS, split or len(vectors)))
        for j in range(split, len(vectors), TILE_ROWS) if split else tiles[i // TILE_ROWS:]:
            b = slice(j, j + TILE_ROWS)
            linked = linked_tile(tuple(x[a] for x in known), tuple(x[b] for x in known), vectors[a], vectors[b], least)
            if i == j:
                np.fill_diagonal(linked, False)
            if linked.any():
                count[a] += linked @ copies[b]
                if i != j:
                    count[b] += copies[a] @ linked
                joins += _joined(label, linked, i, j)
    return count, joins


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.98) -> DataFrame:
    """``key, n_links, component_id, kept``: how many other vectors each is linked to, and the least key it reaches.

    ``least``: the cosine from which two vectors are linked. ``kept`` marks one vector of each component.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    given = rows.select(F.col(f"`{key}`").cast("long").alias("member"), F.col(f"`{label}`").alias("label"),
                        F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    compared = F.coalesce(takes_part(F.col("vector")), F.lit(False)) & F.col("label").isNotNull() & F.col("member").isNotNull()
    plain = F.transform("vector", lambda x: x + F.lit(0.0))  # so -0.0 equals 0.0
    hashed = given.select(
        "member", "label", F.when(compared, plain).alias("vector")).select(
        "*", F.when(F.col("vector").isNotNull(), F.xxhash64("vector", F.lit(1), "label")).alias("check"),
        F.xxhash64("label", F.coalesce("vector", F.array(F.col("member").cast("double")))).alias("hash"))
    sets = hashed.where("check IS NOT NULL").groupBy("hash", "check").agg(
        F.min("member").alias("member"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")).checkpoint()
    sizes = sized(sets.groupBy("label", "size").agg(F.count("*").alias("rows"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    blocks = F.pmod("hash", "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = sets.join(sizes, ["label", "size"]).withColumn("block", blocks).select("*", other).withColumn(
        "cell", F.xxhash64("label", "size", F.least("block", "other"), F.greatest("block", "other")))
    # Small labels share tasks; two blocks have one of their own.
    shared = F.pmod("cell", F.lit(max(1, total // GROUP_ROWS)))
    sent = dealt.select("member", "vector", "copies", "cell", (F.col("block") > F.col("other")).alias("second"),
                        (F.col("block") == F.col("other")).alias("alone"),
                        F.when(F.col("blocks") == 1, shared).otherwise(F.col("cell")).alias("group"))

    def compare(table: pa.Table) -> pa.Table:
        cell, second, member, copies, alone = (table[c].to_numpy() for c in ("cell", "second", "member", "copies", "alone"))
        order = np.lexsort((member, second, cell))
        cell, second, member, copies = cell[order], second[order], member[order], copies[order]
        column = table["vector"].combine_chunks()
        starts, values = column.offsets.to_numpy(), column.values.to_numpy()
        found = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]]
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        for lo, hi in zip(first.tolist(), [*first[1:].tolist(), len(cell)], strict=True):
            at = order[lo:hi]
            width = int(starts[at[0] + 1] - starts[at[0]])
            vectors = values[starts[at][:, None] + np.arange(width)]
            split = int((~second[lo:hi]).sum())
            if not alone[at[0]] and split in (0, hi - lo):
                continue  # one of the two blocks is empty
            count, joins = _compare(vectors, copies[lo:hi], 0 if alone[at[0]] else split, least)
            own, a, b = member[lo:hi], [i for i, _ in joins], [j for _, j in joins]
            for column_, part in zip(found, ((own, own[a]), (np.full(hi - lo, -1), own[b]), (count, np.zeros(len(a), np.int64)),
                                             (np.zeros(hi - lo, bool), np.ones(len(a), bool))), strict=True):
                column_ += part
        src, dst, links, joins_ = (np.concatenate(x) for x in found)
        return pa.table({"src": src, "dst": dst, "links": links, "joins": joins_})

    met = sent.groupBy("group").applyInArrow(thrifty_group(compare), "src long, dst long, links long, joins boolean").checkpoint()
    counts = met.where("NOT joins").groupBy(F.col("src").alias("member")).agg(F.sum("links").alias("links"))
    components = grouped_links(met.where("joins")).withColumnRenamed("uid", "member")
    table = sets.select("hash", "check", "member", "copies").join(counts, "member", "left").join(components, "member", "left").select(
        "hash", "check", "copies", F.coalesce("component", "member").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = looked_up(hashed.select("member", "hash", "check"), table, ["hash", "check"], "copies")
    component = F.coalesce("component", "member")
    return found.select(F.col("member").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("member") == component, F.lit(True)).alias("kept"))
