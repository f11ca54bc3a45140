"""Approximate nearest neighbours on robust-pruned directed graphs, one per shard.

The index follows Subramanya et al., "DiskANN" (2019). Vectors are dealt to shards of
a few thousand by a hash. Within a shard they are inserted in growing batches: a
greedy search proposes neighbours for each new vector, and a relaxed distance rule
keeps the diverse ones. A query runs a beam search in every shard; the best of all
shards are then ranked by exact cosine in double precision.

Vectors of one direction (to nine digits) are one node that knows its smallest keys, as
many as a query can return. So a vector that repeats a million times costs as much as
any other, and ties go to the smaller key.

Vectors that are null, all zero, or hold null or non-finite components take no part.
Only vectors of equal length are compared. An empty table gives an empty index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.llm.joins import sized
from filingweave.sources.store import ensure_checkpoint_dir

SHARD_ROWS, QUERY_ROWS = 4_096, 8_192
DEGREE, BEAM, RELAXED = 32, 64, 1.05
_AT_ONCE = 512


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, asked: np.ndarray, beam: int) -> np.ndarray:
    """For each row of ``asked``: the ``beam`` nearest nodes found, nearest first; -1 where fewer."""
    count, rows = len(asked), np.arange(len(asked))[:, None]
    seen = np.zeros((count, len(vectors)), bool)
    seen[:, [start, -1]] = True
    found = np.full((count, beam), -1)
    found[:, 0] = start
    near = np.full((count, beam), -np.inf, np.float32)
    near[:, 0] = asked @ vectors[start]
    fresh = found >= 0
    while fresh.any():
        # The four nearest nodes that were not expanded yet.
        turn = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
        nodes = np.where(fresh[rows, turn], found[rows, turn], -1)
        fresh[rows, turn] = False
        next_ = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(count, -1)
        next_.sort(axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_ = np.where(seen[rows, next_], -1, next_)
        seen[rows, next_] = True
        reach = np.where(next_ >= 0, np.einsum("qnd,qd->qn", vectors[next_], asked), -np.inf)
        found, near, fresh = (np.concatenate(x, axis=1) for x in (
            (found, next_), (near, reach.astype(np.float32)), (fresh, next_ >= 0)))
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        found, near, fresh = found[rows, best], near[rows, best], fresh[rows, best]
    return found


def _pruned(vectors: np.ndarray, nodes: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Up to :data:`DEGREE` of each node's ``choices``: the nearest, then those not nearer to one that was kept."""
    rows = np.arange(len(nodes))
    own = vectors[choices]
    far = 1 - np.einsum("ncd,nd->nc", own, vectors[nodes])
    between = 1 - np.matmul(own, own.transpose(0, 2, 1))
    open_ = (choices >= 0) & (choices != nodes[:, None])
    kept = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        pick = np.where(open_, far, np.inf).argmin(axis=1)
        some = open_[rows, pick]
        if not some.any():
            break
        kept[some, k] = choices[rows, pick][some]
        # Cosine distance is half the squared Euclidean one, so the factor is squared.
        open_ &= (RELAXED ** 2 * between[rows, pick] > far) & (np.arange(choices.shape[1]) != pick[:, None])
        open_[~some] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """``links`` (a row of nodes for each node, -1 where fewer) and the start node, for ``vectors`` as :func:`_unit` returns them."""
    count = len(vectors) - 1
    links = np.full((count, DEGREE), -1)
    start = int((vectors[:count] @ vectors.mean(axis=0)).argmax())
    order = np.array(list(dict.fromkeys([start, *np.random.RandomState(0).permutation(count).tolist()])))
    done = 1
    while done < len(order):
        new = order[done:done + min(_AT_ONCE, max(32, done))]
        choices = beam_search(vectors, links, start, vectors[new], BEAM)
        mates = np.argsort(-(vectors[new] @ vectors[new].T), axis=1)[:, 1:9]
        links[new] = _pruned(vectors, new, np.concatenate([choices, new[mates]], axis=1))
        # Links back, nearest first; a full node is pruned again.
        target, source = links[new].ravel(), np.repeat(new, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        order_ = np.lexsort((-np.einsum("nd,nd->n", vectors[target], vectors[source]), target))
        target, source = target[order_], source[order_]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
        back = np.full((len(nodes), 2 * DEGREE), -1)
        fits = place < 2 * DEGREE
        back[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(nodes), _AT_ONCE):
            some = nodes[at:at + _AT_ONCE]
            links[some] = _pruned(vectors, some, np.concatenate([links[some], back[at:at + _AT_ONCE]], axis=1))
        done += len(new)
    return links, start


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, with a last row of zeros that node -1 stands for."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    return np.concatenate([unit, np.zeros((1, vectors.shape[1]))]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def takes_part(vector: Column) -> Column:
    """Whether a vector of doubles is finite throughout and not all zero; null for no vector."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, vector`` (doubles) of the rows that take part."""
    vectors = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return vectors.where(takes_part(F.col("vector")))


def build_index(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", nearest: int = 5) -> DataFrame:
    """The index: a row per shard with its vectors, keys and links. ``nearest``: the most that a query will ask for."""
    ensure_checkpoint_dir(rows.sparkSession)
    peak = F.array_max(F.transform("vector", F.abs))
    known = usable(rows, key, vector).withColumn("peak", peak).withColumn(
        "direction", F.transform("vector", lambda x: F.rint(x / F.col("peak") * 1e9) + F.lit(0.0))).withColumn("hash", F.xxhash64("direction"))
    # Ranks are cut off before the shuffle, so a frequent vector sends a few rows from each task.
    first = F.row_number().over(Window.partitionBy("hash", "direction").orderBy("key"))
    distinct = known.withColumn("rank", first).where(F.col("rank") <= nearest + 1).groupBy("hash", "direction").agg(
        F.sort_array(F.collect_list("key")).alias("keys"), F.min_by("vector", "key").alias("vector")).drop("direction").withColumn(
        "size", F.size("vector")).checkpoint()
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("size", T.IntegerType()),
                           T.StructField("vectors", T.BinaryType()), T.StructField("links", T.BinaryType()),
                           T.StructField("start", T.IntegerType()), T.StructField("keys", T.ArrayType(T.ArrayType(T.LongType())))])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("hash")
        vectors = _matrix(table["vector"])
        unit = _unit(vectors)
        links, start = build_graph(unit)
        return pa.table([[table["shard"][0].as_py()], [vectors.shape[1]], [vectors.tobytes()],
                         [links.astype(np.int32).tobytes()], [start], [table["keys"].to_pylist()]],
                        schema=pa.schema([("shard", pa.int32()), ("size", pa.int32()), ("vectors", pa.binary()),
                                          ("links", pa.binary()), ("start", pa.int32()), ("keys", pa.list_(pa.list_(pa.int64())))]))

    return distinct.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).groupBy("shard", "size").applyInArrow(
        build, schema).checkpoint()


def search(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
           nearest: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each usable query its nearest indexed vectors, itself left out."""
    asked = usable(queries, key, vector).withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    places = sized(index.select(F.col("shard").alias("to_shard"), F.col("size").alias("to_size")))
    sent = asked.join(places, F.col("size") == F.col("to_size")).select(
        "to_shard", "to_size", F.col("block").alias("to_block"), "key", "vector")
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.DoubleType())])

    def find(own: pa.Table, table: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(own) and len(table):
            vectors = np.frombuffer(own["vectors"][0].as_py()).reshape(-1, own["size"][0].as_py())
            links = np.frombuffer(own["links"][0].as_py(), np.int32).reshape(len(vectors), -1).astype(np.int64)
            keys, start, unit = own["keys"][0].as_py(), own["start"][0].as_py(), _unit(vectors)
            norms, wanted, ids = np.linalg.norm(vectors, axis=1), _matrix(table["vector"]), table["key"].to_pylist()
            for at in range(0, len(ids), _AT_ONCE):
                part = wanted[at:at + _AT_ONCE]
                found = beam_search(unit, links, start, _unit(part)[:-1], BEAM)
                for query, vector_, nodes in zip(ids[at:at + _AT_ONCE], part, found, strict=True):
                    nodes = nodes[nodes >= 0]
                    scores = (vectors[nodes] @ vector_) / (norms[nodes] * np.linalg.norm(vector_))
                    best = np.argsort(-scores, kind="stable")[:nearest + 1]
                    out += [(query, k, float(s)) for n, s in zip(nodes[best], scores[best], strict=True) for k in keys[n]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else ([], [], []),
                                                       (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=schema.names)

    found = held.groupBy("shard", "size", "block").cogroup(
        sent.groupBy("to_shard", "to_size", "to_block")).applyInArrow(find, schema).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
