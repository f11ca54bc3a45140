"""Near-duplicate documents by a chosen-path set similarity join.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. The search follows Christiani, Pagh and Sivertsen, "Scalable
and Robust Set Similarity Join" (2018):

1. Every distinct shingle set gets a signature of 128 minwise tokens.
2. Sets are branched into the nodes of a few independent trees: each level follows
   two of the tokens, chosen by the node, so similar sets meet in some node of nearly
   every tree. The depth grows with the logarithm of the corpus, the number of trees
   with the recall asked for.
3. Within a node, signatures are compared and sets that may be similar are joined
   into clusters.
4. Within a cluster, links are confirmed on the full sets.

Groups of copies do not multiply work. Equal sets are one member throughout. A node
compares its members with a few leaders, which by the triangle inequality loses no
pair, and a crowded node is dealt to several tasks whose leaders are compared
afterwards. A large cluster is confirmed in blocks that all hold the same pivot
block; members of other blocks are then compared only if they are not joined yet and
share one of their rarest shingles.

Words are runs of characters other than space, tab and line breaks, with A-Z in
lower case. A document with fewer words than a shingle has one shingle, all of them;
one without words, or with a null text, has none and is linked with nothing. Keys are
integers. Rows that repeat a key are one document, and a row without a key is linked
with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.llm.hashing import BASE, mixed, word_hashes, word_places
from filingweave.llm.workers import thrifty, thrifty_group
from filingweave.operators.algorithms import connected_components
from filingweave.sources.store import ensure_checkpoint_dir

TOKENS = 128
#: Members of a node, and of a cluster, that one group compares.
NODE_ROWS, CLUSTER_ROWS = 2_000, 600
#: Links that one task joins in memory.
TASK_LINKS = 500_000
#: Rows of many small nodes, or clusters, that are handed to Python at once.
GROUP_ROWS = 10_000

_FACTORS = (mixed(np.arange(1001, 1001 + TOKENS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes."""
    words = word_hashes(*word_places(text))
    width = min(shingle, len(words))
    if not width:
        return words
    joined = words[:len(words) - width + 1].copy()
    for k in range(1, width):
        joined = mixed(joined + np.uint64(k)) + words[k:len(words) - width + 1 + k]
    return np.unique(mixed(joined + np.uint64(width)))


def _signature(shingles: np.ndarray) -> bytes:
    """16 bits of the least element under each of 128 hash orders: first all upper bytes, then all lower ones."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, np.multiply.outer(_FACTORS, short[at:at + 2048]).min(axis=1), out=least)
    return (least >> np.uint32(8)).astype(np.uint8).tobytes() + least.astype(np.uint8).tobytes()


def _tokens(signatures: list[bytes]) -> np.ndarray:
    halves = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, 2, TOKENS).astype(np.uint16)
    return halves[:, 0] << np.uint16(8) | halves[:, 1]


def _paths(signatures: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The nodes that each set reaches: two chosen tokens at every level of every tree."""
    nodes = np.tile(mixed(np.arange(1, trees + 1, dtype=np.uint64)), (len(signatures), 1))
    for _ in range(depth):
        first = nodes % np.uint64(TOKENS)
        second = (first + np.uint64(1) + (nodes >> np.uint64(8)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
        children = []
        for chosen in (first, second):
            token = np.take_along_axis(signatures, chosen.astype(np.int64), axis=1).astype(np.uint64)
            children.append(mixed(nodes ^ (chosen << np.uint64(16)) ^ token ^ np.uint64(BASE)))
        nodes = np.concatenate(children, axis=1)
    return nodes


def trees_for(similarity: float, recall: float, depth: int) -> int:
    """How many trees bring pairs at ``similarity`` together with probability ``recall``."""
    missed = 0.0
    for _ in range(depth):
        missed = (1 - similarity + similarity * missed) ** 2
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed))) if missed else 1


def _near(signatures: np.ndarray, least: int, most: int) -> tuple[list[int], list[int], list[int]]:
    """Leaders and links among signatures: whatever differs in ``most - least`` tokens or fewer ends up connected."""
    left, group, leaders, a, b = np.arange(len(signatures)), np.arange(len(signatures)), [], [], []
    while len(left):
        leader = int(left[0])
        apart = (signatures[left] != signatures[leader]).sum(axis=1)
        near = left[apart <= most]
        # One link to each group that is not joined yet.
        groups, first = np.unique(group[near], return_index=True)
        new = near[first[groups != group[leader]]]
        leaders.append(leader)
        a += [leader] * len(new)
        b += new.tolist()
        if len(new):
            group[np.isin(group, groups)] = group[leader]
        left = left[apart > least]
    return leaders, a, b


_LINKS = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
                       T.StructField("node", T.LongType())])


def _compared(rows: DataFrame, groups: int, least: int, most: int) -> DataFrame:
    """``src, dst`` of near members of a node, and ``src, node`` of the leaders of a dealt-out node."""

    def compare(table: pa.Table) -> pa.Table:
        node, deal, member = (table[c].to_numpy() for c in ("node", "deal", "member"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        order = np.lexsort((member, deal, node))
        node, deal, member, signatures = node[order], deal[order], member[order], signatures[order]
        first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (deal[1:] != deal[:-1])])
        last = np.r_[first[1:], len(node)]
        pairs = first[(last - first == 2) & (deal[first] < 0)]
        pairs = pairs[(signatures[pairs] != signatures[pairs + 1]).sum(axis=1) <= most]
        src, dst, of = [member[pairs]], [member[pairs + 1]], [np.full(len(pairs), -1)]
        for lo, hi in zip(first.tolist(), last.tolist(), strict=True):
            if hi - lo > 2 or deal[lo] >= 0:
                leaders, a, b = _near(signatures[lo:hi], least, most)
                own = member[lo:hi]
                src.append(own[a]), dst.append(own[b]), of.append(np.full(len(a), -1))
                if deal[lo] >= 0:
                    src.append(own[leaders]), dst.append(own[leaders]), of.append(np.full(len(leaders), node[lo]))
        src, dst, of = (np.concatenate(x).astype(np.int64) for x in (src, dst, of))
        return pa.table({"src": src, "dst": dst, "node": pa.array(of, mask=(of == -1))})

    return rows.withColumn("group", F.pmod(F.xxhash64("node", "deal"), F.lit(groups))).groupBy("group").applyInArrow(
        thrifty_group(compare), _LINKS)


def _components(linked: np.ndarray) -> np.ndarray:
    """The least member that each one reaches, from a symmetric matrix."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        new = np.minimum(new, label)[np.minimum(new, label)]
        if (new == label).all():
            return label
        label = new


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``percent`` per cent or more, as a matrix."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner, (value, counts) = np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets), None)
    _, column, counts = np.unique(value, return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = max(64, 2_000_000 // len(sets))
    for lo in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (lo, lo + width))
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], column[a:b] - lo] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


_FOUND = T.StructType([T.StructField("cluster", T.LongType()), T.StructField("member", T.LongType()),
                       T.StructField("component", T.LongType())])


def _confirmed(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``cluster, member, component``: members of a task's cell joined by links on their full sets."""

    def confirm(table: pa.Table) -> pa.Table:
        cell, cluster, member = (table[c].to_numpy() for c in ("cell", "cluster", "member"))
        order = np.lexsort((member, cell, cluster))
        cell, cluster, member = cell[order], cluster[order], member[order]
        texts, component = table["text"], member.copy()
        first = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (cluster[1:] != cluster[:-1])]).tolist()
        for lo, hi in zip(first, [*first[1:], len(member)], strict=True):
            sets = [shingle_set(texts[int(k)].as_py(), shingle) for k in order[lo:hi]]
            if hi - lo == 2:
                common = len(np.intersect1d(*sets, assume_unique=True))
                if 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common):
                    component[hi - 1] = component[lo]
            elif hi - lo > 2:
                component[lo:hi] = member[lo:hi][_components(linked_sets(sets, percent))]
        return pa.table({"cluster": cluster, "member": member, "component": component})

    return rows.groupBy("group").applyInArrow(thrifty_group(confirm), _FOUND)


def grouped_links(edges: DataFrame) -> DataFrame:
    """``uid, component``: the least node that each node of ``edges`` (``src, dst``) reaches.

    Each task first joins up to :data:`TASK_LINKS` links by itself. Only where they
    need several tasks do rounds of distributed joins connect what the tasks found.
    """
    written = edges.select("src", "dst").checkpoint()
    tasks = max(1, -(-written.count() // TASK_LINKS))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for batch in batches:
            for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist(), strict=True):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
        yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(x) for x in parent], pa.int64())],
                                         names=["uid", "component"])

    joined = written.coalesce(tasks).mapInArrow(thrifty(join), "uid long, component long")
    if tasks == 1:
        return joined
    joined = joined.checkpoint()
    return connected_components(joined, joined.select(F.col("component").alias("src"), F.col("uid").alias("dst")))


def _joined(found: DataFrame) -> DataFrame:
    """``uid, component`` from members whose components were found in several cells."""
    return grouped_links(found.select(F.col("component").alias("src"), F.col("member").alias("dst")))


_MET = T.StructType([*_FOUND, T.StructField("block", T.IntegerType()), T.StructField("prefix", T.ArrayType(T.LongType()))])


def _prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as any set that is similar enough must share one of.

    All sets have to use the same ``common`` shingles (sorted) and ``counts`` for their order.
    """
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    order = np.lexsort((shingles, np.where(common[at] == shingles, counts[at], 0)))
    return shingles[order[:len(shingles) + 1 + -percent * len(shingles) // 100]]


def _met_pivots(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """What :func:`_confirmed` finds in cells of a block and the pivot block, with each member's ``block`` and ``prefix``."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("member")
        member, block = table["member"].to_numpy(), table["block"].to_numpy()
        sets = [shingle_set(t.as_py(), shingle) for t in table["text"]]
        component = member[_components(linked_sets(sets, percent))]
        common, counts = np.unique(np.concatenate([np.zeros(1, np.uint64), *(sets[k] for k in np.flatnonzero(block == 0))]), return_counts=True)
        found = [_prefix(s, common, counts, percent).view(np.int64) if b else np.empty(0, np.int64) for s, b in zip(sets, block, strict=True)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.table({"cluster": table["cluster"], "member": member, "component": component, "block": block,
                         "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))})

    return rows.groupBy("cluster", "with").applyInArrow(thrifty_group(confirm), _MET)


def _large_clusters(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``uid, component`` for clusters of ``members`` (``cluster, size, member, text``) too large for one cell.

    Every block of a cluster meets itself and the pivot block, number 0. That joins the
    copies of a text. Members of other blocks meet only where they share one of their
    rarest shingles and are not joined yet, so pages that share no more than a template don't.
    """
    blocks = F.ceil(F.col("size") / (CLUSTER_ROWS // 2)).cast("int")
    dealt = members.select("cluster", "member", "text", blocks.alias("blocks"),
                           F.pmod(F.xxhash64("member"), blocks).cast("int").alias("block"))
    cells = F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = _met_pivots(dealt.select("cluster", "member", "text", "block", F.explode(cells).alias("with")), shingle, percent).checkpoint()
    joined = _joined(first).checkpoint()
    tokens = first.where("block > 0").select("cluster", "member", "block", F.explode("prefix").alias("token")).join(
        joined.withColumnRenamed("uid", "member"), "member")
    spots = tokens.groupBy("cluster", "token", F.col("block").alias("with")).agg(F.min("component").alias("least"), F.max("component").alias("most"))
    contested = spots.groupBy("cluster", "token").agg(F.min("least").alias("low"), F.max("most").alias("high"), F.count("*").alias("spots")).where(
        "low != high AND spots > 1").select("cluster", "token").checkpoint()
    if contested.isEmpty():
        return joined
    apart = (F.col("with") != F.col("block")) & ((F.col("least") != F.col("component")) | (F.col("most") != F.col("component")))
    meets = tokens.join(contested, ["cluster", "token"]).join(spots.join(contested, ["cluster", "token"]), ["cluster", "token"]).where(
        apart).select("cluster", "member", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")).distinct()
    cell = F.xxhash64("low", "high")
    met = meets.join(dealt.select("member", "text"), "member").withColumn("cell", cell).withColumn("group", F.xxhash64("cluster", "cell"))
    return _joined(first.select("cluster", "member", "component").unionByName(_confirmed(met, shingle, percent)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
                    recall: float = 0.9999) -> DataFrame:
    """``key, n_shingles, component_id, kept``: each document's set size and the least key it is linked to.

    ``recall``: the share of pairs exactly at the threshold that must meet; closer
    ones meet more surely. ``kept`` marks one document of each component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    given = docs.select(F.col(key).cast("long").alias("member"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("member", T.LongType()), T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("signature", T.BinaryType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(t.as_py(), shingle) for t in batch.column("text"))
            rows = [(len(s), hashlib.md5(s.tobytes()).digest(), _signature(s)) if len(s) else (0, None, None) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("member"), *(
                pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.binary())))],
                names=schema.names)

    signed = given.mapInArrow(thrifty(sign), schema).withColumn(
        "digest", F.when(F.col("member").isNotNull(), F.col("digest"))).checkpoint()
    sets = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("member").alias("member"), F.min("signature").alias("signature")).checkpoint()
    total = sets.count()
    depth = max(3, math.ceil(math.log(total + 1, 100)))
    trees = trees_for(percent / 100, recall, depth)

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = _paths(_tokens(batch.column("signature").to_pylist()), trees, depth).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("member").to_numpy(), paths.shape[1])), pa.array(paths.ravel())],
                names=["member", "node"])

    reached = sets.select("member", "signature").mapInArrow(thrifty(branch), "member long, node long")
    crowds = reached.groupBy("node").count().where("count > 1")
    deals = F.ceil(F.col("count") / NODE_ROWS)
    met = reached.join(crowds, "node").select("member", "node", F.when(
        F.col("count") > NODE_ROWS, F.pmod(F.xxhash64("member"), deals)).otherwise(F.lit(-1)).alias("deal"))
    # One byte of a token tells nearly all unequal ones apart, and never equal ones.
    signatures = sets.select("member", F.substring("signature", 1, TOKENS).alias("signature"))
    # Similar sets differ in few tokens: the mean and five deviations.
    apart = math.ceil(TOKENS * (1 - percent / 100) + 5 * math.sqrt(TOKENS * percent / 100 * (1 - percent / 100)))
    groups = max(1, total * trees * 2 ** depth // (4 * GROUP_ROWS))
    links = _compared(met.join(signatures, "member"), groups, apart // 2, apart // 2 + apart).checkpoint()
    leaders = links.where("node IS NOT NULL").select(F.col("src").alias("member"), "node", F.lit(-1).alias("deal"))
    across = _compared(leaders.join(signatures, "member"), groups, apart // 2, 2 * (apart // 2) + apart)
    edges = links.where("node IS NULL").unionByName(across).select("src", "dst").distinct()

    clusters = grouped_links(edges).select(
        F.col("uid").alias("member"), F.col("component").alias("cluster")).checkpoint()
    sized = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster")
    # Texts are shuffled once; only those of clustered documents are kept for both kinds of clusters.
    members = given.join(sized, "member").dropDuplicates(["member"]).checkpoint()
    cells = max(1, total // 1_000)
    small = _confirmed(members.where(F.col("size") <= CLUSTER_ROWS).select(
        "cluster", F.lit(0).alias("cell"), "member", "text", F.pmod(F.xxhash64("cluster"), F.lit(cells)).alias("group")),
        shingle, percent).select("member", "component")
    large = members.where(F.col("size") > CLUSTER_ROWS)
    if not large.isEmpty():
        small = small.unionByName(_large_clusters(large, shingle, percent).withColumnRenamed("uid", "member"))

    named = sets.select("digest", "member").join(small, "member", "left").select(
        "digest", F.coalesce("component", "member").alias("component"))
    component = F.coalesce("component", "member")
    return signed.join(named, "digest", "left").select(
        F.col("member").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("member") == component, F.lit(True)).alias("kept"))
