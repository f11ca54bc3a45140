"""Iterative graph algorithms as rounds of DataFrame joins and aggregations.

Every round is a join on a node key plus an aggregation with map-side
combine. A hub (one holder or customer group touching a tenth of all edges)
is a hot join key on the edge side only: the other side holds one row per
node, so adaptive execution splits the hot partition instead of replicating
anything large, and the aggregations reduce per map partition before the
shuffle. State between rounds is checkpointed to the shared checkpoint
folder, which cuts the lineage: a lost executor costs one round, not the
whole loop. Only scalars (counts, sums) reach the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.sources.store import ensure_checkpoint_dir

#: Links of a graph that one task solves by itself.
TASK_LINKS = 500_000


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a < b``; self-loops dropped."""
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of ``u`` to the least node around ``u``."""
    d = _both_ways(pairs)
    least = d.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = d.filter(F.col("v") > F.col("u")).join(least, "u").select(
        F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the least of them."""
    d = _both_ways(pairs).filter(F.col("v") < F.col("u"))
    least = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(least, "u").select(F.col("v").alias("x"), "m").unionByName(
        least.select(F.col("u").alias("x"), "m"))
    out = linked.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.xxhash64("a", "b") % (1 << 40)), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Undirected connected components: ``uid, component`` (the least uid of the component).

    ``vertices`` has ``uid``; ``edges`` has ``src`` and ``dst``. Alternates
    large-star and small-star rounds (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) until the edge set stops changing; the
    edge set then forms one star per component around its least node, and
    the number of rounds grows with the logarithm of the component size,
    not with its diameter.
    """
    pairs = _cut(_undirected(edges))
    previous = _fingerprint(pairs)
    for _ in range(max_rounds):
        pairs = _cut(_small_star(_large_star(pairs)))
        current = _fingerprint(pairs)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: each pair links a node (b) to its component's least node (a).
    roots = pairs.groupBy(F.col("b").alias("uid")).agg(F.min("a").alias("component"))
    out = vertices.select("uid").distinct().join(roots, "uid", "left")
    return out.select("uid", F.coalesce("component", "uid").alias("component"))


def bfs_hops(edges: DataFrame, start: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest directed hops from any ``start`` uid to every reachable node: ``uid, hops``.

    Level-synchronous breadth-first search: each round joins the newest
    frontier with the edges on ``src`` and keeps destinations not reached
    before (an anti-join), so every edge is followed once.
    """
    links = _cut(edges.select("src", "dst").distinct())
    reached = _cut(start.select("uid").distinct().select("uid", F.lit(0).alias("hops")))
    frontier = reached
    level = 0
    while max_hops is None or level < max_hops:
        level += 1
        step = frontier.select(F.col("uid").alias("src")).join(links, "src").select(
            F.col("dst").alias("uid")).distinct()
        fresh = _cut(step.join(reached, "uid", "left_anti").select("uid", F.lit(level).alias("hops")))
        if fresh.isEmpty():
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    return reached


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float | None = None,
             max_iter: int = 1000) -> DataFrame:
    """PageRank over the distinct directed pairs of ``edges``: ``uid, rank``.

    Nodes are the endpoints. Teleport is uniform, the rank of nodes without
    out-links is spread uniformly, and ranks sum to 1. Iterates until the L1
    change falls below ``tol``. The default bounds the
    remaining error of every rank below 1e-4 of its value: the L1 error is
    at most ``tol * damping / (1 - damping)`` and no rank is below
    ``(1 - damping) / n``, so ``tol = 0.75e-4 * (1 - damping) ** 2 / (damping * n)``
    (about ``2e-6 / n`` for damping 0.85) keeps a margin under that bound.

    Rank that is spread uniformly only scales all ranks. So every node starts
    with 1, each iteration passes on only what nodes gained in the last one,
    and the sums of all gains are scaled to 1 in the end. A node gains in an
    iteration only if a walk of that many links leads to it, so the nodes that
    gain become fewer and never come back: links that leave others are
    dropped, and an iteration costs what is left (trade networks consist
    mostly of companies that nobody supplies, which send their rank once).

    Links are deliberately not kept partitioned by source: a hub source (a
    customer group behind a tenth or more of all links) would then sit in one
    task. Shuffling them lets adaptive execution split the hub's partition;
    the gains they meet hold one row per node.
    """
    pairs = _cut(edges.select("src", "dst").distinct())
    nodes = _cut(pairs.select(F.col("src").alias("uid")).unionByName(
        pairs.select(F.col("dst").alias("uid"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("uid", F.lit(0.0).alias("rank"))
    tol = 0.75e-4 * (1.0 - damping) ** 2 / (damping * n) if tol is None else tol
    degree = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = pairs.join(degree, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("weight"))
    gained, total = nodes.limit(0).withColumn("gain", F.lit(0.0)), float(n)
    sent, gaining = links, float("inf")
    for number in range(1, max_iter + 1):
        gains = _cut(sent.groupBy(F.col("dst").alias("uid")).agg(F.sum("weight").alias("gain")))
        stats = gains.agg(F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain")).first()
        gained, total = gained.unionByName(gains), total + stats["gain"]
        if stats["gain"] / total < tol:
            break
        if number % 20 == 0:
            gained = _cut(gained.groupBy("uid").agg(F.sum("gain").alias("gain")))
        if stats["nodes"] < 0.9 * gaining:
            links = _cut(links.join(gains.select(F.col("uid").alias("src")), "src", "left_semi"))
            gaining = stats["nodes"]
        sent = links.join(gains.withColumnRenamed("uid", "src"), "src").select(
            "dst", (F.col("weight") * F.col("gain")).alias("weight"))
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return nodes.withColumn("gain", F.lit(1.0)).unionByName(gained).groupBy("uid").agg(
        (F.sum("gain") / F.lit(total)).alias("rank"))


def follow_parents(parents: DataFrame, max_steps: int = 10_000) -> DataFrame:
    """Walk each node's single parent pointer upwards without revisiting a node.

    ``parents`` has one row per child: ``child, parent, parent_label`` (a
    parent may itself be a child). From every child, step to its parent
    while the current node has one and the parent is not already on the
    walk. Returns ``uid, last, last_label, depth`` for every walk of at
    least one step.

    Walks advance in rounds, one join per round, carrying their visited
    nodes; a walk leaves the loop as soon as it ends, so each round touches
    only walks still running.
    """
    p = _cut(parents.select("child", "parent", "parent_label"))
    # A node that is its own parent cannot take a first step, so it has no walk.
    active = p.filter(F.col("child") != F.col("parent")).select(
        F.col("child").alias("uid"), F.col("parent").alias("at"), F.col("parent_label").alias("at_label"),
        F.lit(1).alias("depth"), F.array("child", "parent").alias("seen"))
    done: list[DataFrame] = []
    for _ in range(max_steps):
        step = _cut(active.join(p.withColumnRenamed("child", "at"), "at", "left"))
        ends = F.col("parent").isNull() | F.array_contains("seen", F.col("parent"))
        done.append(step.filter(ends).select("uid", F.col("at").alias("last"),
                                             F.col("at_label").alias("last_label"), "depth"))
        active = step.filter(~ends).select(
            "uid", F.col("parent").alias("at"), F.col("parent_label").alias("at_label"),
            (F.col("depth") + 1).alias("depth"), F.array_append("seen", F.col("parent")).alias("seen"))
        if active.isEmpty():
            break
    else:
        raise RuntimeError(f"parent walks did not end in {max_steps} steps")
    return functools.reduce(DataFrame.unionByName, done)


def _chains(lone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``lone`` nodes (``uid, before, after``: their only neighbours) to the ends of their chains.

    Returns ``uid, before, after`` with both ends, and ``uid, component`` for nodes whose
    chain has no end because it is a ring. Each round doubles the steps taken.
    """
    walk, most = _cut(lone.withColumn("least", F.col("uid"))), lone.count()
    steps = 1
    while steps < 2 * most:
        ahead = walk.select(F.col("uid").alias("after"), F.col("after").alias("next"), F.col("least").alias("its_least"))
        back = walk.select(F.col("uid").alias("before"), F.col("before").alias("previous"))
        walk = _cut(walk.join(ahead, "after", "left").join(back, "before", "left").select(
            "uid", F.coalesce("previous", "before").alias("before"), F.coalesce("next", "after").alias("after"),
            F.least("least", "its_least").alias("least")))
        steps *= 2
        inside = walk.join(lone.select(F.col("uid").alias("after")), "after", "left_semi")
        if inside.isEmpty():
            return walk.drop("least"), inside.select("uid", F.col("least").alias("component"))
    rings = walk.join(lone.select(F.col("uid").alias("after")), "after", "left_semi")
    ends = walk.join(rings.select("uid"), "uid", "left_anti")
    return ends.drop("least"), rings.select("uid", F.col("least").alias("component"))


def _spread(links: DataFrame, start: DataFrame, same: DataFrame | None = None, max_rounds: int = 10_000) -> DataFrame:
    """The least ``label`` that reaches each node along ``links``: ``uid, label``.

    ``start`` has a label per node. With ``same`` (``uid, color``), labels stay within a color.
    """
    if same is not None:
        links = links.join(same.withColumnRenamed("uid", "src"), "src").join(
            same.select(F.col("uid").alias("dst"), F.col("color").alias("to_color")), "dst").filter("color = to_color").select("src", "dst")
        links = _cut(links)
    state = fresh = _cut(start.select("uid", "label"))
    for _ in range(max_rounds):
        sent = fresh.select(F.col("uid").alias("src"), "label").join(links, "src").groupBy(F.col("dst").alias("uid")).agg(
            F.min("label").alias("new"))
        joined = _cut(state.join(sent, "uid", "left").select("uid", F.least("label", "new").alias("label"), (
            F.col("new").isNotNull() & (F.col("label").isNull() | (F.col("new") < F.col("label")))).alias("changed")))
        state, fresh = joined.drop("changed"), joined.filter("changed").drop("changed")
        if fresh.isEmpty():
            return state
    raise RuntimeError(f"labels did not settle in {max_rounds} rounds")


def _components_here(links: list[tuple[str, str]]) -> dict[str, str]:
    """Each node's strongly connected component as its least node; two depth-first walks, without recursion."""
    ahead: dict[str, list[str]] = {}
    back: dict[str, list[str]] = {}
    for src, dst in links:
        ahead.setdefault(src, []).append(dst)
        ahead.setdefault(dst, [])
        back.setdefault(dst, []).append(src)
    done, seen = [], set()
    for node in ahead:
        stack = [] if node in seen else [(node, iter(ahead[node]))]
        seen.add(node)
        while stack:
            at, rest = stack[-1]
            new = next((n for n in rest if n not in seen), None)
            if new is None:
                done.append(stack.pop()[0])
            else:
                seen.add(new)
                stack.append((new, iter(ahead[new])))
    component: dict[str, str] = {}
    for node in reversed(done):
        if node not in component:
            group, todo = {node}, [node]
            while todo:
                new = {n for n in back.get(todo.pop(), ()) if n not in component and n not in group}
                group |= new
                todo += new
            component |= dict.fromkeys(group, min(group))
    return component


def _within_a_task(links: DataFrame) -> DataFrame:
    """``uid, component`` for so few ``links`` that one task holds them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [p for batch in batches for p in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        found = _components_here(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.string())],
                                         names=["uid", "component"])

    return links.select("src", "dst").coalesce(1).mapInArrow(find, "uid string, component string")


def _contracted(links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fewer links between the same components, the chains that were taken out, and components found on the way."""
    into = links.groupBy(F.col("dst").alias("uid")).agg(F.count(F.lit(1)).alias("ins"), F.min("src").alias("before"))
    out = links.groupBy(F.col("src").alias("uid")).agg(F.count(F.lit(1)).alias("outs"), F.min("dst").alias("after"))
    inner = _cut(into.join(out, "uid"))  # nodes with links both ways
    lone = inner.filter("ins = 1 AND outs = 1").select("uid", "before", "after")
    chains, rings = _chains(lone)
    chains = _cut(chains)
    crossed = inner.filter("ins > 1 OR outs > 1").select("uid")
    direct = links.join(crossed.withColumnRenamed("uid", "src"), "src", "left_semi").join(
        crossed.withColumnRenamed("uid", "dst"), "dst", "left_semi")
    through = chains.select(F.col("before").alias("src"), F.col("after").alias("dst")).filter("src != dst")
    return _cut(direct.select("src", "dst").unionByName(through).distinct()), chains, rings


def strong_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components with two or more nodes: ``uid, component`` (the least uid of each).

    ``edges`` has ``src`` and ``dst``. Up to :data:`TASK_LINKS` links are solved by one task. A
    larger graph shrinks first: nodes that nothing reaches, or that reach nothing, go, and a
    chain of nodes with one neighbour on either side becomes a link between its ends, so neither
    a very long ring nor a long tail costs a round per node. Where nothing shrinks any more,
    nodes take the least uid that reaches them as their color, and within a color the nodes that
    reach that uid are its component. In the end, chains join the component of both their ends.
    """
    links = whole = _cut(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    contracted, found, count = [], [], links.count()
    while count > TASK_LINKS:
        links, chains, rings = _contracted(links)
        contracted.append(chains)
        found.append(rings)
        before, count = count, links.count()
        if TASK_LINKS < count == before:
            nodes = _cut(links.select(F.col("src").alias("uid")).union(links.select("dst")).distinct())
            colors = _spread(links, nodes.withColumn("label", F.col("uid"))).withColumnRenamed("label", "color")
            roots = colors.withColumn("label", F.when(F.col("uid") == F.col("color"), F.col("uid")))
            reached = _spread(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots, colors).filter(
                "label IS NOT NULL").select("uid", F.col("label").alias("component"))
            found.append(reached)
            links = _cut(links.join(reached.select(F.col("uid").alias("src")), "src", "left_anti").join(
                reached.select(F.col("uid").alias("dst")), "dst", "left_anti"))
            count = links.count()
    found.append(_within_a_task(links))
    labels = functools.reduce(DataFrame.unionByName, found)
    if contracted:
        every = whole.select(F.col("src").alias("uid")).union(whole.select("dst")).distinct()
        labels = every.join(labels, "uid", "left").select("uid", F.coalesce("component", "uid").alias("component"))
    labels = _cut(labels)
    for chains in reversed(contracted):
        ends = chains.join(labels.select(F.col("uid").alias("before"), F.col("component").alias("first")), "before").join(
            labels.select(F.col("uid").alias("after"), F.col("component").alias("last")), "after").filter("first = last")
        labels = _cut(labels.join(ends.select("uid", "first"), "uid", "left").select("uid", F.coalesce("first", "component").alias("component")))
    groups = labels.groupBy("component").agg(F.min("uid").alias("least"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return labels.join(groups, "component").select("uid", F.col("least").alias("component"))


def cascade(links: DataFrame, start: DataFrame, least: float, max_rounds: int = 10_000) -> DataFrame:
    """Spread failures from ``start`` (``uid``) until no more nodes fail: ``uid, round, lost``.

    ``links`` has ``src, dst, kind, weight``: what ``dst`` loses, by kind, once ``src`` fails. A
    node fails in the round after its losses of one kind reach ``least``; sums are rounded to 6
    decimals. ``lost`` maps kinds to the losses after the last round. Each link is followed once.
    """
    links, fresh = _cut(links.select("src", "dst", "kind", "weight")), _cut(start.select("uid").distinct().withColumn("round", F.lit(0)))
    failed, losses = fresh, None
    for number in range(1, max_rounds):
        new = fresh.select(F.col("uid").alias("src")).join(links, "src").select(F.col("dst").alias("uid"), "kind", "weight")
        losses = _cut((new if losses is None else losses.unionByName(new)).groupBy("uid", "kind").agg(F.sum("weight").alias("weight")))
        fresh = _cut(losses.filter(F.round("weight", 6) >= F.lit(least)).select("uid").distinct().join(
            failed.select("uid"), "uid", "left_anti").withColumn("round", F.lit(number)))
        if fresh.isEmpty():
            lost = losses.groupBy("uid").agg(F.map_from_entries(F.collect_list(F.struct("kind", F.round("weight", 6)))).alias("lost"))
            return failed.join(lost, "uid", "left").select("uid", "round", "lost")
        failed = failed.unionByName(fresh)
        if number % 20 == 0:
            failed = _cut(failed)
    raise RuntimeError(f"failures still spread after {max_rounds} rounds")


def absorbed_shares(holdings: DataFrame, tolerance: float = 1e-6, max_rounds: int = 60, least: float = 1e-9) -> DataFrame:
    """What each final owner has in each node, over all chains of ``holdings``: ``src, dst, weight``.

    ``holdings`` has one row per ``src, dst`` with the fraction (``weight``) of ``dst`` that
    ``src`` holds; a node's fractions sum to 1 at most. Final owners are held by nobody. A share
    is the sum, over all chains from owner to node, of the product of their fractions.

    In a large network nearly every node holds a trace of every other. Parts below ``least`` are
    therefore not followed any further, but added up per node as its unnamed rest. Should that rest
    matter anywhere, all is worked out again with smaller parts followed, in the end with every one.
    No share is off by more than ``tolerance``.
    """
    links = _cut(holdings.select("src", "dst", F.lit(False).alias("unnamed"), "weight"))
    while (shares := _shares_above(links, least, tolerance / 2, max_rounds)) is None:
        least = least / 1000 if least > 1e-15 else 0.0
    return shares


def _shares_above(links: DataFrame, least: float, tolerance: float, max_rounds: int) -> DataFrame | None:
    """The shares of ``absorbed_shares``, or None if parts below ``least`` add up to more than ``tolerance`` in a node.

    Each round doubles the length of the chains that count, so a ring that holds nearly all of
    itself takes tens of rounds and not thousands. What longer chains could still add to a
    node is at most what its holders of the last length hold; the rounds end once that is
    ``tolerance`` or less everywhere. Rings that no owner reaches would never get there: once no
    further node is reached, they go.
    """
    held = links.select(F.col("dst").alias("src")).distinct()
    owned, inner = links.join(held, "src", "left_anti"), links.join(held, "src", "left_semi")
    reached, settled = 0, False
    for _ in range(max_rounds):
        known = owned.select(F.col("dst").alias("src")).distinct()
        before, reached = reached, known.count()
        if reached == before and not settled:
            inner, settled = _cut(inner.join(known, "src", "left_semi")), True
        if settled:
            open_parts = inner.unionByName(owned.filter("unnamed")).groupBy("unnamed", "dst").agg(F.sum("weight").alias("part"))
            most = {r["unnamed"]: r["part"] for r in open_parts.groupBy("unnamed").agg(F.max("part").alias("part")).collect()}
            if least and most.get(True, 0.0) > tolerance:
                return None
            if most.get(False, 0.0) <= tolerance:
                return owned.filter("NOT unnamed").select("src", "dst", "weight")
        ahead = inner.select(F.col("src").alias("via"), "dst", F.col("weight").alias("part"))

        def through(nearer: DataFrame) -> DataFrame:
            return nearer.withColumnRenamed("dst", "via").join(ahead, "via").select(
                "src", "dst", "unnamed", (F.col("weight") * F.col("part")).alias("weight"))

        def summed(chains: DataFrame) -> DataFrame:
            # Dealt by node once, which serves both sums.
            sums = chains.repartition("dst").groupBy("src", "dst", "unnamed").agg(F.sum("weight").alias("weight"))
            named = ~F.col("unnamed") & (F.col("weight") >= F.lit(least))
            return _cut(sums.select(F.when(named, F.col("src")).alias("src"), "dst", (~named).alias("unnamed"), "weight").groupBy(
                "src", "dst", "unnamed").agg(F.sum("weight").alias("weight")))

        farther = summed(through(inner))
        owned = summed(owned.unionByName(through(owned))).unionByName(farther.filter("unnamed"))
        inner = farther.filter("NOT unnamed")
    raise RuntimeError(f"shares did not settle in {max_rounds} rounds")


def reach_estimates(nodes: DataFrame, edges: DataFrame, steps: int, precision: int = 14) -> DataFrame:
    """About how many nodes each of ``nodes`` reaches within ``steps`` links, itself included: ``uid, reached``.

    A node's sketch is the union of its neighbours' sketches of one step less, so the work of a
    step grows with the links and not with the nodes reached. A sketch takes ``2 ** precision``
    bytes at most; the standard error is ``1.04 / 2 ** (precision / 2)`` (0.8 per cent by default).
    """
    own = nodes.select(F.col("uid").alias("src"), F.col("uid").alias("dst"))
    routes = _cut(edges.select("src", "dst").unionByName(own).distinct())
    sketches = (own if steps == 0 else routes).groupBy("src").agg(F.hll_sketch_agg("dst", precision).alias("sketch"))
    for _ in range(steps - 1):
        sketches = routes.join(sketches.withColumnRenamed("src", "dst"), "dst").groupBy("src").agg(
            F.hll_union_agg("sketch").alias("sketch"))
    return sketches.select(F.col("src").alias("uid"), F.hll_sketch_estimate("sketch").alias("reached"))
