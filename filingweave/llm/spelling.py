"""Spelling variants of a corpus's words, grouped under the form that is used most.

Two words are near when one inserted, deleted or replaced code point turns one into
the other. They are found with a trie of letter counts (a "frequency trie"): letters
fall into 16 groups, and the path of a word is how many letters of each group it has,
one group after the other. One edit adds a letter to at most one group and takes one
from at most one, so a depth-first search follows every path within a surplus and a
deficit of one each. The words in the leaves that it reaches are compared in full.

The trie is spread over tasks by its first levels, as many as keep each part small. A
word visits the parts next to its own, always the higher one of two, so each pair
meets once. Only counts and the best near word leave a task, never the pairs.

Words are compared exactly; a null text has none, and an empty table gives an empty
result. A word may be as long as its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.llm.workers import thrifty, thrifty_group
from filingweave.sources.store import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
GROUPS = 16
#: Words in one task's part of the trie, in a leaf, and search states that are followed at once.
PART_WORDS, LEAF_WORDS, STATES = 20_000, 12, 100_000
#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 200_000
#: Longer words are compared one by one.
_WIDE = 32


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS, shortest: int = 7) -> DataFrame:
    """``word, n``: how often each run of ``letters`` occurs, with A-Z in lower case; ``shortest``: its least code points."""
    run = re.compile(f"[{letters}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column("text"):
                # Bytes in lower case: only A-Z change.
                seen.update(run.findall((value.as_py() or "").encode().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(thrifty(count), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def paths(words: list[str]) -> np.ndarray:
    """Each word's letter counts by group, four bits each, the first group uppermost. Counts stop at 15."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4") % GROUPS
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * GROUPS + letters, minlength=len(words) * GROUPS)
    out = np.zeros(len(words), np.uint64)
    for group in np.minimum(counts, 15).astype(np.uint64).reshape(-1, GROUPS).T:
        out = out << np.uint64(4) | group
    return out


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the length of the common start
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[low + (len(a) >= len(b)):] == b[low + (len(b) >= len(a)):]


class Trie:
    """Words by their letter counts. A node is a range of the words in the order of their paths."""

    def __init__(self, words: list[str]):
        path = paths(words)
        self.order = np.argsort(path, kind="stable")
        path = path[self.order]
        self.levels = [(np.zeros(1, np.uint64), np.array([0, len(words)]))]
        for level in range(1, GROUPS + 1):
            prefix, first = np.unique(path >> np.uint64(64 - 4 * level), return_index=True)
            self.levels.append((prefix, np.r_[first, len(words)]))

    def reached(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(row of asked, word)`` pairs in all leaves within a surplus and a deficit of one, for paths ``asked``."""
        every = np.arange(len(asked))
        stack = [(0, every, np.zeros_like(every), np.ones(len(asked), np.int8), np.ones(len(asked), np.int8))]
        while stack:
            level, row, node, more, less = stack.pop()
            if len(row) > STATES:
                half = len(row) // 2
                stack += [(level, *(x[part] for x in (row, node, more, less))) for part in (slice(half), slice(half, None))]
                continue
            prefix, _ = self.levels[level]
            below, first = self.levels[level + 1]
            own = (asked[row] >> np.uint64(60 - 4 * level) & np.uint64(15)).astype(np.int64)
            found = []
            for change in (0, 1, -1):
                may = (own + change >= 0) & (own + change <= 15) & (more >= change) & (less >= -change)
                child = prefix[node[may]] << np.uint64(4) | (own[may] + change).astype(np.uint64)
                at = np.minimum(np.searchsorted(below, child), len(below) - 1)
                there = below[at] == child
                found.append((row[may][there], at[there], more[may][there] - (change > 0), less[may][there] - (change < 0)))
            row, node, more, less = (np.concatenate(x) for x in zip(*found, strict=True))
            size = first[node + 1] - first[node]
            leaf = (size <= LEAF_WORDS) | (level + 1 == GROUPS)
            if not leaf.all():
                stack.append((level + 1, *(x[~leaf] for x in (row, node, more, less))))
            ends = size[leaf].cumsum()
            for at in range(0, len(ends), STATES // LEAF_WORDS):
                some = slice(at, at + STATES // LEAF_WORDS)
                sizes = size[leaf][some]
                place = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
                yield np.repeat(row[leaf][some], sizes), self.order[np.repeat(first[node[leaf][some]], sizes) + place]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' lengths, and their first 32 code points from the left and from the right."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sides = []
    for step in (1, -1):
        cut = "".join(w[::step][:_WIDE].ljust(_WIDE, "\0") for w in words)
        sides.append(np.frombuffer(cut.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, _WIDE))
    return lengths, *sides


def near_pairs(asked: list[str], known: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and of ``known`` whose words are one edit apart."""
    if not asked or not known:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    own, theirs, out = _letters(asked), _letters(known), []
    for a, b in Trie(known).reached(paths(asked)):
        close = np.abs(own[0][a] - theirs[0][b]) <= 1
        a, b = a[close], b[close]
        shorter, longer = np.minimum(own[0][a], theirs[0][b]), np.maximum(own[0][a], theirs[0][b])
        same = np.zeros(len(a), np.int64)  # code points in common at the start and at the end
        for x, y in zip(own[1:], theirs[1:], strict=True):
            apart = x[a] != y[b]
            same += np.minimum(np.where(apart.any(axis=1), apart.argmax(axis=1), _WIDE), shorter)
        near = (same >= longer - 1) & (same < 2 * longer)
        for k in np.flatnonzero(longer > _WIDE):
            near[k] = one_edit(asked[a[k]], known[b[k]])
        out.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else near_pairs([], [])


def _best(words: list[str], n: np.ndarray, own: np.ndarray) -> pa.Table:
    """For each word of a part that has near words there: how many, and the most frequent one. ``own``: words of the part itself."""
    visits = np.flatnonzero(~own)
    held = np.flatnonzero(own)
    known = [words[k] for k in held]
    a, b = near_pairs(words, known)
    b = held[b]
    visiting = ~own[a]  # the part's own words find each other both ways
    src, dst = np.r_[a, b[visiting]], np.r_[b, a[visiting]]
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[dst], -n[dst], src))
    src, dst = src[order], dst[order]
    first = np.flatnonzero(np.r_[True, src[1:] != src[:-1]][:len(src)])
    return pa.table({"word": pa.array([words[k] for k in src[first]], pa.string()), "n_near": np.diff(np.r_[first, len(src)]),
                     "near_n": n[dst[first]], "near": pa.array([words[k] for k in dst[first]], pa.string())})


def _visited(depth: int) -> np.ndarray:
    """The steps to the parts that a word visits: a surplus, or a surplus before a deficit."""
    steps = [np.zeros(depth, np.int64)]
    for i in range(depth):
        for j in range(i, depth):
            steps.append(np.eye(depth, dtype=np.int64)[i] - (np.eye(depth, dtype=np.int64)[j] if j > i else 0))
    return np.array(steps).reshape(len(steps), depth)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for the ``words`` (``word, n``, no word twice) that have near ones.

    ``near`` is the near word of the largest ``n``; ties go to the first in code-point order.
    """
    ensure_checkpoint_dir(words.sparkSession)

    def pathed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = paths(batch.column("word").to_pylist()) if len(batch) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path.view(np.int64))], names=["word", "n", "path"])

    known = words.select("word", "n").mapInArrow(pathed, "word string, n long, path long").checkpoint()

    def part(depth: int):
        return F.shiftrightunsigned("path", 64 - 4 * depth) if depth else F.lit(0).cast("long")

    depth = 0
    while depth < GROUPS and (known.groupBy(part(depth).alias("part")).count().agg(F.max("count")).first()[0] or 0) > PART_WORDS:
        depth += 1
    steps = _visited(depth)

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 10_000):
                batch = whole.slice(at, 10_000)
                path = batch.column("path").to_numpy().view(np.uint64)
                digits = np.stack([(path >> np.uint64(60 - 4 * k) & np.uint64(15)).astype(np.int64) for k in range(depth)], axis=1) \
                    if depth else np.zeros((len(path), 0), np.int64)
                for k, step in enumerate(steps):
                    to = digits + step
                    rows = np.flatnonzero(((to >= 0) & (to <= 15)).all(axis=1))
                    cell = np.zeros(len(rows), np.uint64)
                    for digit in to[rows].T:
                        cell = cell << np.uint64(4) | digit.astype(np.uint64)
                    some = batch.select(["word", "n"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*some.columns, pa.array(cell.view(np.int64)), pa.array(np.full(len(rows), k == 0))],
                                                     names=["word", "n", "part", "own"])

    met = known.mapInArrow(thrifty(visiting), "word string, n long, part long, own boolean")
    found = met.groupBy("part").applyInArrow(
        thrifty_group(lambda rows: _best(rows["word"].to_pylist(), rows["n"].to_numpy(), rows["own"].to_numpy())),
        "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words`` (``word, n``, no word twice).

    ``form``: the most frequent near word, if it occurs ``times`` as often (at least twice) or more; else null.
    ``root``: where the forms lead, from a word to its form, to that one's form and so on.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    common = F.col("near_n") >= times * F.col("n")
    rows = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n")).checkpoint()
    # Each round doubles the steps that a root stands for. Frequencies grow with every step, so rounds are few.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = roots.checkpoint()
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(beyond, "root", "left_semi").isEmpty():
            break
        roots = roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
