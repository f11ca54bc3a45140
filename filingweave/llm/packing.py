"""Hierarchical packing of tokenised documents into sequences of several lengths.

Documents are routed to the shortest tier (256 to 4096 ids) that holds them;
longer ones first fill whole windows of the longest tier. Each window starts with
a document of its own tier and is then filled from shorter ones, largest fitting
first; only where nothing fits is a document cut. So every sequence is exactly as
long as its tier, but for the last one of a block. Sequences of a tier are grouped
into training steps that have room for the same number of ids. A step goes on from
block to block; only the last step of each tier in a task may have fewer sequences.

Blocks of a few million ids are packed as they stream through a task: no shuffle,
bounded memory, and at most one short sequence a block.

A null text is an empty one; every document ends with ``end_id``, so none is without
ids. Repeated rows are packed each on their own. An empty table gives no pieces.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.llm.word_tokens import WordTokenizer
from filingweave.llm.workers import thrifty

TIERS = (256, 512, 1024, 2048, 4096)
BLOCK_IDS = 4_000_000
STEP_IDS = 64 * TIERS[-1]
_SLICE = 100


class _Pool:
    """Pieces ``(document, start, length)`` waiting for a window, by length."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[tuple[int, int, int]]] = {}
        self._lengths = 0  # bit n is set while there are pieces of length n

    def put(self, piece: tuple[int, int, int]) -> None:
        self._by_length.setdefault(piece[2], []).append(piece)
        self._lengths |= 1 << piece[2]

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` ids."""
        length = (self._lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self._by_length[length].pop()
        if not self._by_length[length]:
            self._lengths ^= 1 << length
        return piece

    def cut(self, length: int) -> tuple[int, int, int] | None:
        """The first ``length`` ids of the shortest piece that is longer; the rest stays."""
        longer = self._lengths >> (length + 1)
        if not longer:
            return None
        document, start, whole = self.take(length + (longer & -longer).bit_length())
        self.put((document, start + length, whole - length))
        return document, start, length


def pack(lengths: list[int]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """``(tier, pieces)`` for each sequence; all but the last are exactly as long as their tier."""
    pool, sequences, top = _Pool(), [], TIERS[-1]
    for document, length in enumerate(lengths):
        whole = length - length % top
        sequences += [(top, [(document, start, top)]) for start in range(0, whole, top)]
        if length > whole:
            pool.put((document, whole, length - whole))
    while first := pool.take(top):
        tier = next(t for t in TIERS if t >= first[2])
        pieces, gap = [first], tier - first[2]
        while gap and (piece := pool.take(gap) or pool.cut(gap)):
            pieces.append(piece)
            gap -= piece[2]
        sequences += [(tier, pieces)] if not gap else _in_tiers(pieces)
    return sequences


def _in_tiers(pieces: list[tuple[int, int, int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The last pieces of a block as full sequences of shorter tiers and one remainder."""
    out, left = [], sum(length for _, _, length in pieces)
    while left:
        size = max((t for t in TIERS if t <= left), default=left)
        own, room = [], size
        while room:
            document, start, length = pieces.pop(0)
            own.append((document, start, min(length, room)))
            if length > room:
                pieces.insert(0, (document, start + room, length - room))
            room -= own[-1][2]
        out.append((max(size, TIERS[0]), own))
        left -= size
    return out


@functools.lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


SCHEMA = [("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
          ("sequence_id", T.LongType()), ("offset", T.LongType()), ("tier", T.IntegerType()), ("step_id", T.LongType())]


def pack_documents(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 2) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence.

    ``key``; ``start`` and ``length`` in the document's ids; ``ids`` as little-endian
    unsigned 32-bit integers; ``doc_tokens``; ``sequence_id`` and ``offset`` there;
    ``tier``, the sequence's intended length; ``step_id``, its training step.
    ``vocabulary_path``: a ``tokenizers`` JSON file, read here and sent to the tasks.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    given = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *(T.StructField(n, t) for n, t in SCHEMA)])

    def packed(keys: list, ids: list[bytes], first: int, step: int, steps: dict[int, list[int]]) -> tuple[pa.RecordBatch, int, int]:
        """``steps``: each tier's open step and the sequences it still takes, carried on to the next block."""
        rows = []
        for number, (tier, pieces) in enumerate(pack([len(x) // 4 for x in ids]), first):
            if tier not in steps or steps[tier][1] == 0:
                steps[tier], step = [step, STEP_IDS // tier], step + 1
            steps[tier][1] -= 1
            offset = 0
            for document, start, length in pieces:
                whole = ids[document]
                rows.append((keys[document], start, length, whole[4 * start:4 * (start + length)], len(whole) // 4,
                             number, offset, tier, steps[tier][0]))
                offset += length
        batch = pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=schema.names)
        return batch, number + 1, step

    kinds = [None, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        number = step = TaskContext.get().partitionId() << 36
        keys, ids, size, steps = [], [], 0, {}
        for batch in batches:
            kinds[0] = batch.schema.field("key").type
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                new = [x + end for x in tokenizer.encode(part.column("text").to_pylist())]
                keys += part.column("key").to_pylist()
                ids += new
                size += sum(map(len, new)) // 4
                if size >= BLOCK_IDS:
                    out, number, step = packed(keys, ids, number, step, steps)
                    keys, ids, size = [], [], 0
                    yield out
        tokenizer.forget()
        if ids:
            yield packed(keys, ids, number, step, steps)[0]

    return given.mapInArrow(thrifty(run), schema)
