"""Byte-level BPE encoding through one global shuffle of distinct words, and decoding.

A word is what lies between spaces, with the space before it: the split pattern
never joins two such words, so a text's ids are the ids of its words in their order.
Texts are gathered into blocks of a few megabytes. Each block sends every distinct
word once, to the task that owns the word; that task encodes it once however many
blocks ask, and the ids come back to the block, where each word's positions put
them in place. Words travel in compressed groups, so the positions of frequent words
are never shuffled, and no word, however frequent, makes a hot key.

The order in which a block lists its words is that of their first occurrence, so
only the ids need to come back. A checksum guards against input that changed between
its two readings; such words are encoded where they are.

A null text is an empty one and has no ids. Repeated rows each get their result; an
empty table gives an empty one.
"""

from __future__ import annotations

import base64
import functools
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 16_000_000
#: Words that an encoding task remembers; beyond them it starts anew.
REMEMBERED = 300_000

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_TEXTS = -1
_OPTIONS = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=7))
_PACKED = T.StructType([T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()),
                        T.StructField("check", T.LongType()), T.StructField("payload", T.BinaryType())])


def words_of(text: str) -> list[str]:
    """The words of a text; joined, they are the text."""
    if "\0" in text or _SPACE_BEFORE_SPACE.search(text):
        return re.split(r"(?= \S)", text)
    return text.replace(" ", "\0 ").split("\0")


def _ranks(rank_file: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


@functools.lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(rank_file), special_tokens={})


@functools.lru_cache(maxsize=1)
def _token_bytes(rank_file: str) -> list[bytes]:
    ranks = _ranks(rank_file)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _joined(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _dump(**columns: pa.Array) -> bytes:
    """Columns as one compressed Arrow stream."""
    batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_OPTIONS) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _load(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def _dump_ids(words: list[bytes]) -> bytes:
    """The ids of each word, in as few bytes as the largest id allows."""
    ids = np.frombuffer(b"".join(words), "<u4")
    counts = np.fromiter(map(len, words), np.uint32, len(words)) // 4
    small = np.uint16 if len(ids) and ids.max() < 1 << 16 else np.uint32
    return _dump(counts=pa.array([counts.tobytes()]), ids=pa.array([ids.astype(small).tobytes()]),
                 wide=pa.array([small is np.uint32]))


def _load_ids(payload: bytes) -> list[bytes]:
    counts, ids, wide = (column[0].as_py() for column in _load(payload).columns)
    ids = np.frombuffer(ids, np.uint32 if wide else np.uint16).astype("<u4").tobytes()
    ends = (4 * np.frombuffer(counts, np.uint32).cumsum()).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _by_part(texts: Iterable[str], parts: int) -> list[list[str]]:
    """The distinct words, in order of first occurrence, by the part that owns them."""
    out: list[list[str]] = [[] for _ in range(parts)]
    seen: dict[str, None] = {}
    for text in texts:
        seen.update(dict.fromkeys(words_of(text)))
    for word in seen:
        out[zlib.crc32(word.encode()) % parts].append(word)
    return out


def _check(words: list[str]) -> int:
    return zlib.crc32("\n".join(words).encode())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    number, held, size = TaskContext.get().partitionId() << 24, [], 0
    for batch in batches:
        for at in range(0, len(batch), 100):
            held.append(batch.slice(at, 100))
            size += held[-1].column("text").nbytes
            if size >= BLOCK_CHARS:
                yield number, pa.Table.from_batches(held)
                number, held, size = number + 1, [], 0
    if held:
        yield number, pa.Table.from_batches(held)


def _row(block: int, part: int, check: int, payload: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([part], pa.int32()),
                                       pa.array([check], pa.int64()), pa.array([payload], pa.binary())], names=_PACKED.names)


def encode(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """``key, ids``: each text's ids as little-endian unsigned 32-bit integers.

    ``with_decoded`` adds ``decoded``, the bytes that the ids stand for, as
    :func:`decoded` would, without another pass through Python.

    ``rank_path``: a file of base64 tokens and their ranks, read here and sent to
    the tasks. Words are dealt to as many parts as ``spark.sql.shuffle.partitions``
    names, at least 64.
    """
    rank_file = Path(rank_path).read_text(encoding="ascii")
    parts = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    given = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in _blocks(batches):
            table = table.combine_chunks()
            yield _row(block, _TEXTS, 0, _dump(key=table["key"].combine_chunks(), text=table["text"].combine_chunks()))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in _blocks(batches):
            for part, own in enumerate(_by_part(table["text"].to_pylist(), parts)):
                if own:
                    yield _row(block, part, _check(own), _dump(word=pa.array(own, pa.string())))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(rank_file), {}
        for batch in batches:
            for block, part, check, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = _load(payload)["word"].to_pylist()
                if len(known) > REMEMBERED:
                    known.clear()
                for word in own:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), "<u4").tobytes()
                yield _row(block, part, check, _dump_ids([known[w] for w in own]))

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           *[T.StructField("decoded", T.BinaryType())] * with_decoded])

    def placed(group: pa.Table) -> pa.Table:
        """One block: its texts, and the ids of its words from every part."""
        rows = {part: (check, payload) for part, check, payload in zip(
            *(group[c].to_pylist() for c in ("part", "check", "payload")), strict=True)}
        block = _load(rows.pop(_TEXTS)[1])
        lines, known = block["text"].to_pylist(), {}
        for part, own in enumerate(_by_part(lines, parts)):
            check, payload = rows.pop(part, (None, b""))
            if own and check == _check(own):
                known.update(zip(own, _load_ids(payload), strict=True))
            else:
                known.update((w, np.array(_encoding(rank_file).encode_ordinary(w), "<u4").tobytes()) for w in own)
        ids = [b"".join(map(known.__getitem__, words_of(line))) for line in lines]
        columns = [block["key"], pa.array(ids, pa.binary())]
        if with_decoded:
            columns.append(pa.array((_joined(x, _token_bytes(rank_file)) for x in ids), pa.binary()))
        return pa.table(columns, names=schema.names)

    answers = given.mapInArrow(words, _PACKED).repartition(parts, "part").mapInArrow(encoded, _PACKED)
    return given.mapInArrow(texts, _PACKED).unionByName(answers).groupBy("block").applyInArrow(placed, schema)


def decoded(ids: Column, rank_path: str) -> Column:
    """The bytes behind ids as :func:`encode` returns them, joined from the table of token bytes. Null stays null."""
    rank_file = Path(rank_path).read_text(encoding="ascii")

    @F.arrow_udf(T.BinaryType())
    def join(column: pa.Array) -> pa.Array:
        table = _token_bytes(rank_file)
        return pa.array((None if x is None else _joined(x, table) for x in (v.as_py() for v in column)), pa.binary())

    return join(ids)
