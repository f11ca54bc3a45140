"""Stable assignment of rows to shards by jump consistent hashing.

Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014):
the shard depends on the key and the number of shards alone, no ring table is
kept, and appending a shard moves rows only into the new one.

Rows are also numbered within their shard. Each input partition counts its own
rows, and the counts of all partitions give the offsets, so a shard or a key
with a large part of all rows is never gathered or sorted in one task.

Rows with equal keys share a shard; null keys count as equal. Repeated rows
each get a number of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave.sources.store import ensure_checkpoint_dir

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key, from 0 to ``shards - 1``."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    leap = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = leap[moving]
        state[moving] = state[moving] * _STEP + np.uint64(1)
        drawn = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        leap[moving] = ((shard[moving] + 1) * (2.0 ** 31 / drawn)).astype(np.int64)
        moving = moving[leap[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (int), ``slot`` (long, gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard that the row would have with one more of them.
    Columns of ``rows`` under these names are replaced. The assignment is written
    to the checkpoint folder once, so that the numbers hold however often it is
    read; pass the columns that are needed, not whole texts.
    """
    kept = rows.drop("shard", "slot", "grown_shard")
    placed = kept.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"),
                         F.xxhash64(*keys).alias("key"), F.spark_partition_id().alias("part"))
    schema = T.StructType([*placed.schema, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType()),
                           T.StructField("grown_shard", T.IntegerType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            key = batch.column("key").to_numpy().view(np.uint64)
            shard = jump_hash(key, shards)
            slot = pd.Series(shard).groupby(shard).cumcount().to_numpy() + seen[shard]
            seen += np.bincount(shard, minlength=shards)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard, pa.int32()), pa.array(slot, pa.int64()),
                 pa.array(jump_hash(key, shards + 1), pa.int32())], names=schema.names)

    ensure_checkpoint_dir(rows.sparkSession)
    local = placed.mapInArrow(number, schema).checkpoint()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return local.join(offsets, ["shard", "part"]).select(
        "row.*", "shard", (F.col("slot") + F.col("before")).alias("slot"), "grown_shard")
