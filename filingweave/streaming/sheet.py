"""Streaming jobs over the disclosure sheet: upsert of the latest basic record,
and an audit of late rows per workbook.

Both keep their running results in Spark's state store (one row per stock
code, or per workbook), so the state is as large as the number of companies
or workbooks, not the number of rows. The records, with their long texts, are
kept on disk and not on the executors' heaps. Progress and state live in a
checkpoint folder; a restarted query resumes from it. Every micro-batch opens
and saves each partition of the state, so the state has a number of partitions
of its own, not that of the session's shuffles.

Every micro-batch appends the keys it changed, tagged with its batch id, to
a change log; nothing is overwritten. After a crash Spark may replay a
batch, which appends the same rows again; readers take the latest batch per
key, so a replay changes nothing. Rows the jobs set aside (footer rows, late
rows) go through Spark's file sink, which writes each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingweave import schemas
from filingweave.functions.dates import parse_compact_date
from filingweave.plans.sheet import is_stock_code

DEFAULT_LATE_AFTER = "7 days"

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}
STATE_PARTITIONS = 12


@contextmanager
def state_kept(spark: SparkSession, partitions: int, on_disk: bool = True) -> Iterator[None]:
    """Streams started in this block keep their state in so many partitions.

    Each is opened and saved in every micro-batch, however few rows it takes: for a large state use about as many
    as the cluster has cores. ``on_disk`` keeps it in RocksDB, in bounded memory, and not on the executors' heaps.
    A stream restarted from a checkpoint stays with the store and the partitions that it began with.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), **(STATE_ON_DISK if on_disk else {})}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_sheet_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Sheet rows arriving as Parquet files in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.SHEET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def latest_of_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value per key from a change log: the row of the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


# Upsert of the latest basic record ---------------------------------------------

def latest_basic_records(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: per ``gpdm``, the row with the latest export, then workbook.

    ``max_by`` over ``(exported_at, source_file)`` is order-insensitive, so a
    row that arrives late never replaces one exported after it, and exact
    copies change nothing.
    """
    order = F.struct("exported_at", "source_file")
    basic = F.struct(*[F.col(c) for c in schemas.BASIC_COLUMNS])
    best = rows.filter(is_stock_code("gpdm")).groupBy("gpdm").agg(
        F.max_by(basic, order).alias("row"), F.max(order).alias("_order"))
    return best.select(
        *[(parse_compact_date(F.col("row.clrq")) if c == "clrq" else F.col(f"row.{c}")).alias(c)
          for c in schemas.BASIC_COLUMNS])


def start_sheet_upsert(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int = STATE_PARTITIONS) -> list[StreamingQuery]:
    """Start the upsert: changed records to ``out/changes``, footer rows to ``out/quarantine``."""
    trigger = trigger or {"availableNow": True}
    footers = rows.filter(~is_stock_code("gpdm"))
    quarantine = (footers.writeStream.format("parquet").option("path", f"{out}/quarantine")
                  .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger)
                  .start())
    with state_kept(rows.sparkSession, state_partitions):
        upsert = (latest_basic_records(rows).writeStream.outputMode("update")
                  .foreachBatch(_append_changes(f"{out}/changes"))
                  .option("checkpointLocation", f"{checkpoint}/records").trigger(**trigger).start())
    return [quarantine, upsert]


def current_basic_records(spark: SparkSession, out: str) -> DataFrame:
    """The maintained table: one row per ``gpdm`` with the nineteen basic columns."""
    changes = spark.read.parquet(f"{out}/changes")
    return latest_of_changes(changes, ["gpdm"]).select(*schemas.BASIC_COLUMNS)


# Late-row audit -------------------------------------------------------------------

def delay_seconds(received: Column, exported: Column) -> Column:
    return F.timestamp_diff("SECOND", exported, received)


def late_rows(rows: DataFrame, late_after: str = DEFAULT_LATE_AFTER) -> DataFrame:
    """Counted (non-footer) rows received more than ``late_after`` after their export."""
    limit = F.col("exported_at") + F.expr(f"INTERVAL {late_after}")
    return rows.filter(is_stock_code("gpdm") & (F.col("received_at") > limit))


def workbook_audit(rows: DataFrame, late_after: str = DEFAULT_LATE_AFTER) -> DataFrame:
    """Streaming aggregation per workbook: rows, late rows and the largest delay."""
    limit = F.col("exported_at") + F.expr(f"INTERVAL {late_after}")
    counted = rows.filter(is_stock_code("gpdm"))
    return counted.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > limit).alias("late"),
        F.max(delay_seconds(F.col("received_at"), F.col("exported_at"))).cast("long")
        .alias("max_delay_seconds"),
    )


def start_late_row_audit(rows: DataFrame, out: str, checkpoint: str,
                         late_after: str = DEFAULT_LATE_AFTER, trigger: dict | None = None,
                         state_partitions: int = STATE_PARTITIONS) -> list[StreamingQuery]:
    """Start the audit: counts to ``out/changes``, late rows in full to ``out/late_rows``."""
    trigger = trigger or {"availableNow": True}
    side = (late_rows(rows, late_after).writeStream.format("parquet")
            .option("path", f"{out}/late_rows").option("checkpointLocation", f"{checkpoint}/late_rows")
            .trigger(**trigger).start())
    with state_kept(rows.sparkSession, state_partitions, on_disk=False):
        audit = (workbook_audit(rows, late_after).writeStream.outputMode("update")
                 .foreachBatch(_append_changes(f"{out}/changes"))
                 .option("checkpointLocation", f"{checkpoint}/audit").trigger(**trigger).start())
    return [side, audit]


def current_audit(spark: SparkSession, out: str) -> DataFrame:
    changes = spark.read.parquet(f"{out}/changes")
    return latest_of_changes(changes, ["source_file"]).select(
        "source_file", "exported_at", "rows", "late", "max_delay_seconds")


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
