"""Relational database tables as sources and sinks, through Spark's JDBC data source.

Connection settings (URL, user, password, driver) are always arguments.
Writes go through many connections in parallel (one per partition) with
batched inserts; scans can be split into parallel range queries on a
numeric column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH = 5000
DEFAULT_FETCH = 1000


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetchsize: int = DEFAULT_FETCH) -> DataFrame:
    """Scan ``table``; with a partition column, as ``num_partitions`` parallel range queries.

    The bounds only decide how the range is cut: rows outside them are read
    by the first and last partitions, none are dropped.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned scan needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               keep_definition: bool = True, batchsize: int = DEFAULT_BATCH) -> None:
    """Replace the contents of ``table`` with ``df``.

    With ``keep_definition`` an existing table is emptied (``TRUNCATE``) and
    appended to, so its DDL, keys and grants stay; a missing table is
    created. Without it the table is dropped and created again from the
    DataFrame's schema.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", str(batchsize)).option("truncate", str(keep_definition).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
