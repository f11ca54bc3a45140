"""Versioned output folders for jobs that write several tables at once.

A job run writes every table into fresh folders of its own,
``<root>/<table>/run=<run id>``, and only when all of them are written does
it append a commit manifest, ``<root>/commits/run=<run id>``, listing each
table with its row count. Readers take the latest committed run, so:

* a run that stops half-way is never read, and a rerun simply writes a new
  run and replaces the earlier output once it commits;
* nothing is ever overwritten or deleted in place, so no path that came from
  a caller is removed. Old runs stay until the operator's retention policy
  removes them.

Run ids sort by creation time, so "latest" is a plain ``max``. Everything
here is Spark reads and writes; the manifest is a one-row-per-table Parquet
dataset.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
])

SHARED_DIR_SETTING = "spark.checkpoint.dir"


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A ``local`` session without it
    (one machine, where a local folder is seen by every task) gets one fresh
    temporary folder per application.
    """
    path = spark.conf.get(SHARED_DIR_SETTING, None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{SHARED_DIR_SETTING} is not set; jobs that write need a shared folder")
    if sc.applicationId not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[sc.applicationId] = tempfile.mkdtemp(prefix="filingweave-")
    return _LOCAL_FALLBACK[sc.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when it has no folder yet."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across drivers."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class RunStore:
    """Tables of one job family under ``root``, written run by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(self, df: DataFrame, table: str, run_id: str, fmt: str = "parquet",
              partition_by: Iterable[str] = (), **options: str) -> str:
        """Write ``df`` as ``table`` of ``run_id``; the folder must be new."""
        path = self.path(table, run_id)
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(path)
        return path

    def read(self, table: str, run_id: str, fmt: str = "parquet", **options: str) -> DataFrame:
        return self.spark.read.format(fmt).options(**options).load(self.path(table, run_id))

    def commit(self, run_id: str, written: Mapping[str, tuple[int, str]]) -> DataFrame:
        """Append the manifest that makes ``run_id`` current; returns it."""
        rows = [(name, int(count), path) for name, (count, path) in written.items()]
        manifest = self.spark.createDataFrame(rows, MANIFEST).coalesce(1)
        manifest.write.mode("errorifexists").parquet(f"{self.root}/commits/run={run_id}")
        return self.manifest(run_id)

    def manifest(self, run_id: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/commits/run={run_id}")

    def latest_run(self) -> str | None:
        """The newest committed run id, or None when nothing was committed."""
        try:
            commits = self.spark.read.option("basePath", f"{self.root}/commits").parquet(
                f"{self.root}/commits/run=*")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        row = commits.select(F.max(F.col("run").cast("string")).alias("run")).first()
        return None if row is None else row["run"]
