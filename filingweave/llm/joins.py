"""Joins of whole documents with smaller tables, safe where one key bears a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingweave.sources.store import ensure_checkpoint_dir

#: Rows of a few short columns that any executor can hold.
BROADCAST_ROWS = 200_000
#: A key is common if it bears at least this part of all rows; so at most 1,000 keys are.
COMMON_SHARE = 0.001


def sized(side: DataFrame) -> DataFrame:
    """``side``, written once and counted: marked for broadcast if it is small, to be shuffled otherwise."""
    ensure_checkpoint_dir(side.sparkSession)
    written = side.checkpoint()
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as keep it apart from the columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``rejected``; rows without a key stay."""
    name = unused(docs, "gone")
    gone = rejected.select(F.col(key).alias(name)).distinct()
    return docs.join(sized(gone), F.col(key) == F.col(name), "left_anti")


def looked_up(rows: DataFrame, table: DataFrame, by: list[str], bears: str) -> DataFrame:
    """``rows`` with the columns of ``table``, null where it has none.

    ``table`` has one row for each value of ``by``, and in ``bears`` the number of
    ``rows`` that bear it. The few common values are broadcast, so that only rows with
    the others are shuffled and no value fills a task.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    written = table.checkpoint()
    total = written.agg(F.sum(bears).alias("total")).first()["total"] or 0
    is_common = F.col(bears) >= total * COMMON_SHARE
    common = F.broadcast(written.where(is_common).drop(bears))
    others = rows.join(common.select(*by), by, "left_anti").join(written.where(~is_common).drop(bears), by, "left")
    return rows.join(common, by).unionByName(others)
