"""Helpers shared by the tests: DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("disclosure_sheet", "graph_nodes", "graph_edges", "officer_records")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` wrote, once it has run."""
    df.collect()

    def written(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = plan.children()
        return own + sum(written(children.apply(i)) for i in range(children.size()))

    return written(df._jdf.queryExecution().executedPlan())


def canon(rs) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rs]
    return sorted(out, key=repr)


def assert_same(actual, expected, label: str = "") -> None:
    a, e = canon(actual), canon(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n"
            f"only in result: {only_a}\nonly expected: {only_e}"
        )
