"""The current sheet: workbook rows reduced to one row per listed company.

Workbooks end with footer notes, repeat some companies as exact copies and
are followed by correction workbooks. The current sheet keeps, per stock
code, the row with the latest export time, ties going to the greatest
workbook name. Exact copies tie on both and are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingweave.functions.dates import is_bad_compact_date
from filingweave.operators.dedupe import dedupe
from filingweave.rules import STOCK_CODE_PATTERN
from filingweave.schemas import RANKS, SHEET_SCHEMA, YEARS


def is_stock_code(c: Column | str = "gpdm") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.rlike(STOCK_CODE_PATTERN)


def current_sheet(sheet: DataFrame) -> DataFrame:
    """Drop footer rows and keep the latest row per ``gpdm``.

    One shuffle on ``gpdm``; every staging table derives from this frame, so
    within one plan Spark reuses that hash partitioning for later joins on
    ``gpdm`` instead of shuffling again.
    """
    rows = sheet.filter(is_stock_code("gpdm"))
    return dedupe(rows, ["gpdm"], [F.col("exported_at").desc(), F.col("source_file").desc()])


def orphan_percent(c_prefix: str, bl_prefix: str) -> Column:
    """Some percent column is filled while its name column is null."""
    conds = [
        F.col(f"{bl_prefix}{y}_{r}").isNotNull() & F.col(f"{c_prefix}{y}_{r}").isNull()
        for y in YEARS for r in RANKS
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Quarantine list: each distinct sheet row that breaks a rule, with its reasons.

    Rows equal in ``gpdm`` and ``source_file`` are exact copies, so distinct
    rows are groups on those two columns (partial aggregation absorbs repeated
    rows before the shuffle). Supersession is a window over ``gpdm`` on the
    already-grouped rows. Footer notes are the same in every workbook, so each
    workbook's notes are windows of their own; else one note would fill a task.
    """
    checks = sheet.select(
        "gpdm", "source_file", "exported_at",
        (F.col("gsmc").isNull() | (F.col("gsmc") == "")).alias("no_name"),
        is_bad_compact_date("clrq").alias("bad_date"),
        (orphan_percent("kh", "khbl") | orphan_percent("gys", "gysbl")).alias("orphan_percent"),
    )
    grouped = checks.groupBy("gpdm", "source_file").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("exported_at").alias("exported_at"),
        F.max("no_name").alias("no_name"),
        F.max("bad_date").alias("bad_date"),
        F.max("orphan_percent").alias("orphan_percent"),
    )
    footer = ~is_stock_code("gpdm")
    latest = F.max(F.struct("exported_at", "source_file")).over(
        Window.partitionBy("gpdm", F.when(footer, F.col("source_file"))))
    superseded = latest > F.struct("exported_at", "source_file")
    reasons = F.when(footer, F.array(F.lit("footer"))).otherwise(F.filter(F.array(
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(superseded, F.lit("superseded")),
        F.when(F.col("no_name"), F.lit("no_name")),
        F.when(F.col("bad_date"), F.lit("bad_date")),
        F.when(F.col("orphan_percent"), F.lit("orphan_percent")),
    ), lambda x: x.isNotNull()))
    out = grouped.select(
        "gpdm", "source_file", "exported_at", F.col("copies").cast("long").alias("copies"),
        reasons.alias("reasons"),
    )
    return out.filter(F.size("reasons") > 0)


def passed_rows(sheet: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The current sheet without the rows that ``quarantine`` (of :func:`validate_sheet`) lists.

    A company's only row that is not superseded is its current one, so the
    stock code alone tells which current rows are quarantined.
    """
    failed = quarantine.filter(~F.array_contains("reasons", "superseded")).select("gpdm")
    return current_sheet(sheet).join(failed, "gpdm", "left_anti")


def sheet_revisions(sheet: DataFrame) -> DataFrame:
    """What each later export changed about a company: one row per changed value.

    A row is compared with the company's row just before it, by export time and workbook.
    Copies within a workbook are neighbours without a difference, so they add nothing.
    """
    compared = [f for f in SHEET_SCHEMA if f.name not in ("gpdm", "source_file", "exported_at", "received_at")]
    order = Window.partitionBy("gpdm").orderBy("exported_at", "source_file")
    rows = sheet.filter(is_stock_code("gpdm")).select(
        "gpdm", "source_file", "exported_at", F.struct(*(f.name for f in compared)).alias("new"))
    pairs = rows.withColumn("old", F.lag("new").over(order)).filter(F.col("old").isNotNull())

    def change(name: str, is_text: bool) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(name).alias("column_name"),
            (old if is_text else no_text).alias("old_text"), (new if is_text else no_text).alias("new_text"),
            (no_number if is_text else old).alias("old_number"), (no_number if is_text else new).alias("new_number")))

    changes = F.array_compact(F.array(*(change(f.name, f.dataType.typeName() == "string") for f in compared)))
    return pairs.select("gpdm", "source_file", "exported_at", F.inline(changes))
