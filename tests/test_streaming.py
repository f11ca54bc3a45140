"""Streaming jobs on small arriving files, stopped and restarted part way."""

from __future__ import annotations

import datetime as dt

import pytest

from filingweave import schemas
from filingweave.streaming import edges as edge_streams
from filingweave.streaming import sheet as sheet_streams
from support import rows

T0 = dt.datetime(2020, 5, 21, 13, 0)


def _sheet_row(gpdm, source_file, exported_at, received_at, gsmc, clrq=None):
    row = {f.name: None for f in schemas.SHEET_SCHEMA.fields}
    row.update(gpdm=gpdm, source_file=source_file, exported_at=exported_at,
               received_at=received_at, gsmc=gsmc, clrq=clrq)
    return tuple(row[f.name] for f in schemas.SHEET_SCHEMA.fields)


def _arrive(spark, folder, batch):
    spark.createDataFrame(batch, schemas.SHEET_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_sheet_upsert_and_audit_survive_a_restart(spark, tmp_path):
    # Invented companies: a correction exported later, an exact copy, a footer,
    # and an old row that arrives after a newer export of the same company.
    later = T0 + dt.timedelta(days=200)
    first = [
        _sheet_row("000001.SZ", "exports/a.xlsx", T0, T0 + dt.timedelta(hours=1), "甲公司", 19910403.0),
        _sheet_row("000001.SZ", "exports/a.xlsx", T0, T0 + dt.timedelta(hours=1), "甲公司", 19910403.0),
        _sheet_row("数据来源：示例", "exports/a.xlsx", T0, T0 + dt.timedelta(hours=2), None),
    ]
    second = [
        _sheet_row("000001.SZ", "exports/corrections_0.xlsx", later, later + dt.timedelta(hours=1),
                   "甲股份公司", 19990230.0),
        _sheet_row("000002.SZ", "exports/a.xlsx", T0, T0 + dt.timedelta(days=30), "乙公司"),
    ]
    third = [_sheet_row("000001.SZ", "exports/a.xlsx", T0, later + dt.timedelta(days=1), "甲公司")]
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    audit_out, audit_ckpt = str(tmp_path / "audit"), str(tmp_path / "audit_ckpt")

    def run():
        stream = sheet_streams.read_sheet_stream(spark, source, files_per_batch=1)
        sheet_streams.run_until_caught_up(
            sheet_streams.start_sheet_upsert(stream, out, ckpt)
            + sheet_streams.start_late_row_audit(stream, audit_out, audit_ckpt))

    _arrive(spark, source, first)
    run()
    assert rows(sheet_streams.current_basic_records(spark, out).select("gsmc")) == [("甲公司",)]
    _arrive(spark, source, second)
    _arrive(spark, source, third)
    run()
    records = {r["gpdm"]: (r["gsmc"], r["clrq"]) for r in sheet_streams.current_basic_records(spark, out).collect()}
    assert records == {"000001.SZ": ("甲股份公司", None), "000002.SZ": ("乙公司", None)}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    audit = {r[0]: tuple(r[2:]) for r in rows(sheet_streams.current_audit(spark, audit_out))}
    delay_late = int((later + dt.timedelta(days=1) - T0).total_seconds())
    assert audit == {"exports/a.xlsx": (4, 2, delay_late), "exports/corrections_0.xlsx": (1, 0, 3600)}
    assert spark.read.parquet(f"{audit_out}/late_rows").count() == 2


def test_edge_sightings_count_each_uid_once(spark, tmp_path):
    def edge(uid, start, end, batch, hours=0, reportdate=None):
        loaded = T0 + dt.timedelta(days=30 * batch, hours=hours)
        return (uid, "company_supplierof_company", start, end, reportdate, None, None, None, None,
                None, None, batch, loaded)

    batches = [
        [edge("u1", "a", "b", 1), edge("u1", "a", "b", 1), edge("u2", "a", "c", 1, reportdate="2018")],
        [edge("u3", "a", "b", 2), edge("u4", "d", "b", 2, hours=1)],
        [edge("u4", "d", "b", 2, hours=1), edge("u5", "a", "c", 3, reportdate="2019")],
        [edge("late", "e", "f", 1)],  # first delivered long after newer edges
    ]
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.STORED_EDGES).coalesce(1).write.mode("append").parquet(source)
        stream = edge_streams.read_edge_stream(spark, source, files_per_batch=1)
        sheet_streams.run_until_caught_up(edge_streams.start_edge_sightings(stream, out, ckpt))
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(edge_streams.current_sightings(spark, out))}
    rel = "company_supplierof_company"
    assert got == {(rel, 1): (3, 3), (rel, 2): (2, 1), (rel, 3): (1, 1)}


@pytest.mark.parametrize("job", ["edges", "sheet"])
def test_large_states_are_kept_on_disk(spark, tmp_path, job):
    """Their checkpoints hold no files of the heap's state store, and the session's settings come back."""
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), tmp_path / "ckpt"
    before = {name: spark.conf.get(name, None) for name in sheet_streams.STATE_ON_DISK}
    if job == "edges":
        made_up = ("u", "company_supplierof_company", "a", "b", *[None] * 7, 1, T0)
        spark.createDataFrame([made_up], schemas.STORED_EDGES).write.parquet(source)
        queries = edge_streams.start_edge_sightings(edge_streams.read_edge_stream(spark, source), out, str(ckpt))
    else:
        _arrive(spark, source, [_sheet_row("000001.SZ", "exports/a.xlsx", T0, T0, "甲公司")])
        queries = sheet_streams.start_sheet_upsert(sheet_streams.read_sheet_stream(spark, source), out, str(ckpt))
    sheet_streams.run_until_caught_up(queries)
    assert {name: spark.conf.get(name, None) for name in before} == before
    assert list(ckpt.glob("*/state/**/*.changelog")) and not list(ckpt.glob("*/state/**/*.delta"))


@pytest.mark.parametrize("job", ["edges", "upsert", "audit"])
def test_state_has_a_partition_count_of_its_own(spark, tmp_path, job):
    """A session set for large shuffles does not make every micro-batch save as many pieces of state."""
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        if job == "edges":
            made_up = ("u", "company_supplierof_company", "a", "b", *[None] * 7, 1, T0)
            spark.createDataFrame([made_up], schemas.STORED_EDGES).write.parquet(source)
            queries = edge_streams.start_edge_sightings(edge_streams.read_edge_stream(spark, source), out, ckpt)
        else:
            _arrive(spark, source, [_sheet_row("000001.SZ", "exports/a.xlsx", T0, T0, "甲公司")])
            start = sheet_streams.start_sheet_upsert if job == "upsert" else sheet_streams.start_late_row_audit
            queries = start(sheet_streams.read_sheet_stream(spark, source), out, ckpt)
        sheet_streams.run_until_caught_up(queries)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = {state.numShufflePartitions for q in queries for state in q.lastProgress.stateOperators}
    assert kept == {sheet_streams.STATE_PARTITIONS}
