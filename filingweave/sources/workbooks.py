"""Workbook exports (``.xlsx``) read in parallel, one task per file.

Spark lists the files and ships their bytes with the ``binaryFile``
source; ``mapInPandas`` decodes each workbook on an executor with the
standard library (``zipfile`` and ``xml.etree``), takes the first sheet's
header row as column names and drops the trailing footer rows. Work is
spread across files; one workbook is decoded by one task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _plain(text: str) -> str:
    """``_x000D_`` and its like stand for characters that XML can't hold."""
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text)


def _text(string: ElementTree.Element | None) -> str:
    """A string's own text or its formatted runs, without phonetic guides."""
    if string is None:
        return ""
    return _plain("".join(t.text or "" for t in [*string.findall("m:t", _NS), *string.findall("m:r/m:t", _NS)]))


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        return _text(cell.find("m:is", _NS))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return _plain(v.text)
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def decode_workbook(data: bytes) -> list[list]:
    """Rows of the first sheet as lists of cell values (text, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append(_text(si))
        sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for i, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            values[_column_index(ref) if ref else i] = _cell_value(cell, shared)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _typed(value, dtype: T.DataType):
    if value is None or (isinstance(value, str) and value == "" and not isinstance(dtype, T.StringType)):
        return None
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    return value


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   headers: Mapping[str, str] | None = None, skip_footer: int = 3,
                   source_column: str = "source_file",
                   file_time_columns: Sequence[str] = ()) -> DataFrame:
    """Read every ``.xlsx`` under ``path`` into ``schema`` plus the workbook's path.

    ``headers`` maps header text to a schema column (default: the header is
    the column name); a schema column whose header is missing is an error.
    The last ``skip_footer`` rows of each workbook are dropped. Each column
    named in ``file_time_columns`` (for instance ``exported_at`` and
    ``received_at`` of the disclosure sheet) gets the workbook file's
    modification time, so the result can go straight to staging.
    """
    mapping = dict(headers) if headers else {f.name: f.name for f in schema.fields}
    out_schema = T.StructType(list(schema.fields) + [T.StructField(source_column, T.StringType())]
                              + [T.StructField("_file_time", T.TimestampType())])
    fields = [(f.name, f.dataType) for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content, mtime in zip(batch["path"], batch["content"],
                                                 batch["modificationTime"]):
                rows = decode_workbook(bytes(content))
                if not rows:
                    continue
                header = rows[0]
                body = rows[1:len(rows) - skip_footer] if skip_footer else rows[1:]
                position = {}
                for i, text in enumerate(header):
                    if text is not None and str(text) in mapping:
                        position[mapping[str(text)]] = i
                missing = [name for name, _ in fields if name not in position]
                if missing:
                    raise ValueError(f"{file_path}: missing columns {missing}")
                records = []
                for r in body:
                    records.append([_typed(r[position[name]] if position[name] < len(r) else None, dtype)
                                    for name, dtype in fields] + [file_path, mtime])
                yield pd.DataFrame(records, columns=[f.name for f in out_schema.fields])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path)
             .select("path", "content", "modificationTime"))
    decoded = files.mapInPandas(decode, out_schema)
    times = [F.col("_file_time").cast("timestamp_ntz").alias(c) for c in file_time_columns]
    return decoded.select(*[f.name for f in schema.fields], source_column, *times)


def _number(value) -> float | None:
    """Numbers may be stored as text; other text is no number."""
    try:
        return None if value is None else float(value)
    except ValueError:
        return None


def decode_files(files: DataFrame, schema: T.StructType, headers: Mapping[str, str]) -> DataFrame:
    """Workbooks held in a table (``path, modified_at, content``): a row per file, and one per sheet row.

    A file's own row has ``row`` 0 and its ``status``: ``loaded``, ``unreadable`` with the
    ``reason``, or ``incomplete`` with the ``missing`` columns. Only loaded files have further
    rows, numbered from the top, with the columns of ``schema``. ``headers`` maps header text
    to those columns; other headers are ignored. Rows leave a task in batches, file by file.
    """
    names = [f.name for f in schema.fields]
    kinds = [(_number, pa.float64()) if isinstance(f.dataType, T.DoubleType) else (lambda v: _typed(v, T.StringType()), pa.string())
             for f in schema.fields]
    own = [("path", pa.string()), ("modified_at", pa.timestamp("us")), ("status", pa.string()), ("reason", pa.string()),
           ("missing", pa.list_(pa.string())), ("row", pa.int64())]

    def batch(told: list[tuple], rows: list[list]) -> pa.RecordBatch:
        columns = [pa.array([t[k] for t in told], kind) for k, (_, kind) in enumerate(own)]
        columns += [pa.array([convert(r[k]) for r in rows], kind) for k, (convert, kind) in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, names=[*(n for n, _ in own), *names])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = [None] * len(names)
        for files_ in batches:
            for path, modified, content in zip(*files_.columns, strict=True):
                path, modified = path.as_py(), modified.as_py()
                try:
                    rows = decode_workbook(content.as_py())
                except Exception as err:  # a damaged file can fail anywhere in its parts
                    yield batch([(path, modified, "unreadable", f"{type(err).__name__}: {err}", [], 0)], [nothing])
                    continue
                place = {headers[str(text)]: k for k, text in enumerate(rows[0] if rows else []) if str(text) in headers}
                missing = sorted(set(names) - set(place))
                yield batch([(path, modified, "incomplete" if missing else "loaded", None, missing, 0)], [nothing])
                for at in range(1, 1 if missing else len(rows), 1_000):
                    some = rows[at:at + 1_000]
                    yield batch([(path, modified, "loaded", None, [], at + k) for k in range(len(some))],
                                [[r[place[n]] if place[n] < len(r) else None for n in names] for r in some])

    out = "path string, modified_at timestamp_ntz, status string, reason string, missing array<string>, row long"
    # Many workbooks may lie in one file of the table.
    return files.select("path", "modified_at", "content").repartition("path").mapInArrow(
        decode, T.StructType([*T.StructType.fromDDL(out), *schema]))
