"""Delimited node and edge files for a bulk load, whatever columns their headers name."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TEXT = pa.string()
_FIELDS = {"kind": _TEXT, "name": _TEXT, "uid": _TEXT, "startnode": _TEXT, "endnode": _TEXT, "properties": pa.map_(_TEXT, _TEXT)}
_ENDS = ("uid", "startnode", "endnode")


def decoded(content: bytes) -> str:
    """Text in UTF-8 if the bytes are valid as such, in GBK otherwise."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("gbk", "replace")


def read_graph_files(files: DataFrame) -> DataFrame:
    """``kind, name, uid, startnode, endnode, properties`` for each line of tab-separated files in a table (``path, content``).

    The folder that holds a file names the node label or the relation ``<from>_<type>_<to>``.
    Quoted values may hold tabs, line breaks and doubled quotes. Empty values are missing;
    all columns but the ids go into the map ``properties``. A task works through its files
    one by one and hands their lines on in batches.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                name = path.as_py().split("/")[-2]
                kind, rows = "edge" if name.count("_") >= 2 else "node", []
                lines = csv.reader(io.StringIO(decoded(content.as_py()), newline=""), delimiter="\t")
                header = next(lines, [])
                for line in lines:
                    values = {column: value for column, value in zip(header, line, strict=False) if value}
                    if line:
                        rows.append((kind, name, *(values.pop(c, None) for c in _ENDS), list(values.items())))
                    if len(rows) == 5_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _FIELDS.values(), strict=True)], names=list(_FIELDS))
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _FIELDS.values(), strict=True)], names=list(_FIELDS))

    schema = "kind string, name string, uid string, startnode string, endnode string, properties map<string, string>"
    return files.select("path", "content").repartition("path").mapInArrow(parse, schema)
