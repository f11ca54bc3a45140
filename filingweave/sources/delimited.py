"""Tab-separated datasets with a header, for bulk graph loaders.

Spark's CSV writer quotes every field here, so tabs, quotes, line breaks and
leading or trailing spaces survive. A text null and an empty text would
both become ``""``, so text nulls are written as ``\\N`` (the usual bulk-load
marker) and a real value that starts with a backslash gets one more in front.
Reading reverses both steps, so a write followed by a read with the same
schema gives back exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"
_BS = "\\"

_WRITE_OPTIONS = {
    "sep": "\t", "header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n", "nullValue": "", "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "nullValue": "", "emptyValue": "", "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST",
}


def _encode(c: Column) -> Column:
    return (F.when(c.isNull(), F.lit(NULL_MARK))
            .when(c.startswith(_BS), F.concat(F.lit(_BS), c))
            .otherwise(c))


def _decode(c: Column) -> Column:
    return (F.when(c == F.lit(NULL_MARK), F.lit(None).cast("string"))
            .when(c.startswith(_BS), F.substring(c, 2, 1 << 30))
            .otherwise(F.coalesce(c, F.lit(""))))


def write_tsv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of UTF-8 TSV parts, each with a header row.

    ``single_file`` coalesces to one part for loaders that read one file;
    leave it off for large tables.
    """
    out = df.select([
        (_encode(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ])
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a TSV folder written by ``write_tsv`` (or any headed TSV) with ``schema``."""
    raw = spark.read.schema(schema).options(**{**_READ_OPTIONS, "encoding": encoding}).csv(path)
    return raw.select([
        (_decode(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])
