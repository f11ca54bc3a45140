"""Scans of the graph build's Parquet inputs, checked against declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingweave import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet and project it onto ``schema``; a missing column is an error.

    Only the file footers are read here; the projection lets Catalyst prune
    unused columns and push filters into the scan.
    """
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path}: missing declared columns {missing}")
    return df.select([
        (F.col(f"`{f.name}`") if found[f.name] == f.dataType
         else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide disclosure sheet, one row per company per workbook."""
    return read_declared(spark, table_path(data_dir, "disclosure_sheet"), schemas.SHEET_SCHEMA)


def read_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node sightings of earlier graph loads."""
    return read_declared(spark, table_path(data_dir, "graph_nodes"), schemas.STORED_NODES)


def read_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of earlier graph loads."""
    return read_declared(spark, table_path(data_dir, "graph_edges"), schemas.STORED_EDGES)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook exports, a row per file with its bytes."""
    return spark.read.parquet(table_path(data_dir, "workbook_files"))


def read_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited node and edge files, a row per file with its bytes."""
    return spark.read.parquet(table_path(data_dir, "graph_files"))


def read_officer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced terms of office."""
    return read_declared(spark, table_path(data_dir, "officer_records"), schemas.OFFICER_RECORDS)
