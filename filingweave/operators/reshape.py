"""Reshaping operators behind the staging tables.

All of them are narrow transformations: projections and generators
(``explode``, ``posexplode``, ``inline``) that run per partition, so none of
them shuffles and they parallelise with the input's partitions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep and rename columns by exact header; a missing header is an error."""
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def split_literal(c: Column, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator; empty pieces, also trailing ones, are kept."""
    return F.split(c, re.escape(sep), limit)


def split_to_rows(
    df: DataFrame, col: str, sep: str, keep: Sequence[str], pos: str | None = None
) -> DataFrame:
    """One row per delimited piece of ``col``, optionally with its position.

    A null cell gives no rows; pieces are not trimmed and empty ones stay.
    """
    pieces = split_literal(F.col(col), sep)
    if pos is None:
        return df.select(*keep, F.explode(pieces).alias(col))
    return df.select(*keep, F.posexplode(pieces).alias(pos, col))


def melt_lists(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], sep: str,
    name_col: str = "variable", value_col: str = "value",
) -> DataFrame:
    """Unpivot list-valued columns and split them, tagging each piece with its column."""
    tagged = F.array(*[
        F.struct(F.lit(c).alias(name_col), split_literal(F.col(c), sep).alias("_pieces"))
        for c in cols
    ])
    long = df.select(*ids, F.inline(tagged))
    return long.select(*ids, name_col, F.explode("_pieces").alias(value_col))


def zip_list_with_columns(
    df: DataFrame, ids: Sequence[str], col: str, sep: str,
    families: Mapping[str, Sequence[str]], pos: str = "pos",
) -> DataFrame:
    """Pair the i-th list item with the i-th column of each numbered family.

    Alignment is by position: a null in a family column is null for that item
    only and never shifts later items; items beyond the family are null.
    """
    arrays = {out: F.array(*[F.col(c) for c in cols]) for out, cols in families.items()}
    exploded = df.select(
        *ids, *[a.alias(f"_{out}") for out, a in arrays.items()],
        F.posexplode(split_literal(F.col(col), sep)).alias(pos, col),
    )
    return exploded.select(
        *ids, F.col(pos).cast("int").alias(pos), col,
        *[F.get(F.col(f"_{out}"), F.col(pos)).alias(out) for out in families],
    )


def unpivot_families(
    df: DataFrame, ids: Sequence[str], slots: Sequence[tuple[dict, dict]], anchor: str,
) -> DataFrame:
    """Emit a row per slot of column families, keeping slots whose anchor is not null.

    ``slots`` lists, per slot, its constant fields (such as year and rank) and
    the columns its measures come from. One ``inline`` over an array of
    structs: no self-join and no shuffle.
    """
    structs = []
    for consts, measures in slots:
        fields = [F.lit(v).alias(k) for k, v in consts.items()]
        fields += [F.col(src).alias(dst) for dst, src in measures.items()]
        structs.append(F.struct(*fields))
    long = df.select(*ids, F.inline(F.array(*structs)))
    return long.filter(F.col(anchor).isNotNull())


def split_hierarchy(c: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first separator into parent and child (null child without one)."""
    parts = split_literal(c, sep, 2)
    return F.get(parts, 0), F.get(parts, 1)


def conform(df: DataFrame, schema: T.StructType, constants: Mapping[str, object] = {}) -> DataFrame:
    """Project onto a schema, filling constants and typed nulls for absent columns."""
    cols = []
    for f in schema.fields:
        if f.name in constants:
            cols.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)
