"""Counterparty name cleaning as built-in column expressions.

Every step is a plain ``Column`` transform, so the whole cleaning runs inside
whole-stage codegen with no Python on the executors and no shuffle. The steps
are order-sensitive; each is applied to the result of the one before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave.rules import NameRules


def is_missing(c: Column) -> Column:
    """Null or the literal text ``null``."""
    return c.isNull() | (c == F.lit("null"))


def has_letters(c: Column, rules: NameRules) -> Column:
    """Contains an ASCII letter or a CJK ideograph."""
    return c.rlike(rules.letters)


def is_masked_name(c: Column, rules: NameRules) -> Column:
    """An anonymised name such as ``A公司``."""
    return c.rlike(rules.masked)


def is_rank_placeholder(c: Column, rules: NameRules) -> Column:
    """Starts with an "n-th largest" or "top n" placeholder."""
    return c.rlike(rules.rank_placeholder)


def truncate_at(c: Column, markers: tuple[str, ...]) -> Column:
    """Cut the text at the first occurrence of each marker, in turn."""
    for marker in markers:
        c = F.substring_index(c, marker, 1)
    return c


def after_label(c: Column, separators: tuple[str, ...]) -> Column:
    """When a separator occurs, keep the text between its first and second occurrence."""
    for sep in separators:
        c = F.when(c.contains(sep), F.split_part(c, F.lit(sep), F.lit(2))).otherwise(c)
    return c


def remove_tokens(c: Column, tokens: tuple[str, ...]) -> Column:
    """Delete each boilerplate word everywhere, one word after another."""
    for token in tokens:
        c = F.replace(c, F.lit(token), F.lit(""))
    return c


def split_pattern(rules: NameRules) -> str:
    """One regex alternation of all splitters, in their order of precedence."""
    return "|".join(re.escape(s) for s in rules.splitters)


def clean_names(df: DataFrame, col: str, rules: NameRules) -> DataFrame:
    """Apply the cleaning steps to ``col`` and emit one row per surviving entity name.

    The other columns of a row are carried to every name split from it. Each
    stage gets its own projection so the expression tree stays small.
    """
    others = [c for c in df.columns if c != col]
    c = F.col(col)
    df = df.filter(
        ~is_missing(c) & has_letters(c, rules) & ~is_masked_name(c, rules)
        & ~is_rank_placeholder(c, rules)
    )
    df = df.select(*others, truncate_at(c, rules.cut_markers).alias(col))
    df = df.select(*others, after_label(F.col(col), rules.label_separators).alias(col))
    df = df.select(*others, remove_tokens(F.col(col), rules.boilerplate).alias(col))
    # As a filter, this test would be pushed below the steps above and repeat them.
    pieces = F.when(has_letters(F.col(col), rules), F.split(F.col(col), split_pattern(rules), -1))
    df = df.select(*others, F.explode(pieces).alias(col))
    piece = F.col(col)
    if rules.trim_first:
        df = df.select(*others, F.trim(piece, F.lit(" ")).alias(col))
        piece = F.col(col)
    df = df.filter((piece != "") & (piece != "null") & ~piece.isin(list(rules.stoplist)))
    df = df.select(*others, F.trim(F.col(col), F.lit(" ")).alias(col))
    return df.filter(F.col(col) != "")
