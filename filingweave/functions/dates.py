"""Date columns of the disclosure exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(col: Column | str) -> Column:
    """Turn the number ``yyyyMMdd`` (stored as a double) into a date.

    Null when the value is null, fractional, not eight digits, or not a real
    calendar date (``19990230`` is null). Stays inside codegen: no UDF.
    """
    c = F.col(col) if isinstance(col, str) else col
    whole = (c == F.floor(c)) & (c >= F.lit(10000101.0)) & (c <= F.lit(99991231.0))
    text = c.cast("long").cast("string")
    return F.when(whole, F.try_to_date(text, "yyyyMMdd"))


def is_bad_compact_date(col: Column | str) -> Column:
    """True when a non-null ``yyyyMMdd`` number does not name a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_compact_date(c).isNull()
