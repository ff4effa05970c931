"""Text cleaning expressions.

Only the space character (U+0020) counts as padding: tabs, carriage returns
and no-break spaces are data unless a rule removes them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: ColumnLike) -> Column:
    """Strip leading and trailing U+0020 spaces only (Spark's ``trim`` keeps tabs, CR, U+00A0)."""
    return F.trim(as_col(c))


def scrub(c: ColumnLike) -> Column:
    """Remove every CR and LF anywhere in the value, then trim spaces."""
    no_breaks = F.replace(F.replace(as_col(c), F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))
    return space_trim(no_breaks)


def upper_trim(c: ColumnLike) -> Column:
    """Upper-case after trimming spaces (a CR is kept, so 'M\\r' stays unknown)."""
    return F.upper(space_trim(c))


def untrimmed(c: ColumnLike) -> Column:
    """True when the value carries leading or trailing spaces; NULL for NULL."""
    col = as_col(c)
    return col != space_trim(col)


def strip_key_prefix(c: ColumnLike, prefix: str = "NAS") -> Column:
    """Drop one leading ``prefix`` (any letter case) when present."""
    col = as_col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(col, 1, n)) == prefix.upper(), F.substring(col, n + 1, 1 << 30)
    ).otherwise(col)


def strip_key_separators(c: ColumnLike, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep`` from an identifier."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))
