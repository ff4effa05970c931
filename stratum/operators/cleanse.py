"""Projection, filtering and cleansing operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import scrub, space_trim


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename: ``{output_name: source column or expression}``."""
    cols = []
    for name, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        cols.append(c.alias(name))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose business key columns are all present."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions (no end date), dropping history."""
    return df.where(F.col(end_col).isNull())


def lookup_keys(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drill down to the given key values; NULL keys never match."""
    return df.where(F.col(col).isin(list(values)))


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces from ``cols``."""
    return df.withColumns({c: space_trim(c) for c in cols})


def scrub_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove CR and LF anywhere in ``cols``, then strip spaces."""
    return df.withColumns({c: scrub(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column (negative and zero values are kept)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_load_time(df: DataFrame, at, name: str = "dwh_create_date") -> DataFrame:
    """Add the audit column: one value captured once per run by the caller."""
    return df.withColumn(name, F.lit(at).cast("timestamp_ntz"))


def split_composite_key(
    df: DataFrame, col: str, prefix_out: str, rest_out: str, prefix_len: int = 5, rest_from: int = 7
) -> DataFrame:
    """Split a positional key: the first ``prefix_len`` characters with '-' turned to '_',
    and the characters from ``rest_from`` on (empty when the key is shorter).  No trimming."""
    c = F.col(col)
    return df.withColumns(
        {
            prefix_out: F.replace(F.substring(c, 1, prefix_len), F.lit("-"), F.lit("_")),
            rest_out: F.substring(c, rest_from, 1 << 30),
        }
    )


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Datetime columns to dates (the time of day is dropped)."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})
