"""Approximate profiling that stays cheap on full-size tables.

Distinct counts use Spark's HyperLogLog sketch aggregate (``hll_sketch_agg``,
Apache DataSketches), which merges compact, bounded-size sketches instead of
shuffling values and stays in sparse mode for small groups.  Sketches are not
exact at small cardinalities, so values whose estimate is small are then
counted exactly: a second pass restricted to those low-cardinality columns,
whose distinct sets are bounded by the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the sketch's register count: 2^16 registers give a relative
# standard error of about 0.4%.
COLUMN_LG_K = 16
# Estimates at or below this are recounted exactly (well above the 1,000
# distinct values that must be exact, given a 1% standard error).
EXACT_BELOW = 2_000


_SKETCHABLE = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)


def _sketch_input(df: DataFrame, col: str) -> Column:
    """Sketchable form of a column: other types via their (injective) text form."""
    c = F.col(col)
    return c if isinstance(df.schema[col].dataType, _SKETCHABLE) else c.cast("string")


def approx_distinct(df: DataFrame, col: str, lg_k: int) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, col), lg_k))


def approx_column_distinct(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str] | None = None,
    lg_k: int = COLUMN_LG_K,
    exact_below: int = EXACT_BELOW,
) -> DataFrame:
    """``(table_name, column_name, approx_distinct, n_rows)`` per column.

    One scan computes the row count and a sketch per column.  Columns whose
    estimate is at most ``exact_below`` get an exact count of distinct non-NULL
    values from a second scan of just those columns, aggregating bounded sets.
    """
    cols = list(columns or df.columns)
    first = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[approx_distinct(df, c, lg_k).alias(c) for c in cols],
    ).first()
    n_rows = int(first["__n"])
    estimates = {c: float(first[c]) for c in cols}
    small = [c for c in cols if estimates[c] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.size(F.collect_set(F.col(c))).alias(c) for c in small]).first()
        exact = {c: float(row[c]) for c in small}
    values = [(table_name, c, exact.get(c, estimates[c]), n_rows) for c in cols]
    return df.sparkSession.createDataFrame(
        values, "table_name string, column_name string, approx_distinct double, n_rows bigint"
    )


def distinct_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, n_distinct)``: distinct non-NULL ``value`` per group; a NULL group is one of its own.

    The rows are reduced to distinct (group, value) pairs first, map-side before the
    shuffle, so neither a large group nor a frequent value ends up in one task, and
    ``df`` is computed once.
    """
    pairs = df.where(F.col(value).isNotNull()).select(group, value).distinct()
    return pairs.groupBy(group).agg(F.count(F.lit(1)).alias("n_distinct"))
