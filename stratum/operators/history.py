"""Version-history operators: newest row per key and rebuilt validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.keys import assign_surrogate_key


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (for example newest date first).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key holding a large share of the rows is reduced to one row
    per input partition before it reaches a single task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def derive_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    tiebreak: Sequence[str],
    out: str,
) -> DataFrame:
    """End of a version = next version's start minus one day; the last stays open (NULL).

    Versions of a key are ordered by ``start`` (NULLs first), then ``tiebreak``.
    Instead of a window partitioned by key (which sends every version of a key
    to one task), all rows get dense positions in the global order
    ``keys, start, tiebreak`` and each row is joined to the row at the next
    position, which is its successor when it carries the same key.  The join key
    is the unique position, so a key with a large share of the rows is spread
    evenly.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    order += [F.col(start).asc_nulls_first()] + [F.col(t).asc_nulls_first() for t in tiebreak]
    pos = "__pos"
    numbered = assign_surrogate_key(df, pos, order)
    successor = numbered.select(
        (F.col(pos) - 1).alias("__succ_pos"),
        F.col(start).alias("__succ_start"),
        *[F.col(k).alias(f"__succ_{k}") for k in keys],
    )
    joined = numbered.join(successor, F.col(pos) == F.col("__succ_pos"), "left")
    same_key = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__succ_{k}"))
        same_key = eq if same_key is None else same_key & eq
    end = F.when(same_key, F.date_sub(F.col("__succ_start"), 1))
    return joined.select(*[F.col(c) for c in df.columns], end.alias(out))


def compare_end_dates(df: DataFrame, stored: str, derived: str, out: str) -> DataFrame:
    """True/false when both ends exist and agree/differ, NULL when either is missing."""
    return df.withColumn(out, F.col(stored) == F.col(derived))
