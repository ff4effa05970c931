"""Differences between two stored versions of a table, without reading what is equal.

A table is stored in parts by a hash of its key, with a digest of every part beside it. Two
versions are compared digest by digest first; only parts whose digests differ are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.storage import Warehouse

PART = "key_part"
#: Parts of a stored table; the more, the less is read after a small change.
PARTS = 64


def store_version(wh: Warehouse, df: DataFrame, layer: str, table: str, key: str, ignored: Sequence[str] = (), parts: int = PARTS) -> int:
    """Store ``df`` as the table's next version and return its number; ``ignored`` columns don't count as changes."""
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    stored = wh.full_refresh(df.withColumn(PART, part).repartition(PART), layer, table, partition_by=[PART])
    compared = [c for c in df.columns if c not in ignored]
    # NULLs hash to their seed, so each column has its own place in the hash.
    places = [x for i, c in enumerate(compared) for x in (F.lit(i), F.col(c))]
    digest = [F.count(F.lit(1)).alias("n"), *(F.bit_xor(F.xxhash64(F.lit(seed), *places)).alias(f"d{seed}") for seed in (1, 2))]
    wh.full_refresh(stored.groupBy(PART).agg(*digest), layer, f"{table}_digests")
    return wh.current_version(layer, table)


def differing_parts(wh: Warehouse, layer: str, table: str, old: int, new: int) -> list[int]:
    """The parts whose rows differ between two versions."""
    a, b = (wh.read(layer, f"{table}_digests", version) for version in (old, new))
    same = a.join(b, [PART, "n", "d1", "d2"], "left_semi").select(PART)
    every = a.select(PART).union(b.select(PART)).distinct()
    return [r[0] for r in every.join(same, PART, "left_anti").collect()]  # at most the number of parts


def version_diff(wh: Warehouse, layer: str, table: str, key: str, old: int, new: int, ignored: Sequence[str] = ()) -> DataFrame:
    """One row per key that only one version has, or whose other columns differ.

    Returns the key, ``change`` ('inserted', 'deleted' or 'changed') and ``changed_columns``,
    their names in table order with commas between, NULL unless changed. Two NULLs are equal.
    ``key`` must be unique in both versions.
    """
    parts = differing_parts(wh, layer, table, old, new)
    a, b = (wh.read(layer, table, version).where(F.col(PART).isin(parts)).withColumn("found", F.lit(True)) for version in (old, new))
    a = a.toDF(*(f"old_{c}" for c in a.columns))
    columns = [c for c in b.columns if c not in (key, PART, "found", *ignored)]
    joined = a.join(b, a[f"old_{key}"].eqNullSafe(b[key]), "full")
    names = F.concat_ws(",", *(F.when(~F.col(f"old_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in columns))
    change = F.when(F.col("old_found").isNull(), "inserted").when(F.col("found").isNull(), "deleted").when(names != "", "changed")
    found = joined.select(F.coalesce(key, f"old_{key}").alias(key), change.alias("change"), F.when(change == "changed", names).alias("changed_columns"))
    return found.where("change IS NOT NULL")
