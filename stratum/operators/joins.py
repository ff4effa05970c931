"""Join operators: enrichment, key resolution, semi and anti joins.

Every join is a single-column equi-join in which NULL keys never match.

Large fact tables are joined to dimensions with :func:`left_join_checked`:
the dimension is broadcast only when its row count (known exactly, because
dimensions are materialised) is under a bound; otherwise both sides are
shuffled on ``(key, salt)``.  Keys that hold a large share of the fact rows
(found in one pass with Spark's frequent-items sketch) and NULL keys are spread
over ``salt_buckets`` salts (by default the session's shuffle partition count)
on the fact side, while only the dimension rows of those few hot keys are
replicated, so no single task receives a hot key.  Keys that repeat so often on
the other side are spread there instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows, and in estimated bytes) that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 5_000_000
DEFAULT_BROADCAST_BYTES = 512 * 1024 * 1024
# Assumed width of a text value when estimating the size of a broadcast side.
TEXT_WIDTH = 64
# A key is hot when it may hold as many rows as this many average shuffle tasks.
# The share is kept between two bounds, which also bound the keys brought back.
HOT_TASKS = 4
LEAST_HOT_SHARE = 0.001
MOST_HOT_SHARE = 0.01
# Fewest salts for a hot key; by default a hot key is spread over as many salts
# as the session has shuffle partitions, so its share of the work per task
# shrinks as the cluster's shuffle is sized up for larger data.
MIN_SALT_BUCKETS = 8

_SALT = "__salt"


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory width of one row: 8 bytes per fixed-width field, more for text."""
    width = 8
    for field in df.schema.fields:
        name = field.dataType.typeName()
        width += TEXT_WIDTH if name in ("string", "binary") else 8
    return width


def shuffle_partitions(spark: SparkSession) -> int:
    partitions = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(partitions) if partitions.isdigit() else 200


def hot_share(spark: SparkSession) -> float:
    """Least share of the rows that makes a key hot; it falls as the shuffle gets more partitions."""
    return min(MOST_HOT_SHARE, max(LEAST_HOT_SHARE, HOT_TASKS / shuffle_partitions(spark)))


def find_hot_keys_of(df: DataFrame, keys: Sequence[str], min_share: float | None = None) -> dict[str, list]:
    """Per key column, the values that may hold at least ``min_share`` of the rows (false positives possible).

    Uses ``DataFrame.stat.freqItems``: one pass for all columns, bounded memory, and
    at most about ``1 / min_share`` candidates per column come back to the driver.
    """
    columns = list(dict.fromkeys(keys))
    share = hot_share(df.sparkSession) if min_share is None else min_share
    row = df.select(*columns).stat.freqItems(columns, support=share).first()
    return {c: [k for k in (row[i] or []) if k is not None] if row else [] for i, c in enumerate(columns)}


def find_hot_keys(df: DataFrame, key: str, min_share: float | None = None) -> list:
    """The hot values of one key column; see :func:`find_hot_keys_of`."""
    return find_hot_keys_of(df, [key], min_share)[key]


def repeated_keys(df: DataFrame, key: str, n_rows: int) -> list:
    """The keys that hold so many of ``df``'s rows that one task should not get them; a few hundred at most."""
    least = max(2, hot_share(df.sparkSession) * n_rows)
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return [r["k"] for r in counts.where(F.col("n") >= least).collect()]


def fits_broadcast(df: DataFrame, rows: int, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether a side of ``rows`` rows is within the row and byte bounds of a broadcast."""
    return rows <= broadcast_rows and rows * estimated_row_bytes(df) <= DEFAULT_BROADCAST_BYTES


def left_join_checked(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    right_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int | None = None,
    hot_keys: Sequence | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key [AND condition]``, skew-safe.

    ``right`` must not share column names with ``left``.  Every left row is kept
    once when nothing matches, and is multiplied by its matches otherwise.
    ``right`` is broadcast only when its counted rows are at most
    ``broadcast_rows`` and their estimated size at most 512 MiB.
    """
    on = left[left_key] == right[right_key]
    if condition is not None:
        on = on & condition
    n_right = right.count() if right_rows is None else right_rows
    if fits_broadcast(right, n_right, broadcast_rows):
        return left.join(F.broadcast(right), on, "left")

    hot = list(hot_keys) if hot_keys is not None else find_hot_keys(left, left_key)
    if salt_buckets is None:
        salt_buckets = max(MIN_SALT_BUCKETS, shuffle_partitions(left.sparkSession))
    repeated = repeated_keys(right, right_key, n_right) if condition is None else []
    if repeated:
        in_left, in_right = F.coalesce(F.col(left_key).isin(repeated), F.lit(False)), F.coalesce(F.col(right_key).isin(repeated), F.lit(False))
        others = left_join_checked(
            left.where(~in_left), right.where(~in_right & F.col(right_key).isNotNull()), left_key, right_key,
            right_rows=n_right, broadcast_rows=broadcast_rows, salt_buckets=salt_buckets, hot_keys=hot,
        )
        return others.unionByName(_join_repeated(left.where(in_left), right.where(in_right), left_key, right_key, salt_buckets))
    lk = F.col(left_key)
    spread = lk.isNull() | (lk.isin(hot) if hot else F.lit(False))
    salted_left = left.withColumn(
        _SALT,
        F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    rk = F.col(right_key)
    salts = F.when(
        rk.isin(hot) if hot else F.lit(False), F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn(_SALT + "_r", F.explode(salts))
    on = (salted_left[left_key] == salted_right[right_key]) & (
        salted_left[_SALT] == salted_right[_SALT + "_r"]
    )
    if condition is not None:
        on = on & condition
    return salted_left.join(salted_right, on, "left").drop(_SALT, _SALT + "_r")


def _join_repeated(left: DataFrame, right: DataFrame, left_key: str, right_key: str, salt_buckets: int) -> DataFrame:
    """Join keys that hold many rows of ``right``: these are dealt out, and the left rows go to every part.

    All keys of ``left`` must be in ``right``, so that no left row is without a match.
    """
    parts = right.withColumn(_SALT + "_r", F.pmod(F.xxhash64(*right.columns), F.lit(salt_buckets)).cast("int"))
    copies = left.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    on = (copies[left_key] == parts[right_key]) & (copies[_SALT] == parts[_SALT + "_r"])
    return copies.join(parts, on).drop(_SALT, _SALT + "_r")


def enrich(
    master: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str, int | None]],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Chain of left joins keeping every master row: ``(lookup, master_key, lookup_key, lookup_rows)``.

    Duplicate lookup keys multiply master rows, as a left join does.  ``lookup_rows``
    of None is counted.  Hot keys are looked for only if a lookup is too large to
    broadcast, and then in one pass over ``master`` as it is before any join.
    """
    counted = [(lookup, mkey, lkey, lookup.count() if n is None else n) for lookup, mkey, lkey, n in lookups]
    shuffled = [mkey for lookup, mkey, _, n in counted if not fits_broadcast(lookup, n, broadcast_rows)]
    hot = find_hot_keys_of(master, shuffled) if shuffled else {}
    out = master
    for lookup, mkey, lkey, n in counted:
        out = left_join_checked(
            out, lookup, mkey, lkey, right_rows=n, broadcast_rows=broadcast_rows, hot_keys=hot.get(mkey)
        )
    return out


def keep_referenced(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other`` (each kept once, never multiplied).

    ``other`` is reduced to its distinct keys first; the map-side partial
    aggregation removes hot keys before the shuffle.
    """
    keys = other.select(F.col(other_key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["__ref"], "left_semi")


def find_unmatched(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key has no match in ``other``; NULL keys count as unmatched."""
    keys = other.select(F.col(other_key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["__ref"], "left_anti")


def find_orphans(fact: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Fact rows whose resolved dimension key is NULL in any of ``key_columns``."""
    cond = None
    for k in key_columns:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return fact.where(cond)


def resolve_surrogate_keys(
    fact: DataFrame,
    dims: Sequence[tuple],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Swap natural keys for surrogate keys.

    ``dims`` holds ``(dim, fact_key, natural_key, surrogate_key, dim_rows,
    attributes)`` per dimension.  Each dimension contributes its surrogate key
    and the listed attribute columns, joined with :func:`enrich`; an
    unmatched fact row keeps NULLs and several matches multiply it.  The
    fact's natural key columns are dropped.
    """
    lookups, spent = [], []
    for dim, fact_key, natural, surrogate, rows, attributes in dims:
        nk = f"__nk_{surrogate}"
        lookups.append((dim.select(F.col(natural).alias(nk), surrogate, *attributes), fact_key, nk, rows))
        spent += [nk, fact_key]
    return enrich(fact, lookups, broadcast_rows).drop(*spent)
