"""Dense surrogate keys 1..N in a global order, without a single-partition step.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted on the order columns
(an ordinary distributed sort), each row is tagged with its position inside its
partition, and the result is checkpointed so the sampled range bounds cannot
change between passes.  Per-partition row counts (one small row per partition)
give each partition's offset; the key is offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row_id"
_PART_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def assign_surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Return ``df`` with a dense ``name`` column (LongType, first) numbering rows 1..N.

    See :func:`assign_surrogate_key_counted`, which also returns N.
    """
    return assign_surrogate_key_counted(df, name, order_by, num_partitions)[0]


def assign_surrogate_key_counted(
    df: DataFrame, name: str, order_by: Sequence[Column], num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number rows 1..N in ``order_by`` order; return the numbered frame and N.

    ``order_by`` must be a total order of the rows up to exact duplicates (add
    tie-breaking columns); exact duplicates may take either of their numbers.
    The input is materialised with ``DataFrame.checkpoint`` into the session's
    checkpoint folder, which must be shared storage on a cluster.
    """
    ordered = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.orderBy(*order_by)
    ).sortWithinPartitions(*order_by)
    stable = ordered.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col(_ROW), _PART_BITS)
    sizes = {
        int(r["p"]): int(r["n"])
        for r in stable.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    # One offset per partition index (a bounded list: at most the partition count).
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), part.cast("int") + 1)
    position = F.col(_ROW) - F.shiftleft(part, _PART_BITS)
    key = (offset + position + F.lit(1)).cast("long").alias(name)
    return stable.select(key, *[F.col(c) for c in df.columns]), running
