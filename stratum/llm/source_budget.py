"""Mixing sources to target weights with a budget shared out down a tree.

Documents hang from a tree, such as domain, language, source. The token budget is shared
out from the root: the children of a node get parts in proportion to their weights, but
none more than its documents can give over the allowed epochs. What a child cannot use
goes to its siblings first, and rises to the next level only if all of them are full.

Each leaf then reads its documents in a new seeded order per epoch and takes a prefix of
that stream: all documents for every full epoch, and in the last one those up to a cut in
the order. The cut is found from bucket totals, so no task ever sorts a whole leaf.

The document at which a leaf's part ends is read or left out as a whole. It is drawn with
the share of it that still fits, so that the leaves together meet the budget even if each
has a single document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leaves up to which their cuts are broadcast (a few MB); more are joined by a shuffle.
BROADCAST_LEAVES = 50_000
_BUCKET_BITS = 16
#: Steps in which a leaf's chance to read one more document is counted.
_UNITS = 1 << 20


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    budget_share: float = 0.8,
    max_epochs: int = 1,
    weights: dict[str, dict[str, float]] | None = None,
    flatten: float = 0.7,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents selected to meet the target weights, one row per epoch in which they are read.

    ``levels`` names the tree's levels from the root down with the expression of each;
    ``tokens`` measures a document. The budget is ``budget_share`` of all tokens. A node's
    weight is ``weights[level][value]`` where given, else its tokens to the power ``flatten``.

    Returns all columns of ``docs`` with the level columns' values under ``leaf`` (a struct)
    and ``epoch`` from 0; columns of these names are replaced. NULL values of a level form a
    node of their own. A leaf gets its part to within one document; equal rows are read together
    and count as one. Documents without tokens are always read once. An empty table gives an
    empty result.
    """
    names = list(levels)
    rows = docs.drop("leaf", "epoch").withColumns(
        {
            "leaf": F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items())),
            "__tokens": F.coalesce(tokens.cast("long"), F.lit(0)),
            "__row": F.xxhash64(id_col, text_col),
        }
    )
    sizes = rows.select("leaf", "__tokens", "__row").checkpoint()
    leaves = sizes.groupBy("leaf").agg(F.sum("__tokens").alias("size")).select("leaf.*", "size")
    parts = _share_out(leaves, names, budget_share, max_epochs, weights or {}, flatten)
    parts = parts.select(
        F.struct(*names).alias("leaf"),
        F.least(F.lit(max_epochs), F.floor((F.col("part") + 1e-6) / F.greatest("size", F.lit(1)))).cast("int").alias("full"),
        "size", "part",
    ).withColumn("rest", F.col("part") - F.col("full") * F.col("size")).checkpoint()
    few = parts.count() <= BROADCAST_LEAVES
    small = F.broadcast if few else lambda x: x
    cuts = parts.join(small(_cuts(sizes.join(small(parts), "leaf"), seed)), "leaf", "left")
    chosen = rows.join(small(cuts.select("leaf", "full", "cut")), "leaf")
    last = F.coalesce(_order("full", seed) <= F.col("cut"), F.lit(False)).cast("int")
    epochs = F.when(F.col("__tokens") == 0, 1).otherwise(F.col("full") + last)
    return (
        chosen.withColumn("__epochs", epochs)
        .where("__epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__epochs") - 1)))
        .select(*(c for c in docs.columns if c not in ("leaf", "epoch")), "leaf", "epoch")
    )


def _order(epoch: str, seed: int) -> Column:
    """A document's place in the order of an epoch, a number from 0 to 2**63 - 1."""
    return F.xxhash64("__row", F.lit(seed), F.col(epoch)).bitwiseAND(F.lit(2**63 - 1))


def _share_out(leaves: DataFrame, names: list[str], share: float, max_epochs: int, weights: dict, flatten: float) -> DataFrame:
    """Every leaf with its ``size`` and ``part`` of the budget, both in tokens."""
    above = leaves.agg((F.sum("size") * share).alias("part"))
    for depth, name in enumerate(names, 1):
        path, parent = names[:depth], names[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("size").alias("size"))
        given = weights.get(name)
        weight = F.pow(F.col("size").cast("double"), F.lit(flatten))
        if given:
            weight = F.coalesce(F.create_map(*(F.lit(x) for kv in given.items() for x in kv))[F.col(name)], weight)
        nodes = nodes.withColumns({"limit": F.col("size") * max_epochs, "weight": F.greatest(weight, F.lit(1e-9))})
        nodes = nodes.join(above, parent) if parent else nodes.crossJoin(above)  # a single row
        # Children that fill up first come first; the level of the others is the highest reached.
        order = Window.partitionBy(*parent).orderBy(F.col("limit") / F.col("weight"), name)
        used = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_ = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("part") - used) / open_)
        level = F.max("level").over(Window.partitionBy(*parent))
        above = nodes.withColumn("part", F.least("limit", F.greatest(level, F.lit(0.0)) * F.col("weight"))).select(*path, "size", "part")
        if depth < len(names):
            above = above.drop("size")
    return above


def _cuts(docs: DataFrame, seed: int) -> DataFrame:
    """Per leaf, the last place in the order that its unfinished epoch reaches."""
    placed = docs.where("__tokens > 0").select("leaf", "rest", "__tokens", _order("full", seed).alias("place"))
    placed = placed.withColumn("bucket", F.shiftright("place", 63 - _BUCKET_BITS))
    totals = placed.groupBy("leaf", "rest", "bucket").agg(F.sum("__tokens").alias("n"), F.max("place").alias("top"))
    upto = Window.partitionBy("leaf").orderBy("bucket")
    totals = totals.withColumn("reached", F.sum("n").over(upto)).withColumn("before", F.col("reached") - F.col("n"))
    whole = totals.where("reached <= rest").groupBy("leaf").agg(F.max("top").alias("cut"))
    split = totals.where("before < rest and reached > rest").select("leaf", "bucket", "before")
    inside = placed.join(split, ["leaf", "bucket"])
    upto = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("reached", F.col("before") + F.sum("__tokens").over(upto))
    fits = F.col("reached") <= F.col("rest")
    ends = inside.groupBy("leaf", "rest", "before").agg(
        F.max(F.when(fits, F.col("place"))).alias("last"),
        F.max(F.when(fits, F.col("reached"))).alias("filled"),
        F.min(F.when(~fits, F.col("place"))).alias("next"),
        F.min(F.when(~fits, F.col("reached"))).alias("over"),
    )
    filled = F.coalesce("filled", "before")
    ends = _draw(ends.withColumn("chance", (F.col("rest") - filled) / (F.col("over") - filled)), seed)
    ends = ends.select("leaf", F.when(F.col("drawn"), F.col("next")).otherwise(F.col("last")).alias("cut"))
    return whole.unionByName(ends).groupBy("leaf").agg(F.max("cut").alias("cut"))


def _draw(leaves: DataFrame, seed: int) -> DataFrame:
    """Add ``drawn``, true for as many leaves as their values of ``chance`` add up to, rounded.

    The leaves stand in a seeded order, and one is drawn wherever the running sum passes a half.
    The sum is taken within groups of leaves and over the groups' totals, in whole units so
    that it does not depend on the order of addition.
    """
    leaves = leaves.withColumns({"units": F.round(F.col("chance") * _UNITS).cast("long"), "turn": F.xxhash64("leaf", F.lit(seed))})
    leaves = leaves.withColumn("group", F.shiftright("turn", 54)).checkpoint()
    totals = leaves.groupBy("group").agg(F.sum("units").alias("total"))  # 1024 rows at most
    earlier = F.sum("total").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("group", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    upto = Window.partitionBy("group").orderBy("turn", "leaf").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leaves = leaves.join(F.broadcast(totals), "group").withColumn("sum", F.col("earlier") + F.sum("units").over(upto))
    passed = lambda x: F.floor((x + _UNITS // 2) / _UNITS)
    return leaves.withColumn("drawn", passed(F.col("sum")) > passed(F.col("sum") - F.col("units")))
