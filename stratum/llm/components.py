"""Connected components of a large set of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has integer columns ``a`` and ``b``; returns ``node`` and its smallest ``root``.

    Each step links every node to the smallest node it knows, first among its larger
    neighbours and then among its smaller ones, until all components are stars. Steps are
    aggregates and equi-joins, cut by ``checkpoint()``, so that a node with very many links
    is combined before the shuffle and its joins can be split.
    """
    stars = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct().checkpoint()
    seen = None
    while (now := _summary(stars)) != seen:
        seen = now
        stars = _contract(stars).checkpoint()
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _contract(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
    larger = both.join(least, "node").where("root > node")
    links = larger.select(F.col("root").alias("node"), F.col("m").alias("root")).distinct()
    least = links.groupBy("node").agg(F.min("root").alias("m"))
    smaller = links.join(least, "node").where("root <> m")
    return (
        smaller.select(F.greatest("root", "m").alias("node"), F.least("root", "m").alias("root"))
        .unionByName(least.select("node", F.col("m").alias("root")))
        .distinct()
    )
