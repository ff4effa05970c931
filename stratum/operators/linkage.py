"""Linking records of people without a common key, by what their attributes have in common.

Pairs worth comparing share a birthdate and a name, or both names, in any order. How much
each agreement counts is learned without known pairs: pairs drawn at random show how often
attributes agree by chance, and expectation-maximisation over the patterns of agreement
finds how often they do for the same person.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that both tables have beside their ids.
ATTRIBUTES = ("first_name", "last_name", "birthdate", "gender", "country")
_LEVELS = ("one_name", "other_name", "swapped", "born", "gender_same", "country_same")
#: Longest names compared letter by letter cost their length squared; more than this many edits are not told apart.
_EDITS = 2
ROUNDS = 30


def link_records(records: DataFrame, people: DataFrame, record_id: str, person_id: str, least_probability: float = 0.5) -> DataFrame:
    """Per record: its columns, the linked ``person_id`` and ``match_probability``; NULL if none is likely enough.

    Both tables have the columns of ``ATTRIBUTES``; ids are unique. Attributes that are NULL
    count neither for nor against a pair. Of equally likely people the smallest id is linked.
    """
    right = people.select(F.col(person_id).alias("person"), *(F.col(c).alias(f"p_{c}") for c in ATTRIBUTES)).checkpoint()
    left = records.select(F.col(record_id).alias("record"), *ATTRIBUTES).checkpoint()
    n_people = right.count()
    a = left.withColumn("block", F.explode(_blocks("")))
    b = right.withColumn("block", F.explode(_blocks("p_")))
    pairs = a.join(b, "block").drop("block").dropDuplicates(["record", "person"])
    pairs = pairs.select("record", "person", *_agreement()).checkpoint()

    # As many random pairs as records, whatever the tables' sizes.
    slots = max(n_people, 1)
    by_chance = left.withColumn("slot", F.pmod(F.xxhash64("record", F.lit(1)), F.lit(slots))).join(
        right.withColumn("slot", F.pmod(F.xxhash64("person", F.lit(2)), F.lit(slots))), "slot"
    ).select(*_agreement())
    patterns = lambda df: {tuple(r)[:-1]: r["n"] for r in df.groupBy(*_LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()}  # a few hundred at most
    weights = learn_weights(patterns(pairs), patterns(by_chance), 1 / slots)
    odds = F.lit(1 / slots)
    for level, own in ((level, own) for level, own in weights.items() if own):
        known = F.create_map(*(x for value, weight in own.items() for x in (F.lit(value), F.lit(weight))))
        odds = odds * F.coalesce(known[F.col(level)], F.lit(1.0))
    scored = pairs.select("record", "person", odds.alias("odds"))
    best = scored.groupBy("record").agg(F.max(F.struct("odds", (-F.col("person")).alias("person"))).alias("best"), F.sum("odds").alias("all"))
    # Only one person can be the right one; the others' odds count against the best.
    best = best.select("record", (-F.col("best.person")).alias(person_id), (F.col("best.odds") / (1 + F.col("all"))).alias("match_probability"))
    best = best.where(F.col("match_probability") >= least_probability)
    return records.join(best.withColumnRenamed("record", record_id), record_id, "left")


def learn_weights(pairs: dict[tuple, int], by_chance: dict[tuple, int], prior: float) -> dict[str, dict[int, float]]:
    """How many times likelier each level of agreement is for the same person than by chance."""
    chance, same = {}, {}
    for k, level in enumerate(_LEVELS):
        values = {p[k] for p in [*pairs, *by_chance]} - {None}
        counts = {v: 0.5 + sum(n for p, n in by_chance.items() if p[k] == v) for v in values}
        chance[level] = {v: n / sum(counts.values()) for v, n in counts.items()}
        # To begin with, the same person mostly agrees.
        start = {v: 4.0 ** v for v in values}
        same[level] = {v: n / sum(start.values()) for v, n in start.items()}
    for _ in range(ROUNDS):
        counts = {level: defaultdict(lambda: 0.1) for level in _LEVELS}
        for pattern, n in pairs.items():
            known = [(level, v) for level, v in zip(_LEVELS, pattern) if v is not None]
            odds = prior * math.prod(same[level][v] / chance[level][v] for level, v in known)
            for level, v in known:
                counts[level][v] += n * odds / (1 + odds)
        same = {level: {v: counts[level][v] / sum(counts[level][w] for w in own) for v in own} for level, own in same.items()}
    return {level: {v: same[level][v] / chance[level][v] for v in own} for level, own in same.items()}


def _blocks(prefix: str) -> Column:
    """Keys under which a person is looked for; those with a missing part are left out."""
    first, last, born, gender, country = (F.col(prefix + c) for c in ATTRIBUTES)
    both = F.concat_ws("\x01", F.array_sort(F.array(first, last)))
    common = F.xxhash64(F.lit(0), both, gender, country)
    return F.array_distinct(F.array_compact(F.array(
        F.when(first.isNotNull() & born.isNotNull(), F.xxhash64(F.lit(1), first, born)),
        F.when(last.isNotNull() & born.isNotNull(), F.xxhash64(F.lit(1), last, born)),
        F.when(first.isNotNull() & last.isNotNull(), common),
    )))


def _agreement() -> list[Column]:
    """Levels of agreement of a pair: higher is closer, NULL is unknown."""
    def near(a: str, b: str) -> Column:
        edits = F.levenshtein(F.col(a), F.col(b), _EDITS)
        return F.when(F.col(a) == F.col(b), 2).when((edits >= 0) & (edits <= _EDITS), 1).when(edits.isNotNull(), 0)

    straight = F.struct(near("first_name", "p_first_name").alias("one"), near("last_name", "p_last_name").alias("other"))
    crossed = F.struct(near("first_name", "p_last_name").alias("one"), near("last_name", "p_first_name").alias("other"))
    total = lambda names: F.coalesce(names["one"], F.lit(0)) + F.coalesce(names["other"], F.lit(0))
    swapped = total(crossed) > total(straight)
    names = F.when(swapped, crossed).otherwise(straight)
    equal = lambda c: (F.col(c) == F.col(f"p_{c}")).cast("int")
    return [
        names["one"].alias("one_name"), names["other"].alias("other_name"), (~swapped).cast("int").alias("swapped"),
        equal("birthdate").alias("born"), equal("gender").alias("gender_same"), equal("country").alias("country_same"),
    ]
