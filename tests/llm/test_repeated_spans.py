"""Removal of repeated word windows, against a direct count of all windows."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratum.llm.repeated_spans import remove_repeated_spans

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("n_words", StringType())])


def expected(rows, window):
    words = [(r[1] or "").encode().split() for r in rows]
    found = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for row, w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if found[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((row[0], len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Random texts made up for the test: shared passages, near copies, loops and odd white space."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst")
    passages = [[word() for _ in range(rng.randint(8, 90))] for _ in range(4)]
    rows = []
    for k in range(60):
        words = [word() for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.6:
            words += rng.choice(passages) + [word() for _ in range(rng.randint(0, 9))]
        if rng.random() < 0.3:
            copy = list(rng.choice(passages))
            copy[rng.randrange(len(copy))] = "changed"
            words = copy + words
        rows.append((k, rng.choice([" ", "\n", "\t  "]).join(words), "x"))
    loop = "one two three " * 40
    return rows + [(100, None, None), (101, "", None), (102, loop, None), (103, "same " * 50, None), (None, "é b " * 3, None), rows[5], rows[5]]


@pytest.mark.parametrize("window", [3, 12, 35])
def test_equals_direct_count(spark, window):
    rows = made_up_rows(window)
    result = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA).repartition(5), window=window)
    got = sorted(map(tuple, result.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str)
    assert got == expected(rows, window)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_shuffled_once(spark):
    plan = remove_repeated_spans(spark.createDataFrame(made_up_rows(1), SCHEMA))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
