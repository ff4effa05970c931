"""Exact vector search against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from stratum.llm.pivot_search import top_inner_products, whole_vectors


def test_equals_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(int(k), rng.normal(size=8).tolist(), 1) for k in range(700)]
    vectors += [(700 + k, vectors[5][1], 1) for k in range(40)]  # ties
    vectors += [(800, None, 1), (801, [1.0, None], 1), (802, [math.nan], 1), (803, [math.inf], 1), (804, [], 1), (805, [3.0], 1), (None, [1.0], 1)]
    rows = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, score int"), "vec_id", "embedding", 64)
    got = sorted(map(tuple, top_inner_products(rows, rows.where(F.col("id") % 20 == 0)).collect()))
    usable = {k: np.floor(64 * np.array([*v, *[0.0] * (8 - len(v))])) for k, v, _ in vectors if k is not None and (k < 800 or k > 803)}
    expected = []
    for q in usable:
        if q % 20 == 0:
            best = sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:20]
            expected += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_few_and_no_vectors(spark):
    schema = "id long, vector array<double>"
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in top_inner_products(two, two.where("id = 0")).collect()] == [(0, 1, 1, 2)]
    none = spark.createDataFrame([], schema)
    assert top_inner_products(none, none).count() == 0
