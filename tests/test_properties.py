"""Randomised properties of the operators that hold for any input."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators.joins import left_join_checked
from stratum.operators.keys import assign_surrogate_key

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
slow = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@slow
@given(
    left=st.lists(st.tuples(st.integers(0, 1000), keys), min_size=0, max_size=60),
    right=st.lists(st.tuples(keys, st.text(max_size=3)), min_size=0, max_size=12),
    hot=st.lists(st.integers(0, 6), max_size=3),
)
def test_salted_and_broadcast_left_joins_agree_with_a_brute_force_join(spark, left, right, hot):
    ldf = spark.createDataFrame(left, "id int, k int")
    rdf = spark.createDataFrame(right, "rk int, v string")
    expected = Counter()
    for i, k in left:
        matches = [v for rk, v in right if k is not None and rk == k]
        for v in matches or [None]:
            expected[(i, k, v)] += 1
    for threshold in (0, 10_000):
        out = left_join_checked(ldf, rdf, "k", "rk", broadcast_rows=threshold, hot_keys=hot, salt_buckets=4)
        assert Counter(tuple(r) for r in out.select("id", "k", "v").collect()) == expected


@slow
@given(
    rows=st.lists(st.tuples(keys, st.text(alphabet="ab ", max_size=2)), min_size=0, max_size=80),
    parts=st.integers(1, 9),
)
def test_surrogate_keys_number_any_input_densely_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string")
    out = assign_surrogate_key(df, "k", [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], parts).collect()
    assert sorted(r.k for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.a, r.b) for r in sorted(out, key=lambda r: r.k)]
    assert ordered == sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or ""))
