"""Operator properties: dense keys, skew-safe joins, history, checks that bite."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.operators import joins
from stratum.operators import quality as Q
from stratum.operators.history import derive_end_dates, latest_per_key
from stratum.operators.joins import find_hot_keys, find_orphans, find_unmatched, keep_referenced, left_join_checked
from stratum.operators.keys import assign_surrogate_key
from stratum.operators.profile import approx_column_distinct, distinct_by_group


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_surrogate_keys_are_dense_and_follow_the_order(spark, parts):
    rows = [(i % 7, f"n{i % 5}", None if i % 11 == 0 else i) for i in range(500)]
    rows += rows[:20]  # exact duplicates
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    out = assign_surrogate_key(df, "k", order, num_partitions=parts).collect()
    keys = sorted(r.k for r in out)
    assert keys == list(range(1, len(rows) + 1))
    by_key = [(r.a, r.b, r.c) for r in sorted(out, key=lambda r: r.k)]
    expected = sorted(rows, key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2]))
    assert by_key == expected


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_key(df, "k", [F.col("a")]).count() == 0


def test_no_single_partition_exchange_in_key_plan(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 3)
    keyed = assign_surrogate_key(df, "k", [F.col("g"), F.col("id")])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def _join_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_broadcast_join_with_hot_and_null_keys(spark):
    # one key holds a third of the left rows; NULL keys and unknown keys occur too
    left = [(i, 1 if i % 3 == 0 else (None if i % 10 == 1 else i % 40)) for i in range(3000)]
    left_df = spark.createDataFrame(left, "id int, k int")
    right = [(k, f"v{k}") for k in range(0, 35)] + [(1, "dup"), (None, "null")]
    right_df = spark.createDataFrame(right, "rk int, v string")
    broadcast = left_join_checked(left_df, right_df, "k", "rk")
    salted = left_join_checked(left_df, right_df, "k", "rk", broadcast_rows=0, salt_buckets=8)
    assert _join_rows(broadcast.select("id", "k", "v")) == _join_rows(salted.select("id", "k", "v"))
    # every left row kept; the hot key matched twice (repeated right key)
    got = _join_rows(salted.select("id", "v"))
    assert sum(got.values()) == 3000 + 1000


def test_a_key_repeated_in_the_lookup_is_spread(spark):
    # one key holds a tenth of the lookup rows
    left_df = spark.createDataFrame([(i, i % 50 if i % 9 else None) for i in range(400)], "id int, k int")
    right_df = spark.range(5000).selectExpr("int(IF(id % 10 = 0, 7, id)) AS rk", "id AS v")
    broadcast = left_join_checked(left_df, right_df, "k", "rk")
    spread = left_join_checked(left_df, right_df, "k", "rk", broadcast_rows=0, salt_buckets=16)
    assert _join_rows(broadcast) == _join_rows(spread)
    with_key = joins._join_repeated(left_df.where("k = 7"), right_df.where("rk = 7"), "k", "rk", 16)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = [r["count"] for r in with_key.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) > 3 and max(tasks) < sum(tasks) / 2


def test_salted_join_with_condition_keeps_unmatched_rows_once(spark):
    left_df = spark.createDataFrame([(1, "a", 5), (2, "a", 50), (3, "b", 1), (4, None, 1)], "id int, k string, d int")
    right_df = spark.createDataFrame([("a", 0, 10), ("a", 11, None), ("c", 0, 9)], "rk string, lo int, hi int")
    cond = (F.col("lo") <= F.col("d")) & (F.col("hi").isNull() | (F.col("d") <= F.col("hi")))
    for threshold in (10, 0):
        out = left_join_checked(left_df, right_df, "k", "rk", broadcast_rows=threshold, condition=cond, hot_keys=["a"])
        got = sorted((r.id, r.lo) for r in out.collect())
        assert got == [(1, 0), (2, 11), (3, None), (4, None)]


def test_find_hot_keys_finds_a_dominant_key(spark):
    df = spark.createDataFrame([(10000 if i % 3 == 0 else i,) for i in range(3000)], "k long")
    assert 10000 in find_hot_keys(df, "k")


def test_semi_and_anti_joins_never_multiply(spark):
    left = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, k string")
    other = spark.createDataFrame([("a",), ("a",), ("a",), (None,)], "ok string")
    assert sorted(r.id for r in keep_referenced(left, "k", other, "ok").collect()) == [1, 2]
    assert sorted(r.id for r in find_unmatched(left, "k", other, "ok").collect()) == [3, 4]


def test_find_orphans(spark):
    fact = spark.createDataFrame([(1, 1, 1), (2, None, 1), (3, 1, None), (4, None, None)], "id int, p int, c int")
    assert sorted(r.id for r in find_orphans(fact, ["p", "c"]).collect()) == [2, 3, 4]


def test_latest_per_key_prefers_dates_then_tie_order(spark):
    rows = [
        (1, "b", dt.date(2020, 1, 1)),
        (1, "a", dt.date(2020, 1, 1)),
        (1, "z", None),
        (2, "x", None),
        (2, "y", None),
        (3, "q", dt.date(2019, 1, 1)),
        (3, "r", dt.date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id int, t string, d date")
    out = latest_per_key(df, ["id"], [F.col("d").desc_nulls_last(), F.col("t").asc_nulls_first()])
    assert sorted((r.id, r.t) for r in out.collect()) == [(1, "a"), (2, "x"), (3, "r")]


def test_derive_end_dates_reopens_and_closes_versions(spark):
    rows = [
        ("K", 1, dt.date(2020, 1, 1)),
        ("K", 2, dt.date(2021, 1, 1)),
        ("K", 3, dt.date(2021, 1, 1)),  # equal starts: the earlier id ends before its start
        ("K", 4, None),
        ("L", 5, dt.date(2020, 6, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    out = {r.id: r.e for r in derive_end_dates(df, ["k"], "s", ["id"], "e").collect()}
    assert out == {4: dt.date(2019, 12, 31), 1: dt.date(2020, 12, 31), 2: dt.date(2020, 12, 31), 3: None, 5: None}


def test_bad_keys_report_lone_null_and_duplicates_do_not(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    assert sorted((r.id or 0, r.n_rows) for r in Q.find_bad_keys(df, ["id"]).collect()) == [(0, 1), (1, 2)]
    assert [(r.id, r.n_rows) for r in Q.find_duplicate_keys(df, ["id"]).collect()] == [(1, 2)]
    clean = spark.createDataFrame([(1,), (2,)], "id int")
    assert Q.find_bad_keys(clean, ["id"]).count() == 0


def test_row_checks_fail_and_pass(spark):
    bad = spark.createDataFrame(
        [(" a", -1, dt.date(2020, 1, 2), dt.date(2020, 1, 1), 0, 20230230)],
        "t string, cost int, a date, b date, z int, due int",
    )
    good = spark.createDataFrame(
        [("a", 0, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, 20230228)],
        "t string, cost int, a date, b date, z int, due int",
    )
    assert Q.check_whitespace(bad, ["t"]).count() == 1 and Q.check_whitespace(good, ["t"]).count() == 0
    assert Q.check_numeric_range(bad, "cost").count() == 1 and Q.check_numeric_range(good, "cost").count() == 0
    assert Q.check_numeric_range(good, "cost", allow_zero=False).count() == 1
    assert Q.check_date_order(bad, [("a", "b")]).count() == 1 and Q.check_date_order(good, [("a", "b")]).count() == 0
    # calendar validity is not tested by the integer-date plausibility check
    assert Q.check_int_dates(bad, "due", 19000101, 20500101).count() == 0
    assert [r.z for r in Q.check_int_dates(bad, "z", 19000101, 20500101).collect()] == [None]


def test_amount_consistency_check_bites(spark):
    df = spark.createDataFrame(
        [(20, 2, 10), (21, 2, 10), (21, 2, 10), (None, 1, 1), (5, 0, 5), (-2, 1, -2)], "s int, q int, p int"
    )
    got = Counter(tuple(r) for r in Q.check_amount_consistency(df, "s", "q", "p").collect())
    assert got == Counter([(21, 2, 10), (None, 1, 1), (5, 0, 5), (-2, 1, -2)])


def test_rule_counts_one_scan_per_table(spark):
    df = spark.createDataFrame([(1, " x"), (-1, "y"), (None, None)], "a int, t string")
    out = {r.check: r.n_rows for r in Q.rule_counts(df, "t1", {"neg": F.col("a") < 0, "pad": F.col("t") != F.trim("t")}).collect()}
    assert out == {"neg": 1, "pad": 1}


def test_approx_column_distinct_is_exact_when_small_and_close_when_large(spark):
    df = spark.range(60000).select(
        F.col("id").alias("big"), (F.col("id") % 700).alias("small"), F.lit(None).cast("string").alias("empty")
    )
    out = {r.column_name: (r.approx_distinct, r.n_rows) for r in approx_column_distinct(df, "t").collect()}
    assert out["small"] == (700.0, 60000) and out["empty"] == (0.0, 60000)
    assert abs(out["big"][0] - 60000) / 60000 < 0.05


def test_distinct_by_group(spark):
    rows = [("big", i) for i in range(30000)] + [("small", i % 50) for i in range(500)] + [(None, 1), (None, 2), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    assert {r.g: r.n_distinct for r in distinct_by_group(df, "g", "v").collect()} == {"big": 30000, "small": 50, None: 2}


def test_hot_keys_are_looked_for_once_before_any_join(spark, monkeypatch):
    # Each key column has a value on a third of the rows.
    fact = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 1, id) AS a", "IF(id % 3 = 1, 2, id) AS b")
    dims = [spark.range(2500).selectExpr(f"id AS n{c}", f"id + 1 AS key_{c}") for c in "ab"]
    searched = []
    search = joins.find_hot_keys_of

    def spy(df, keys, min_share=None):
        searched.append((df._jdf.queryExecution().optimizedPlan().toString(), list(keys)))
        found = search(df, keys, min_share)
        assert 1 in found["a"] and 2 in found["b"]
        return found

    monkeypatch.setattr(joins, "find_hot_keys_of", spy)
    args = [(d, c, f"n{c}", f"key_{c}", None, ()) for d, c in zip(dims, "ab")]
    shuffled = joins.resolve_surrogate_keys(fact, args, broadcast_rows=0)
    assert len(searched) == 1 and searched[0][1] == ["a", "b"] and "Join" not in searched[0][0]
    assert _join_rows(shuffled) == _join_rows(joins.resolve_surrogate_keys(fact, args))
    assert len(searched) == 1  # small dimensions are broadcast without a search


def test_a_narrow_lookup_of_millions_of_rows_is_broadcast(spark):
    keys = spark.createDataFrame([], "customer_id long, customer_key long")
    assert joins.fits_broadcast(keys, 4_000_000) and not joins.fits_broadcast(keys, 6_000_000)
    wide = spark.createDataFrame([], "customer_id long, first_name string, last_name string")
    assert not joins.fits_broadcast(wide, 4_000_000)


def test_hot_share_follows_the_partition_count(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2000")
        assert joins.hot_share(spark) == 0.002
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert joins.hot_share(spark) == joins.MOST_HOT_SHARE


def test_sorting_spreads_a_date_that_most_rows_share(spark):
    rows = spark.range(20000).selectExpr("IF(id % 10 = 0, id, 7) AS day", "id").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = Q.sort_rows(rows, ["day"]).withColumn("part", F.spark_partition_id())
        sizes = [r["count"] for r in placed.where("day = 7").groupBy("part").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 9000


def test_derive_end_dates_with_a_hot_key_matches_a_window(spark):
    from pyspark.sql import Window

    rows = [("HOT" if i % 3 == 0 else f"K{i % 50}", i, dt.date(2020, 1, 1) + dt.timedelta(days=i % 400)) for i in range(3000)]
    rows += [(None, 9001, dt.date(2020, 5, 1)), (None, 9002, None), ("HOT", 9003, None)]
    df = spark.createDataFrame(rows, "k string, id int, s date")
    got = {r.id: r.e for r in derive_end_dates(df, ["k"], "s", ["id"], "e").collect()}
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = {r.id: r.e for r in df.withColumn("e", F.date_sub(F.lead("s").over(w), 1)).collect()}
    assert got == want
