"""Small cleansing, inspection and counting operators on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.operators import cleanse as C
from stratum.operators import quality as Q
from stratum.sources.storage import publish_view


def test_projection_and_key_filters(spark):
    df = spark.createDataFrame([(1, "a", None), (None, "b", 5), (3, None, 7)], "id int, k string, c int")
    renamed = C.project_rename(df, {"key": "k", "ident": "id", "twice": F.col("c") * 2})
    assert renamed.columns == ["key", "ident", "twice"]
    assert [r.id for r in C.drop_null_keys(df, ["id", "k"]).collect()] == [1]
    assert sorted(r.c for r in C.fill_defaults(df, {"c": 0}).collect()) == [0, 5, 7]
    assert [r.id for r in C.lookup_keys(df, "id", [3, 99]).collect()] == [3]
    assert [r.id for r in C.current_versions(df, "c").collect()] == [1]


def test_split_key_and_truncate_dates(spark):
    df = spark.createDataFrame(
        [("AA-BB-XY-1", dt.datetime(2020, 1, 2, 13, 5)), ("AA-BB", None), (None, None)], "k string, t timestamp_ntz"
    )
    out = C.truncate_to_date(C.split_composite_key(df, "k", "cat", "num"), ["t"]).collect()
    assert [(r.cat, r.num, r.t) for r in out] == [("AA_BB", "XY-1", dt.date(2020, 1, 2)), ("AA_BB", "", None), (None, None, None)]


def test_text_operators(spark):
    df = spark.createDataFrame([(" a\r\n ", " b ")], "x string, y string")
    row = C.trim_text(C.scrub_text(df, ["x"]), ["y"]).first()
    assert (row.x, row.y) == ("a", "b")


def test_sort_and_preview(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,), (None,)], "d int")
    assert [r.d for r in Q.sort_rows(df, ["d"]).collect()] == [None, None, 1, 2, 3]
    assert [r.d for r in Q.sort_rows(df, ["d"], F.col("d").isNotNull()).collect()] == [1, 2, 3]
    assert [r.d for r in Q.preview(df, 2, ["d"]).collect()] == [None, None]
    assert Q.preview(df, 50).count() == 5


def test_domains_counts_and_zero_dates(spark):
    df = spark.createDataFrame([("a", True), ("a", False), (None, True), ("A", None)], "v string, bad boolean")
    assert sorted((r.v or "", r.n_rows) for r in Q.value_counts(df, "v").collect()) == [("", 1), ("A", 1), ("a", 2)]
    assert Q.distinct_values(df, ["v"]).count() == 3
    assert Q.check_zero_dates(df, "bad").count() == 2
    counts = {r.table_name: r.n_rows for r in Q.table_row_counts({"t1": df, "t2": df.limit(1)}).collect()}
    assert counts == {"t1": 4, "t2": 1}


def test_publish_view(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert publish_view(df, "tiny_relation").count() == 1
    assert spark.table("tiny_relation").first().x == 1
