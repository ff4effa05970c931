"""Finding references between columns, comparing stored versions, linking people, and merged price summaries.

All people and rows below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.linkage import link_records
from stratum.operators.versions import differing_parts, store_version, version_diff
from stratum.plans import jobs, quantiles
from stratum.plans.discovery import FOREIGN_KEY_CANDIDATES_SQL
from stratum.sources.storage import Warehouse
from tests.duck_sql import assert_matches, duck


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_foreign_keys_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches(jobs.foreign_key_candidates(spark, folder), duck(folder), FOREIGN_KEY_CANDIDATES_SQL)


def test_versions_differ_where_rows_do(spark):
    wh = Warehouse.for_session(spark)
    schema = "id long, name string, city string, loaded int"
    rows = {k: (k, f"n{k}", None if k % 3 else "x", 1) for k in range(500)}
    later = rows | {7: (7, "N7", None, 2), 9: (9, "n9", None, 2), 12: (12, "n12 ", None, 1), 900: (900, None, None, 1)}
    later = {k: (*v[:3], 2) for k, v in later.items() if k != 30}
    store = lambda data: store_version(wh, spark.createDataFrame(list(data.values()), schema), "silver", "t", "id", ["loaded"])
    old, new = store(rows), store(later)
    diff = lambda a, b: sorted(map(tuple, version_diff(wh, "silver", "t", "id", a, b, ["loaded"]).collect()))
    expected = [(7, "changed", "name"), (9, "changed", "city"), (12, "changed", "name,city"), (30, "deleted", None), (900, "inserted", None)]
    assert diff(old, new) == expected
    swap = {"inserted": "deleted", "deleted": "inserted"}
    assert diff(new, old) == [(k, swap.get(c, c), names) for k, c, names in expected]
    assert diff(old, old) == []
    assert 0 < len(differing_parts(wh, "silver", "t", old, new)) <= len(expected)  # equal parts aren't read


def test_links_by_what_people_have_in_common(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    day = lambda: dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(20_000))
    people = [(k, word(), word(), day(), rng.choice("FM"), rng.choice(["DE", "FR", None])) for k in range(1500)]
    records = []
    for k, first, last, born, gender, country in people[:1000]:
        damage = k % 5
        first, last = (last, first) if damage == 1 else (first[:3] + "z" + first[4:], last) if damage == 2 else (first, last)
        records.append((k + 10_000, first, last, None if damage == 3 else born, gender, country))
    records += [(50_000 + k, word(), word(), day(), "F", "DE") for k in range(100)]  # nobody in the table
    records += [(60_000, None, None, None, None, None), (60_001, "", people[0][2], None, "F", "DE")]
    schema = "{} long, first_name string, last_name string, birthdate date, gender string, country string"
    got = link_records(spark.createDataFrame(records, schema.format("rid")), spark.createDataFrame(people, schema.format("pid")), "rid", "pid")
    links = {r["rid"]: r["pid"] for r in got.collect()}
    assert len(links) == len(records)
    assert sum(links[k + 10_000] == k for k in range(1000)) >= 990
    assert all(links[r[0]] is None for r in records[1000:])
    assert got.where("match_probability NOT BETWEEN 0 AND 1 OR (pid IS NULL) <> (match_probability IS NULL)").count() == 0


def test_linking_empty_tables(spark):
    none = spark.createDataFrame([], "pid long, first_name string, last_name string, birthdate date, gender string, country string")
    one = spark.createDataFrame([(1, "a", "b", None, "F", None)], none.schema)
    assert link_records(none.withColumnRenamed("pid", "rid"), one, "rid", "pid").count() == 0
    assert link_records(one.withColumnRenamed("pid", "rid"), none, "rid", "pid").first()["pid"] is None


def test_monthly_summaries_merge_within_the_stated_error(spark):
    sales = spark.range(60_000).select(
        F.when(F.col("id") % 4 > 0, "a").alias("category"), F.expr("make_date(2020 + id % 2, 1 + id % 12, 1)").alias("month"), (F.hash("id") % 10_000).cast("double").alias("price")
    )
    months = sales.groupBy("category", "month").agg(F.count("*").alias("n_lines"), F.kll_sketch_agg_double("price", quantiles.SKETCH_SIZE).alias("prices"))
    for r in quantiles.yearly_prices(months).collect():
        own = sales.where(F.col("category").eqNullSafe(r["category"]) & (F.year("month") == r["order_year"]))
        assert own.count() == r["n_lines"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert abs(own.where(F.col("price") <= r[name]).count() / r["n_lines"] - q) <= 0.005
