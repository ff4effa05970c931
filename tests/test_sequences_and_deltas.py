"""Frequent purchase sequences against brute force, and totals that follow corrected lines. All rows are made up."""

import datetime as dt
import random
from itertools import combinations

import pytest

from stratum.plans import deltas, jobs
from stratum.sources.storage import Warehouse
from tests.duck_sql import assert_matches, duck


def sequences_of(days, left):
    """All sequences of at most ``left`` items that a customer's days contain."""
    found = {()}
    for k, items in enumerate(days):
        for n in range(1, min(left, len(items)) + 1):
            for step in combinations(sorted(items), n):
                found |= {(step, *rest) for rest in sequences_of(days[k + 1 :], left - n)}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_corrected_totals_equal_a_rebuild(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches(jobs.sales_report_deltas(spark, folder), duck(folder), deltas.MONTHLY_PRODUCT_SALES_SQL)


def test_changes_are_added_once(spark):
    wh = Warehouse.for_session(spark)
    schema = "sls_prd_key string, sls_order_dt date, sls_quantity int, sls_sales int, sign int"
    lines = lambda *rows: spark.createDataFrame(rows, schema)
    day = dt.date(2024, 5, 17)
    first = lines(("p", day, 2, 20, 1), ("p", day, None, 5, 1), ("q", None, 1, None, 1))
    fix = lines(("p", day, None, 5, -1), ("p", day, 1, 7, 1), ("q", None, 1, None, -1))
    totals = lambda df: sorted((r["product_number"], str(r["order_month"]), r["n_lines"], r["quantity"], r["sales_amount"]) for r in df.collect())
    assert totals(deltas.apply_changes(wh, first, "a")) == [("p", "2024-05-01", 2, 2, 25), ("q", "None", 1, 1, 0)]
    corrected = [("p", "2024-05-01", 2, 3, 27)]
    assert totals(deltas.apply_changes(wh, fix, "b")) == corrected
    assert totals(deltas.apply_changes(wh, fix, "b")) == corrected
    assert totals(deltas.compact_totals(wh)) == corrected
    assert totals(deltas.apply_changes(wh, first, "a")) == corrected
    assert totals(deltas.apply_changes(wh, lines(("q", day, 1, 1, 1)), "c")) == corrected + [("q", "2024-05-01", 1, 1, 1)]
