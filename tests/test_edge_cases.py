"""Hand-worked rows through the models, under each rule preset."""

import datetime as dt
from decimal import Decimal

import pytest


from stratum.functions import amount_rule_broken
from stratum.plans import bronze as B
from stratum.plans import gold as G
from stratum.plans import silver as S
from stratum.rules import DEFAULT, HAND_RUN, SCRIPTED
from stratum.schemas import RAW

REPAIRS = [
    # amount, quantity, price in -> amount out, price out, still breaks the amount rule
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((0, 2, 10), (20, 10, False)),
    ((50, 2, 10), (20, 10, False)),
    ((50, 2, None), (50, 25, False)),
    ((20, 2, -10), (20, 10, False)),
    ((50, 2, -10), (20, 25, True)),
    ((50, 2, 0), (0, 25, True)),
    ((-20, 2, -10), (20, -10, True)),
    ((5, 2, None), (5, 3, True)),
    ((50, 0, None), (50, None, True)),
    ((50, None, 10), (50, 10, True)),
    ((None, 2, None), (None, None, True)),
]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("rules", [DEFAULT, SCRIPTED, HAND_RUN], ids=["default", "scripted", "hand_run"])
def test_sales_repair_table(spark, rules):
    raw = spark.createDataFrame(
        [("SO1", "PR-1", 1, 20240229, 20240301, 20240310, _dec(a), q, _dec(p)) for (a, q, p), _ in REPAIRS],
        RAW["crm_sales_details"],
    )
    out = S.silver_sales(raw, rules).select(
        "sls_sales", "sls_price", amount_rule_broken("sls_sales", "sls_quantity", "sls_price").alias("bad")
    )
    got = [(r.sls_sales, r.sls_price, bool(r.bad)) for r in out.collect()]
    assert got == [expected for _, expected in REPAIRS]


def test_customer_rows_under_presets(spark):
    rows = [
        (7, " CR7\r\n", " Ann ", "Lee\r", " m ", "f", "2020-05-01"),
        (7, "CR7", "Ann", "Lee", "S", "M", "2021-05-01"),
        (7, "CR7", None, None, "M\r", "", None),
        (8, "CR8", "Bo", "Li", "", None, "0000-00-00"),
        (None, "CR9", "Cy", "Ma", "S", "F", "2020-01-01"),
    ]
    raw = spark.createDataFrame(rows, RAW["crm_cust_info"])
    bronze = B.bronze_customers(raw)
    assert bronze.count() == 4  # the zero-date row is purged, the NULL-date row kept
    latest = S.silver_customers(bronze, DEFAULT).collect()
    assert [(r.cst_id, r.cst_key, r.cst_marital_status, r.cst_gndr, r.cst_create_date) for r in latest] == [
        (7, "CR7", "Single", "Male", dt.date(2021, 5, 1))
    ]
    every = S.silver_customers(bronze, SCRIPTED).collect()
    assert sorted((r.cst_key, r.cst_firstname, r.cst_marital_status) for r in every if r.cst_firstname) == [
        ("CR7", "Ann", "Married"),
        ("CR7", "Ann", "Single"),
    ]
    assert {r.cst_marital_status for r in every} == {"Married", "Single", "n/a"}


def test_demographics_under_presets(spark):
    rows = [
        ("NASAW1", "2025-01-01", "fem"),
        ("nasAW2\r", "2025-01-02", "Male\r"),
        (" NASNAS3", "1910-06-01", None),
        ("AW4", "0000-00-00", "female"),
    ]
    bronze = B.type_demographics(spark.createDataFrame(rows, RAW["erp_cust_az12"]))
    prefix = [(r.cid, r.bdate, r.gen) for r in S.silver_demographics(bronze, DEFAULT).collect()]
    assert prefix == [
        ("AW1", dt.date(2025, 1, 1), "Female"),
        ("AW2", None, "Male"),
        ("NAS3", dt.date(1910, 6, 1), "n/a"),
        ("AW4", None, "Female"),
    ]
    words = [(r.cid, r.gen) for r in S.silver_demographics(bronze, HAND_RUN).collect()]
    assert words == [("AW1", "N/A"), ("AW2\r", "N/A"), (" NASNAS3", "N/A"), ("AW4", "Female")]
    kept = [r.bdate for r in S.silver_demographics(bronze, SCRIPTED).collect()]
    assert kept[1] == dt.date(2025, 1, 2)  # the scripted flavour keeps future birthdates


def _products(spark, rows):
    return B.type_products(spark.createDataFrame(rows, RAW["crm_prd_info"]))


def test_product_history_and_double_filed_numbers(spark):
    rows = [
        (1, "AA-BB-X", "Frame ", 10, "r ", "2011-07-01", "2000-01-01"),
        (2, "AA-BB-X", "Frame", None, "M", "2012-07-01", ""),
        (3, "AA-BB-X", "Frame", 12, "s", "2013-07-01", None),
        (4, "CC-DD-X", "Frame", 5, "T", "2013-01-01", None),
        (5, "AA-BB", "Short", 1, None, "2013-01-01", None),
    ]
    silver = S.silver_products(_products(spark, rows), DEFAULT)
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_nm, r.prd_cost, r.prd_line, r.prd_end_dt) for r in silver.collect()}
    assert got == {
        1: ("AA_BB", "X", "Frame", 10, "Road", dt.date(2012, 6, 30)),
        2: ("AA_BB", "X", "Frame", 0, "Mountain", dt.date(2013, 6, 30)),
        3: ("AA_BB", "X", "Frame", 12, "Other Sales", None),
        4: ("CC_DD", "X", "Frame", 5, "Touring", None),
        5: ("AA_BB", "", "Short", 1, "n/a", None),
    }
    raw_costs = {r.prd_id: (r.prd_nm, r.prd_cost) for r in S.silver_products(_products(spark, rows), HAND_RUN).collect()}
    assert raw_costs[1] == ("Frame ", 10) and raw_costs[2] == ("Frame", None)
    categories = spark.createDataFrame([("AA_BB", "A", "B", "Yes")], RAW["erp_px_cat_g1v2"])
    dim = G.dim_products(silver, categories)
    current = sorted((r.product_key, r.product_id, r.category) for r in dim.collect())
    assert current == [(1, 5, "A"), (2, 4, None), (3, 3, "A")]
    sales = spark.createDataFrame(
        [("SO1", "X", 1, 20140101, 20140102, 20140103, Decimal(10), 1, Decimal(10)), ("SO2", "Y", None, 0, 0, 0, None, None, None)],
        RAW["crm_sales_details"],
    )
    customers = spark.createDataFrame([(1, 1)], "customer_key bigint, customer_id bigint")
    fact = G.fact_sales(S.silver_sales(sales), dim, customers)
    got = sorted((r.order_number, r.product_key, r.customer_key) for r in fact.collect())
    # X is current under two categories, so its line doubles; the unknown product keeps a NULL key
    assert got == [("SO1", 2, 1), ("SO1", 3, 1), ("SO2", None, None)]


def test_equal_starts_close_before_they_open(spark):
    rows = [(1, "AA-BB-X", "n", 1, "M", "2012-01-01", None), (2, "AA-BB-X", "n", 1, "M", "2012-01-01", None)]
    out = {r.prd_id: r.prd_end_dt for r in S.silver_products(_products(spark, rows)).collect()}
    assert out == {1: dt.date(2011, 12, 31), 2: None}


def test_fact_rows_equal_sales_rows_when_dimension_keys_are_unique(spark, sf001):
    from stratum.plans.layers import Layers

    layers = Layers.from_extracts(spark, sf001)
    dp = layers.dim_products()
    dc = layers.dim_customers()
    unique_products = dp.groupBy("product_number").count().where("count > 1").count() == 0
    unique_customers = dc.groupBy("customer_id").count().where("count > 1").count() == 0
    fact_rows = layers.fact_sales().count()
    sales_rows = layers.silver("crm_sales_details").count()
    if unique_products and unique_customers:
        assert fact_rows == sales_rows
    else:
        assert fact_rows >= sales_rows
    dedup_p = dp.dropDuplicates(["product_number"])
    dedup_c = dc.dropDuplicates(["customer_id"])
    assert G.fact_sales(layers.silver("crm_sales_details"), dedup_p, dedup_c).count() == sales_rows
