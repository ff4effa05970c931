"""Physical plans: no Python in the hot path, pruned scans, partial limits and aggregates."""

import contextlib
import datetime as dt
import io

import pytest

from stratum.plans import gold, jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


READ_ONLY_JOBS = [
    jobs.silver_customers_all_versions,
    jobs.silver_demographics_whole_word,
    jobs.silver_products_keep_null_cost,
    jobs.dim_customers,
    jobs.dim_products,
    jobs.fact_sales,
    jobs.sales_by_country_year,
    jobs.sales_by_category_month,
    jobs.customer_sales_summary,
    jobs.top_products_by_revenue,
    jobs.fact_sales_point_in_time,
    jobs.products_sold,
    jobs.customer_key_alignment,
    jobs.column_value_domains,
    jobs.layer_reconciliation,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_udfs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_customer_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    layers_df = jobs.silver_customers_all_versions(spark, sf001)
    assert "WindowGroupLimit" not in plan_text(layers_df)
    from stratum.plans.layers import Layers

    text = plan_text(Layers.from_extracts(spark, sf001).silver("crm_cust_info"))
    before_exchange = text.split("Exchange")[1]
    assert "WindowGroupLimit" in text and "WindowGroupLimit" in before_exchange


def test_dimensions_are_numbered_without_a_single_partition(spark, sf001):
    for job in (jobs.dim_customers, jobs.dim_products):
        assert "SinglePartition" not in plan_text(job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.untrimmed_customer_keys(spark, sf001))
    assert "ReadSchema: struct<cst_id:bigint,cst_key:string>" in text
    text = plan_text(jobs.invalid_product_costs(spark, sf001))
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in text


def test_null_filters_reach_the_scan(spark, sf001):
    # rows without a customer key are dropped, so the customer join becomes an
    # inner join and the NOT NULL filter reaches the sales scan, which reads
    # only the columns the summary needs
    text = plan_text(jobs.customer_sales_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(sls_cust_id)]" in text
    assert "sls_ship_dt" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_products_is_a_partial_top_n(spark, sf001):
    text = plan_text(jobs.top_products_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in text or "Limit" in text


def test_sales_lines_are_shuffled_once_with_millions_of_products_and_customers(spark):
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame(
        [("SO1", "P1", 7, day, day, day, 10, 1, 10), ("SO2", "P2", None, day, day, day, 20, 1, 20)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    products = spark.createDataFrame([(3, "P1")], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(4, 7)], "customer_key bigint, customer_id bigint")
    fact = gold.fact_sales(sales, products, customers, products_rows=4_000_000, customers_rows=24_000_000)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 2
    assert [("product" in j, "strategy=broadcast" in j) for j in sorted(joins, key=lambda j: "product" in j)] == [(False, False), (True, True)]
    found = {(r.order_number, r.product_key, r.customer_key) for r in fact.collect()}
    assert found == {("SO1", 3, 4), ("SO2", None, None)}
