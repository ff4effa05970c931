"""Reports over the star schema and the conformed tables.

Reports that need a dimension attribute (country, category) take it through
the fact's own dimension join instead of joining the fact a second time, so
the largest table is shuffled (or streamed past a broadcast) once.  Every
aggregate is decomposable (counts, sums, min/max, distinct counts planned as
two-phase aggregation), so a hot customer or product is combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import amount_rule_broken, repair_amount, repair_price
from stratum.operators.joins import find_unmatched, keep_referenced, left_join_checked
from stratum.plans.gold import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL
from stratum.plans.layers import Layers
from stratum.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
)


def _sum_or_null(c: str) -> F.Column:
    return F.sum(F.col(c)).cast("bigint")


def sales_by_country_year(layers: Layers) -> DataFrame:
    fact = layers.fact_sales(customer_attributes=["country"])
    return fact.groupBy(
        F.col("country"), F.year("order_date").cast("int").alias("order_year")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_number").alias("n_orders"),
        _sum_or_null("sales_amount").alias("sales_amount"),
        _sum_or_null("quantity").alias("quantity"),
    )


def sales_by_category_month(layers: Layers) -> DataFrame:
    fact = layers.fact_sales(product_attributes=["category", "subcategory"])
    return fact.groupBy(
        "category", "subcategory", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _sum_or_null("sales_amount").alias("sales_amount"),
        _sum_or_null("quantity").alias("quantity"),
    )


def customer_sales_summary(layers: Layers) -> DataFrame:
    fact = layers.fact_sales().where(F.col("customer_key").isNotNull())
    return fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        _sum_or_null("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_products_by_revenue(layers: Layers, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by product key).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged on one
    task, so only n rows per partition move; the ranked rows then pick up
    their names from the dimension through a join whose small side is those n
    rows.
    """
    revenue = (
        layers.fact_sales()
        .where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum_or_null("sales_amount").alias("revenue"))
    )
    top = revenue.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc()).limit(n)
    dim = layers.dim_products().select("product_key", "product_number", "product_name")
    named = dim.join(F.broadcast(top), "product_key", "inner")
    rank = F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    )
    return named.select(
        rank.cast("int").alias("rank"), "product_key", "product_number", "product_name", "revenue"
    )


def sales_by_product_line_year(layers: Layers) -> DataFrame:
    """Lines, orders, revenue and quantity per decoded product line and order year."""
    fact = layers.fact_sales(product_attributes=["product_line"])
    return fact.groupBy(
        "product_line", F.year("order_date").cast("int").alias("order_year")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_number").alias("n_orders"),
        _sum_or_null("sales_amount").alias("sales_amount"),
        _sum_or_null("quantity").alias("quantity"),
    )


# Age bands (in whole years at the as-of day) used by the customer profile.
AGE_BANDS = ((0, 25, "under 25"), (25, 35, "25-34"), (35, 50, "35-49"), (50, 65, "50-64"), (65, None, "65 and over"))


def customers_by_age_band(layers: Layers) -> DataFrame:
    """Customers (dimension rows) and their revenue per age band at the as-of day.

    Age is completed years at the as-of day (one less before that year's
    birthday); a missing birthdate is the band 'unknown'.  Revenue sums the
    customer's fact rows.
    """
    as_of = layers.rules.as_of
    fact = layers.fact_sales(customer_attributes=["birthdate"])
    b = F.col("birthdate")
    before_birthday = (F.month(b) > as_of.month) | ((F.month(b) == as_of.month) & (F.dayofmonth(b) > as_of.day))
    age = F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = None
    for lo, hi, label in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit("unknown"))
    dims = layers.dim_customers().select("customer_key", "birthdate")
    customers = dims.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("n_customers"))
    revenue = fact.where(F.col("customer_key").isNotNull()).groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _sum_or_null("sales_amount").alias("sales_amount"),
    )
    return customers.join(revenue, "age_band", "full_outer").select(
        "age_band",
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "sales_amount",
    )


def product_version_counts(layers: Layers) -> DataFrame:
    return layers.silver("crm_prd_info").groupBy("cat_id", "prd_key").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("prd_start_dt").alias("first_start_dt"),
        F.max("prd_start_dt").alias("last_start_dt"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("n_open"),
    )


def sales_repair_counts(layers: Layers) -> DataFrame:
    """Lines whose amount or price needed repair, and lines still inconsistent after it.

    One scan: the repair conditions read the raw row and the residual rule reads
    the repaired values of the same row.
    """
    raw = layers.bronze("crm_sales_details")
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    expected = q.cast("decimal(20,0)") * F.abs(p)
    amount_repaired = a.isNull() | (a <= 0) | (expected.isNotNull() & (expected != a))
    price_repaired = p.isNull() | (p <= 0)
    still_broken = amount_rule_broken(repair_amount(a, q, p), q, repair_price(a, q, p))
    return raw.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(amount_repaired, F.lit(False))).alias("n_amount_repaired"),
        F.count_if(F.coalesce(price_repaired, F.lit(False))).alias("n_price_repaired"),
        F.count_if(F.coalesce(still_broken, F.lit(False))).alias("n_still_inconsistent"),
    )


def fact_sales_point_in_time(layers: Layers) -> DataFrame:
    """Each sales line with the product version valid on its order date (both ends inclusive)."""
    lines = layers.silver("crm_sales_details").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
    )
    versions = layers.silver("crm_prd_info").select(
        F.col("prd_key").alias("__v_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("__v_start"),
        F.col("prd_end_dt").alias("__v_end"),
    )
    valid = (F.col("__v_start") <= F.col("order_date")) & (
        F.col("__v_end").isNull() | (F.col("order_date") <= F.col("__v_end"))
    )
    joined = left_join_checked(lines, versions, "product_number", "__v_key", condition=valid)
    return joined.select(
        "order_number", "product_number", "order_date", "product_id", "cost", "sales_amount"
    )


def products_without_category(layers: Layers) -> DataFrame:
    current = layers.silver("crm_prd_info").where(F.col("prd_end_dt").isNull())
    return find_unmatched(current, "cat_id", layers.silver("erp_px_cat_g1v2"), "id").select(
        "prd_id", "cat_id", "prd_key", "prd_nm"
    )


def products_sold(layers: Layers) -> DataFrame:
    products = layers.silver("crm_prd_info")
    sold = keep_referenced(products, "prd_key", layers.silver("crm_sales_details"), "sls_prd_key")
    return sold.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"
    )


# ---------------------------------------------------------------------------
# DuckDB statements.
SALES_BY_COUNTRY_YEAR_SQL = f"""
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS n_lines,
       count(DISTINCT f.order_number) AS n_orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_MONTH_SQL = f"""
SELECT p.category, p.subcategory, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       count(*) AS n_lines, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_key = p.product_key
GROUP BY 1, 2, 3
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
SELECT customer_key, count(DISTINCT order_number) AS n_orders, count(*) AS n_lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM ({FACT_SALES_SQL}) WHERE customer_key IS NOT NULL
GROUP BY customer_key
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC NULLS LAST, r.product_key ASC) AS INTEGER) AS rank,
       r.product_key, p.product_number, p.product_name, r.revenue
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue
      FROM ({FACT_SALES_SQL}) WHERE product_key IS NOT NULL GROUP BY product_key
      ORDER BY revenue DESC NULLS LAST, product_key ASC LIMIT 10) r
JOIN ({DIM_PRODUCTS_SQL}) p ON p.product_key = r.product_key
"""

PRODUCT_VERSION_COUNTS_SQL = f"""
SELECT cat_id, prd_key, count(*) AS n_versions, min(prd_start_dt) AS first_start_dt,
       max(prd_start_dt) AS last_start_dt, count(*) FILTER (WHERE prd_end_dt IS NULL) AS n_open
FROM ({SILVER_PRODUCTS_SQL}) GROUP BY cat_id, prd_key
"""

_BROKEN_SQL = (
    "(s IS NULL OR q IS NULL OR p IS NULL OR s <= 0 OR q <= 0 OR p <= 0 "
    "OR CAST(s AS BIGINT) <> CAST(q AS BIGINT) * CAST(p AS BIGINT))"
)

SALES_REPAIR_COUNTS_SQL = f"""
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE sls_sales IS NULL OR sls_sales <= 0
            OR (sls_quantity * abs(sls_price) IS NOT NULL
                AND sls_quantity * abs(sls_price) <> sls_sales)) AS n_amount_repaired,
       count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) AS n_price_repaired,
       (SELECT count(*) FROM (SELECT sls_sales AS s, sls_quantity AS q, sls_price AS p
                              FROM ({SILVER_SALES_SQL})) WHERE {_BROKEN_SQL}) AS n_still_inconsistent
FROM crm_sales_details
"""

FACT_SALES_POINT_IN_TIME_SQL = f"""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       p.prd_id AS product_id, p.prd_cost AS cost, s.sls_sales AS sales_amount
FROM ({SILVER_SALES_SQL}) s
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""

PRODUCTS_WITHOUT_CATEGORY_SQL = f"""
SELECT prd_id, cat_id, prd_key, prd_nm FROM ({SILVER_PRODUCTS_SQL}) p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM ({SILVER_CATEGORIES_SQL}) c WHERE c.id = p.cat_id)
"""

PRODUCTS_SOLD_SQL = f"""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM ({SILVER_PRODUCTS_SQL}) p
WHERE EXISTS (SELECT 1 FROM ({SILVER_SALES_SQL}) s WHERE s.sls_prd_key = p.prd_key)
"""

SALES_BY_PRODUCT_LINE_YEAR_SQL = f"""
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS n_lines,
       count(DISTINCT f.order_number) AS n_orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_key = p.product_key
GROUP BY 1, 2
"""

_AGE_SQL = (
    "(2025 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1 "
    "AND day(birthdate) > 1) THEN 1 ELSE 0 END)"
)

_AGE_BAND_SQL = f"""
CASE WHEN {_AGE_SQL} >= 65 THEN '65 and over' WHEN {_AGE_SQL} >= 50 THEN '50-64'
     WHEN {_AGE_SQL} >= 35 THEN '35-49' WHEN {_AGE_SQL} >= 25 THEN '25-34'
     WHEN {_AGE_SQL} >= 0 THEN 'under 25' ELSE 'unknown' END
"""

CUSTOMERS_BY_AGE_BAND_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL}),
c AS (SELECT {_AGE_BAND_SQL} AS age_band, count(*) AS n_customers FROM d GROUP BY 1),
r AS (SELECT {_AGE_BAND_SQL} AS age_band, count(*) AS n_lines, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
      FROM ({FACT_SALES_SQL}) f JOIN d ON f.customer_key = d.customer_key GROUP BY 1)
SELECT coalesce(c.age_band, r.age_band) AS age_band, coalesce(n_customers, 0) AS n_customers,
       coalesce(n_lines, 0) AS n_lines, sales_amount
FROM c FULL OUTER JOIN r ON c.age_band = r.age_band
"""
