"""Gold layer: the star schema.

``dim_customers`` and ``dim_products`` carry dense surrogate keys numbered in a
fixed global order after their joins; ``fact_sales`` swaps the sales lines'
natural keys for those surrogate keys.  Dimensions are materialised once (the
numbering checkpoints them), so their exact row counts are known and the fact
join can decide between a broadcast and a salted shuffle join on facts, not
estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import prefer_master
from stratum.operators.joins import DEFAULT_BROADCAST_ROWS, enrich, left_join_checked, resolve_surrogate_keys
from stratum.operators.cleanse import current_versions
from stratum.operators.keys import assign_surrogate_key_counted
from stratum.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
)

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
)
FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering: CRM customers with ERP attributes.

    Both lookups join on the conformed customer number; unmatched customers keep
    NULLs and a repeated lookup number multiplies the customer's rows.  The
    lookups are broadcast when their counted size allows, else salted on hot keys.
    """
    demo = demographics.select(F.col("cid").alias("__d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("__l_cid"), "cntry")
    joined = enrich(customers, [(demo, "cst_key", "__d_cid", None), (loc, "cst_key", "__l_cid", None)])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Ten-column customer dimension numbered by customer id, then every other column."""
    return dim_customers_counted(customers, demographics, locations)[0]


def dim_customers_counted(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> tuple[DataFrame, int]:
    """The customer dimension and its exact row count (known from the numbering)."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS]
    return assign_surrogate_key_counted(rows, "customer_key", order)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open end date) with their category attributes."""
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    current = current_versions(products, "prd_end_dt")
    joined = left_join_checked(current, cats, "cat_id", "__cat_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


PRODUCT_ORDER = ("start_date", "product_number") + tuple(
    c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number")
)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Eleven-column product dimension numbered by start date, product number, then the rest."""
    return dim_products_counted(products, categories)[0]


def dim_products_counted(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """The product dimension and its exact row count (known from the numbering)."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER]
    return assign_surrogate_key_counted(rows, "product_key", order)


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    *,
    product_attributes: Sequence[str] = (),
    customer_attributes: Sequence[str] = (),
    products_rows: int | None = None,
    customers_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Sales fact: one row per silver sales line times its dimension matches.

    ``products`` and ``customers`` are the numbered dimensions.  A line with no
    match keeps a NULL key.  ``*_attributes`` carry extra dimension columns onto
    the fact in the same join, so reports by country or category need no second
    join of the fact.
    """
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("__prd_key"),
        F.col("sls_cust_id").alias("__cust_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    with_customer = resolve_surrogate_keys(
        lines,
        [
            (products, "__prd_key", "product_number", "product_key", products_rows, product_attributes),
            (customers, "__cust_id", "customer_id", "customer_key", customers_rows, customer_attributes),
        ],
        broadcast_rows=broadcast_rows,
    )
    extra = [*product_attributes, *customer_attributes]
    return with_customer.select(*FACT_COLUMNS, *extra)


# ---------------------------------------------------------------------------
# DuckDB statements over the raw extracts.
CUSTOMER_ROWS_SQL = f"""
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM ({SILVER_CUSTOMERS_SQL}) c
LEFT JOIN ({SILVER_DEMOGRAPHICS_SQL}) d ON c.cst_key = d.cid
LEFT JOIN ({SILVER_LOCATIONS_SQL}) l ON c.cst_key = l.cid
"""

DIM_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in CUSTOMER_COLUMNS)})
            AS BIGINT) AS customer_key, *
FROM ({CUSTOMER_ROWS_SQL})
"""

PRODUCT_ROWS_SQL = f"""
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM ({SILVER_PRODUCTS_SQL}) p
LEFT JOIN ({SILVER_CATEGORIES_SQL}) c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
"""

DIM_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PRODUCT_ORDER)})
            AS BIGINT) AS product_key,
       {', '.join(PRODUCT_COLUMNS)}
FROM ({PRODUCT_ROWS_SQL})
"""

FACT_SALES_SQL = f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM ({SILVER_SALES_SQL}) s
LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON s.sls_prd_key = p.product_number
LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON s.sls_cust_id = c.customer_id
"""
