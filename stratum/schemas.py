"""Declared schemas of the extracts and of every warehouse layer.

Nothing is inferred: each table maps to one StructType with every field
nullable, because the extracts declare no key or NOT NULL constraint.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(10,2)": T.DecimalType(10, 2),
}


def _schema(ddl: str) -> T.StructType:
    """Build a nullable StructType from ``"name TYPE, name TYPE, ..."`` (types above)."""
    fields = []
    for item in re.split(r",\s*(?![0-9])", ddl):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw extracts as they arrive (text where the source system writes text).
RAW = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date STRING"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt STRING, prd_end_dt STRING"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales DECIMAL(10,2), sls_quantity INT, "
        "sls_price DECIMAL(10,2)"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate STRING, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

EXTRACTS = tuple(RAW)

# Delivery log of the sales extracts: read by one report, not loaded into the warehouse.
DELIVERIES = {"crm_sales_arrivals": _schema("arr_ord_num STRING, arr_extract_dt INT")}

# Extract columns that hold dates as text.
TEXT_DATES = ("cst_create_date", "prd_start_dt", "prd_end_dt", "bdate")

# Bronze: typed copies.  Every text date becomes a date plus a boolean marker
# that is true when the text was present but not a valid date.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "cst_create_date_invalid BOOLEAN"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ, "
        "prd_start_dt_invalid BOOLEAN, prd_end_dt_invalid BOOLEAN"
    ),
    "crm_sales_details": RAW["crm_sales_details"],
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, bdate_invalid BOOLEAN"),
    "erp_loc_a101": RAW["erp_loc_a101"],
    "erp_px_cat_g1v2": RAW["erp_px_cat_g1v2"],
}

# Silver: conformed tables, each stamped with the load time of its run.
SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

# Gold: the star schema.
GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

LOAD_LOG = _schema(
    "table_name STRING, load_time TIMESTAMP, status STRING, message STRING"
)

QUALITY_REPORT = _schema(
    "check STRING, table_name STRING, kind STRING, n_rows BIGINT, passed BOOLEAN"
)
