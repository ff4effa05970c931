"""Bronze layer: typed copies of the raw extracts.

Values stay exactly as the extract holds them.  Every text date becomes a date
(NULL when the text is not a valid ``yyyy-MM-dd`` calendar day) plus a boolean
``<col>_invalid`` marker that is true when the text was present but invalid, so
a later purge can tell a zero or malformed date from a true NULL.  Typing is a
projection over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import invalid_text_date, parse_iso_date

CUSTOMER_COLUMNS = (
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)


def type_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        *CUSTOMER_COLUMNS,
        parse_iso_date("cst_create_date").alias("cst_create_date"),
        invalid_text_date("cst_create_date").alias("cst_create_date_invalid"),
    )


def type_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "prd_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        parse_iso_date("prd_start_dt").cast("timestamp_ntz").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").cast("timestamp_ntz").alias("prd_end_dt"),
        invalid_text_date("prd_start_dt").alias("prd_start_dt_invalid"),
        invalid_text_date("prd_end_dt").alias("prd_end_dt_invalid"),
    )


def type_demographics(raw: DataFrame) -> DataFrame:
    return raw.select(
        "cid",
        parse_iso_date("bdate").alias("bdate"),
        "gen",
        invalid_text_date("bdate").alias("bdate_invalid"),
    )


def type_sales(raw: DataFrame) -> DataFrame:
    return raw


def type_locations(raw: DataFrame) -> DataFrame:
    return raw


def type_categories(raw: DataFrame) -> DataFrame:
    return raw


TYPERS = {
    "crm_cust_info": type_customers,
    "crm_prd_info": type_products,
    "crm_sales_details": type_sales,
    "erp_cust_az12": type_demographics,
    "erp_loc_a101": type_locations,
    "erp_px_cat_g1v2": type_categories,
}


def purge_invalid_create_dates(customers: DataFrame) -> DataFrame:
    """Drop customers whose create date was present but invalid; NULL dates stay."""
    return customers.where(~F.coalesce(F.col("cst_create_date_invalid"), F.lit(False)))


def invalid_create_date_rows(raw: DataFrame) -> DataFrame:
    """The raw customer rows the purge removes, exactly as the extract holds them."""
    return raw.where(invalid_text_date("cst_create_date"))


def bronze_customers(raw: DataFrame) -> DataFrame:
    """Typed, purged bronze customers without the (now always false) marker."""
    return purge_invalid_create_dates(type_customers(raw)).drop("cst_create_date_invalid")


# DuckDB expressions that mirror the Spark ones, for the SQL statements of each query.
def iso_date_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def invalid_date_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {iso_date_sql(c)} IS NULL)"


BRONZE_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       {iso_date_sql('cst_create_date')} AS cst_create_date
FROM crm_cust_info
WHERE NOT {invalid_date_sql('cst_create_date')}
"""

INVALID_CREATE_DATES_SQL = f"""
SELECT * FROM crm_cust_info WHERE {invalid_date_sql('cst_create_date')}
"""

BRONZE_PRODUCTS_SQL = f"""
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line,
       CAST({iso_date_sql('prd_start_dt')} AS TIMESTAMP) AS prd_start_dt,
       CAST({iso_date_sql('prd_end_dt')} AS TIMESTAMP) AS prd_end_dt,
       {invalid_date_sql('prd_start_dt')} AS prd_start_dt_invalid,
       {invalid_date_sql('prd_end_dt')} AS prd_end_dt_invalid
FROM crm_prd_info
"""

BRONZE_DEMOGRAPHICS_SQL = f"""
SELECT cid, {iso_date_sql('bdate')} AS bdate, gen, {invalid_date_sql('bdate')} AS bdate_invalid
FROM erp_cust_az12
"""

BRONZE_ROW_COUNTS_SQL = f"""
SELECT 'crm_cust_info' AS table_name, count(*) AS n_rows FROM ({BRONZE_CUSTOMERS_SQL})
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
"""
