"""Silver layer: conformed, cleaned tables.

Each model is a pure function of its bronze DataFrame and the run's ``Rules``;
the load time is passed in so one timestamp stamps a whole run.  Only the
customer dedup (one shuffle by ``cst_id``) and the product history rebuild (one
shuffle by product key) move data between tasks; the other models are
projections that stay inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import (
    decode_codes,
    decode_prefixes,
    decode_synonyms,
    normalize_country,
    parse_int_date,
    repair_amount,
    repair_price,
    scrub,
    space_trim,
    strip_key_prefix,
    strip_key_separators,
    within_as_of,
)
from stratum.functions.codes import GENDER, GENDER_SYNONYMS, MARITAL_STATUS, PRODUCT_LINE
from stratum.operators.cleanse import (
    drop_null_keys,
    split_composite_key,
    stamp_load_time,
    truncate_to_date,
)
from stratum.operators.history import derive_end_dates, latest_per_key
from stratum.plans.bronze import iso_date_sql, invalid_date_sql
from stratum.rules import DEFAULT, Rules

# Tie order of customer versions that share a create date (raw text, NULLs first).
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
# Tie order of product versions that share a start date: the id, then the other
# loaded columns, so only identical rows remain tied (NULLs first).
PRODUCT_TIEBREAK = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def _cleaned(df: DataFrame, columns: dict[str, Column], at, *carry) -> DataFrame:
    out = df.select(*[c.alias(name) for name, c in columns.items()], *carry)
    return out if at is None else stamp_load_time(out, at)


def customer_versions(bronze: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """The purged bronze customer rows to clean: the newest per ``cst_id``, or every row with an id.

    The newest version has the latest create date; NULL dates lose; remaining ties go to
    the smallest raw text of the other columns.
    """
    df = drop_null_keys(bronze, ["cst_id"])
    if not rules.keep_latest_customer:
        return df
    newest = [F.col("cst_create_date").desc_nulls_last()]
    return latest_per_key(df, ["cst_id"], newest + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK])


def customer_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    clean = scrub if rules.scrub_text else space_trim
    return {
        "cst_id": F.col("cst_id"),
        "cst_key": scrub("cst_key") if rules.scrub_text else F.col("cst_key"),
        "cst_firstname": clean("cst_firstname"),
        "cst_lastname": clean("cst_lastname"),
        "cst_marital_status": decode_codes("cst_marital_status", MARITAL_STATUS),
        "cst_gndr": decode_codes("cst_gndr", GENDER),
        "cst_create_date": F.col("cst_create_date").cast("date"),
    }


def silver_customers(bronze: DataFrame, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """One cleaned row per ``cst_id`` (newest version) or every row, per ``rules``."""
    return _cleaned(customer_versions(bronze, rules), customer_columns(rules), at)


def product_keys(bronze: DataFrame) -> DataFrame:
    """Bronze product versions with dates for timestamps and the source key split in two."""
    return split_composite_key(truncate_to_date(bronze, ["prd_start_dt"]), "prd_key", "cat_id", "__number")


def product_history(bronze: DataFrame) -> DataFrame:
    """Bronze product versions with split keys and the end date derived from the next start.

    The end date is derived among rows sharing the full source key (before it
    is shortened), ordered by start (NULLs first), then ``prd_id`` and the
    other loaded columns.  The extract's own end date is discarded.
    """
    df = truncate_to_date(bronze, ["prd_start_dt"])
    df = derive_end_dates(df, ["prd_key"], "prd_start_dt", PRODUCT_TIEBREAK, "__end")
    return split_composite_key(df, "prd_key", "cat_id", "__number")


def product_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    cost = F.coalesce(F.col("prd_cost"), F.lit(0)) if rules.default_null_cost else F.col("prd_cost")
    return {
        "prd_id": F.col("prd_id"),
        "cat_id": F.col("cat_id"),
        "prd_key": F.col("__number"),
        "prd_nm": scrub("prd_nm") if rules.scrub_text else F.col("prd_nm"),
        "prd_cost": cost.cast("int"),
        "prd_line": decode_codes("prd_line", PRODUCT_LINE),
        "prd_start_dt": F.col("prd_start_dt"),
        "prd_end_dt": F.col("__end"),
    }


def silver_products(bronze: DataFrame, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """Split the key, clean the name, default the cost, decode the line, rebuild validity."""
    return _cleaned(product_history(bronze), product_columns(rules), at)


def sales_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    """Both repairs read the raw amount, quantity and price of the same row."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    key = scrub if rules.scrub_text else F.col
    return {
        "sls_ord_num": key("sls_ord_num"),
        "sls_prd_key": key("sls_prd_key"),
        "sls_cust_id": F.col("sls_cust_id").cast("bigint"),
        "sls_order_dt": parse_int_date("sls_order_dt"),
        "sls_ship_dt": parse_int_date("sls_ship_dt"),
        "sls_due_dt": parse_int_date("sls_due_dt"),
        "sls_sales": repair_amount(a, q, p),
        "sls_quantity": F.col("sls_quantity").cast("int"),
        "sls_price": repair_price(a, q, p),
    }


def silver_sales(
    bronze: DataFrame, rules: Rules = DEFAULT, at=None, carry: tuple = ()
) -> DataFrame:
    """Clean keys, convert integer dates, repair amount and price from the raw row.

    No row is dropped.  ``carry`` adds extra columns computed from the raw row (for
    checks that need raw and cleaned values in one scan).
    """
    return _cleaned(bronze, sales_columns(rules), at, *carry)


def demographic_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    bdate = F.col("bdate").cast("date")
    return {
        "cid": strip_key_prefix(scrub("cid") if rules.scrub_text else "cid"),
        "bdate": within_as_of(bdate, rules.as_of) if rules.null_future_birthdates else bdate,
        "gen": decode_prefixes("gen", GENDER) if rules.gender_by_prefix else decode_synonyms("gen", GENDER_SYNONYMS),
    }


def silver_demographics(bronze: DataFrame, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """Align the customer number with the CRM, clean the birthdate, standardise gender."""
    return _cleaned(bronze, demographic_columns(rules), at)


def location_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    return {
        "cid": strip_key_separators(scrub("cid") if rules.scrub_text else "cid"),
        "cntry": normalize_country("cntry", clean=scrub if rules.scrub_text else space_trim),
    }


def silver_locations(bronze: DataFrame, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """Drop separators from the customer number; country codes to names."""
    return _cleaned(bronze, location_columns(rules), at)


def category_columns(rules: Rules = DEFAULT) -> dict[str, Column]:
    return {c: scrub(c) if rules.scrub_text else F.col(c) for c in ("id", "cat", "subcat", "maintenance")}


def silver_categories(bronze: DataFrame, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """Remove stray line breaks and padding from every column (case kept)."""
    return _cleaned(bronze, category_columns(rules), at)


MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


# Per table: the rows that silver holds, from bronze, and how their columns are cleaned.
PARTS = {
    "crm_cust_info": (customer_versions, customer_columns),
    "crm_prd_info": (product_history, product_columns),
    "crm_sales_details": (lambda bronze: bronze, sales_columns),
    "erp_cust_az12": (lambda bronze: bronze, demographic_columns),
    "erp_loc_a101": (lambda bronze: bronze, location_columns),
    "erp_px_cat_g1v2": (lambda bronze: bronze, category_columns),
}


# ---------------------------------------------------------------------------
# The same definitions as DuckDB SQL over the raw extracts (views named like
# the extracts), used to test the Spark models.
def scrub_sql(c: str) -> str:
    return f"trim(replace(replace({c}, chr(13), ''), chr(10), ''), ' ')"


def upper_trim_sql(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def int_date_sql(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)"
    )


SILVER_CUSTOMERS_ALL_VERSIONS_SQL = f"""
SELECT cst_id,
       {scrub_sql('cst_key')} AS cst_key,
       {scrub_sql('cst_firstname')} AS cst_firstname,
       {scrub_sql('cst_lastname')} AS cst_lastname,
       CASE {upper_trim_sql('cst_marital_status')} WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE {upper_trim_sql('cst_gndr')} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       {iso_date_sql('cst_create_date')} AS cst_create_date
FROM crm_cust_info
WHERE cst_id IS NOT NULL AND NOT {invalid_date_sql('cst_create_date')}
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id,
       {scrub_sql('cst_key')} AS cst_key,
       {scrub_sql('cst_firstname')} AS cst_firstname,
       {scrub_sql('cst_lastname')} AS cst_lastname,
       CASE {upper_trim_sql('cst_marital_status')} WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS cst_marital_status,
       CASE {upper_trim_sql('cst_gndr')} WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS cst_gndr,
       d AS cst_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY d DESC NULLS LAST,
           cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
           cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM (SELECT *, {iso_date_sql('cst_create_date')} AS d FROM crm_cust_info
        WHERE cst_id IS NOT NULL AND NOT {invalid_date_sql('cst_create_date')})
) WHERE rn = 1
"""

PRODUCT_ORDER_SQL = (
    f"{iso_date_sql('prd_start_dt')} ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST, "
    f"prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, {iso_date_sql('prd_end_dt')} ASC NULLS FIRST"
)

_PRODUCT_BASE_SQL = f"""
SELECT *, {iso_date_sql('prd_start_dt')} AS s,
       CAST(lead({iso_date_sql('prd_start_dt')}) OVER (PARTITION BY prd_key ORDER BY {PRODUCT_ORDER_SQL})
            - INTERVAL 1 DAY AS DATE) AS e
FROM crm_prd_info
"""

_PRODUCT_LINE_SQL = (
    f"CASE {upper_trim_sql('prd_line')} WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END"
)

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       {scrub_sql('prd_nm')} AS prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       {_PRODUCT_LINE_SQL} AS prd_line,
       s AS prd_start_dt,
       e AS prd_end_dt
FROM ({_PRODUCT_BASE_SQL})
"""

SILVER_PRODUCTS_KEEP_NULL_COST_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       prd_cost,
       {_PRODUCT_LINE_SQL} AS prd_line,
       s AS prd_start_dt,
       e AS prd_end_dt
FROM ({_PRODUCT_BASE_SQL})
"""

SILVER_SALES_SQL = f"""
SELECT {scrub_sql('sls_ord_num')} AS sls_ord_num,
       {scrub_sql('sls_prd_key')} AS sls_prd_key,
       sls_cust_id,
       {int_date_sql('sls_order_dt')} AS sls_order_dt,
       {int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(round(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                         OR (sls_quantity * abs(sls_price) IS NOT NULL
                             AND sls_quantity * abs(sls_price) <> sls_sales)
                       THEN sls_quantity * abs(sls_price) ELSE sls_sales END) AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(round(CASE WHEN sls_price IS NULL OR sls_price <= 0
                       THEN CAST(sls_sales AS DECIMAL(38,10)) / nullif(sls_quantity, 0)
                       ELSE sls_price END) AS INTEGER) AS sls_price
FROM crm_sales_details
"""

_BDATE_SQL = (
    f"(CASE WHEN {iso_date_sql('bdate')} <= DATE '2025-01-01' THEN {iso_date_sql('bdate')} END)"
)

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substring({scrub_sql('cid')}, 1, 3)) = 'NAS'
            THEN substring({scrub_sql('cid')}, 4) ELSE {scrub_sql('cid')} END AS cid,
       {_BDATE_SQL} AS bdate,
       CASE WHEN starts_with(upper({scrub_sql('gen')}), 'F') THEN 'Female'
            WHEN starts_with(upper({scrub_sql('gen')}), 'M') THEN 'Male'
            ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_DEMOGRAPHICS_WHOLE_WORD_SQL = f"""
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       {_BDATE_SQL} AS bdate,
       CASE WHEN {upper_trim_sql('gen')} IN ('F', 'FEMALE') THEN 'Female'
            WHEN {upper_trim_sql('gen')} IN ('M', 'MALE') THEN 'Male'
            ELSE 'N/A' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace({scrub_sql('cid')}, '-', '') AS cid,
       CASE WHEN upper({scrub_sql('cntry')}) = 'DE' THEN 'Germany'
            WHEN upper({scrub_sql('cntry')}) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR {scrub_sql('cntry')} = '' THEN 'n/a'
            ELSE {scrub_sql('cntry')} END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT {scrub_sql('id')} AS id, {scrub_sql('cat')} AS cat, {scrub_sql('subcat')} AS subcat,
       {scrub_sql('maintenance')} AS maintenance
FROM erp_px_cat_g1v2
"""
