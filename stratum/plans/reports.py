"""Quality checks, audits and profiles of the raw, silver and gold layers.

Each function takes a ``Layers`` and returns a DataFrame; checks return the
offending rows, reports one row per check.  Row rules of one table are counted
in a single scan (``rule_counts``); only key-uniqueness, distinct-value and
domain checks aggregate, and they combine map-side before shuffling.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratum.functions import parse_int_date, prefer_master, untrimmed
from stratum.functions.dates import invalid_text_date, parse_iso_date
from stratum.operators import quality as Q
from stratum.operators.cleanse import lookup_keys
from stratum.operators.joins import find_orphans, left_join_checked
from stratum.operators.history import compare_end_dates, derive_end_dates
from stratum.operators.profile import approx_column_distinct as _approx_columns
from stratum.operators.profile import distinct_by_group
from stratum.plans.bronze import BRONZE_CUSTOMERS_SQL, iso_date_sql
from stratum.plans.gold import (
    CUSTOMER_ROWS_SQL,
    PRODUCT_ROWS_SQL,
    DIM_CUSTOMERS_SQL,
    DIM_PRODUCTS_SQL,
    FACT_SALES_SQL,
)
from stratum.plans.layers import Layers
from stratum.plans.parallel import run_concurrently
from stratum.plans.silver import silver_sales
from stratum.plans.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_SALES_SQL,
    SILVER_CATEGORIES_SQL,
    PRODUCT_ORDER_SQL,
    SILVER_PRODUCTS_SQL,
    int_date_sql,
)
from stratum.rules import MAX_INT_DATE, MIN_BIRTHDATE, MIN_INT_DATE
from stratum.schemas import EXTRACTS


# -- raw-extract checks ----------------------------------------------------------
def duplicate_customer_ids(layers: Layers) -> DataFrame:
    return Q.find_bad_keys(layers.raw("crm_cust_info"), ["cst_id"])


def duplicate_product_ids(layers: Layers) -> DataFrame:
    return Q.find_bad_keys(layers.raw("crm_prd_info"), ["prd_id"])


def untrimmed_customer_keys(layers: Layers) -> DataFrame:
    return Q.check_whitespace(layers.raw("crm_cust_info"), ["cst_key"]).select("cst_id", "cst_key")


def untrimmed_product_names(layers: Layers) -> DataFrame:
    return Q.check_whitespace(layers.raw("crm_prd_info"), ["prd_nm"]).select("prd_id", "prd_nm")


def untrimmed_category_text(layers: Layers) -> DataFrame:
    return Q.check_whitespace(layers.raw("erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"])


def invalid_product_costs(layers: Layers) -> DataFrame:
    bad = Q.check_numeric_range(layers.raw("crm_prd_info"), "prd_cost", allow_zero=False)
    return bad.select("prd_id", "prd_key", "prd_cost")


def product_dates_out_of_order(layers: Layers) -> DataFrame:
    typed = layers.raw("crm_prd_info").select(
        "prd_id",
        "prd_key",
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").alias("prd_end_dt"),
    )
    return Q.check_date_order(typed, [("prd_start_dt", "prd_end_dt")])


def implausible_due_dates(layers: Layers) -> DataFrame:
    return Q.check_int_dates(layers.raw("crm_sales_details"), "sls_due_dt", MIN_INT_DATE, MAX_INT_DATE)


def customer_drill_down(layers: Layers, ids: Iterable[int]) -> DataFrame:
    return lookup_keys(layers.raw("crm_cust_info"), "cst_id", ids)


def valid_create_dates_sorted(layers: Layers) -> DataFrame:
    customers = layers.bronze("crm_cust_info")
    rows = customers.select("cst_create_date", "cst_id", "cst_key")
    return Q.sort_rows(rows, ["cst_create_date"], F.col("cst_create_date").isNotNull()).select("cst_create_date")


def product_end_date_audit(layers: Layers) -> DataFrame:
    """Stored end date beside the one derived from the next version's start."""
    typed = layers.raw("crm_prd_info").select(
        "prd_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        parse_iso_date("prd_start_dt").alias("prd_start_dt"),
        parse_iso_date("prd_end_dt").alias("stored_end_dt"),
    )
    tiebreak = ["prd_id", "prd_nm", "prd_cost", "prd_line", "stored_end_dt"]
    derived = derive_end_dates(typed, ["prd_key"], "prd_start_dt", tiebreak, "derived_end_dt")
    audit = compare_end_dates(derived, "stored_end_dt", "derived_end_dt", "ends_agree")
    return audit.select(
        "prd_id", "prd_key", "prd_start_dt", "stored_end_dt", "derived_end_dt", "ends_agree"
    )


_DATE_COLUMNS = (
    ("crm_cust_info", "cst_create_date", "text"),
    ("crm_prd_info", "prd_start_dt", "text"),
    ("crm_prd_info", "prd_end_dt", "text"),
    ("erp_cust_az12", "bdate", "text"),
    ("crm_sales_details", "sls_order_dt", "int"),
    ("crm_sales_details", "sls_ship_dt", "int"),
    ("crm_sales_details", "sls_due_dt", "int"),
)


def _invalid(col: str, kind: str):
    c = F.col(col)
    return invalid_text_date(c) if kind == "text" else (c.isNotNull() & parse_int_date(c).isNull())


class InvalidDates:
    """Rows with invalid dates, and per date column how many values are present and invalid.

    ``rows`` holds one row per invalid value, tagged by column, with the whole raw row as
    JSON; each table is scanned once.  ``counts()`` gives what was counted in that scan,
    so ``rows`` must have been written first.
    """

    def __init__(self, layers: Layers):
        self._spark = layers.spark
        self._seen: dict[str, Observation] = {}
        parts = []
        for table in dict.fromkeys(t for t, _, _ in _DATE_COLUMNS):
            columns = [(c, kind) for t, c, kind in _DATE_COLUMNS if t == table]
            raw = layers.raw(table)
            self._seen[table] = Observation(f"dates_{table}_{uuid.uuid4().hex[:8]}")
            counts = [F.count(c).alias(f"{c}__present") for c, _ in columns]
            counts += [F.count_if(_invalid(c, kind)).alias(f"{c}__invalid") for c, kind in columns]
            bad = [
                F.when(_invalid(c, kind), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                for c, kind in columns
            ]
            parts.append(
                raw.observe(self._seen[table], *counts)
                .withColumn("__bad", F.explode(F.array_compact(F.array(*bad))))
                .select(F.lit(table).alias("table_name"), "__bad.*", F.to_json(F.struct(*raw.columns)).alias("row"))
            )
        self.rows = reduce(DataFrame.unionByName, parts)

    def counts(self) -> DataFrame:
        """``(table_name, column_name, n_present, n_invalid)`` for every date column."""
        seen = {table: observed.get for table, observed in self._seen.items()}
        found = [(t, c, seen[t][f"{c}__present"], seen[t][f"{c}__invalid"]) for t, c, _ in _DATE_COLUMNS]
        return self._spark.createDataFrame(
            found, "table_name string, column_name string, n_present bigint, n_invalid bigint"
        )


def approx_column_distinct(layers: Layers) -> DataFrame:
    """Sketch-based distinct counts of every extract column; the six tables profile concurrently."""
    done = run_concurrently({t: (lambda t=t: _approx_columns(layers.raw(t), t)) for t in EXTRACTS})
    parts = [done[t] for t in EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- silver checks ---------------------------------------------------------------
def out_of_range_birthdates(layers: Layers) -> DataFrame:
    return Q.check_date_range(
        layers.silver("erp_cust_az12"), "bdate", MIN_BIRTHDATE, layers.rules.as_of
    )


def sales_dates_out_of_order(layers: Layers) -> DataFrame:
    bad = Q.check_date_order(
        layers.silver("crm_sales_details"),
        [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")],
    )
    return bad.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def inconsistent_sales_amounts(layers: Layers) -> DataFrame:
    return Q.check_amount_consistency(
        layers.silver("crm_sales_details"), "sls_sales", "sls_quantity", "sls_price"
    )


def gender_reconciliation(layers: Layers) -> DataFrame:
    """Distinct (CRM gender, ERP gender, picked gender) triples; locations play no part."""
    customers = layers.silver("crm_cust_info").select("cst_key", F.col("cst_gndr").alias("crm_gender"))
    demo = layers.silver("erp_cust_az12").select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender"))
    joined = left_join_checked(customers, demo, "cst_key", "__cid")
    return joined.select(
        "crm_gender", "erp_gender", prefer_master("crm_gender", "erp_gender").alias("gender")
    ).distinct()


def customer_key_alignment(layers: Layers) -> DataFrame:
    """Per conformed customer number: which sources know it, and how often.

    A union of the three key columns aggregated once by number (map-side
    combined), instead of a chain of full outer joins.
    """
    crm = layers.silver("crm_cust_info").select(F.col("cst_key").alias("n"), F.lit(0).alias("src"))
    demo = layers.silver("erp_cust_az12").select(F.col("cid").alias("n"), F.lit(1).alias("src"))
    loc = layers.silver("erp_loc_a101").select(F.col("cid").alias("n"), F.lit(2).alias("src"))
    keys = crm.unionByName(demo).unionByName(loc).where(F.col("n").isNotNull())
    return keys.groupBy(F.col("n").alias("customer_number")).agg(
        (F.count_if(F.col("src") == 0) > 0).alias("in_crm"),
        (F.count_if(F.col("src") == 1) > 0).alias("in_demographics"),
        (F.count_if(F.col("src") == 2) > 0).alias("in_locations"),
        F.count_if(F.col("src") == 1).cast("bigint").alias("n_demographics"),
        F.count_if(F.col("src") == 2).cast("bigint").alias("n_locations"),
    )


def column_value_domains(layers: Layers) -> DataFrame:
    """Value counts of every decoded or standardised silver and gold column."""
    targets = [
        ("crm_cust_info", "cst_marital_status", layers.silver("crm_cust_info")),
        ("crm_prd_info", "prd_line", layers.silver("crm_prd_info")),
        ("erp_cust_az12", "gen", layers.silver("erp_cust_az12")),
        ("erp_loc_a101", "cntry", layers.silver("erp_loc_a101")),
        ("erp_px_cat_g1v2", "maintenance", layers.silver("erp_px_cat_g1v2")),
        ("dim_customers", "gender", layers.customer_rows()),
    ]
    parts = [
        Q.value_counts(df, col).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(col).alias("value"),
            F.col("n_rows").cast("bigint"),
        )
        for table, col, df in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_quality_report(layers: Layers) -> DataFrame:
    """The sixteen silver checks: ``(check, table_name, kind, n_rows, passed)``."""
    cust = layers.silver("crm_cust_info")
    if not layers.reads_stored_silver:  # two checks use the newest versions; find these once
        cust = cust.select("cst_id", "cst_key", "cst_marital_status").checkpoint()
    prd = layers.silver("crm_prd_info")
    demo = layers.silver("erp_cust_az12")
    loc = layers.silver("erp_loc_a101")
    cat = layers.silver("erp_px_cat_g1v2")
    amounts = ("sls_sales", "sls_quantity", "sls_price")
    amount_rule = {"sales_amount_consistent": (Q.amount_rule_broken(*amounts), amounts)}
    due_rule = {"due_date_plausible": Q.implausible_int_date(F.col("__raw_due"), MIN_INT_DATE, MAX_INT_DATE)}
    order_rule = {
        "sales_dates_ordered": Q.dates_out_of_order(
            [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]
        )
    }
    raw_sales = layers.bronze("crm_sales_details")
    if layers.reads_stored_silver:
        sales = layers.silver("crm_sales_details")
        sales_rules = [
            Q.table_checks(raw_sales.withColumn("__raw_due", F.col("sls_due_dt")), "crm_sales_details", rules=due_rule),
            Q.table_checks(sales, "crm_sales_details", rules=order_rule, combinations=amount_rule),
        ]
    else:
        # raw due date carried beside the cleaned columns: one scan for all sales rules
        sales = silver_sales(raw_sales, layers.rules, carry=(F.col("sls_due_dt").alias("__raw_due"),))
        sales_rules = [Q.table_checks(sales, "crm_sales_details", rules={**due_rule, **order_rule}, combinations=amount_rule)]
    rows = [
        Q.count_as_check(Q.find_bad_keys(cust, ["cst_id"]), "cust_id_unique", "crm_cust_info"),
        Q.table_checks(
            cust,
            "crm_cust_info",
            rules={"cust_key_trimmed": untrimmed("cst_key")},
            domains={"marital_domain": "cst_marital_status"},
        ),
        Q.count_as_check(Q.find_bad_keys(prd, ["prd_id"]), "prd_id_unique", "crm_prd_info"),
        Q.table_checks(
            prd,
            "crm_prd_info",
            rules={
                "prd_nm_trimmed": untrimmed("prd_nm"),
                "prd_cost_valid": Q.bad_number(F.col("prd_cost")),
                "prd_dates_ordered": F.col("prd_end_dt") < F.col("prd_start_dt"),
            },
            domains={"prd_line_domain": "prd_line"},
        ),
        *sales_rules,
        Q.count_as_check(
            Q.check_date_range(demo, "bdate", MIN_BIRTHDATE, layers.rules.as_of),
            "bdate_range",
            "erp_cust_az12",
        ),
        Q.table_checks(demo, "erp_cust_az12", domains={"gen_domain": "gen"}),
        Q.table_checks(loc, "erp_loc_a101", domains={"cntry_domain": "cntry"}),
        Q.table_checks(
            cat,
            "erp_px_cat_g1v2",
            rules={"cat_trimmed": untrimmed("cat") | untrimmed("subcat") | untrimmed("maintenance")},
            domains={"maintenance_domain": "maintenance"},
        ),
    ]
    return Q.finish_report(rows)


# -- gold checks -----------------------------------------------------------------
def dimension_key_duplicates(layers: Layers) -> DataFrame:
    layers.dimensions()
    dc, dp = layers.dim_customers(), layers.dim_products()
    parts = []
    for table, df, col in [
        ("dim_customers", dc, "customer_key"),
        ("dim_customers", dc, "customer_id"),
        ("dim_products", dp, "product_key"),
        ("dim_products", dp, "product_number"),
    ]:
        parts.append(
            Q.find_duplicate_keys(df, [col]).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("key_column"),
                F.col(col).cast("string").alias("key_value"),
                F.col("n_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_orphans(layers: Layers) -> DataFrame:
    return find_orphans(layers.fact_sales(), ["product_key", "customer_key"])


def gold_quality_report(layers: Layers) -> DataFrame:
    dups = dimension_key_duplicates(layers)
    checks = [
        ("customer_key_unique", "dim_customers", "customer_key"),
        ("customer_id_unique", "dim_customers", "customer_id"),
        ("product_key_unique", "dim_products", "product_key"),
        ("product_number_unique", "dim_products", "product_number"),
    ]
    rows = [
        Q.count_as_check(dups.where(F.col("key_column") == col), check, table)
        for check, table, col in checks
    ]
    rows.append(Q.count_as_check(fact_orphans(layers), "fact_orphans", "fact_sales"))
    return Q.finish_report(rows).drop("kind")


def approx_customers_per_country(layers: Layers) -> DataFrame:
    """Customers with a sale per country, counted exactly: there are far fewer of them than sales lines."""
    fact = layers.fact_sales(customer_attributes=["country"])
    counted = distinct_by_group(fact, "country", "customer_key")
    return counted.select("country", F.col("n_distinct").cast("double").alias("approx_customers"))


def layer_reconciliation(
    layers: Layers, bronze: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Row counts of customers, products and sales across raw, bronze, silver and gold.

    Every count is a one-row aggregate; they are unioned as (entity, layer, n)
    and folded into one row per entity with a grouped conditional sum.  The
    dimensions' counts are known from their numbering.
    """
    bronze = bronze or {}
    fact = layers.fact_sales()
    entities = {"customers": "crm_cust_info", "products": "crm_prd_info", "sales": "crm_sales_details"}
    numbered = [(entity, "gold", layers.dim_rows(entity)) for entity in ("customers", "products")]
    counts = [layers.spark.createDataFrame(numbered, "entity string, layer string, n bigint")]
    for entity, table in entities.items():
        b = bronze.get(table, layers.bronze(table))
        frames = {"raw": layers.raw(table), "bronze": b, "silver": layers.silver(table)}
        if entity == "sales":
            frames["gold"] = fact
        for layer, df in frames.items():
            counts.append(
                df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
                    F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "n"
                )
            )
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)

    def pick(layer: str):
        return F.sum(F.when(F.col("layer") == layer, F.col("n"))).cast("bigint").alias(f"{layer}_rows")

    return all_counts.groupBy("entity").agg(
        pick("raw"), pick("bronze"), pick("silver"), pick("gold")
    ).withColumn("lost_rows", F.col("bronze_rows") - F.col("silver_rows"))


# ---------------------------------------------------------------------------
# DuckDB statements over the raw extracts.
def _untrimmed_sql(c: str) -> str:
    return f"coalesce({c} <> trim({c}, ' '), false)"


def _int_invalid_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {int_date_sql(c)} IS NULL)"


def _text_invalid_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {iso_date_sql(c)} IS NULL)"


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS n_rows FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT prd_id, count(*) AS n_rows FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

UNTRIMMED_CUSTOMER_KEYS_SQL = f"""
SELECT cst_id, cst_key FROM crm_cust_info WHERE {_untrimmed_sql('cst_key')}
"""

UNTRIMMED_PRODUCT_NAMES_SQL = f"""
SELECT prd_id, prd_nm FROM crm_prd_info WHERE {_untrimmed_sql('prd_nm')}
"""

UNTRIMMED_CATEGORY_TEXT_SQL = f"""
SELECT * FROM erp_px_cat_g1v2
WHERE {_untrimmed_sql('cat')} OR {_untrimmed_sql('subcat')} OR {_untrimmed_sql('maintenance')}
"""

INVALID_PRODUCT_COSTS_SQL = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost <= 0
"""

PRODUCT_DATES_OUT_OF_ORDER_SQL = f"""
SELECT * FROM (SELECT prd_id, prd_key, {iso_date_sql('prd_start_dt')} AS prd_start_dt,
                      {iso_date_sql('prd_end_dt')} AS prd_end_dt FROM crm_prd_info)
WHERE prd_end_dt < prd_start_dt
"""

IMPLAUSIBLE_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt IS NOT NULL AND (sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
      OR sls_due_dt > 20500101 OR sls_due_dt < 19000101)
"""

VALID_CREATE_DATES_SORTED_SQL = f"""
SELECT {iso_date_sql('cst_create_date')} AS cst_create_date FROM crm_cust_info
WHERE {iso_date_sql('cst_create_date')} IS NOT NULL
ORDER BY 1 ASC
"""

PRODUCT_END_DATE_AUDIT_SQL = f"""
SELECT prd_id, prd_key, s AS prd_start_dt, e AS stored_end_dt, d AS derived_end_dt, e = d AS ends_agree
FROM (SELECT *, CAST(lead(s) OVER (PARTITION BY prd_key ORDER BY {PRODUCT_ORDER_SQL})
                     - INTERVAL 1 DAY AS DATE) AS d
      FROM (SELECT *, {iso_date_sql('prd_start_dt')} AS s, {iso_date_sql('prd_end_dt')} AS e
            FROM crm_prd_info))
"""

UNPARSEABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n_present, "
    f"count(*) FILTER (WHERE {_text_invalid_sql(c) if k == 'text' else _int_invalid_sql(c)}) AS n_invalid "
    f"FROM {t}"
    for t, c, k in _DATE_COLUMNS
)

OUT_OF_RANGE_BIRTHDATES_SQL = f"""
SELECT DISTINCT bdate FROM ({SILVER_DEMOGRAPHICS_SQL})
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
"""

SALES_DATES_OUT_OF_ORDER_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM ({SILVER_SALES_SQL})
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
"""

_SILVER_BROKEN_SQL = (
    "(sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
    "OR sls_quantity <= 0 OR sls_price <= 0 "
    "OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT))"
)

INCONSISTENT_SALES_AMOUNTS_SQL = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ({SILVER_SALES_SQL}) WHERE {_SILVER_BROKEN_SQL}
"""

GENDER_RECONCILIATION_SQL = f"""
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM ({SILVER_CUSTOMERS_SQL}) c LEFT JOIN ({SILVER_DEMOGRAPHICS_SQL}) d ON c.cst_key = d.cid
"""

CUSTOMER_KEY_ALIGNMENT_SQL = f"""
SELECT n AS customer_number, bool_or(src = 0) AS in_crm, bool_or(src = 1) AS in_demographics,
       bool_or(src = 2) AS in_locations, count(*) FILTER (WHERE src = 1) AS n_demographics,
       count(*) FILTER (WHERE src = 2) AS n_locations
FROM (SELECT cst_key AS n, 0 AS src FROM ({SILVER_CUSTOMERS_SQL})
      UNION ALL SELECT cid, 1 FROM ({SILVER_DEMOGRAPHICS_SQL})
      UNION ALL SELECT cid, 2 FROM ({SILVER_LOCATIONS_SQL}))
WHERE n IS NOT NULL GROUP BY n
"""

COLUMN_VALUE_DOMAINS_SQL = f"""
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value,
       count(*) AS n_rows FROM ({SILVER_CUSTOMERS_SQL}) GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM ({SILVER_PRODUCTS_SQL}) GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM ({SILVER_DEMOGRAPHICS_SQL}) GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM ({SILVER_LOCATIONS_SQL}) GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM ({SILVER_CATEGORIES_SQL}) GROUP BY 3
UNION ALL SELECT 'dim_customers', 'gender', gender, count(*) FROM ({CUSTOMER_ROWS_SQL}) GROUP BY 3
"""


def _domain_sql(check: str, table: str, col: str, source: str) -> str:
    return (
        f"SELECT '{check}' AS check, '{table}' AS table_name, 'domain' AS kind, "
        f"count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS n_rows "
        f"FROM ({source})"
    )


def _rule_sql(check: str, table: str, cond: str, source: str) -> str:
    return (
        f"SELECT '{check}', '{table}', 'rule', count(*) FILTER (WHERE coalesce({cond}, false)) "
        f"FROM ({source})"
    )


SILVER_QUALITY_REPORT_SQL = "SELECT *, CASE WHEN kind = 'rule' THEN n_rows = 0 END AS passed FROM (" + " UNION ALL ".join(
    [
        _domain_sql("marital_domain", "crm_cust_info", "cst_marital_status", SILVER_CUSTOMERS_SQL),
        f"SELECT 'cust_id_unique', 'crm_cust_info', 'rule', count(*) FROM (SELECT cst_id FROM ({SILVER_CUSTOMERS_SQL}) "
        "GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)",
        _rule_sql("cust_key_trimmed", "crm_cust_info", "cst_key <> trim(cst_key, ' ')", SILVER_CUSTOMERS_SQL),
        f"SELECT 'prd_id_unique', 'crm_prd_info', 'rule', count(*) FROM (SELECT prd_id FROM ({SILVER_PRODUCTS_SQL}) "
        "GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL)",
        _rule_sql("prd_nm_trimmed", "crm_prd_info", "prd_nm <> trim(prd_nm, ' ')", SILVER_PRODUCTS_SQL),
        _rule_sql("prd_cost_valid", "crm_prd_info", "prd_cost IS NULL OR prd_cost < 0", SILVER_PRODUCTS_SQL),
        _rule_sql("prd_dates_ordered", "crm_prd_info", "prd_end_dt < prd_start_dt", SILVER_PRODUCTS_SQL),
        _domain_sql("prd_line_domain", "crm_prd_info", "prd_line", SILVER_PRODUCTS_SQL),
        _rule_sql(
            "due_date_plausible",
            "crm_sales_details",
            "sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 "
            "OR sls_due_dt < 19000101",
            "SELECT * FROM crm_sales_details",
        ),
        _rule_sql(
            "sales_dates_ordered",
            "crm_sales_details",
            "coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)",
            SILVER_SALES_SQL,
        ),
        f"SELECT 'sales_amount_consistent', 'crm_sales_details', 'rule', count(*) FROM ({INCONSISTENT_SALES_AMOUNTS_SQL})",
        f"SELECT 'bdate_range', 'erp_cust_az12', 'rule', count(*) FROM ({OUT_OF_RANGE_BIRTHDATES_SQL})",
        _domain_sql("gen_domain", "erp_cust_az12", "gen", SILVER_DEMOGRAPHICS_SQL),
        _domain_sql("cntry_domain", "erp_loc_a101", "cntry", SILVER_LOCATIONS_SQL),
        _rule_sql(
            "cat_trimmed",
            "erp_px_cat_g1v2",
            "coalesce(cat <> trim(cat, ' '), false) OR coalesce(subcat <> trim(subcat, ' '), false) "
            "OR coalesce(maintenance <> trim(maintenance, ' '), false)",
            SILVER_CATEGORIES_SQL,
        ),
        _domain_sql("maintenance_domain", "erp_px_cat_g1v2", "maintenance", SILVER_CATEGORIES_SQL),
    ]
) + ")"

DIMENSION_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value, count(*) AS n_rows "
    f"FROM ({src}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c, src in [
        ("dim_customers", "customer_key", DIM_CUSTOMERS_SQL),
        ("dim_customers", "customer_id", DIM_CUSTOMERS_SQL),
        ("dim_products", "product_key", DIM_PRODUCTS_SQL),
        ("dim_products", "product_number", DIM_PRODUCTS_SQL),
    ]
)

FACT_ORPHANS_SQL = f"""
SELECT * FROM ({FACT_SALES_SQL}) WHERE product_key IS NULL OR customer_key IS NULL
"""

GOLD_QUALITY_REPORT_SQL = f"""
WITH d AS ({DIMENSION_KEY_DUPLICATES_SQL})
SELECT "check", table_name, n_rows, n_rows = 0 AS passed FROM (
  SELECT 'customer_key_unique' AS "check", 'dim_customers' AS table_name,
         (SELECT count(*) FROM d WHERE key_column = 'customer_key') AS n_rows
  UNION ALL SELECT 'customer_id_unique', 'dim_customers', (SELECT count(*) FROM d WHERE key_column = 'customer_id')
  UNION ALL SELECT 'product_key_unique', 'dim_products', (SELECT count(*) FROM d WHERE key_column = 'product_key')
  UNION ALL SELECT 'product_number_unique', 'dim_products', (SELECT count(*) FROM d WHERE key_column = 'product_number')
  UNION ALL SELECT 'fact_orphans', 'fact_sales', (SELECT count(*) FROM ({FACT_ORPHANS_SQL})))
"""

LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, (SELECT count(*) FROM {t}) AS raw_rows, "
    f"(SELECT count(*) FROM ({b})) AS bronze_rows, (SELECT count(*) FROM ({s})) AS silver_rows, "
    f"(SELECT count(*) FROM ({g})) AS gold_rows, "
    f"(SELECT count(*) FROM ({b})) - (SELECT count(*) FROM ({s})) AS lost_rows"
    for e, t, b, s, g in [
        ("customers", "crm_cust_info", BRONZE_CUSTOMERS_SQL, SILVER_CUSTOMERS_SQL, CUSTOMER_ROWS_SQL),
        ("products", "crm_prd_info", "SELECT * FROM crm_prd_info", SILVER_PRODUCTS_SQL, PRODUCT_ROWS_SQL),
        ("sales", "crm_sales_details", "SELECT * FROM crm_sales_details", SILVER_SALES_SQL, FACT_SALES_SQL),
    ]
)
