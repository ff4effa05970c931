"""Every job with a SQL statement matches DuckDB on the odd tables and the smallest sample."""

import pytest

from stratum.plans import analytics as A
from stratum.plans import behaviour
from stratum.plans import bronze as B
from stratum.plans import gold as G
from stratum.plans import jobs
from stratum.plans import pipelines as P
from stratum.plans import reports as R
from stratum.plans import silver as S
from tests.duck_sql import assert_matches, duck

CASES = [
    ("bronze_customers", jobs.bronze_customers, B.BRONZE_CUSTOMERS_SQL),
    ("bronze_products", jobs.bronze_products, B.BRONZE_PRODUCTS_SQL),
    ("bronze_demographics", jobs.bronze_demographics, B.BRONZE_DEMOGRAPHICS_SQL),
    ("bronze_row_counts", jobs.bronze_row_counts, B.BRONZE_ROW_COUNTS_SQL),
    ("invalid_create_dates", jobs.invalid_create_dates, B.INVALID_CREATE_DATES_SQL),
    ("silver_customers", jobs.silver_customers, S.SILVER_CUSTOMERS_SQL),
    ("silver_customers_all_versions", jobs.silver_customers_all_versions, S.SILVER_CUSTOMERS_ALL_VERSIONS_SQL),
    ("silver_products", jobs.silver_products, S.SILVER_PRODUCTS_SQL),
    ("silver_products_keep_null_cost", jobs.silver_products_keep_null_cost, S.SILVER_PRODUCTS_KEEP_NULL_COST_SQL),
    ("silver_sales", jobs.silver_sales, S.SILVER_SALES_SQL),
    ("silver_demographics", jobs.silver_demographics, S.SILVER_DEMOGRAPHICS_SQL),
    ("silver_demographics_whole_word", jobs.silver_demographics_whole_word, S.SILVER_DEMOGRAPHICS_WHOLE_WORD_SQL),
    ("silver_locations", jobs.silver_locations, S.SILVER_LOCATIONS_SQL),
    ("silver_categories", jobs.silver_categories, S.SILVER_CATEGORIES_SQL),
    ("dim_customers", jobs.dim_customers, G.DIM_CUSTOMERS_SQL),
    ("dim_products", jobs.dim_products, G.DIM_PRODUCTS_SQL),
    ("fact_sales", jobs.fact_sales, G.FACT_SALES_SQL),
    ("sales_by_country_year", jobs.sales_by_country_year, A.SALES_BY_COUNTRY_YEAR_SQL),
    ("sales_by_category_month", jobs.sales_by_category_month, A.SALES_BY_CATEGORY_MONTH_SQL),
    ("customer_sales_summary", jobs.customer_sales_summary, A.CUSTOMER_SALES_SUMMARY_SQL),
    ("top_products_by_revenue", jobs.top_products_by_revenue, A.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("product_version_counts", jobs.product_version_counts, A.PRODUCT_VERSION_COUNTS_SQL),
    ("sales_by_product_line_year", jobs.sales_by_product_line_year, A.SALES_BY_PRODUCT_LINE_YEAR_SQL),
    ("customers_by_age_band", jobs.customers_by_age_band, A.CUSTOMERS_BY_AGE_BAND_SQL),
    ("sales_repair_counts", jobs.sales_repair_counts, A.SALES_REPAIR_COUNTS_SQL),
    ("fact_sales_point_in_time", jobs.fact_sales_point_in_time, A.FACT_SALES_POINT_IN_TIME_SQL),
    ("products_without_category", jobs.products_without_category, A.PRODUCTS_WITHOUT_CATEGORY_SQL),
    ("products_sold", jobs.products_sold, A.PRODUCTS_SOLD_SQL),
    ("duplicate_customer_ids", jobs.duplicate_customer_ids, R.DUPLICATE_CUSTOMER_IDS_SQL),
    ("duplicate_product_ids", jobs.duplicate_product_ids, R.DUPLICATE_PRODUCT_IDS_SQL),
    ("untrimmed_customer_keys", jobs.untrimmed_customer_keys, R.UNTRIMMED_CUSTOMER_KEYS_SQL),
    ("untrimmed_product_names", jobs.untrimmed_product_names, R.UNTRIMMED_PRODUCT_NAMES_SQL),
    ("untrimmed_category_text", jobs.untrimmed_category_text, R.UNTRIMMED_CATEGORY_TEXT_SQL),
    ("invalid_product_costs", jobs.invalid_product_costs, R.INVALID_PRODUCT_COSTS_SQL),
    ("product_dates_out_of_order", jobs.product_dates_out_of_order, R.PRODUCT_DATES_OUT_OF_ORDER_SQL),
    ("implausible_due_dates", jobs.implausible_due_dates, R.IMPLAUSIBLE_DUE_DATES_SQL),
    ("product_end_date_audit", jobs.product_end_date_audit, R.PRODUCT_END_DATE_AUDIT_SQL),
    ("unparseable_values", jobs.unparseable_values, R.UNPARSEABLE_VALUES_SQL),
    ("out_of_range_birthdates", jobs.out_of_range_birthdates, R.OUT_OF_RANGE_BIRTHDATES_SQL),
    ("sales_dates_out_of_order", jobs.sales_dates_out_of_order, R.SALES_DATES_OUT_OF_ORDER_SQL),
    ("inconsistent_sales_amounts", jobs.inconsistent_sales_amounts, R.INCONSISTENT_SALES_AMOUNTS_SQL),
    ("gender_reconciliation", jobs.gender_reconciliation, R.GENDER_RECONCILIATION_SQL),
    ("customer_key_alignment", jobs.customer_key_alignment, R.CUSTOMER_KEY_ALIGNMENT_SQL),
    ("column_value_domains", jobs.column_value_domains, R.COLUMN_VALUE_DOMAINS_SQL),
    ("silver_quality_report", jobs.silver_quality_report, R.SILVER_QUALITY_REPORT_SQL),
    ("dimension_key_duplicates", jobs.dimension_key_duplicates, R.DIMENSION_KEY_DUPLICATES_SQL),
    ("fact_orphans", jobs.fact_orphans, R.FACT_ORPHANS_SQL),
    ("gold_quality_report", jobs.gold_quality_report, R.GOLD_QUALITY_REPORT_SQL),
    ("layer_reconciliation", jobs.layer_reconciliation, R.LAYER_RECONCILIATION_SQL),
    ("country_code_update", jobs.country_code_update, P.COUNTRY_CODE_UPDATE_SQL),
    ("retype_location_columns", jobs.retype_location_columns, P.RETYPE_LOCATION_COLUMNS_SQL),
    ("append_sales_load", jobs.append_sales_load, P.APPEND_SALES_LOAD_SQL),
    ("late_arrival_profile", jobs.late_arrival_profile, behaviour.LATE_ARRIVAL_PROFILE_SQL),
    ("product_margin_by_year", jobs.product_margin_by_year, behaviour.PRODUCT_MARGIN_BY_YEAR_SQL),
    ("products_bought_together", jobs.products_bought_together, behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("customer_retention", jobs.customer_retention, behaviour.CUSTOMER_RETENTION_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores, behaviour.CUSTOMER_RFM_SCORES_SQL),
    ("load_gold", jobs.load_gold, P.LOAD_GOLD_SQL),
    ("load_bronze", jobs.load_bronze, P.LOAD_BRONZE_SQL),
    ("load_log_summary", jobs.load_log_summary, P.LOAD_LOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_smallest_sample(spark, sf001, name, job, sql):
    assert_matches(job(spark, sf001), duck(sf001), sql)


def test_valid_create_dates_are_sorted(spark, odd):
    got = assert_matches(
        jobs.valid_create_dates_sorted(spark, odd), duck(odd), R.VALID_CREATE_DATES_SORTED_SQL, ordered=True
    )
    assert got == sorted(got)


def test_pipeline_counts(spark, sf001):
    con = duck(sf001)
    assert_matches(jobs.load_silver(spark, sf001), con, P.LOAD_SILVER_SQL)
    assert_matches(jobs.publish_gold(spark, sf001), con, P.PUBLISH_GOLD_SQL)


def test_fact_through_salted_shuffle_joins_matches_sql(spark, odd):
    from stratum.plans.layers import Layers

    layers = Layers.from_extracts(spark, odd)
    fact = G.fact_sales(
        layers.silver("crm_sales_details"),
        layers.dim_products(),
        layers.dim_customers(),
        broadcast_rows=0,
    )
    assert_matches(fact, duck(odd), G.FACT_SALES_SQL)
