"""Runnable jobs: one function per warehouse query, each ``(spark, source_dir) -> DataFrame``.

``source_dir`` is the folder holding the six raw extracts as
``<name>.parquet``.  Jobs that store tables write into a new warehouse under
``stratum.warehouse.dir`` (or the session's shared checkpoint folder) unless a
``Warehouse`` is passed; they return the stored result read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import preview, table_row_counts
from stratum.plans import analytics as A
from stratum.plans import behaviour
from stratum.plans import bronze as B
from stratum.plans import deltas
from stratum.plans import discovery
from stratum.plans import pipelines as P
from stratum.plans import quantiles
from stratum.plans import reports as R
from stratum.plans import sequences
from stratum.plans import silver as S
from stratum.plans.layers import Layers
from stratum.rules import DEFAULT, HAND_RUN, SCRIPTED
from stratum.schemas import EXTRACTS
from stratum.sources.extracts import read_extract
from stratum.sources.storage import Warehouse


def _layers(spark: SparkSession, source_dir: str, rules=DEFAULT, at=None) -> Layers:
    return Layers.from_extracts(spark, source_dir, rules, at)


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_session(spark)


def _run_time() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# -- bronze -------------------------------------------------------------------------
def bronze_customers(spark, source_dir, warehouse=None) -> DataFrame:
    """Typed bronze customers after purging rows with an invalid create date (stored)."""
    wh = _wh(spark, warehouse)
    stored = wh.full_refresh(_layers(spark, source_dir).bronze("crm_cust_info"), "bronze", "crm_cust_info")
    return stored.drop("cst_create_date_invalid")


def bronze_products(spark, source_dir, warehouse=None) -> DataFrame:
    """Typed bronze product versions with a marker per unparseable date (stored)."""
    wh = _wh(spark, warehouse)
    return wh.full_refresh(_layers(spark, source_dir).typed("crm_prd_info"), "bronze", "crm_prd_info")


def bronze_demographics(spark, source_dir, warehouse=None) -> DataFrame:
    """Typed bronze demographics with a marker per unparseable birthdate (stored)."""
    wh = _wh(spark, warehouse)
    return wh.full_refresh(_layers(spark, source_dir).typed("erp_cust_az12"), "bronze", "erp_cust_az12")


def invalid_create_dates(spark, source_dir, warehouse=None) -> DataFrame:
    """Quarantine the raw customer rows the bronze purge removes (stored)."""
    wh = _wh(spark, warehouse)
    rows = B.invalid_create_date_rows(read_extract(spark, source_dir, "crm_cust_info"))
    return wh.full_refresh(rows, "quarantine", "invalid_create_dates")


def bronze_row_counts(spark, source_dir) -> DataFrame:
    """Exact row count of every bronze table after the load and the customer purge."""
    layers = _layers(spark, source_dir)
    return table_row_counts({name: layers.bronze(name) for name in EXTRACTS})


def load_bronze(spark, source_dir, warehouse=None) -> DataFrame:
    return P.load_bronze(spark, source_dir, _wh(spark, warehouse))


def load_log_summary(spark, source_dir, warehouse=None) -> DataFrame:
    """Run the bronze load and read back its log: one row per table load plus the total time."""
    wh = _wh(spark, warehouse)
    P.load_bronze(spark, source_dir, wh)
    return wh.read("log", "load_log")


def country_code_update(spark, source_dir, warehouse=None) -> DataFrame:
    return P.country_code_update(spark, source_dir, _wh(spark, warehouse))


def retype_location_columns(spark, source_dir, warehouse=None) -> DataFrame:
    return P.retype_location_columns(spark, source_dir, _wh(spark, warehouse))


# -- silver -------------------------------------------------------------------------
def _silver_job(table: str, job_name: str, doc: str):
    def job(spark, source_dir, warehouse=None) -> DataFrame:
        wh = _wh(spark, warehouse)
        model = _layers(spark, source_dir, DEFAULT, _run_time()).silver(table)
        return wh.full_refresh(model, "silver", table)

    job.__name__ = job.__qualname__ = job_name
    job.__doc__ = doc
    return job


silver_customers = _silver_job(
    "crm_cust_info", "silver_customers", "One cleaned row per customer id, newest version kept (stored)."
)
silver_products = _silver_job(
    "crm_prd_info", "silver_products", "Product history with split keys and rebuilt validity (stored)."
)
silver_sales = _silver_job(
    "crm_sales_details", "silver_sales", "Sales lines with clean keys, dates and repaired money (stored)."
)
silver_demographics = _silver_job(
    "erp_cust_az12", "silver_demographics", "Demographics aligned with the CRM customer number (stored)."
)
silver_locations = _silver_job(
    "erp_loc_a101", "silver_locations", "Locations with aligned customer numbers and country names (stored)."
)
silver_categories = _silver_job(
    "erp_px_cat_g1v2", "silver_categories", "Category lookup without stray line breaks and padding (stored)."
)


def silver_customers_all_versions(spark, source_dir) -> DataFrame:
    """Scripted-flavour customer cleaning: every row with an id kept, no dedup."""
    return _layers(spark, source_dir, SCRIPTED, _run_time()).silver("crm_cust_info")


def silver_demographics_whole_word(spark, source_dir) -> DataFrame:
    """Hand-run-flavour demographics: prefix tested on the raw id, whole-word gender."""
    layers = _layers(spark, source_dir, HAND_RUN)
    return S.silver_demographics(layers.bronze("erp_cust_az12"), HAND_RUN)


def silver_products_keep_null_cost(spark, source_dir) -> DataFrame:
    """Hand-run-flavour products: raw names, missing costs kept."""
    layers = _layers(spark, source_dir, HAND_RUN)
    return S.silver_products(layers.bronze("crm_prd_info"), HAND_RUN)


def append_sales_load(spark, source_dir, warehouse=None) -> DataFrame:
    return P.append_sales_load(spark, source_dir, _wh(spark, warehouse))


def load_silver(spark, source_dir, warehouse=None) -> DataFrame:
    """Bronze load, then one-call refresh of the six silver tables; rows written per table."""
    wh = _wh(spark, warehouse)
    P.load_bronze(spark, source_dir, wh)
    return P.load_silver(spark, wh)


# -- gold ---------------------------------------------------------------------------
def dim_customers(spark, source_dir) -> DataFrame:
    """Customer dimension, published as the relation ``dim_customers``."""
    dim = _layers(spark, source_dir).dim_customers()
    dim.createOrReplaceTempView("dim_customers")
    return dim


def dim_products(spark, source_dir) -> DataFrame:
    """Product dimension, published as the relation ``dim_products``."""
    dim = _layers(spark, source_dir).dim_products()
    dim.createOrReplaceTempView("dim_products")
    return dim


def fact_sales(spark, source_dir) -> DataFrame:
    """Sales fact with surrogate keys, published with both dimensions under their names."""
    layers = _layers(spark, source_dir)
    layers.dimensions()
    layers.dim_customers().createOrReplaceTempView("dim_customers")
    layers.dim_products().createOrReplaceTempView("dim_products")
    fact = layers.fact_sales()
    fact.createOrReplaceTempView("fact_sales")
    return fact


def preview_products(spark, source_dir) -> DataFrame:
    """Up to fifty rows of the product dimension."""
    return preview(_layers(spark, source_dir).dim_products(), 50)


def publish_gold(spark, source_dir, warehouse=None) -> DataFrame:
    """Bronze load and silver refresh, then publish the star schema; rows per relation."""
    wh = _wh(spark, warehouse)
    P.load_bronze(spark, source_dir, wh)
    P.load_silver(spark, wh)
    return P.publish_gold(spark, source_dir, wh)


def load_gold(spark, source_dir, warehouse=None) -> DataFrame:
    """Store the star schema, then read it back by name in a new session as one wide sales table."""
    wh = _wh(spark, warehouse)
    publish_gold(spark, source_dir, wh)
    P.register_gold(wh)
    return P.wide_sales(spark.newSession())


def silver_rule_differences(spark, source_dir, warehouse=None) -> DataFrame:
    """Per silver column, how many values the hand-run rules clean differently (tables stored)."""
    return P.silver_rule_differences(_layers(spark, source_dir), _wh(spark, warehouse))


def warehouse_refresh(spark, source_dir, warehouse=None) -> DataFrame:
    return P.warehouse_refresh(spark, source_dir, _wh(spark, warehouse))


# -- reports over the star schema ------------------------------------------------------
def _report(fn):
    def job(spark, source_dir) -> DataFrame:
        return fn(_layers(spark, source_dir))

    job.__name__ = job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_country_year = _report(A.sales_by_country_year)
sales_by_category_month = _report(A.sales_by_category_month)
customer_sales_summary = _report(A.customer_sales_summary)
top_products_by_revenue = _report(A.top_products_by_revenue)
product_version_counts = _report(A.product_version_counts)
sales_by_product_line_year = _report(A.sales_by_product_line_year)
customers_by_age_band = _report(A.customers_by_age_band)
sales_repair_counts = _report(A.sales_repair_counts)
fact_sales_point_in_time = _report(A.fact_sales_point_in_time)
products_without_category = _report(A.products_without_category)
products_sold = _report(A.products_sold)

# -- customers, products and deliveries ------------------------------------------------
late_arrival_profile = _report(behaviour.late_arrival_profile)
product_margin_by_year = _report(behaviour.product_margin_by_year)
products_bought_together = _report(behaviour.products_bought_together)
customer_retention = _report(behaviour.customer_retention)
customer_rfm_scores = _report(behaviour.customer_rfm_scores)
purchase_sequences = _report(sequences.purchase_sequences)

# -- checks and audits ----------------------------------------------------------------
duplicate_customer_ids = _report(R.duplicate_customer_ids)
duplicate_product_ids = _report(R.duplicate_product_ids)
untrimmed_customer_keys = _report(R.untrimmed_customer_keys)
untrimmed_product_names = _report(R.untrimmed_product_names)
untrimmed_category_text = _report(R.untrimmed_category_text)
invalid_product_costs = _report(R.invalid_product_costs)
product_dates_out_of_order = _report(R.product_dates_out_of_order)
implausible_due_dates = _report(R.implausible_due_dates)
valid_create_dates_sorted = _report(R.valid_create_dates_sorted)
product_end_date_audit = _report(R.product_end_date_audit)
approx_column_distinct = _report(R.approx_column_distinct)
out_of_range_birthdates = _report(R.out_of_range_birthdates)
sales_dates_out_of_order = _report(R.sales_dates_out_of_order)
inconsistent_sales_amounts = _report(R.inconsistent_sales_amounts)
gender_reconciliation = _report(R.gender_reconciliation)
customer_key_alignment = _report(R.customer_key_alignment)
column_value_domains = _report(R.column_value_domains)
dimension_key_duplicates = _report(R.dimension_key_duplicates)
fact_orphans = _report(R.fact_orphans)
approx_customers_per_country = _report(R.approx_customers_per_country)
layer_reconciliation = _report(R.layer_reconciliation)


def customer_drill_down(spark, source_dir, ids: Iterable[int]) -> DataFrame:
    """Every raw customer row whose id is in ``ids`` (NULL ids never match)."""
    return R.customer_drill_down(_layers(spark, source_dir), ids)


def unparseable_values(spark, source_dir, warehouse=None) -> DataFrame:
    """Per date column, present and invalid values; invalid rows go to a quarantine table."""
    wh = _wh(spark, warehouse)
    found = R.InvalidDates(_layers(spark, source_dir))
    wh.full_refresh(found.rows, "quarantine", "invalid_dates")
    return found.counts()


def silver_quality_report(spark, source_dir, warehouse=None) -> DataFrame:
    """The sixteen silver checks, written as a report table."""
    wh = _wh(spark, warehouse)
    return wh.full_refresh(R.silver_quality_report(_layers(spark, source_dir)), "reports", "silver_quality")


def gold_quality_report(spark, source_dir, warehouse=None) -> DataFrame:
    """Gold key-uniqueness and orphan checks, written as a report table."""
    wh = _wh(spark, warehouse)
    return wh.full_refresh(R.gold_quality_report(_layers(spark, source_dir)), "reports", "gold_quality")


def foreign_key_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery.foreign_key_candidates(_layers(spark, source_dir, at=_run_time()))


def price_quantiles(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly price summaries are stored first; the yearly quantiles come from these alone."""
    return quantiles.yearly_prices(quantiles.store_price_summaries(_layers(spark, source_dir), _wh(spark, warehouse)))


def sales_report_deltas(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly product sales, stored as delivered and then corrected by the repaired lines alone."""
    return deltas.corrected_totals(_layers(spark, source_dir), _wh(spark, warehouse))
