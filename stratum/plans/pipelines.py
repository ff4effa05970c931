"""End-to-end warehouse jobs that store tables: bronze load, silver refresh, gold
publish, quality reports, and the maintenance jobs (append loads, merges,
corrections, retyping).

Each step writes through ``Warehouse`` (a new committed version per change),
logs real outcomes, and lets exceptions stop later stages, leaving the tables
of earlier stages intact.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.operators.cleanse import stamp_load_time
from stratum.operators.history import latest_per_key
from stratum.operators.joins import enrich
from stratum.plans import bronze as B
from stratum.plans import gold as G
from stratum.plans import reports as R
from stratum.plans import silver as S
from stratum.plans.layers import Layers
from stratum.plans.parallel import run_concurrently
from stratum.rules import DEFAULT, HAND_RUN, Rules
from stratum.schemas import BRONZE, EXTRACTS, GOLD, LOAD_LOG, SILVER
from stratum.sources.extracts import read_extract
from stratum.sources.storage import (
    Warehouse,
    logged_load,
    publish_view,
    retype_columns,
    update_where,
)

GOLD_VIEWS = ("dim_customers", "dim_products", "fact_sales")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def append_log(wh: Warehouse, rows: list[tuple]) -> None:
    """Append ``(table_name, load_time, status, message)`` rows to the load log."""
    df = wh.spark.createDataFrame(rows, LOAD_LOG)
    wh.append_rows(df, "log", "load_log")


def load_bronze(spark: SparkSession, source_dir: str, wh: Warehouse, layout: str = "parquet") -> DataFrame:
    """Load the six extracts into typed bronze tables, log each load, purge bad customers.

    ``layout`` names the extract files' format (``"parquet"``, ``"csv"`` or ``"tsv"``).
    Returns ``(table_name, rows_loaded, rows_kept, status)``.
    """
    return load_bronze_counted(spark, source_dir, wh, layout).drop("n_invalid_dates")


def load_bronze_counted(spark: SparkSession, source_dir: str, wh: Warehouse, layout: str = "parquet") -> DataFrame:
    """:func:`load_bronze`, with ``n_invalid_dates``: invalid text dates in all rows before the purge.

    The six loads are
    independent and run as concurrent jobs; each logs its real outcome, and any
    failure stops the job after all loads have ended.  Row counts are observed
    while the table is written (no second pass).  The purge leaves out customers
    whose create date was present but invalid, before the table's only write.
    """
    started = time.monotonic()
    log: list[tuple] = []

    def load(name: str) -> tuple[int, int, int]:
        """Rows that the extract holds, rows stored and invalid dates found."""
        seen = Observation(f"extract_{name}_{uuid.uuid4().hex[:8]}")
        try:
            typed = B.TYPERS[name](read_extract(spark, source_dir, name, layout))
            invalid = F.lit(0)
            for marker in (c for c in typed.columns if c.endswith("_invalid")):
                invalid = invalid + F.col(marker).cast("int")
            typed = typed.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(invalid).alias("invalid"))
            if name == "crm_cust_info":
                typed = B.purge_invalid_create_dates(typed)
        except Exception as exc:
            log.append((name, _now(), "FAILED", str(exc)))
            raise
        kept = logged_load(wh, typed, "bronze", name, log, BRONZE[name])
        return int(seen.get["n"]), kept, int(seen.get["invalid"] or 0)

    try:
        loaded = run_concurrently({name: (lambda n=name: load(n)) for name in EXTRACTS})
    except Exception as exc:  # the log records the real outcome, then the job stops
        append_log(wh, log)
        raise RuntimeError("bronze load failed") from exc
    elapsed = int(round(time.monotonic() - started))
    log.append(("TOTAL_EXECUTION", _now(), "INFO", f"{elapsed} seconds"))
    append_log(wh, log)
    rows = [(name, *loaded[name], "SUCCESS") for name in EXTRACTS]
    return spark.createDataFrame(
        rows, "table_name string, rows_loaded bigint, rows_kept bigint, n_invalid_dates bigint, status string"
    )


def load_bronze_files(spark: SparkSession, folders: dict[str, str], wh: Warehouse) -> DataFrame:
    """Load bronze from several deliveries of text files, each into a warehouse of its own below ``wh``.

    ``folders`` maps a layout (``"csv"`` or ``"tsv"``) to the folder holding its files.
    """
    out = None
    for layout, folder in folders.items():
        loaded = load_bronze_counted(spark, folder, Warehouse.at(spark, f"{wh.root}/{layout}"), layout)
        loaded = loaded.select(F.lit(layout).alias("layout"), "*")
        out = loaded if out is None else out.unionByName(loaded)
    return out


def stored_layers(
    spark: SparkSession, source_dir: str, wh: Warehouse, rules: Rules = DEFAULT, *, gold: bool = False
) -> Layers:
    """Layers over the stored bronze and silver tables (and the stored star schema if ``gold``)."""
    dims = None
    if gold:
        dims = {name: wh.read("gold", name) for name in GOLD_VIEWS}
    return Layers(
        spark,
        lambda name: read_extract(spark, source_dir, name),
        rules,
        bronze_reader=lambda name: wh.read("bronze", name),
        silver_reader=lambda name: wh.read("silver", name),
        dimensions=dims,
    )


def load_silver(spark: SparkSession, wh: Warehouse, rules: Rules = DEFAULT) -> DataFrame:
    """Replace the six silver tables from stored bronze; one load time stamps the whole run.

    Returns ``(table_name, n_rows)`` (rows written, observed during the write)
    and logs the elapsed seconds.
    """
    started = time.monotonic()
    at = _now()

    def refresh(name: str) -> int:
        model = S.MODELS[name](wh.read("bronze", name), rules, at)
        obs = Observation(f"silver_{name}_{uuid.uuid4().hex[:8]}")
        wh.full_refresh(model.observe(obs, F.count(F.lit(1)).alias("n")), "silver", name, SILVER[name])
        return int(obs.get["n"])

    counts = run_concurrently({name: (lambda n=name: refresh(n)) for name in EXTRACTS})
    if wh.exists("silver", MERGE_STATE):  # merges go on from the customers just loaded
        _start_merge_state(wh)
    rows = [(name, counts[name]) for name in EXTRACTS]
    elapsed = int(round(time.monotonic() - started))
    append_log(wh, [("load_silver", _now(), "INFO", f"{elapsed} seconds")])
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def publish_gold(spark: SparkSession, source_dir: str, wh: Warehouse, rules: Rules = DEFAULT) -> DataFrame:
    """Number and store both dimensions, store the fact, and publish all three by name.

    The fact joins stored silver sales to the stored dimensions, so its surrogate keys
    are exactly those of the published dimensions.  Later sessions get the same
    relations by name from :func:`open_gold`.
    """
    layers = stored_layers(spark, source_dir, wh, rules)
    run_concurrently(
        {
            "dim_customers": lambda: wh.full_refresh(layers.dim_customers(), "gold", "dim_customers", GOLD["dim_customers"]),
            "dim_products": lambda: wh.full_refresh(layers.dim_products(), "gold", "dim_products", GOLD["dim_products"]),
        }
    )
    numbered = Layers(
        spark,
        layers.raw,
        rules,
        silver_reader=lambda name: wh.read("silver", name),
        dimensions={name: wh.read("gold", name) for name in ("dim_customers", "dim_products")},
    )
    wh.full_refresh(numbered.fact_sales(), "gold", "fact_sales", GOLD["fact_sales"])
    open_gold(wh)
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(v).alias("table_name"), "n_rows") for v in GOLD_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("n_rows").cast("bigint"))


def open_gold(wh: Warehouse) -> None:
    """Make the stored star schema readable by name in this session."""
    for name in GOLD_VIEWS:
        publish_view(wh.read("gold", name), name)


def register_gold(wh: Warehouse) -> None:
    """Put the stored star schema into the session catalog, where later sessions find it by name.

    The entries are views of the stored files. They last as long as the catalog does: with a
    metastore, beyond the application. Publishing again points them at the new version.
    """
    for name in GOLD_VIEWS:
        folder = f"{wh.path('gold', name)}/v{wh.current_version('gold', name):06d}".replace("`", "``")
        wh.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")


def wide_sales(spark: SparkSession) -> DataFrame:
    """The registered sales fact with its customer's and product's number, country and category."""
    customers = spark.table("dim_customers").select(F.col("customer_key").alias("__customer"), "customer_number", "country")
    products = spark.table("dim_products").select(F.col("product_key").alias("__product"), "product_number", "category")
    lookups = [(customers, "customer_key", "__customer", None), (products, "product_key", "__product", None)]
    return enrich(spark.table("fact_sales"), lookups).select(
        "order_number", "order_date", "customer_number", "country", "product_number", "category", "quantity", "sales_amount"
    )


def write_silver_quality_report(
    spark: SparkSession, source_dir: str, wh: Warehouse, rules: Rules = DEFAULT
) -> DataFrame:
    """Run the silver checks over the stored silver tables and store the report."""
    report = R.silver_quality_report(stored_layers(spark, source_dir, wh, rules))
    return wh.full_refresh(report, "reports", "silver_quality")


def write_gold_quality_report(
    spark: SparkSession, source_dir: str, wh: Warehouse, rules: Rules = DEFAULT
) -> DataFrame:
    """Run the gold checks over the stored dimensions and the fact, and store the report."""
    report = R.gold_quality_report(stored_layers(spark, source_dir, wh, rules, gold=True))
    return wh.full_refresh(report, "reports", "gold_quality")


def warehouse_refresh(spark: SparkSession, source_dir: str, wh: Warehouse, rules: Rules = DEFAULT) -> DataFrame:
    """Bronze load, silver refresh, gold publish and both quality reports; returns the fact."""
    load_bronze(spark, source_dir, wh)
    load_silver(spark, wh, rules)
    publish_gold(spark, source_dir, wh, rules)
    write_silver_quality_report(spark, source_dir, wh, rules)
    write_gold_quality_report(spark, source_dir, wh, rules)
    return spark.table("fact_sales")


HAND_RUN_LAYER = "silver_hand_run"


def silver_rule_differences(layers: Layers, wh: Warehouse) -> DataFrame:
    """Store the six silver tables as the hand-run rules clean them, and count what that changes.

    Per table and column: rows, and rows whose value differs from the one under the default
    rules. Both are worked out from the same row and counted while the table is written, so
    nothing is joined or read twice. Both keep the same customers, the newest per id.
    """
    at = _now()

    def compare(name: str) -> list[tuple]:
        rows, columns = S.PARTS[name]
        default, by_hand = columns(DEFAULT), columns(HAND_RUN)
        both = rows(layers.bronze(name)).select(
            F.struct(*[c.alias(n) for n, c in default.items()]).alias("a"),
            F.struct(*[c.alias(n) for n, c in by_hand.items()]).alias("b"),
        )
        seen = Observation(f"differences_{name}_{uuid.uuid4().hex[:8]}")
        differ = [F.count_if(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).alias(c) for c in default]
        both = both.observe(seen, F.count(F.lit(1)).alias("n rows"), *differ)
        wh.full_refresh(stamp_load_time(both.select("b.*"), at), HAND_RUN_LAYER, name)
        return [(name, c, seen.get["n rows"], seen.get[c]) for c in default]

    found = run_concurrently({name: (lambda n=name: compare(n)) for name in EXTRACTS})
    return wh.spark.createDataFrame(
        [row for name in EXTRACTS for row in found[name]],
        "table_name string, column_name string, n_rows bigint, n_differ bigint",
    )


def append_sales_load(spark: SparkSession, source_dir: str, wh: Warehouse, runs: int = 2) -> DataFrame:
    """Insert cleaned sales lines into silver without truncating, ``runs`` times.

    The table starts empty; ``dwh_create_date`` takes the insert time.
    """
    empty = spark.createDataFrame([], SILVER["crm_sales_details"])
    wh.full_refresh(empty, "silver", "crm_sales_details")
    lines = S.silver_sales(read_extract(spark, source_dir, "crm_sales_details"))
    for _ in range(runs):
        wh.append_rows(lines.withColumn("dwh_create_date", F.localtimestamp()), "silver", "crm_sales_details")
    return wh.read("silver", "crm_sales_details")


MERGE_STATE = "crm_cust_info_merge_state"


def _start_merge_state(wh: Warehouse) -> None:
    """Fill the merge state with the bronze rows behind the stored silver customers."""
    bronze = wh.read("bronze", "crm_cust_info").where(F.col("cst_id").isNotNull())
    wh.full_refresh(bronze.select(*B.CUSTOMER_COLUMNS, "cst_create_date"), "silver", MERGE_STATE)


def _newest_first() -> list:
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in S.CUSTOMER_TIEBREAK
    ]


def merge_customers(wh: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch of purged bronze customer rows by ``cst_id``: an append to the merge log.

    The merge state keeps rows as loaded (raw text), because the tie order of
    the newest-version rule compares raw text.  Appending costs only the batch;
    which row of an id wins is decided when the state is read or compacted, so
    a new id is inserted, a stored id is replaced only by a row that wins,
    nothing is deleted, and applying a batch twice changes nothing.
    """
    incoming = batch.where(F.col("cst_id").isNotNull()).select(*B.CUSTOMER_COLUMNS, "cst_create_date")
    wh.append_rows(incoming, "silver", MERGE_STATE)


def _merge_winners(wh: Warehouse) -> DataFrame:
    # row_number() == 1 is limited per id before the shuffle, so repeats of a hot
    # id are reduced map-side.
    return latest_per_key(wh.read("silver", MERGE_STATE), ["cst_id"], _newest_first())


def compact_customer_merges(wh: Warehouse) -> DataFrame:
    """Rewrite the merge state as one winning row per id (later appends start afresh)."""
    return wh.full_refresh(_merge_winners(wh), "silver", MERGE_STATE)


def merged_customers(wh: Warehouse, rules: Rules = DEFAULT, at=None) -> DataFrame:
    """The cleaned silver customers of the current merge state."""
    flat = replace(rules, keep_latest_customer=False)
    return S.silver_customers(_merge_winners(wh), flat, at)


def customer_merge(
    spark: SparkSession, wh: Warehouse, batches: Iterable[DataFrame], compact: bool = True
) -> DataFrame:
    """Merge every batch into the stored customers, optionally compact the state, and store the table.

    The first merge after a silver load starts from the customers loaded there.
    """
    stored = wh.exists("silver", "crm_cust_info") and wh.exists("bronze", "crm_cust_info")
    if stored and not wh.exists("silver", MERGE_STATE):
        _start_merge_state(wh)
    for b in batches:
        merge_customers(wh, b)
    if compact:
        compact_customer_merges(wh)
    return wh.full_refresh(merged_customers(wh, DEFAULT, _now()), "silver", "crm_cust_info")


def country_code_update(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Rewrite stored bronze locations: DE and US (any case) as names, NULL as N/A."""
    wh.full_refresh(read_extract(spark, source_dir, "erp_loc_a101"), "bronze", "erp_loc_a101")
    c = F.col("cntry")
    return update_where(
        wh,
        "bronze",
        "erp_loc_a101",
        [
            ("cntry", F.lit("Germany"), F.upper(c) == "DE"),
            ("cntry", F.lit("United States"), F.upper(c) == "US"),
            ("cntry", F.lit("N/A"), c.isNull()),
        ],
    )


def retype_location_columns(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Declare the stored bronze location columns as text of at most 50 characters."""
    wh.full_refresh(read_extract(spark, source_dir, "erp_loc_a101"), "bronze", "erp_loc_a101")
    return retype_columns(
        wh, "bronze", "erp_loc_a101", {"cid": ("string", 50), "cntry": ("string", 50)}
    )


# ---------------------------------------------------------------------------
# DuckDB statements over the raw extracts (open timestamp columns left out).
_S_COLS = (
    "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
    "sls_sales, sls_quantity, sls_price"
)

APPEND_SALES_LOAD_SQL = (
    f"SELECT {_S_COLS} FROM ({S.SILVER_SALES_SQL}) UNION ALL SELECT {_S_COLS} FROM ({S.SILVER_SALES_SQL})"
)

COUNTRY_CODE_UPDATE_SQL = """
SELECT cid, CASE WHEN upper(cntry) = 'DE' THEN 'Germany' WHEN upper(cntry) = 'US' THEN 'United States'
                 WHEN cntry IS NULL THEN 'N/A' ELSE cntry END AS cntry
FROM erp_loc_a101
"""

RETYPE_LOCATION_COLUMNS_SQL = """
SELECT substring(cid, 1, 50) AS cid, substring(cntry, 1, 50) AS cntry FROM erp_loc_a101
"""

LOAD_BRONZE_SQL = f"""
SELECT table_name, rows_loaded,
       CASE WHEN table_name = 'crm_cust_info' THEN (SELECT count(*) FROM ({B.BRONZE_CUSTOMERS_SQL}))
            ELSE rows_loaded END AS rows_kept,
       'SUCCESS' AS status
FROM (SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_loaded
      UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
      UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
      UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
      UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
      UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2))
"""

LOAD_SILVER_SQL = f"""
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM ({S.SILVER_CUSTOMERS_SQL})) AS n_rows
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM ({S.SILVER_PRODUCTS_SQL}))
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM ({S.SILVER_SALES_SQL}))
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM ({S.SILVER_DEMOGRAPHICS_SQL}))
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM ({S.SILVER_LOCATIONS_SQL}))
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM ({S.SILVER_CATEGORIES_SQL}))
"""

PUBLISH_GOLD_SQL = f"""
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM ({G.DIM_CUSTOMERS_SQL})) AS n_rows
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM ({G.DIM_PRODUCTS_SQL}))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({G.FACT_SALES_SQL}))
"""

LOAD_GOLD_SQL = f"""
SELECT f.order_number, f.order_date, c.customer_number, c.country, p.product_number, p.category,
       f.quantity, f.sales_amount
FROM ({G.FACT_SALES_SQL}) f
LEFT JOIN ({G.DIM_CUSTOMERS_SQL}) c ON c.customer_key = f.customer_key
LEFT JOIN ({G.DIM_PRODUCTS_SQL}) p ON p.product_key = f.product_key
"""

LOAD_LOG_SUMMARY_SQL = """
SELECT t AS table_name, 'SUCCESS' AS status
FROM (VALUES ('crm_cust_info'), ('crm_prd_info'), ('crm_sales_details'), ('erp_cust_az12'),
             ('erp_loc_a101'), ('erp_px_cat_g1v2')) v(t)
UNION ALL SELECT 'TOTAL_EXECUTION', 'INFO'
"""
