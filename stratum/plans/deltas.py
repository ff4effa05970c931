"""Monthly sales per product that follow corrected lines without a rebuild.

All totals are sums, so a corrected line is two signed changes: the old line is taken back
and the new one is added. Each batch of changes is summed up and stored beside the totals,
and readers add up the little that is stored per product and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans.layers import Layers
from stratum.plans.silver import SILVER_SALES_SQL, silver_sales
from stratum.sources.storage import Warehouse

TABLE = ("gold", "monthly_product_sales")
_KEYS = ("product_number", "order_month")
_SUMS = ("n_lines", "quantity", "sales_amount")


def apply_changes(wh: Warehouse, changes: DataFrame, batch: str) -> DataFrame:
    """Add a batch of signed sales lines to the stored totals and return the totals.

    ``changes`` has the silver sales columns and ``sign``: 1 for a line that is new, -1 for one
    taken back. A batch name that is stored already is not added again, so a failed load can be
    repeated. Missing amounts and quantities count as 0.
    """
    if wh.exists(*TABLE) and not wh.read(*TABLE).where(F.col("batch") == batch).isEmpty():
        return monthly_totals(wh)
    signed = lambda c: F.sum(F.col("sign") * F.coalesce(F.col(c).cast("long"), F.lit(0)))
    sums = changes.groupBy(F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.sum(F.col("sign").cast("long")).alias("n_lines"), signed("sls_quantity").alias("quantity"), signed("sls_sales").alias("sales_amount")
    )
    wh.append_rows(sums.withColumn("batch", F.lit(batch)), *TABLE)
    return monthly_totals(wh)


def monthly_totals(wh: Warehouse) -> DataFrame:
    """Lines, quantity and revenue per product and order month; months whose lines were all taken back are left out."""
    return wh.read(*TABLE).groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _SUMS)).where("n_lines <> 0")


def compact_totals(wh: Warehouse) -> DataFrame:
    """Store one row per product and month again, and remember which batches these contain."""
    batches = wh.read(*TABLE).select("batch").where("batch IS NOT NULL").distinct()
    totals = monthly_totals(wh).withColumn("batch", F.lit(None).cast("string"))
    wh.full_refresh(totals.unionByName(batches, allowMissingColumns=True), *TABLE)
    return monthly_totals(wh)


def corrected_totals(layers: Layers, wh: Warehouse) -> DataFrame:
    """Totals of the sales as delivered, then brought up to date by the lines whose amount cleaning repaired."""
    lines = silver_sales(layers.bronze("crm_sales_details"), layers.rules, layers.at, carry=(F.col("sls_sales").alias("delivered"),))
    apply_changes(wh, lines.withColumns({"sls_sales": F.col("delivered"), "sign": F.lit(1)}), "delivery")
    repaired = lines.where(~F.col("sls_sales").eqNullSafe(F.col("delivered")))
    both = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("delivered").cast("long").alias("sls_sales")),
        F.struct(F.lit(1).alias("sign"), F.col("sls_sales").cast("long").alias("sls_sales")),
    )
    changes = repaired.select("sls_prd_key", "sls_order_dt", "sls_quantity", F.inline(both))
    return apply_changes(wh, changes, "repairs")


MONTHLY_PRODUCT_SALES_SQL = f"""
SELECT sls_prd_key AS product_number, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS n_lines,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
FROM ({SILVER_SALES_SQL}) GROUP BY 1, 2
"""
