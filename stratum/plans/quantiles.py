"""Price quantiles of any period, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans.layers import Layers
from stratum.sources.storage import Warehouse

#: Size of a KLL sketch; ranks are off by a quarter of a percent at most in 99 of 100 cases.
SKETCH_SIZE = 2000


def store_price_summaries(layers: Layers, wh: Warehouse) -> DataFrame:
    """Store one sketch of the prices paid, with their number, per category and month."""
    sales = layers.fact_sales(product_attributes=("category",)).where("price IS NOT NULL AND order_date IS NOT NULL")
    summaries = sales.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.kll_sketch_agg_double(F.col("price").cast("double"), SKETCH_SIZE).alias("prices")
    )
    return wh.full_refresh(summaries, "gold", "price_summaries")


def yearly_prices(summaries: DataFrame) -> DataFrame:
    """Median and high prices per category and year, merged from monthly summaries alone."""
    years = summaries.groupBy("category", F.year("month").alias("order_year")).agg(
        F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices")
    )
    quantiles = {f"p{round(100 * q)}": F.kll_sketch_get_quantile_double("prices", F.lit(q)) for q in (0.5, 0.9, 0.99)}
    return years.select("category", "order_year", "n_lines", *(q.alias(name) for name, q in quantiles.items()))
