"""Streaming sales jobs: silver ingest and continuously maintained daily totals.

``ingest_sales`` appends cleaned lines to the warehouse's silver sales table through
Spark's file sink, whose commit log makes each micro-batch land exactly once.

``daily_sales_totals`` keeps one running total per order date in Spark's state
store (output mode ``update``: every batch emits the new totals of the days it
touched).  Each batch's totals are written to the table's ``batch_id=<n>``
partition, overwriting it, so a batch replayed after a failure writes the
same rows again; the current total of a day is its row from the newest batch.
Late lines simply update their day: there is no watermark, and the state holds
one small row per distinct order date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.silver import silver_sales
from stratum.schemas import RAW, SILVER
from stratum.sources.storage import Warehouse, list_dirs, path_exists


def _lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return silver_sales(reader.parquet(landing_dir))


def ingest_sales(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file now in ``landing_dir`` and return the silver sales table.

    The lines join those already stored, so the next gold publish includes them; a full
    silver load replaces them, as it replaces appended lines.  The table is empty as long
    as nothing has arrived.
    ``dwh_create_date`` is the time of the micro-batch that wrote the line.
    Run it again after more files land (or after a crash) and it continues
    from its checkpoint.
    """
    stamped = _lines(spark, landing_dir, max_files_per_trigger).withColumn(
        "dwh_create_date", F.localtimestamp()
    )
    query = (
        stamped.writeStream.format("parquet")
        .option("path", warehouse.stream_path("silver", "crm_sales_details"))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not warehouse.exists("silver", "crm_sales_details"):
        return spark.createDataFrame([], SILVER["crm_sales_details"])
    return warehouse.read("silver", "crm_sales_details")


def daily_sales_totals(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Update per-day totals from every file now in ``landing_dir``; return the current totals."""
    daily = (
        _lines(spark, landing_dir, max_files_per_trigger)
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("sls_sales").cast("bigint").alias("sales_amount"),
            F.sum("sls_quantity").cast("bigint").alias("quantity"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if len(_folders(spark, table_dir)[1]) > COMPACT_AFTER:
        compact_daily_totals(spark, table_dir)
    return current_daily_totals(spark, table_dir)


DAILY_TOTALS = "order_date date, n_lines bigint, sales_amount bigint, quantity bigint"

#: Batches after which a run sums them up, so that reading never opens more folders than that and one run's.
COMPACT_AFTER = 100


def _folders(spark: SparkSession, table_dir: str) -> tuple[int | None, list[int]]:
    """The newest batch that a committed summary covers, and all batches after it."""
    names = [name.partition("=")[::2] for name in list_dirs(spark, table_dir)]
    summaries = [int(n) for kind, n in names if kind == "upto" and path_exists(spark, f"{table_dir}/upto={n}/_SUCCESS")]
    newest = max(summaries, default=None)
    return newest, sorted(int(n) for kind, n in names if kind == "batch_id" and (newest is None or int(n) > newest))


def current_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest total of every order date (one row per date, NULL dates as one row)."""
    newest, later = _folders(spark, table_dir)
    parts = []
    if newest is not None:
        parts.append(spark.read.schema(DAILY_TOTALS).parquet(f"{table_dir}/upto={newest}").withColumn("batch_id", F.lit(newest)))
    if later:
        batches = spark.read.schema(f"{DAILY_TOTALS}, batch_id int").option("basePath", table_dir)
        parts.append(batches.parquet(*(f"{table_dir}/batch_id={n}" for n in later)))
    if not parts:  # nothing has arrived yet
        return spark.createDataFrame([], DAILY_TOTALS)
    latest = reduce(DataFrame.unionByName, parts).groupBy("order_date").agg(
        F.max_by(F.struct("n_lines", "sales_amount", "quantity"), F.col("batch_id")).alias("t")
    )
    return latest.select("order_date", "t.*")


def compact_daily_totals(spark: SparkSession, table_dir: str) -> None:
    """Write the current totals as one summary; reads then skip the batches that it covers."""
    _, later = _folders(spark, table_dir)
    if later:
        totals = current_daily_totals(spark, table_dir)
        totals.write.mode("overwrite").parquet(f"{table_dir}/upto={later[-1]}")
