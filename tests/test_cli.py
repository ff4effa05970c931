"""The command line runs a job and writes its result."""

import tempfile

from stratum.__main__ import available_jobs, main


def test_every_job_is_available():
    names = set(available_jobs())
    assert {"warehouse_refresh", "fact_sales", "silver_quality_report", "load_bronze"} <= names
    assert "customer_drill_down" not in names  # needs ids, not only a folder


def test_cli_writes_a_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/products"
    main(["dim_products", sf001, "--output", out])
    assert spark.read.parquet(out).count() == spark.table("dim_products").count()
