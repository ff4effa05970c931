"""Command line: run one job against a folder of extracts.

    spark-submit -m stratum warehouse_refresh /landing/extracts --warehouse /warehouse
    python -m stratum fact_sales /landing/extracts --output /exports/fact_sales --show 20

The session takes its settings from ``spark-submit`` / ``spark-defaults.conf``;
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stratum.plans import jobs
from stratum.sources.storage import Warehouse


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        runnable = [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
            p.default is not inspect.Parameter.empty for p in params[2:]
        )
        if runnable:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="stratum", description="Run a warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding the six extracts as <name>.parquet")
    parser.add_argument("--warehouse", help="warehouse root for jobs that store tables")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stratum-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = Warehouse.at(spark, args.warehouse)
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
