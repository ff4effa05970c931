"""Reading the six raw extracts from a folder of Parquet or text files.

Each extract is stored as ``<folder>/<name>.<layout>``.  Only the declared
columns are selected, so Parquet column pruning and filter pushdown reach the
scan for every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import parse_us_date
from stratum.schemas import DELIVERIES, RAW, TEXT_DATES
from stratum.sources.delimited import load_csv, load_tsv


def read_extract(spark: SparkSession, source_dir: str, name: str, layout: str = "parquet") -> DataFrame:
    """One extract under its declared schema.

    ``layout`` is ``"parquet"`` (``<name>.parquet``), ``"csv"`` (``<name>.csv``:
    comma-separated, header, ``"`` quoting with doubled inner quotes, ``\\N`` for
    NULL, LF or CRLF record ends), read with :func:`stratum.sources.delimited.load_csv`,
    or ``"tsv"`` (``<name>.tsv``: tab-separated, header, no quoting, empty fields or
    ``\\N`` for NULL), read with :func:`stratum.sources.delimited.load_tsv`.  Tab files write dates
    as month/day/year; they are turned into the ``yyyy-MM-dd`` text of the other layouts.
    """
    schema = RAW[name] if name in RAW else DELIVERIES[name]
    base = source_dir.rstrip("/")
    if layout == "csv":
        return load_csv(spark, f"{base}/{name}.csv", schema)
    if layout == "tsv":
        rows = load_tsv(spark, f"{base}/{name}.tsv", schema, null_value="\\N")
        iso = {c: F.date_format(parse_us_date(c), "yyyy-MM-dd") for c in TEXT_DATES if c in rows.columns}
        return rows.withColumns({c: F.coalesce(date, F.col(c)) for c, date in iso.items()}) if iso else rows
    if layout != "parquet":
        raise ValueError(f"unknown extract layout {layout!r}")
    df = spark.read.parquet(f"{base}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


