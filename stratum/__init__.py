"""stratum: a layered (raw -> bronze -> silver -> gold) retail warehouse built on Spark.

The package turns messy CRM and ERP extracts into typed bronze tables, conformed
silver tables and a star schema (customer and product dimensions around a sales
fact), and checks every layer with data-quality rules.  Everything is expressed
with DataFrame operations so Catalyst plans it and the same code runs on a
laptop or a cluster.

Subpackages
-----------
functions   Column-expression building blocks (text scrubbing, code decoding,
            strict date parsing, amount repair).
operators   Reusable DataFrame -> DataFrame operators (cleansing, history,
            dense surrogate keys, skew-safe joins, quality checks, profiling).
sources     Readers for extracts (Parquet, comma- and tab-separated text) and
            the warehouse's table storage (full refresh, append, rewrite, log).
plans       The warehouse models and jobs: bronze, silver, gold, reports.
streaming   Incremental ingest and continuously maintained daily totals.
"""

__all__ = ["schemas", "rules"]
