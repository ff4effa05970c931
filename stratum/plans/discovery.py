"""What the stored tables don't declare: which columns refer to which others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.plans import silver as S
from stratum.plans.layers import Layers
from stratum.schemas import SILVER


def _kind(data_type: T.DataType) -> str:
    """Columns are compared within one of these kinds."""
    if isinstance(data_type, T.StringType):
        return "text"
    return "date" if isinstance(data_type, T.DateType) else "number"


#: Every silver column but the load time, as table, column and kind.
COLUMNS = [(table, f.name, _kind(f.dataType)) for table, schema in SILVER.items() for f in schema if f.name != "dwh_create_date"]


def foreign_key_candidates(layers: Layers) -> DataFrame:
    """Ordered pairs of columns that share a value, with the share of the first one's values found in the other.

    An index from each value to the columns that hold it is built in one pass over every
    table; a value's columns are few, so pairs are formed per value and counted.
    """
    parts = []
    for table in SILVER:
        own = [(i, name, kind) for i, (t, name, kind) in enumerate(COLUMNS) if t == table]
        values = [F.struct(F.lit(i).alias("column"), F.lit(kind).alias("kind"), F.col(name).cast("string").alias("value")) for i, name, kind in own]
        parts.append(layers.silver(table).select(F.explode(F.array(*values)).alias("v")).select("v.*").where("value IS NOT NULL"))
    held = reduce(DataFrame.unionByName, parts).groupBy("kind", "value", "column").agg(F.count(F.lit(1)).alias("n"))
    holders = held.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n")).alias("b"))  # one per column at most
    pairs = holders.select(F.explode("b").alias("a"), "b").select(F.col("a.column").alias("a"), F.explode("b").alias("b"))
    pairs = pairs.groupBy("a", F.col("b.column").alias("b")).agg(F.count(F.lit(1)).alias("n_found"), F.max("b.n").alias("most_rows"))
    # A column's pair with itself tells how many values it has, and on how many rows the commonest lies.
    itself = F.col("a") == F.col("b")
    pairs = pairs.withColumns(
        {
            "n_values": F.max(F.when(itself, F.col("n_found"))).over(Window.partitionBy("a")),
            "ref_unique": F.max(F.when(itself, F.col("most_rows"))).over(Window.partitionBy("b")) == 1,
        }
    )
    names = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c, _ in COLUMNS))
    return pairs.where(~itself).select(
        names[F.col("a")]["t"].alias("table_name"), names[F.col("a")]["c"].alias("column_name"),
        names[F.col("b")]["t"].alias("ref_table"), names[F.col("b")]["c"].alias("ref_column"),
        "n_values", "n_found", (F.col("n_found") / F.col("n_values")).alias("share"), "ref_unique",
    )


_SILVER_SQL = {
    "crm_cust_info": S.SILVER_CUSTOMERS_SQL,
    "crm_prd_info": S.SILVER_PRODUCTS_SQL,
    "crm_sales_details": S.SILVER_SALES_SQL,
    "erp_cust_az12": S.SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": S.SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": S.SILVER_CATEGORIES_SQL,
}

FOREIGN_KEY_CANDIDATES_SQL = f"""
WITH {", ".join(f"silver_{t} AS MATERIALIZED ({sql})" for t, sql in _SILVER_SQL.items())},
cells AS ({" UNION ALL ".join(f"SELECT '{t}' t, '{c}' c, '{k}' k, CAST({c} AS VARCHAR) v FROM silver_{t}" for t, c, k in COLUMNS)}),
held AS (SELECT t, c, k, v, count(*) n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
sizes AS (SELECT t, c, count(*) n_values, max(n) = 1 is_unique FROM held GROUP BY ALL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS ref_table, b.c AS ref_column, any_value(x.n_values) AS n_values,
       count(*) AS n_found, count(*) / any_value(x.n_values) AS share, any_value(y.is_unique) AS ref_unique
FROM held a JOIN held b ON a.k = b.k AND a.v = b.v AND (a.t, a.c) <> (b.t, b.c)
JOIN sizes x ON (x.t, x.c) = (a.t, a.c) JOIN sizes y ON (y.t, y.c) = (b.t, b.c)
GROUP BY a.t, a.c, b.t, b.c
"""
