"""Run a DuckDB statement over the raw extracts and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from stratum.schemas import DELIVERIES, EXTRACTS


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*EXTRACTS, *DELIVERIES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def sql_rows(con, sql):
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_matches(df, con, sql, ordered=False):
    cols, want = sql_rows(con, sql)
    got = rows(df, cols)
    if ordered:
        assert got == want
    else:
        a, b = Counter(got), Counter(want)
        assert a == b, (
            f"{len(got)} vs {len(want)} rows; spark-only {list((a - b).elements())[:3]}; "
            f"sql-only {list((b - a).elements())[:3]}"
        )
    return got
