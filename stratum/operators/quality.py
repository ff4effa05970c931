"""Data-quality checks.

Row checks return the offending rows (an empty result means the check passed);
a row whose predicate is NULL is never reported.  ``rule_counts`` evaluates many
row rules of one table in a single scan and returns one row per rule, which is
how the quality reports count offenders without scanning a table per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import amount_rule_broken, int_date_is_plausible, untrimmed


def _any(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out if out is not None else F.lit(False)


# -- keys ---------------------------------------------------------------------
def find_bad_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or are NULL, with ``n_rows``; a lone NULL is reported."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | _any(F.col(k).isNull() for k in keys))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key values occurring on more than one row, with ``n_rows``."""
    present = df.where(~_any(F.col(k).isNull() for k in keys))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


# -- domains ------------------------------------------------------------------
def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The value domain of ``cols`` (NULL included)."""
    return df.select(*cols).distinct()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct value (NULL is its own value) with ``n_rows``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def domain_size(c: Column) -> Column:
    """Aggregate: number of distinct values, NULL counting as one."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


# -- row rules ----------------------------------------------------------------
def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column carries leading or trailing spaces."""
    return df.where(_any(untrimmed(c) for c in cols))


def bad_number(c: Column, allow_zero: bool = True, allow_null: bool = False) -> Column:
    bad = c < 0 if allow_zero else c <= 0
    return bad if allow_null else (c.isNull() | bad)


def check_numeric_range(
    df: DataFrame, col: str, allow_zero: bool = True, allow_null: bool = False
) -> DataFrame:
    """Rows whose value is negative (or zero unless allowed), or NULL unless allowed."""
    return df.where(F.coalesce(bad_number(F.col(col), allow_zero, allow_null), F.lit(False)))


def dates_out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """True when any ``earlier`` column is after its ``later`` column (equal dates pass)."""
    return _any(F.col(a) > F.col(b) for a, b in pairs)


def check_date_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return df.where(dates_out_of_order(pairs))


def implausible_int_date(c: Column, lo: int, hi: int) -> Column:
    """Non-NULL integer dates that are not positive eight-digit values in ``[lo, hi]``."""
    return c.isNotNull() & ~int_date_is_plausible(c, lo, hi)


def check_int_dates(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Implausible integer dates, output as ``NULLIF(col, 0)``."""
    c = F.col(col)
    return df.where(implausible_int_date(c, lo, hi)).select(F.nullif(c, F.lit(0)).alias(col))


def check_amount_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples breaking amount = qty * price or positivity."""
    broken = F.coalesce(amount_rule_broken(amount, qty, price), F.lit(False))
    return df.where(broken).select(amount, qty, price).distinct()


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct non-NULL dates before ``lo`` or after ``hi`` (both bounds allowed)."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def check_zero_dates(df: DataFrame, marker: str) -> DataFrame:
    """Rows whose date was present but invalid (the marker set at load)."""
    return df.where(F.col(marker))


# -- counting -----------------------------------------------------------------
def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, Column]) -> DataFrame:
    """One scan: ``(check, table_name, kind='rule', n_rows)`` per rule, counting rows where it holds."""
    names = list(rules)
    agg = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) AS (check, n_rows)").select(
        "check",
        F.lit(table_name).alias("table_name"),
        F.lit("rule").alias("kind"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def table_checks(
    df: DataFrame,
    table_name: str,
    rules: Mapping[str, Column] | None = None,
    domains: Mapping[str, str] | None = None,
    combinations: Mapping[str, tuple[Column, Sequence[str]]] | None = None,
) -> DataFrame:
    """One scan of ``df`` for all its row rules and value domains.

    Returns ``(check, table_name, kind, n_rows)``: for each rule the number of
    rows where it holds (kind 'rule'), for each domain ``{check: column}`` the
    number of distinct values with NULL counting as one (kind 'domain').  Each
    combination ``{check: (condition, columns)}`` counts the distinct values of its
    columns on rows where its condition holds (kind 'rule').
    """
    rules = dict(rules or {})
    domains = dict(domains or {})
    combinations = dict(combinations or {})
    aggs = [F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(n) for n, c in rules.items()]
    aggs += [domain_size(F.col(col)).cast("bigint").alias(n) for n, col in domains.items()]
    aggs += [F.count_distinct(F.when(c, F.struct(*cols))).cast("bigint").alias(n) for n, (c, cols) in combinations.items()]
    names = [*rules, *domains, *combinations]
    kinds = ["rule"] * len(rules) + ["domain"] * len(domains) + ["rule"] * len(combinations)
    triples = ", ".join(f"'{n}', '{k}', `{n}`" for n, k in zip(names, kinds))
    return (
        df.agg(*aggs)
        .selectExpr(f"stack({len(names)}, {triples}) AS (check, kind, n_rows)")
        .select("check", F.lit(table_name).alias("table_name"), "kind", F.col("n_rows").cast("bigint"))
    )


def count_as_check(df: DataFrame, check: str, table_name: str, kind: str = "rule") -> DataFrame:
    """Count ``df``'s rows as one report row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(check).alias("check"),
        F.lit(table_name).alias("table_name"),
        F.lit(kind).alias("kind"),
        "n_rows",
    )


def finish_report(rows: Sequence[DataFrame]) -> DataFrame:
    """Union report rows and add ``passed``: n_rows = 0 for rules, NULL for domains."""
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn(
        "passed", F.when(F.col("kind") == "rule", F.col("n_rows") == 0).cast("boolean")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count per table: ``(table_name, n_rows)``."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- inspection ---------------------------------------------------------------
def sort_rows(df: DataFrame, cols: Sequence[str], where: Column | None = None) -> DataFrame:
    """Ascending sort (NULLs first), optionally filtered; a distributed range sort.

    Rows equal in ``cols`` are ordered by a hash of all their columns, so a value
    that most rows share is still spread over several tasks.
    """
    out = df if where is None else df.where(where)
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in cols], F.xxhash64(*df.columns))


def preview(df: DataFrame, n: int = 50, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look; ordered (top-n per partition, then merged) if asked."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)
