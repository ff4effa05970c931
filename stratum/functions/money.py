"""Repair of sales amount and unit price from each other.

Both repairs read the raw values of the same row (they are not chained), use
exact decimals, and round half away from zero to whole units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import ColumnLike, as_col


def _whole_units(c: Column) -> Column:
    # Decimal round is HALF_UP (away from zero); try_cast keeps overflow as NULL.
    return F.round(c, 0).try_cast("int")


def repair_amount(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """``qty * |price|`` when the amount is NULL, not positive, or disagrees with it."""
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    expected = q.cast("decimal(20,0)") * F.abs(p)
    broken = a.isNull() | (a <= 0) | (expected.isNotNull() & (expected != a))
    return _whole_units(F.when(broken, expected).otherwise(a))


def repair_price(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """``amount / qty`` when the price is NULL or not positive (NULL when qty is 0)."""
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    derived = F.try_divide(a, F.nullif(q, F.lit(0)).cast("decimal(20,0)"))
    return _whole_units(F.when(p.isNull() | (p <= 0), derived).otherwise(p))


def amount_rule_broken(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Amount differs from qty * price, or any of the three is NULL, 0 or negative."""
    a, q, p = as_col(amount), as_col(qty), as_col(price)
    return (
        a.isNull()
        | q.isNull()
        | p.isNull()
        | (a <= 0)
        | (q <= 0)
        | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )
