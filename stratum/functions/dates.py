"""Strict date parsing.

A text date is valid only when written exactly ``yyyy-MM-dd`` and naming a real
calendar day; an integer date only when it has exactly eight digits forming a
real ``yyyymmdd`` day.  Anything else becomes NULL rather than failing the job
(Spark's ANSI mode would raise on a plain cast).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import ColumnLike, as_col

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; other layouts and impossible days give NULL.

    Once the layout is checked, Spark's own date cast (a fast fixed-layout
    parser) reads it; ``try_cast`` turns impossible days into NULL.
    """
    col = as_col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def invalid_text_date(c: ColumnLike) -> Column:
    """True when the text is present (empty counts) but not a valid date; false otherwise."""
    col = as_col(c)
    return col.isNotNull() & parse_iso_date(col).isNull()


def parse_us_date(c: ColumnLike) -> Column:
    """Month/day/year text (``M/d/yyyy``) to a date, NULL for anything else."""
    col = as_col(c)
    return F.when(
        col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(col, "M/d/yyyy")
    )


def parse_int_date(c: ColumnLike) -> Column:
    """Integer ``yyyymmdd`` to a date; 0, wrong length or impossible days give NULL.

    Pure integer arithmetic: eight digits means 10000101..99991231, and the day
    must exist in its month (checked against the month's last day) before
    ``make_date`` runs, so no text is parsed per row.
    """
    i = as_col(c)
    year = F.floor(i / 10000).cast("int")
    month = (F.floor(i / 100) % 100).cast("int")
    day = (i % 100).cast("int")
    shaped = (i >= 10000101) & (i <= 99991231) & (month >= 1) & (month <= 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(shaped, F.when(day <= month_end, F.make_date(year, month, day)))


def int_date_is_plausible(c: ColumnLike, lo: int, hi: int) -> Column:
    """Positive, eight digits and within ``[lo, hi]``; calendar validity is not tested."""
    col = as_col(c)
    return col.between(max(lo, 10000000), min(hi, 99999999))


def within_as_of(c: ColumnLike, as_of: dt.date) -> Column:
    """Keep dates on or before ``as_of``; later ones become NULL."""
    col = as_col(c)
    return F.when(col <= F.lit(as_of), col)
