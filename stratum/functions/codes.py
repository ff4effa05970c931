"""Decoding of short codes and free text into conformed labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import ColumnLike, as_col, scrub, upper_trim

# Conformed labels of the customer and product codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Whole-word gender spellings accepted by the hand-run demographics rule.
GENDER_SYNONYMS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
# Country codes rewritten as names; anything else passes through.
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}

UNKNOWN = "n/a"


def _when_chain(pairs: Iterable[tuple[Column, str]], default: Column) -> Column:
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return default if expr is None else expr.otherwise(default)


def decode_codes(c: ColumnLike, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; NULL, blank and unknown take ``default``."""
    key = upper_trim(c)
    return _when_chain(((key == code, label) for code, label in mapping.items()), F.lit(default))


def decode_synonyms(
    c: ColumnLike, groups: Mapping[str, Iterable[str]], default: str = "N/A"
) -> Column:
    """Whole-value match of ``upper(trim(c))`` against groups of spellings."""
    key = upper_trim(c)
    return _when_chain(
        ((key.isin(list(words)), label) for label, words in groups.items()), F.lit(default)
    )


def decode_prefixes(
    c: ColumnLike, prefixes: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """After scrubbing and upper-casing, the first matching leading letter wins."""
    key = F.upper(scrub(c))
    return _when_chain(
        ((key.startswith(p), label) for p, label in prefixes.items()), F.lit(default)
    )


def normalize_country(
    c: ColumnLike, aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES, clean=scrub
) -> Column:
    """Codes to names ignoring case; blank or NULL to 'n/a'; other text kept, cleaned by ``clean``."""
    cleaned = clean(c)
    key = F.upper(cleaned)
    pairs = [(key.isin(list(codes)), name) for name, codes in aliases.items()]
    pairs.append((cleaned.isNull() | (cleaned == ""), UNKNOWN))
    return _when_chain(pairs, cleaned)


def prefer_master(master: ColumnLike, fallback: ColumnLike, unknown: str = UNKNOWN) -> Column:
    """Survivorship: the master value unless it is unknown/NULL, then the fallback."""
    m = as_col(master)
    return F.when(m != F.lit(unknown), m).otherwise(F.coalesce(as_col(fallback), F.lit(unknown)))
