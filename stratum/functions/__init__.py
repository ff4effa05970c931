"""Column-expression building blocks.

Every helper takes and returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage code generation
and never cross into Python at run time.
"""

from stratum.functions.codes import (
    decode_codes,
    decode_prefixes,
    decode_synonyms,
    normalize_country,
    prefer_master,
)
from stratum.functions.dates import (
    ISO_DATE_PATTERN,
    int_date_is_plausible,
    invalid_text_date,
    parse_int_date,
    parse_iso_date,
    within_as_of,
)
from stratum.functions.money import amount_rule_broken, repair_amount, repair_price
from stratum.functions.text import (
    as_col,
    scrub,
    space_trim,
    strip_key_prefix,
    strip_key_separators,
    untrimmed,
    upper_trim,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "amount_rule_broken",
    "as_col",
    "decode_codes",
    "decode_prefixes",
    "decode_synonyms",
    "int_date_is_plausible",
    "invalid_text_date",
    "normalize_country",
    "parse_int_date",
    "parse_iso_date",
    "prefer_master",
    "repair_amount",
    "repair_price",
    "scrub",
    "space_trim",
    "strip_key_prefix",
    "strip_key_separators",
    "untrimmed",
    "upper_trim",
    "within_as_of",
]
