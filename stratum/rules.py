"""Cleaning rules shared by the silver models.

The warehouse exists in two historical flavours that disagree on a handful of
rules (whether duplicate customers are collapsed, how demographics gender is
matched, whether a missing product cost becomes 0, ...).  One ``Rules`` value
selects the behaviour; ``DEFAULT`` is the scripted flavour plus the stricter
rules its own quality checks expect.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The fixed as-of day used for "future" birthdates, so results repeat.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Earliest plausible birthdate; older ones are reported by the range check.
MIN_BIRTHDATE = dt.date(1924, 1, 1)

# Plausible range of an integer yyyymmdd due date (both bounds allowed).
MIN_INT_DATE = 19000101
MAX_INT_DATE = 20500101


@dataclass(frozen=True)
class Rules:
    as_of: dt.date = DEFAULT_AS_OF
    keep_latest_customer: bool = True  # collapse repeated cst_id to the newest version
    scrub_text: bool = True  # remove CR/LF before trimming (else trim names only)
    default_null_cost: bool = True  # NULL product cost becomes 0
    null_future_birthdates: bool = True  # birthdates after as_of become NULL
    gender_by_prefix: bool = True  # 'F%'/'M%' (else whole words F/FEMALE, M/MALE)

DEFAULT = Rules()

# The scripted flavour: every customer row kept, birthdates never nulled.
SCRIPTED = Rules(keep_latest_customer=False, null_future_birthdates=False)

# The hand-run flavour: names copied raw, NULL cost kept, whole-word gender.
HAND_RUN = Rules(scrub_text=False, default_null_cost=False, gender_by_prefix=False)
