"""Column expressions: text rules, bond identifiers, day arithmetic and label wrapping."""

from tidemark.functions.dates import age_days, lit_date, utc_day
from tidemark.functions.text import (
    book_key,
    bond_key,
    contains_ci,
    equals_ci,
    group_key,
    in_ci,
    label,
    norm,
    wrap_text,
)

__all__ = [
    "age_days",
    "book_key",
    "bond_key",
    "contains_ci",
    "equals_ci",
    "group_key",
    "in_ci",
    "label",
    "lit_date",
    "norm",
    "utc_day",
    "wrap_text",
]
