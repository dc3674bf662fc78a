"""Row filters of the book queries, with the source database's NULL and text rules.

Every comparison follows SQL three-valued logic: a NULL in a tested column drops the row.
Numeric tests stay on bare columns so Catalyst can push them into the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import days_before, lit_date
from tidemark.functions.text import contains_ci, equals_ci, in_ci


def _all(conds: Iterable[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def equal_to(df: DataFrame, col: str, value: object) -> Column:
    """``col = value``; text compares case-insensitively, numbers after casting the literal to
    the column's type (so a quoted ``'1'`` matches an INT column without casting the column)."""
    dtype = df.schema[col].dataType
    if isinstance(value, str) and dtype.typeName() == "string":
        return equals_ci(col, value)
    return F.col(col) == F.lit(value).cast(dtype)


def where_equal(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every listed column equals its value."""
    return df.where(_all(equal_to(df, c, v) for c, v in conditions.items()))


def not_deleted(df: DataFrame, *flags: str) -> DataFrame:
    """Keep rows whose soft-delete flags are all 0; a NULL flag drops the row."""
    return df.where(_all(F.col(f).cast("int") == 0 for f in flags))


def where_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    return df.where(in_ci(col, values))


def exclude_containing(df: DataFrame, words: Mapping[str, Iterable[str]]) -> DataFrame:
    """``NOT LIKE '%word%'`` for each listed column and word; a NULL value drops the row."""
    conds = [~contains_ci(c, w) for c, ws in words.items() for w in ws]
    return df.where(_all(conds))


def where_missing(df: DataFrame, col: str) -> DataFrame:
    """``IS NULL``: an empty or blank string is a value, not a missing one."""
    return df.where(F.col(col).isNull())


def where_differs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Exact ``a <> b``; NULL on either side is not a difference."""
    return df.where(F.col(a) != F.col(b))


def recent(df: DataFrame, date_col: str, as_of: _dt.date, days: int = 100) -> DataFrame:
    """Keep rows aged fewer than ``days`` whole days at ``as_of``; future dates pass.

    Written as a lower bound on the bare date column so it reaches the scan (and prunes date
    partitions) instead of a per-row ``datediff``.
    """
    return df.where(F.col(date_col) >= lit_date(days_before(as_of, days - 1)))
