"""Text rules of the book's database: case-insensitive, trailing blanks ignored.

The source database compares text under a case-insensitive collation and, like T-SQL, ignores
trailing blanks in equality. Spark compares bytes, so equality, ``IN`` and text join keys go
through :func:`norm`; outputs keep the stored values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Comparison form of a text value: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_col(c)))


def equals_ci(c: ColumnOrName, value: str) -> Column:
    """``c = value`` under the database's text rules; NULL stays NULL (and so drops)."""
    return norm(c) == F.lit(value.rstrip(" ").lower())


def in_ci(c: ColumnOrName, values: Iterable[str]) -> Column:
    """``c IN (values)`` under the database's text rules."""
    return norm(c).isin([v.rstrip(" ").lower() for v in values])


def contains_ci(c: ColumnOrName, word: str) -> Column:
    """``c LIKE '%word%'`` under a case-insensitive collation."""
    return F.lower(_col(c)).contains(F.lit(word.lower()))


def bond_key(c: ColumnOrName) -> Column:
    """Normalised bond identifier: upper case, trailing blanks removed; NULL stays NULL."""
    return F.upper(F.rtrim(_col(c)))


def book_key(c: ColumnOrName) -> Column:
    """Bond identifier used to match book rows to feeds: empty or all-blank values never match."""
    k = bond_key(c)
    return F.when(k != F.lit(""), k)


# A value bond_key never returns (it strips trailing blanks), used to keep NULL identifiers as
# one ordinary group in partitioned windows and joins.
NULL_KEY = " "


def group_key(c: ColumnOrName) -> Column:
    """Bond identifier for grouping in which all NULL identifiers form a single group."""
    return F.coalesce(bond_key(c), F.lit(NULL_KEY))


def wrap_text(c: ColumnOrName, width: int = 15, sep: str = "<br>") -> Column:
    """Word-wrap text into lines of at most ``width`` characters joined by ``sep``.

    Lines break at blanks where possible; tabs and line breaks count as blanks; a word longer than ``width`` is split. Runs on the
    JVM: every greedy line is one regex match, then trailing blanks are trimmed.
    """
    inner = width - 2
    pattern = rf"(?s)(?:\S.{{0,{inner}}})?\S(?: +|\z)|\S{{{width}}}"
    lines = F.regexp_extract_all(F.regexp_replace(_col(c), r"\s", " "), F.lit(pattern), 0)
    return F.array_join(F.transform(lines, lambda s: F.rtrim(s)), sep)


def label(name: ColumnOrName, status: ColumnOrName, gap: int = 5) -> Column:
    """Chart label: name, ``gap`` blanks, status; a NULL name is left out."""
    return F.concat_ws(" " * gap, _col(name), _col(status))


def price_delta(curr: ColumnOrName, prev: ColumnOrName) -> Column:
    """Signed price change in points (not a percentage); NULL when either side is NULL."""
    return _col(curr) - _col(prev)
