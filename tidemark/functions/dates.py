"""Date arithmetic of the reports, independent of the session time zone where it matters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import ColumnOrName, _col

MICROS_PER_DAY = 86_400_000_000


def lit_date(value: _dt.date | str) -> Column:
    """A run date as a DATE literal, so Catalyst folds it into filters and pushes ranges down."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def age_days(date_col: ColumnOrName, as_of: _dt.date | str | Column) -> Column:
    """Whole days from ``date_col`` to ``as_of``: midnights crossed, negative for future dates."""
    ref = as_of if isinstance(as_of, Column) else lit_date(as_of)
    return F.datediff(ref, _col(date_col))


def days_before(as_of: _dt.date | str, days: int) -> _dt.date:
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return as_of - _dt.timedelta(days=days)


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def hours_after_day_start(ts: ColumnOrName, day: ColumnOrName) -> Column:
    """Hours (fractional) from the UTC start of ``day`` to the instant ``ts``."""
    start = F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY
    return (F.unix_micros(_col(ts)) - start) / 3_600_000_000


def run_date_text(as_of: _dt.date) -> str:
    """Run date as ``YYYY-MM-DD``, the folder name of a dated report."""
    return as_of.isoformat()
