"""Queries by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.plans import audits, book, changes, consistency, deliveries, events, exports, exposure, feeds, identifiers, jobs
from tidemark.plans import composite, knowledge, periods, regimes, review, survival
from tidemark.plans import models, quotes, reconciliation, revisions, series, valuation
from tidemark.streaming import marks

MODULES = (composite, knowledge, periods, regimes, review, survival, audits, book, changes, deliveries, exposure, feeds, jobs, models, quotes, reconciliation, series, marks, consistency, valuation, events, exports, identifiers, revisions)


def find(name: str) -> Callable[..., DataFrame]:
    """The query function called ``name``: a public one that takes (spark, tables_dir) first."""
    for module in MODULES:
        query = getattr(module, name, None)
        if inspect.isfunction(query) and not name.startswith("_") and list(inspect.signature(query).parameters)[:2] == ["spark", "tables_dir"]:
            return query
    raise KeyError(f"no query is called {name!r}")
