"""DataFrame-to-DataFrame building blocks of the reports."""

from tidemark.operators.filters import (
    exclude_containing,
    not_deleted,
    recent,
    where_differs,
    where_equal,
    where_in,
    where_missing,
)
from tidemark.operators.reconcile import compare_by_date, reconcile
from tidemark.operators.snapshots import (
    latest_date,
    latest_per_key,
    latest_snapshot,
    prior_dates,
    rank_by_recency,
    snapshot_diff,
    tagged_diff,
)

__all__ = [
    "compare_by_date",
    "exclude_containing",
    "latest_date",
    "latest_per_key",
    "latest_snapshot",
    "not_deleted",
    "prior_dates",
    "rank_by_recency",
    "recent",
    "reconcile",
    "snapshot_diff",
    "tagged_diff",
    "where_differs",
    "where_equal",
    "where_in",
    "where_missing",
]
