"""Sources and sinks: declared-schema table readers, JDBC, and dated multi-section reports."""
from tidemark.sources.tables import (
    conform,
    for_each_feed,
    load,
    query_as_of,
    read_jdbc,
    read_query,
    read_table,
)

__all__ = [
    "conform",
    "for_each_feed",
    "load",
    "query_as_of",
    "read_jdbc",
    "read_query",
    "read_table",
]
