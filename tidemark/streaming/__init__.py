"""Streaming jobs that keep mark-derived tables current as delivery files arrive."""

from tidemark.streaming.marks import (
    arrivals,
    current_table,
    run_feed_arrivals,
    run_latest_marks,
    run_price_alerts,
    run_principal_alerts,
    stream_feed_arrivals,
    stream_latest_marks,
    stream_price_alerts,
    stream_principal_alerts,
)

__all__ = [
    "arrivals",
    "current_table",
    "run_feed_arrivals",
    "run_latest_marks",
    "run_price_alerts",
    "run_principal_alerts",
    "stream_feed_arrivals",
    "stream_latest_marks",
    "stream_price_alerts",
    "stream_principal_alerts",
]
