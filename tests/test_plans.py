"""Physical plans: cuts reach the scan, hot keys are pre-aggregated, no Python in the hot path."""

import datetime as dt
import re

import pytest

from tidemark.plans import book, consistency, quotes, reconciliation, series, valuation
from tidemark.sources.tables import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recency_cut_is_pushed_to_the_scan(spark, sf001):
    p = plan(quotes.recent_marks(spark, sf001))
    assert "GreaterThanOrEqual(DateOfIndication,2024-03-21)" in p


def test_valuation_reads_recent_prices_only(spark, sf001):
    feeds = {name: load(spark, sf001, name) for name in valuation.PRICES}
    p = plan(valuation.freshest_prices(feeds, dt.date(2024, 6, 28)))
    assert p.count("GreaterThanOrEqual(DateOfIndication,2024-03-21)") == len(feeds)


def test_consistency_reads_two_dates_of_each_feed(spark, sf001):
    p = consistency.spread_vs_price_consistency(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in p.splitlines() if "FileScan" in line and ("FLT_SPREAD" in line or "MidPrice" in line)]
    # Each date is a value of its own: Spark does not push fields of a subquery's row to the reader.
    dates = r"DataFilters: \[\(\(DateOfIndication#\d+ = scalar-subquery#\d+ \[\]\) OR \(DateOfIndication#\d+ = scalar-subq"
    assert len(scans) == 2 and all(re.search(dates, line) for line in scans)


def test_common_dates_are_found_without_joining_the_feeds(spark, sf001):
    p = consistency.spread_vs_price_consistency(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in p and "count(1)" in p


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    p = plan(quotes.recent_bids(spark, sf001))
    assert "partial_max" in p


def test_snapshot_date_is_a_pushed_subquery(spark, sf001):
    p = plan(reconciliation.principal_mismatches(spark, sf001))
    assert "Subquery" in p and "LessThanOrEqual(DateOfIndication,2024-06-28)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(quotes.latest_feed_dates(spark, sf001))
    assert "ReadSchema: struct<DateOfIndication:date>" in p


@pytest.mark.parametrize(
    "query",
    [book.active_bonds, quotes.quote_recency_rank, series.quote_streaks],
)
def test_no_python_evaluation(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
