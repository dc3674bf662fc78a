"""Feeds stored by date: same answers, and the snapshot subquery prunes date folders."""

import os
import shutil

import pytest

from oracle import norm_rows
from tidemark.plans import quotes, reconciliation
from tidemark.sources.layout import write_feed_by_date

BOOK_TABLES = ("sponsorlookup", "ilsdata", "ilsterms", "ilsactivitymonitor")
FEEDS = ("dealer_marks", "vendor_spreads", "dealer_prices", "dealer_bids")


@pytest.fixture(scope="module")
def partitioned(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-date"))
    for name in BOOK_TABLES:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name in FEEDS:
        write_feed_by_date(spark.read.parquet(os.path.join(sf001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"), 4)
    return folder


@pytest.mark.parametrize(
    "query",
    [reconciliation.principal_mismatches, reconciliation.spread_mismatches, quotes.recent_marks, quotes.latest_feed_dates],
)
def test_same_rows_from_the_partitioned_layout(spark, sf001, partitioned, query):
    assert norm_rows(query(spark, partitioned).collect()) == norm_rows(query(spark, sf001).collect())


def _scan_metrics(plan, out):
    if plan.nodeName().startswith("Scan"):
        metrics = plan.metrics()
        out.append({k: metrics.get(k).get().value() for k in ("numFiles", "staticFilesNum", "numPartitions")})
    children = plan.children().iterator()
    while children.hasNext():
        _scan_metrics(children.next(), out)
    return out


def test_snapshot_prunes_date_partitions(spark, partitioned):
    df = quotes.latest_snapshot_marks(spark, partitioned)
    rows = df.collect()
    assert rows and {r.DateOfIndication for r in rows} == {max(r.DateOfIndication for r in rows)}
    executed = df._jdf.queryExecution().executedPlan()
    scans = _scan_metrics(executed.finalPhysicalPlan(), [])
    assert scans and all(m["numPartitions"] == 1 and m["numFiles"] < m["staticFilesNum"] for m in scans)
