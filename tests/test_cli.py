"""The command line runs a query and the daily jobs against a folder of tables."""

import datetime as dt
import os

from tidemark.__main__ import main
from tidemark.plans.book import active_bonds


def test_query_saves_its_rows(spark, tiny, scratch_dir):
    out = os.path.join(scratch_dir, "active")
    main(["query", "active_bonds", "--tables", tiny, "--save", out])
    assert spark.read.parquet(out).count() == active_bonds(spark, tiny).count()


def test_daily_writes_three_dated_reports(spark, tiny, scratch_dir):
    main(["daily", "--tables", tiny, "--out", scratch_dir, "--as-of", "2024-06-28"])
    day = dt.date(2024, 6, 28).isoformat()
    for report in ("portfolio_checks", "recent_quotes", "weekly_changes"):
        assert os.path.isdir(os.path.join(scratch_dir, report, f"run_date={day}", "_sections"))
