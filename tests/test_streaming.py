"""Streaming jobs: several delivery files, a stop between them, and a resume."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import D, T0, marks
from tidemark.plans.book import load_active_book
from tidemark.streaming import marks as streams


@pytest.fixture
def landing(tiny, scratch_dir):
    """The marks table cut into four arrival-ordered delivery files, written as they land."""
    table = pq.read_table(os.path.join(tiny, "dealer_marks.parquet"))
    table = table.sort_by([("LoadedAt", "ascending")])
    n = table.num_rows
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]

    def land(i):
        pq.write_table(parts[i], os.path.join(folder, f"dealer_marks-{i}.parquet"))

    return folder, land, table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_marks_resume_after_stop(spark, tiny, landing, scratch_dir):
    folder, land, _ = landing
    table, ck = os.path.join(scratch_dir, "latest"), os.path.join(scratch_dir, "ck")
    land(0)
    land(1)
    streams.run_latest_marks(spark, folder, table, ck, max_files=1)
    land(2)
    land(3)
    streams.run_latest_marks(spark, folder, table, ck, max_files=1)
    resumed = streams.current_table(spark, table)
    once = streams.stream_latest_marks(spark, tiny, scratch_dir)
    assert _rows(resumed) == _rows(once)
    assert resumed.count() == resumed.select("cusip").distinct().count()


def test_price_alerts_follow_late_marks_across_a_stop(spark, scratch_dir):
    folder, table, ck = (os.path.join(scratch_dir, n) for n in ("landing", "alerts", "ck"))
    days = [dt.date(2024, 6, 7), dt.date(2024, 6, 14), dt.date(2024, 6, 21)]

    def land(rows):
        marks(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        streams.run_price_alerts(spark, folder, table, ck, pattern="*.parquet")
        return {(r.DateOfIndication, r.previous_price, r.price) for r in streams.current_table(spark, table).collect()}

    first = [("AAA111111", days[0], None, D("100"), None), ("AAA111111", days[2], None, D("103.01"), None)]
    assert land(first) == {(days[2], D("100"), D("103.01"))}
    # A late mark in between: exactly 3% is no alert, and the move after it is a small one.
    assert land([("aaa111111 ", days[1], None, D("103"), None)]) == set()
    later = T0 + dt.timedelta(days=1)
    restated = land([("AAA111111", days[1], None, D("90"), None, later)])
    assert restated == {(days[1], D("100"), D("90")), (days[2], D("90"), D("103.01"))}


def test_alerts_are_written_once_across_restarts(spark, tiny, landing, scratch_dir):
    folder, land, _ = landing
    book = load_active_book(spark, tiny)
    alerts, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck-alerts")
    for i in range(4):
        land(i)
        streams.run_principal_alerts(spark, folder, book, alerts, ck, max_files=1)
    streams.run_principal_alerts(spark, folder, book, alerts, ck)
    got = spark.read.parquet(alerts)
    feed = spark.read.parquet(os.path.join(tiny, "dealer_marks.parquet"))
    from tidemark.functions.text import book_key

    b = book.select(book_key("CUSIP_ID").alias("k"), "ILSInstrumentID", "PrincipalAmount")
    want = (
        feed.join(b, book_key("CUSIP") == F.col("k"))
        .where(F.col("NotionalOutstanding") != F.col("PrincipalAmount"))
        .select("CUSIP", "DateOfIndication", "LoadedAt", "NotionalOutstanding", "ILSInstrumentID", "PrincipalAmount")
    )
    assert _rows(got) == _rows(want)


def test_arrival_counts_do_not_double_count(spark, tiny, landing, scratch_dir):
    folder, land, table = landing
    partials, ck = os.path.join(scratch_dir, "partials"), os.path.join(scratch_dir, "ck-arrivals")
    for i in range(4):
        land(i)
        streams.run_feed_arrivals(spark, folder, partials, ck, max_files=2)
    streams.run_feed_arrivals(spark, folder, partials, ck)
    got = streams.arrivals(spark, partials)
    assert got.agg(F.sum("row_count")).first()[0] == table.num_rows
    assert _rows(got) == _rows(streams.stream_feed_arrivals(spark, tiny, scratch_dir))


def test_silence_is_raised_and_withdrawn(spark, scratch_dir):
    folder, table, ck = (os.path.join(scratch_dir, n) for n in ("landing", "silence", "ck"))
    day = dt.date(2024, 5, 31)

    def land(rows):
        marks(spark, [(c, day + dt.timedelta(days=n), None, None, None) for c, n in rows]).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second run finds nothing new and must repeat nothing
            streams.run_silent_bonds(spark, folder, table, ck, pattern="*.parquet")
        return {(r.cusip, r.silent_days) for r in streams.current_silence(spark, table).collect()}

    assert land([("AAA", 0), ("BBB", 0), ("BBB", 20)]) == set()
    assert land([(None, 21)]) == {("AAA", 21)}  # another bond's mark raises the alert
    assert land([("aaa ", -7), ("CCC", 90)]) == {("AAA", 21)}  # older, and after the run date
    assert land([("aaa ", 14)]) == set()
    events = spark.read.parquet(os.path.join(table, "events")).orderBy("batch_id").collect()
    assert [(r.event, r.cusip, r.batch_id) for r in events] == [("raised", "AAA", 1), ("withdrawn", "AAA", 3)]


def test_a_replaced_table_is_read_afresh(spark, scratch_dir):
    source, path = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "in", "dealer_marks.parquet")
    os.makedirs(source)
    jobs = [streams.stream_latest_marks, streams.stream_feed_arrivals, streams.stream_price_alerts, streams.stream_silent_bonds]
    first, second = dt.date(2024, 5, 31), dt.date(2024, 6, 28)
    for name, count in (("OLD", 3), ("NEW", 2)):
        rows = [(f"{name}{i}", day, None, D(price), None) for i in range(count) for day, price in ((first, "100"), (second, "90"))]
        pq.write_table(marks(spark, [*rows, (name, first, None, D("1"), None)]).toArrow(), path)
        got = [job(spark, source, scratch_dir).collect() for job in jobs]
        assert {r.cusip for r in got[0]} == {name, *(f"{name}{i}" for i in range(count))}
        assert sum(r.row_count for r in got[1]) == 2 * count + 1
        assert {r.cusip for r in got[2]} == {f"{name}{i}" for i in range(count)}
        assert [r.cusip for r in got[3]] == [name]


@pytest.mark.parametrize("job", [
    streams.stream_feed_arrivals,
    streams.stream_latest_marks,
    streams.stream_price_alerts,
    streams.stream_principal_alerts,
    streams.stream_silent_bonds,
])
def test_a_table_in_many_files_is_read_whole(spark, tiny, scratch_dir, job):
    """Every job gives the same rows for the marks table as one file and as a folder of files."""
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for name in os.listdir(tiny):
        if name != "dealer_marks.parquet":
            os.symlink(os.path.join(tiny, name), os.path.join(source, name))
    spark.read.parquet(os.path.join(tiny, "dealer_marks.parquet")).repartition(3).write.parquet(os.path.join(source, "dealer_marks.parquet"))
    want = _rows(job(spark, tiny, scratch_dir))
    assert want and _rows(job(spark, source, scratch_dir)) == want
