"""Hand-built edge cases of the book filters, snapshots, latest-per-key and change rules.

All names, identifiers and prices below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import D, T0, activity, bids, instruments, marks, simple_book, sponsors, terms
from tidemark.functions.dates import age_days
from tidemark.operators.snapshots import latest_snapshot
from tidemark.plans.book import BOOK, active_book
from tidemark.plans.quotes import RECENT_ORDER, latest_recent
from tidemark.plans.reconciliation import principal_check

AS_OF = dt.date(2024, 6, 28)
PREV = dt.date(2024, 6, 21)


def test_sponsor_and_name_filters(spark):
    s = sponsors(spark, [(1, "Demo Co", 0), (2, "X TEST", 0), (3, "Greatest Re", 0), (4, None, 0), (5, "Alpha Re", 0), (6, "Beta Re", 1)])
    i = instruments(
        spark,
        [(n, n, "Demo Re", "Bound", 0, "CAT Bond", f"C{n}") for n in range(1, 7)]
        + [(7, 5, "Contest Re", "Bound", 0, "CAT Bond", "C7"), (8, 5, "Plain Re", "bound ", 0, "cat bond ", "C8"),
           (9, 5, "Hold Re", "On  Hold", 0, "CAT Bond", "C9"), (10, 5, "Null Re", None, 0, "CAT Bond", "C10")],
    )
    t = terms(spark, [(n, 1, 100 + n, D("1.0000"), D("1.0000")) for n in range(1, 11)])
    a = activity(spark, [(n, 100 + n, 1, 12, "air ") for n in range(1, 11)])
    ids = sorted(r.ILSInstrumentID for r in active_book(s, i, t, a).collect())
    # Only sponsor 5 passes; of its instruments 'Contest' contains 'test', 'On  Hold' has two
    # blanks and a NULL status fails; 'Demo Re' names are allowed for instruments.
    assert ids == [5, 8]


def test_fan_out_of_two_matching_analyses(spark):
    s, i, t, a = simple_book(spark, ["C1"])
    a2 = a.unionByName(activity(spark, [(1, 100, 1, 12, "AIR")]))
    assert active_book(s, i, t, a2).count() == 2


def test_layer_and_analysis_filters(spark):
    s, i, _, _ = simple_book(spark, ["C1", "C2", "C3"])
    t = terms(spark, [(1, 1, 100, D("1"), D("1")), (2, 2, 101, D("1"), D("1")), (3, None, 102, D("1"), D("1"))])
    a = activity(spark, [(1, 100, 1, 12, "AIR"), (2, 101, 1, 12, "AIR"), (3, 102, 1, 12, "AIR"), (1, 100, 0, 12, "AIR"), (1, 100, 1, 7, "AIR")])
    assert [r.ILSInstrumentID for r in active_book(s, i, t, a).collect()] == [1]


def test_mismatch_snapshot_rules(spark):
    book = active_book(*simple_book(spark, ["AAA111111", "BBB222222", "CCC333333", "ddd444444 "]))
    feed = marks(
        spark,
        [
            ("AAA111111", AS_OF, D("999.0000"), D("100"), D("5")),  # differs
            ("AAA111111", AS_OF, D("998.0000"), D("100"), D("5")),  # second row, same bond and date
            ("BBB222222", PREV, D("1.0000"), D("100"), D("5")),  # absent from the newest date
            ("CCC333333", AS_OF, None, D("100"), D("5")),  # NULL is not a mismatch
            ("DDD444444", AS_OF, D("5.0000"), D("100"), D("5")),  # case and trailing blank ignored
        ],
    )
    rows = principal_check(book, feed, AS_OF).collect()
    assert sorted(float(r.NotionalOutstanding) for r in rows) == [5.0, 998.0, 999.0]


def test_empty_feed_gives_empty_result_with_schema(spark):
    book = active_book(*simple_book(spark, ["AAA111111"]))
    empty = marks(spark, [])
    out = principal_check(book, empty, AS_OF)
    assert out.count() == 0
    assert out.columns == BOOK + ["NotionalOutstanding"]


def test_snapshot_is_table_wide_newest_date(spark):
    feed = marks(spark, [("A", AS_OF, None, D("1"), D("1")), ("B", PREV, None, D("1"), D("1")), (None, AS_OF, None, D("1"), D("1"))])
    assert sorted(str(r.CUSIP) for r in latest_snapshot(feed, as_of=AS_OF).collect()) == ["A", "None"]


@pytest.mark.parametrize("age,kept", [(99, True), (100, False), (-1, True)])
def test_recent_age_limits(spark, age, kept):
    feed = marks(spark, [("A", AS_OF - dt.timedelta(days=age), None, D("1"), D("1"))])
    assert (latest_recent(feed, RECENT_ORDER["dealer_marks"], AS_OF).count() == 1) is kept


def test_recent_uses_the_newest_row_only(spark):
    # The newest row is 100 days old, an older one would not be: the bond yields nothing.
    feed = marks(spark, [("A", AS_OF - dt.timedelta(days=100), None, D("1"), D("1")), ("A", AS_OF - dt.timedelta(days=150), None, D("1"), D("1"))])
    assert latest_recent(feed, RECENT_ORDER["dealer_marks"], AS_OF).count() == 0


def test_null_identifiers_form_one_group(spark):
    feed = bids(spark, [(1, None, AS_OF, D("1"), D("2")), (2, None, AS_OF, D("1"), D("2")), (3, None, PREV, D("1"), D("2")), (4, "x1", AS_OF, D("1"), D("2")), (5, "X1 ", PREV, D("1"), D("2"))])
    out = latest_recent(feed, RECENT_ORDER["dealer_bids"], AS_OF).collect()
    assert sorted(r.QuoteID for r in out) == [2, 4]
    assert all(r.RankID == 1 for r in out)


def test_age_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 27, 23, 59),)], "ts timestamp")
    assert df.select(age_days("ts", AS_OF).alias("a")).first().a == 1


@pytest.mark.parametrize("name", ["Supercalifragilistic Re Ltd", "North-Atlantic Wind Re", "A", None, "Two  Blanks   Here"])
def test_labels_lose_nothing_and_fit(spark, name):
    from tidemark.functions.text import label, wrap_text

    df = spark.createDataFrame([(name, "Price Changed")], "Bond string, Status string")
    text = df.select(wrap_text(label("Bond", "Status")).alias("l")).first().l
    lines = text.split("<br>")
    assert all(len(x) <= 15 for x in lines)
    source = ("" if name is None else name) + "Price Changed"
    assert "".join(text.replace("<br>", "").split()) == "".join(source.split())


def test_declared_schema_keeps_extra_columns(spark, scratch_dir):
    from tidemark.schemas import DEALER_PRICES
    from tidemark.sources.tables import read_table

    df = spark.createDataFrame([("A", AS_OF, D("1.0000"), T0, "extra")], "cusip string, DateOfIndication date, Price decimal(9,4), LoadedAt timestamp, Broker string")
    df.write.parquet(scratch_dir + "/t")
    out = read_table(spark, scratch_dir + "/t", DEALER_PRICES)
    assert out.columns == ["CUSIP", "DateOfIndication", "Price", "LoadedAt", "Broker"]
    with pytest.raises(ValueError):
        from pyspark.sql import types as T

        wider = T.StructType([*DEALER_PRICES.fields, T.StructField("Missing", T.StringType())])
        read_table(spark, scratch_dir + "/t", wider)
