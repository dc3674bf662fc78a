"""Queries on a handful of rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import D, T0, bids, marks
from tidemark.functions.text import wrap_text
from tidemark.operators.snapshots import latest_per_key
from tidemark.plans import consistency, feeds, models, quotes, series, valuation
from tidemark.schemas import DEALER_PRICES, TABLES, VENDOR_SPREADS

DAY = dt.date(2024, 6, 28)
WEEK = dt.timedelta(days=7)


@pytest.fixture
def tables(spark, scratch_dir):
    """Write a folder of tables: the given frames, and empty ones for the rest."""
    def write(**frames):
        for name, schema in TABLES.items():
            (frames.get(name) or spark.createDataFrame([], schema)).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write


def test_a_date_without_named_bonds_is_listed_with_none(spark, tables):
    folder = tables(dealer_marks=marks(spark, [(None, DAY, D("1"), D("1"), D("1")), ("A", DAY - WEEK, D("1"), D("1"), D("1"))]))
    covered = {r.DateOfIndication: r.bonds for r in feeds.feed_coverage_by_date(spark, folder).collect()}
    guessed = {r.DateOfIndication: r.bonds_estimate for r in feeds.approx_distinct_bonds_by_date(spark, folder).collect()}
    assert covered == {DAY: 0, DAY - WEEK: 1} == guessed


@pytest.mark.parametrize("text", ["AlphaBetaGam\nRe     New", "a\tb", "x" * 40 + "\r\ny", " lead and trail  ", "two\n\nlines of text that wrap"])
def test_wrapped_labels_keep_every_character(spark, text):
    line = spark.createDataFrame([(text,)], "t string").select(wrap_text("t")).first()[0]
    assert "".join(line.replace("<br>", "").split()) == "".join(text.split())
    assert all(len(x) <= 15 for x in line.split("<br>"))


def test_a_price_of_zero_gives_no_return(spark):
    rows = [("A", DAY - 2 * WEEK, D("1"), D("100"), D("1")), ("A", DAY - WEEK, D("1"), D("0"), D("1")), ("A", DAY, D("1"), D("50"), D("1"))]
    assert [r.ret for r in series.bond_returns(series.mid_prices(marks(spark, rows))).collect()] == [-1.0]
    index = series.price_index(marks(spark, rows)).orderBy("DateOfIndication").collect()
    assert [r.bonds_used for r in index] == [0, 1, 0]


def test_a_difference_of_exactly_two_points_is_no_disagreement(spark, tables):
    price = spark.createDataFrame([("A", DAY, D("126.02"), T0), ("B", DAY, D("126.01"), T0)], DEALER_PRICES)
    folder = tables(dealer_marks=marks(spark, [(b, DAY, D("1"), D("128.02"), D("1")) for b in "AB"]), dealer_prices=price)
    assert [r.cusip for r in quotes.cross_feed_price_disagreement(spark, folder, DAY).collect()] == ["B"]


def test_latest_row_carries_map_columns(spark):
    df = spark.createDataFrame([("A", 1, {"k": 1}), ("A", 2, {"k": 2}), ("B", 1, None)], "id string, n int, extra map<string,int>")
    assert {r.id: r.extra for r in latest_per_key(df, ["id"], ["n"]).collect()} == {"A": {"k": 2}, "B": None}


def test_best_cut_finds_rare_stops(spark):
    rows = [(0.01, 0.0)] * 90 + [(0.06, 1.0)] * 6 + [(0.07, 0.0)] * 2
    assert models.best_cut(spark.createDataFrame(rows, "stop_probability double, stopped double")) == pytest.approx(0.06, abs=0.001)


def test_spread_and_price_tell_different_stories(spark, tables):
    then = DAY - WEEK
    moves = {"a ": ("5", "5", "100", "90"), "B": ("5", "6", "100", "101"), "C": ("5", "6", "100", "90"), "D": ("5", "5", "100", "103")}
    spreads = [(b, day, D(s[i]), T0) for b, s in moves.items() for i, day in enumerate((then, DAY))]
    prices = [(b, day, D("1"), D(s[2 + i]), D("1")) for b, s in moves.items() for i, day in enumerate((then, DAY))]
    folder = tables(vendor_spreads=spark.createDataFrame(spreads, VENDOR_SPREADS), dealer_marks=marks(spark, prices))
    found = {r.cusip: r.finding for r in consistency.spread_vs_price_consistency(spark, folder, DAY).collect()}
    assert found == {"A": "price_only", "B": "spread_only"}
    assert consistency.spread_vs_price_consistency(spark, folder, then).count() == 0


def test_freshest_price_prefers_marks_on_the_same_day(spark):
    feeds_ = {
        "dealer_marks": marks(spark, [("A", DAY, D("1"), D("99"), D("1")), ("B", DAY - WEEK, D("1"), D("98"), D("1")), ("C", DAY, D("1"), None, D("1"))]),
        "dealer_bids": bids(spark, [(1, "a", DAY, D("97"), None), (2, "B ", DAY, D("96"), None), (3, "D", DAY - 15 * WEEK, D("95"), None)]),
    }
    got = {r.cusip: (str(r.price), r.price_feed) for r in valuation.freshest_prices(feeds_, DAY).collect()}
    assert got == {"A": ("99.0000", "dealer_marks"), "B": ("96.0000", "dealer_bids")}


def test_heavily_quoted_bonds_have_exact_shares(spark, tables):
    rows = marks(spark, [("HOT", DAY, D("1"), D("1"), D("1"))] * 30 + [(None, DAY, D("1"), D("1"), D("1"))] * 70)
    folder = tables(dealer_marks=rows.repartition(5))
    assert [(r.cusip, r.row_share) for r in feeds.approx_heavy_quoted_bonds(spark, folder).select(F.col("cusip"), "row_share").collect()] == [("HOT", 0.3)]
