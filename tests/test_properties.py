"""Properties of the core operators, checked against brute-force Python on random inputs."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import marks
from tidemark.functions.text import bond_key, group_key, label, wrap_text
from tidemark.operators.snapshots import latest_per_key, rank_by_recency, snapshot_diff
from tidemark.plans.quotes import RECENT_ORDER, latest_recent

AS_OF = dt.date(2024, 6, 28)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

cusips = st.sampled_from(["AAA", "aaa", "AAA ", "BBB", None])
days = st.integers(min_value=-3, max_value=130).map(lambda n: AS_OF - dt.timedelta(days=n))
prices = st.one_of(st.none(), st.integers(min_value=90, max_value=110).map(Decimal))
loads = st.integers(min_value=0, max_value=3).map(lambda h: dt.datetime(2024, 7, 1) + dt.timedelta(hours=h))
mark_rows = st.lists(st.tuples(cusips, days, st.none(), prices, prices, loads), min_size=0, max_size=25)


def _key(c):
    return None if c is None else c.rstrip(" ").upper()


def _lowest_none(v):
    return (0, 0) if v is None else (1, v)


def brute_latest(rows):
    """Newest by date, then load time, then the remaining columns in table order (NULL lowest)."""
    best = {}
    for r in rows:
        cusip, day, notional, mid, coupon, loaded = r
        rank = (day, loaded, _lowest_none(cusip), _lowest_none(notional), _lowest_none(f"Bond {cusip}"), _lowest_none(mid), (0, 0), (0, 0), _lowest_none(coupon))
        k = _key(cusip)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return best


@SETTINGS
@given(mark_rows)
def test_latest_per_key_matches_brute_force_and_is_idempotent(spark, rows):
    df = marks(spark, rows)
    out = latest_per_key(df, [group_key("CUSIP")], ["DateOfIndication", "LoadedAt"], key_names=["k"])
    got = {r.k: (r.CUSIP, r.DateOfIndication, r.MidPrice, r.LoadedAt) for r in out.collect()}
    want = {(" " if k is None else k): (r[0], r[1], r[3], r[5]) for k, (_, r) in brute_latest(rows).items()}
    assert got == want
    again = latest_per_key(out.drop("k"), [group_key("CUSIP")], ["DateOfIndication", "LoadedAt"], key_names=["k"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


@SETTINGS
@given(mark_rows)
def test_recency_cut_commutes_with_latest_per_key(spark, rows):
    got = {(r.CUSIP, r.DateOfIndication, r.LoadedAt) for r in latest_recent(marks(spark, rows), RECENT_ORDER["dealer_marks"], AS_OF).collect()}
    want = {(r[0], r[1], r[5]) for _, r in brute_latest(rows).values() if (AS_OF - r[1]).days < 100}
    assert got == want


bid_rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=40), cusips, days), min_size=0, max_size=30
)


@SETTINGS
@given(bid_rows)
def test_rank_by_recency_numbers_each_group_1_to_n(spark, rows):
    df = spark.createDataFrame(rows, "QuoteID long, CUSIP string, DateOfIndication date")
    # A narrow split width forces each (bond, date) group into several numbered pieces.
    ranked = rank_by_recency(df, group_key("CUSIP"), "DateOfIndication", tie_desc=["QuoteID"], split_col="QuoteID", split_width=7).collect()
    groups = {}
    for r in ranked:
        groups.setdefault(_key(r.CUSIP), []).append(r)
    for members in groups.values():
        assert sorted(r.RankID for r in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda r: r.RankID)
        keys = [(r.DateOfIndication, r.QuoteID) for r in ordered]
        assert keys == sorted(keys, reverse=True)


@SETTINGS
@given(mark_rows)
def test_snapshot_diffed_with_itself_is_empty(spark, rows):
    snap = latest_per_key(marks(spark, rows).where(F.col("CUSIP").isNotNull()), [bond_key("CUSIP")], ["LoadedAt"], key_names=["k"])
    snap = snap.select("k", "MidPrice", "Coupon")
    assert snapshot_diff(snap, snap, ["k"]).count() == 0


words = st.text(alphabet=st.sampled_from(list("abcXYZ-' ")), min_size=0, max_size=60)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), words), st.sampled_from(["New", "Price Changed"])), min_size=1, max_size=10))
def test_wrapped_labels_fit_and_keep_every_character(spark, rows):
    df = spark.createDataFrame(rows, "Bond string, Status string")
    for (bond, status), r in zip(rows, df.select(wrap_text(label("Bond", "Status")).alias("l")).collect()):
        lines = r.l.split("<br>")
        assert all(len(x) <= 15 for x in lines)
        source = " ".join(x for x in [bond, status] if x is not None)
        assert "".join(r.l.replace("<br>", "").split()) == "".join(source.split())


row_values = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "a", "A"])), max_size=30)


@SETTINGS
@given(row_values)
def test_repeated_rows_match_exact_grouping(spark, rows):
    from collections import Counter

    from tidemark.plans.feeds import repeated_rows

    df = spark.createDataFrame(rows, "x int, y string")
    got = {(r.x, r.y): r.copies for r in repeated_rows(df).collect()}
    assert got == {k: n for k, n in Counter(rows).items() if n >= 2}
