"""Price levels, peril effects, period counts and weighted samples against brute force on made-up rows."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from frames import D, T0, marks
from oracle import duck
from tidemark.plans import composite, events, periods, regimes, review, survival

FIRST = dt.date(2024, 1, 5)


def day(i):
    return FIRST + dt.timedelta(days=7 * i)


def plain_cuts(values, least=4, penalty=36):
    """Every way to cut the series, the best by cost, number of levels, then earliest cuts."""
    n, best = len(values), None
    for k in range(0, max(1, n // least)):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if k and min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))
            key = (round(cost, 6), k, cuts)
            best = key if best is None or key < best else best
    return best[2]


def test_levels_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 19))
        steps = np.repeat(rng.integers(-2, 3, 6) * 4, 4)[:n]
        values = 100 + steps + rng.integers(0, 3, n) * rng.choice([0.0, 1.0])
        assert regimes.best_cuts(values) == plain_cuts(values), values
    # A price halfway between two levels fits both; the earlier cut counts.
    assert regimes.best_cuts(np.array([0.0] * 4 + [10.0] + [20.0] * 4)) == (4,)


def test_a_passing_swing_is_no_new_level(spark):
    drop = [D("100")] * 6 + [D("80")] * 5
    swing = [D("100")] * 6 + [D("80")] + [D("100")] * 6
    rows = [("AAA", day(i), None, p, None) for i, p in enumerate(drop)] + [("BBB", day(i), None, p, None) for i, p in enumerate(swing)]
    prices = regimes.latest_value_by_date(marks(spark, [*rows, ("aaa ", day(2), None, None, None)]), regimes.bond_key("CUSIP"), "MidPrice")
    assert [tuple(r) for r in regimes.level_changes(prices).collect()] == [("AAA", day(6), 100.0, 80.0)]


def test_peril_effects_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    names = ["Wind", "Quake", "Flood", "Fire"]
    book, moves, want = [], [], {}
    for d in range(3):
        rows, returns = [], []
        for b in range(25):
            own = [p for p in names if rng.random() < 0.4] or ["Wind"]
            if d == 2:
                own = ["Wind", "Quake"]  # two perils that nothing tells apart
            book.append((f"B{d}-{b}", ", ".join(own)))
            returns.append(float(rng.normal()))
            moves.append((f"B{d}-{b}".upper(), day(d), 1 + returns[-1]))
            rows.append([1.0] + [float(p in own) for p in names])
        used = [i for i, p in enumerate(names, 1) if any(r[i] for r in rows)]
        x = np.linalg.lstsq(np.array(rows)[:, [0, *used]], np.array(returns), rcond=None)[0]
        want |= {(day(d), names[i - 1]): (int(sum(r[i] for r in rows)), v, x[0]) for i, v in zip(used, x[1:])}
    book.append((book[0][0].lower() + " ", book[0][1]))  # a second instrument with the same identifier adds nothing
    got = events.peril_effects(
        spark.createDataFrame(moves, "cusip string, DateOfIndication date, move double"), spark.createDataFrame(book, "CUSIP_ID string, Perils string")
    ).collect()
    assert {(r.DateOfIndication, r.peril) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r.bonds, r.effect, r.market_return) == pytest.approx(want[r.DateOfIndication, r.peril])


def test_period_counts(spark, sf001, scratch_dir):
    con = duck(sf001)
    for r in periods.distinct_bonds_over_period(spark, sf001).collect():
        exact = con.sql(
            f"SELECT count(DISTINCT upper(rtrim(CUSIP))) FROM {r.feed} WHERE DateOfIndication BETWEEN DATE '{r.first_date}' AND DATE '{r.last_date}'"
        ).fetchall()[0][0]
        assert r.bonds_estimate == pytest.approx(exact, rel=0.05)


def test_a_late_delivery_renews_only_its_dates(spark, scratch_dir):
    def count(*period):
        return periods.estimate_distinct_bonds(spark, {"f": scratch_dir}, [period]).first().bonds_estimate

    periods.summarise_delivery(spark, marks(spark, [(c, day(i), None, None, None) for c in "ABC" for i in (0, 1)]), scratch_dir)
    periods.summarise_delivery(spark, marks(spark, [(c, day(1), None, None, None) for c in ("c ", "D", None)]), scratch_dir)
    versions = sorted(os.listdir(scratch_dir))
    assert [sum(n.startswith("DateOfIndication=") for n in os.listdir(os.path.join(scratch_dir, v))) for v in versions] == [2, 1]
    assert round(count(str(day(0)), str(day(1)))) == 4 and round(count(str(day(0)), str(day(0)))) == 3
    assert count("2020-01-01", "2020-12-31") == 0


def test_samples_stand_for_the_whole(spark):
    rng = random.Random(6)
    rows = [(i, i % 3, D(str(round(rng.paretovariate(1.1) * 10, 4)))) for i in range(400)]
    table = spark.createDataFrame([*rows, rows[0], (900, 0, D("0")), (901, 0, None)], "id int, part int, w decimal(19,4)").persist()
    total = float(sum(r[2] for r in rows))
    sums, part = [], []
    for seed in range(40):
        got = review.priority_sample(table, review.F.col("w"), 50, seed, "stands_for").collect()
        assert len({r.id for r in got}) == len(got) == 50 and all(r.stands_for >= float(r.w) for r in got)
        sums.append(sum(r.stands_for for r in got))
        part.append(sum(r.stands_for for r in got if r.part == 1))
    assert np.mean(sums) == pytest.approx(total, rel=0.05)
    assert np.mean(part) == pytest.approx(float(sum(r[2] for r in rows if r[1] == 1)), rel=0.15)
    again = review.priority_sample(table.repartition(5), review.F.col("w"), 50, 39, "stands_for").collect()
    assert sorted(again) == sorted(got)
    every = review.priority_sample(table, review.F.col("w"), 400, 1, "stands_for").collect()
    assert len(every) == 400 and all(r.stands_for == float(r.w) for r in every)


def test_checks_are_written_as_sections(spark, tiny, scratch_dir):
    checks = {"None": "SELECT CUSIP, Bond FROM dealer_marks WHERE DateOfIndication > :as_of", "One": "SELECT 1 AS x"}
    for _ in range(2):
        got = review.sql_checks_report(spark, tiny, dt.date(2024, 6, 28), scratch_dir, checks).collect()
        assert [tuple(r) for r in got] == [("None", 0), ("One", 1)]
    folder = os.path.join(scratch_dir, "sql_checks", "run_date=2024-06-28", "None")
    assert spark.read.option("header", True).csv(folder).columns == ["CUSIP", "Bond"]
    assert not spark.catalog.tableExists("dealer_marks")


def test_bonds_that_still_run_are_not_ended(spark):
    rows = [("OLD", 0), ("OLD", 3), ("A", 1), ("A", 3), ("B", 1), ("B", 25), ("C", 2), ("C", 12), ("NEW", 24)]
    lives = survival.quoted_lives(marks(spark, [(c, day(i), None, None, None) for c, i in rows]), day(25))
    assert {tuple(r) for r in lives.collect()} == {("A", 2, True), ("B", 20, False), ("C", 10, True)}
    types = spark.createDataFrame([(c, "x") for c in "ABC"], "cusip string, kind string")
    got = survival.still_quoted_curves(lives, types, "kind").orderBy("weeks").collect()
    assert [tuple(r) for r in got] == [("x", 2, 3, 1, pytest.approx(2 / 3)), ("x", 10, 2, 1, pytest.approx(1 / 3))]


def test_weekly_composite(spark):
    feed = marks(spark, [("A", day(0), None, D("90"), None), ("a ", day(0), None, D("92"), None), (" ", day(0), None, D("1"), None)])
    prices = spark.createDataFrame([("A", day(0) - dt.timedelta(days=4), D("95"), T0), ("A", day(0) + dt.timedelta(days=2), D("94"), T0)], "CUSIP string, DateOfIndication date, Price decimal(9,4), LoadedAt timestamp")
    bids = spark.createDataFrame([("A", day(0), D("99"), D("100"), T0), ("B", day(0), D("9"), None, T0)], "CUSIP string, DateOfIndication date, Bid decimal(9,4), Offer decimal(9,4), LoadedAt timestamp")
    got = composite.weekly_composite({"dealer_marks": feed, "dealer_prices": prices, "dealer_bids": bids}).collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2024, 1, 1), 94.0, 3, 92.0, 99.5)]
