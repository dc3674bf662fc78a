"""What was known when, and similar names, on rows made up here."""

import datetime as dt
import random

import pytest

from frames import D, T0, sponsors
from tidemark.operators.similar_names import similar_names

DAY, EARLIER = dt.date(2024, 6, 28), dt.date(2024, 6, 21)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture
def restated():
    """(bond, date, notional, price, coupon, loaded): repeats, an equal restatement, a return to an old price, ties."""
    return [
        ("A", DAY, None, D("100"), None, at(0)), ("A", DAY, None, D("100"), None, at(0)), ("a ", DAY, None, D("100"), None, at(30)),
        ("A", DAY, None, D("90"), None, at(60)), ("A", DAY, None, D("100"), None, at(61)), ("A", DAY, None, D("95"), None, at(61)),
        ("A", EARLIER, None, None, None, at(1)), (None, DAY, None, D("1"), None, at(1)),
    ]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_similar_names_are_found(spark):
    """Short and long invented names, many with the same words, some a few errors apart."""
    rng = random.Random(8)
    names = {"", "a", "ab", "b", "é", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaaaaaa", "x" * 300, "x" * 299 + "y"}
    for _ in range(60):
        base = "".join(rng.choice("abé ") for _ in range(rng.randint(1, 14))) + rng.choice(["", " reinsurance company limited"])
        for _ in range(4):
            names.add(base)
            at_ = rng.randint(0, len(base))
            base = base[:at_] + rng.choice(["", "z", "ü"]) + base[at_ + rng.randint(0, 1) :]
    table = spark.createDataFrame([(n, 1) for n in [*names, "ab", None]], "name string, mark int")
    got = sorted(tuple(r) for r in similar_names(table).collect())
    ordered = sorted(names)
    want = [(a, b, d) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= 2]
    assert got == sorted(want) and len(want) > 100
