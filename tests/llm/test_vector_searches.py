"""Hard negatives against brute force, and whitening against its definition, on made-up vectors."""

import numpy as np
import pytest

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives
from tidemark.llm.whitening import whiten

SCHEMA = "id long, embedding array<float>, label int, anchor_id string, score int, at string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Groups of close vectors with repeated ones, a zero vector, and rows that cannot take part."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-40, 40, (6, 8))
    x = centres[rng.integers(0, 6, 400)] + rng.integers(-9, 10, (400, 8))
    x[50:60] = x[50]
    x[60] = 0
    good = [(int(i) * 3, [float(v) for v in r], int(rng.integers(0, 4))) for i, r in enumerate(x)]
    return good, [(5000, None, 1), (5001, [1.0] * 7 + [None], 1), (5002, [float("nan")] * 8, 1), (5003, [float("inf")] * 8, 1), (5004, [1.0] * 3, 1), (5005, [], 1)]


def plain_search(good, step, positives=5, negatives=3):
    out = []
    for a, va, la in good:
        if a % step:
            continue
        scored = sorted((-int(np.dot(va, v)), i, label) for i, v, label in good if i != a)
        for s, p, _ in [r for r in scored if r[2] == la][:positives]:
            fits = [(i, -t) for t, i, label in scored if label != la and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, k + 1, i, -s, t) for k, (i, t) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("group,step_size", [(32_768, 512), (20, 16)])
def test_negatives_equal_a_plain_search(spark, rows, monkeypatch, group, step_size):
    good, bad = rows
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives, "STEP", step_size)
    table = frame(spark, good + bad + [(6000, [1.0] * 8, None)])
    got = sorted(tuple(r) for r in mine_hard_negatives(table, "id % 4 = 0").collect())
    assert got == plain_search(good, 4) and len(got) > 500


def test_a_walk_stops_early():
    """Anchors in one direction need not look at the rows that point elsewhere."""
    rng = np.random.default_rng(1)
    ids, labels = np.arange(8000), np.zeros(8000, np.int64)
    x = rng.normal(0, 0.05, (8000, 16)) + np.eye(16)[np.arange(8000) % 16]
    anchors = hard_negatives.Anchors(ids[:160:16], labels[:10], x[:160:16])
    best = hard_negatives.Best(anchors, np.full((10, 1), -np.inf), np.full((10, 1), np.inf), 5, True)
    seen = []
    take = best._take
    best._take = lambda members, *rest: (seen.append(len(members) * len(rest[-1])), take(members, *rest))
    best.walk(ids, labels, x)
    assert sum(seen) < 10 * 8000 / 4
    assert (np.sort(x[:160:16] @ x.T, axis=1)[:, -6:].min() > 0.5) and (best.scores > 0.5).all()


def test_no_anchors_or_rows(spark, rows):
    assert not mine_hard_negatives(frame(spark, rows[0]), "id < 0").collect()
    assert not mine_hard_negatives(frame(spark, []), "id = 0").collect()


def test_whitened_components(spark, rows):
    good, bad = rows
    got = whiten(frame(spark, good + bad + good[:1])).collect()  # one row stands twice
    x = np.array([v for _, v, _ in good + good[:1]])
    assert {r["n"] for r in got} == {401} and len(got) == 401 * 8 and got[0]["identity_error"] < 1e-9
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in {(r["component"], r["explained"]) for r in got}:
        assert r[1] == pytest.approx(values[-r[0]] / values.sum())
    places = {i: x[k] - x.mean(0) for k, (i, _, _) in enumerate(good)}
    for c in range(1, 9):
        mine = np.array([r["whitened"] for r in got if r["component"] == c])
        plain = np.array([places[r["id"]] @ directions[:, -c] for r in got if r["component"] == c]) / np.sqrt(values[-c])
        assert np.abs(mine - np.sign(mine @ plain) * plain).max() < 1e-9


def test_components_without_variance(spark):
    flat = [(i, [float(i), 2.0 * i, 7.0], 0) for i in range(10)]
    assert {r["component"] for r in whiten(frame(spark, flat)).collect()} == {1}
    assert not whiten(frame(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).collect()
    assert not whiten(frame(spark, [(1, None, 0)])).collect()
