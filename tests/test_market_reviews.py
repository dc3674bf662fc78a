"""Peril moves, identifier review, report revisions and history export on rows made up here."""

import datetime as dt
import os

from frames import D, T0, instruments, marks
from tidemark.plans import events, exports, identifiers, revisions

W1, W2, W3 = dt.date(2024, 6, 14), dt.date(2024, 6, 21), dt.date(2024, 6, 28)


def _mark(cusip, day, price, loaded=T0, name=None):
    return (cusip, day, None, price, D("5"), loaded, name or f"Bond {cusip}")


def test_peril_moves(spark):
    book = spark.createDataFrame(
        [("A", "US Wind, JP Quake,"), ("a ", "US Wind"), ("B", "JP Quake"), ("C", None), ("D", "US Wind"), ("", "Flood")], "CUSIP_ID string, Perils string"
    )
    feed = marks(spark, [
        _mark("A", W1, D("100")), _mark("A", W2, D("50")), _mark("B", W1, D("100")), _mark("B", W2, D("100")),
        _mark("C", W1, D("100")), _mark("C", W2, D("10")), _mark("D", W1, D("0")), _mark("D", W2, D("5")), _mark("B", W3, None),
    ])
    got = {(r.DateOfIndication, r.peril): tuple(r)[2:] for r in events.peril_moves(events.price_moves(feed), book).collect()}
    assert got == {(W2, "US Wind"): (1, 0.5, 1, 1.0), (W2, "JP Quake"): (2, 0.75, 0, None)}


def test_identifier_review(spark):
    book = instruments(spark, [
        (1, 1, "Alpha Re", "Bound", 0, "CAT Bond", None), (2, 1, "Beta Re", "Bound", 0, "CAT Bond", "  "),
        (3, 1, "Gamma Re", "Bound", 0, "CAT Bond", "bbb"), (4, 1, "Beta Re", "Bound", 0, "CAT Bond", "BBB"),
        (5, 1, "Delta Re", "Bound", 0, "CAT Bond", "NEVERQUOTED"), (6, 1, "Alpha Re", "Bound", 1, "CAT Bond", None),
    ])
    feed = marks(spark, [
        _mark("aaa ", W1, None, name="ALPHARE"), _mark("AAA", W2, None, name="alpha re "), _mark("BBB", W1, None, name="Beta Re"), _mark(" ", W1, None, name="Alpha Re"),
    ])
    got = {(r.ILSInstrumentID, r.issue, r.proposed_cusip, r.last_date, r.holders) for r in identifiers.review_identifiers(book, feed).collect()}
    assert got == {(1, "missing", "AAA", W2, 0), (2, "blank", "BBB", W1, 2), (3, "other_name", None, None, None)}


def test_late_and_restated_marks_revise_labels(spark):
    on_time, late = dt.datetime(2024, 6, 21, 12), dt.datetime(2024, 6, 24, 0, 0, 1)
    feed = marks(spark, [
        _mark("LATE", W1, D("100"), on_time), _mark("LATE", W2, D("100"), late),
        _mark("RESTATED", W1, D("100"), on_time), _mark("RESTATED", W2, D("100"), on_time), _mark("RESTATED", W2, D("90"), late),
        _mark("SAME", W1, D("100"), on_time), _mark("SAME", W2, D("90"), on_time), _mark("SAME", W2, D("80"), late),
        _mark("UNKNOWN", W2, D("1"), late),
    ])
    got = {tuple(r) for r in revisions.change_revisions(feed).collect()}
    assert got == {(W2, "LATE", "Expired", None), (W2, "RESTATED", None, "Price Changed"), (W2, "UNKNOWN", None, "New")}


def test_every_bond_has_its_own_file_set(spark, scratch_dir):
    names = ["ABC", "", "A/B", "A%2FB", "..", "ÄÖ", "abc"]
    rows = spark.createDataFrame([(n, d) for n in names for d in (W1, W2)], "cusip string, DateOfIndication date")
    exports.export_histories(rows, scratch_dir)
    exports.export_histories(rows, scratch_dir)
    sets = [d for d in os.listdir(scratch_dir) if d.startswith("file_set=")]
    held = [sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, d)).collect()) for d in sets]
    assert sorted(held) == sorted([(n, W1), (n, W2)] for n in names)


def test_a_rerun_leaves_one_file_for_each_bond_it_exports(spark, scratch_dir):
    for names in (["GONE", "KEPT"], ["KEPT", "LATER"]):
        exports.export_histories(spark.createDataFrame([(n, d) for n in names for d in (W1, W2)], "cusip string, DateOfIndication date"), scratch_dir)
    sets = {d: os.listdir(os.path.join(scratch_dir, d)) for d in os.listdir(scratch_dir) if d.startswith("file_set=")}
    assert sets == {"file_set=KEPT": ["marks.parquet"], "file_set=LATER": ["marks.parquet"]}
    assert os.path.exists(os.path.join(scratch_dir, "_SUCCESS"))
