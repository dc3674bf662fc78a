"""Small literal tables in the book's declared schemas, for unit tests; every value is made up."""

import datetime as dt
from decimal import Decimal

from tidemark.schemas import DEALER_BIDS, DEALER_MARKS, ILSACTIVITYMONITOR, ILSDATA, ILSTERMS, SPONSORLOOKUP

D = Decimal
T0 = dt.datetime(2024, 6, 28, 12, 0, 0)


def sponsors(spark, rows):
    """rows: (SponsorID, Sponsor, IsSponsorDeleted)."""
    return spark.createDataFrame([(i, n, d, None, None) for i, n, d in rows], SPONSORLOOKUP)


def instruments(spark, rows):
    """rows: (ILSInstrumentID, SponsorID, ILSName, Status, IsILSDeleted, type, CUSIP_ID)."""
    return spark.createDataFrame([(*r, "USD", None, "US Wind", None) for r in rows], ILSDATA)


def terms(spark, rows):
    """rows: (ILSInstrumentID, InuringSequenceNumber, AnalysisSID, PrincipalAmount, PercentAnnualSpread)."""
    return spark.createDataFrame(
        [(i, s, a, dt.date(2023, 1, 1), dt.date(2026, 1, 1), p, sp) for i, s, a, p, sp in rows], ILSTERMS
    )


def activity(spark, rows):
    """rows: (AcctGrpId, ActivityID, IsDefaultAnalysis, AnalysisType, Vendor)."""
    return spark.createDataFrame([(*r, "run", None) for r in rows], ILSACTIVITYMONITOR)


def marks(spark, rows):
    """rows: (CUSIP, DateOfIndication, NotionalOutstanding, MidPrice, Coupon[, LoadedAt][, Bond])."""
    out = []
    for r in rows:
        cusip, day, notional, mid, coupon = r[:5]
        loaded = r[5] if len(r) > 5 else T0
        bond = r[6] if len(r) > 6 else f"Bond {cusip}"
        out.append((cusip, day, notional, bond, mid, None, None, coupon, loaded))
    return spark.createDataFrame(out, DEALER_MARKS)


def bids(spark, rows):
    """rows: (QuoteID, CUSIP, DateOfIndication, Bid, Offer)."""
    return spark.createDataFrame([(*r, T0) for r in rows], DEALER_BIDS)


def simple_book(spark, cusips, principal=D("1000000.0000"), spread=D("5.0000")):
    """An active book with one instrument per identifier (ids 1..n), all passing every filter."""
    s = sponsors(spark, [(1, "Alpha Re", 0)])
    i = instruments(spark, [(n + 1, 1, f"Cat Re {n}", "Bound", 0, "CAT Bond", c) for n, c in enumerate(cusips)])
    t = terms(spark, [(n + 1, 1, 100 + n, principal, spread) for n in range(len(cusips))])
    a = activity(spark, [(n + 1, 100 + n, 1, 12, "AIR") for n in range(len(cusips))])
    return s, i, t, a
