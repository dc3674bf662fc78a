"""Declared schemas of the book's master tables and quote feeds.

Readers check incoming tables against these: the columns named here must exist and are cast to
the declared type; columns not named here are kept, so feeds may carry extra fields.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(9, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPONSORLOOKUP = _schema(
    ("SponsorID", T.LongType()),
    ("Sponsor", T.StringType()),
    ("IsSponsorDeleted", T.IntegerType()),
    ("SponsorType", T.StringType()),
    ("CreatedAt", T.TimestampType()),
)

ILSDATA = _schema(
    ("ILSInstrumentID", T.LongType()),
    ("SponsorID", T.LongType()),
    ("ILSName", T.StringType()),
    ("Status", T.StringType()),
    ("IsILSDeleted", T.IntegerType()),
    ("Security_or_Reinsurance_Type", T.StringType()),
    ("CUSIP_ID", T.StringType()),
    ("Currency", T.StringType()),
    ("TriggerType", T.StringType()),
    ("Perils", T.StringType()),
    ("LastModified", T.TimestampType()),
)

ILSTERMS = _schema(
    ("ILSInstrumentID", T.LongType()),
    ("InuringSequenceNumber", T.IntegerType()),
    ("AnalysisSID", T.LongType()),
    ("InceptionDate", T.DateType()),
    ("ExpirationDate", T.DateType()),
    ("PrincipalAmount", MONEY),
    ("PercentAnnualSpread", RATE),
)

ILSACTIVITYMONITOR = _schema(
    ("AcctGrpId", T.LongType()),
    ("ActivityID", T.LongType()),
    ("IsDefaultAnalysis", T.IntegerType()),
    ("AnalysisType", T.IntegerType()),
    ("Vendor", T.StringType()),
    ("AnalysisName", T.StringType()),
    ("RunAt", T.TimestampType()),
)

DEALER_MARKS = _schema(
    ("CUSIP", T.StringType()),
    ("DateOfIndication", T.DateType()),
    ("NotionalOutstanding", MONEY),
    ("Bond", T.StringType()),
    ("MidPrice", RATE),
    ("BidPrice", RATE),
    ("AskPrice", RATE),
    ("Coupon", RATE),
    ("LoadedAt", T.TimestampType()),
)

VENDOR_SPREADS = _schema(
    ("CUSIP", T.StringType()),
    ("DateOfIndication", T.DateType()),
    ("FLT_SPREAD", RATE),
    ("LoadedAt", T.TimestampType()),
)

DEALER_PRICES = _schema(
    ("CUSIP", T.StringType()),
    ("DateOfIndication", T.DateType()),
    ("Price", RATE),
    ("LoadedAt", T.TimestampType()),
)

DEALER_BIDS = _schema(
    ("QuoteID", T.LongType()),
    ("CUSIP", T.StringType()),
    ("DateOfIndication", T.DateType()),
    ("Bid", RATE),
    ("Offer", RATE),
    ("LoadedAt", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "sponsorlookup": SPONSORLOOKUP,
    "ilsdata": ILSDATA,
    "ilsterms": ILSTERMS,
    "ilsactivitymonitor": ILSACTIVITYMONITOR,
    "dealer_marks": DEALER_MARKS,
    "vendor_spreads": VENDOR_SPREADS,
    "dealer_prices": DEALER_PRICES,
    "dealer_bids": DEALER_BIDS,
}

# The four dated quote feeds, in the order reports list them.
FEEDS = ("dealer_marks", "vendor_spreads", "dealer_prices", "dealer_bids")
# The three broker price feeds, in the order the recent-quotes report writes them.
PRICE_FEEDS = ("dealer_prices", "dealer_marks", "dealer_bids")
