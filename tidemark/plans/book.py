"""The active book: catastrophe bonds in force, with sponsor and layer-1 terms.

An instrument is in the active book when it is bound or on hold, not deleted, a CAT bond and not
a test record; its sponsor is not deleted and not a demo or test sponsor; and its layer-1 terms
belong to the default AIR type-12 analysis. Dates are not tested: an expired bond stays
"active" until its status changes (see ``expired_active_bonds``). Nothing is de-duplicated:
two matching analysis rows for one terms row give two book rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import contains_ci, equals_ci, in_ci
from tidemark.operators.filters import equal_to, where_equal
from tidemark.sources.tables import load

# Output columns of the active book, in report order.
BOOK = [
    "SponsorID",
    "Sponsor",
    "ILSInstrumentID",
    "ILSName",
    "InceptionDate",
    "ExpirationDate",
    "PrincipalAmount",
    "PercentAnnualSpread",
]

# Values of the active-book filters.
ACTIVE_STATUSES = ("Bound", "On Hold")
CAT_BOND = "CAT Bond"
EXCLUDED_INSTRUMENT_WORDS = ("test",)
EXCLUDED_SPONSOR_WORDS = ("demo", "test")
# The layer is compared as the source query states it, a quoted number cast to the column type.
LAYER = "1"
ANALYSIS_FILTER = {"IsDefaultAnalysis": 1, "AnalysisType": 12, "Vendor": "AIR"}


def instrument_checks() -> dict[str, F.Column]:
    """Named instrument conditions; NULL in a tested column makes a condition fail."""
    name_ok = F.lit(True)
    for w in EXCLUDED_INSTRUMENT_WORDS:
        name_ok = name_ok & ~contains_ci("ILSName", w)
    return {
        "status_ok": in_ci("Status", ACTIVE_STATUSES),
        "not_deleted": F.col("IsILSDeleted") == 0,
        "cat_bond": equals_ci("Security_or_Reinsurance_Type", CAT_BOND),
        "name_ok": name_ok,
    }


def sponsor_ok() -> F.Column:
    ok = F.col("IsSponsorDeleted") == 0
    for w in EXCLUDED_SPONSOR_WORDS:
        ok = ok & ~contains_ci("Sponsor", w)
    return ok


def analysis_ok(activity: DataFrame) -> F.Column:
    """Default analysis of type 12 by vendor AIR (text ignoring case and trailing blanks)."""
    cond = F.lit(True)
    for col, value in ANALYSIS_FILTER.items():
        cond = cond & equal_to(activity, col, value)
    return cond


def layer_terms(terms: DataFrame, activity: DataFrame) -> DataFrame:
    """Layer-1 terms rows joined to every qualifying analysis row (fan-out kept)."""
    t = where_equal(terms, {"InuringSequenceNumber": LAYER})
    a = activity.where(analysis_ok(activity)).select("AcctGrpId", "ActivityID")
    return t.join(
        a, (t["ILSInstrumentID"] == a["AcctGrpId"]) & (t["AnalysisSID"] == a["ActivityID"])
    ).drop("AcctGrpId", "ActivityID")


def active_book(
    sponsors: DataFrame, instruments: DataFrame, terms: DataFrame, activity: DataFrame
) -> DataFrame:
    """Active-book rows: the ``BOOK`` columns plus the instrument's ``CUSIP_ID``.

    Each table is filtered before it is joined, numeric tests on bare columns so they reach the
    scan. Join strategies are left to adaptive execution: the sponsor table is broadcast only
    while its measured size is under the broadcast threshold, and a sponsor holding a large
    share of instruments is split by the skew-join rule.
    """
    checks = instrument_checks()
    ok = checks["status_ok"] & checks["not_deleted"] & checks["cat_bond"] & checks["name_ok"]
    i = instruments.where(ok).select("ILSInstrumentID", "SponsorID", "ILSName", "CUSIP_ID")
    s = sponsors.where(sponsor_ok()).select("SponsorID", "Sponsor")
    lt = layer_terms(terms, activity).select(
        "ILSInstrumentID", "InceptionDate", "ExpirationDate", "PrincipalAmount", "PercentAnnualSpread"
    )
    return i.join(s, "SponsorID").join(lt, "ILSInstrumentID").select(*BOOK, "CUSIP_ID")


def book_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, tables_dir, "sponsorlookup"),
        load(spark, tables_dir, "ilsdata"),
        load(spark, tables_dir, "ilsterms"),
        load(spark, tables_dir, "ilsactivitymonitor"),
    )


def load_active_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_book(*book_tables(spark, tables_dir))


def order_book(book: DataFrame) -> DataFrame:
    """Report order of the active book: inception date ascending, NULLs first."""
    return book.orderBy(F.col("InceptionDate").asc_nulls_first())


def active_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active catastrophe bonds with sponsor and layer-1 terms, by inception date."""
    return order_book(load_active_book(spark, tables_dir).select(*BOOK))


def missing_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live CAT-bond instruments with no bond identifier recorded (every instrument column).

    Status and sponsor are not checked, so instruments outside the active book appear; an
    empty or blank identifier is a value and is not reported.
    """
    instruments = load(spark, tables_dir, "ilsdata")
    c = instrument_checks()
    return instruments.where(
        F.col("CUSIP_ID").isNull() & c["not_deleted"] & c["cat_bond"] & c["name_ok"]
    )


ACTIVE_BONDS_SQL = """
SELECT s.SponsorID, s.Sponsor, i.ILSInstrumentID, i.ILSName, t.InceptionDate, t.ExpirationDate,
       t.PrincipalAmount, t.PercentAnnualSpread
FROM ilsdata i
JOIN sponsorlookup s ON s.SponsorID = i.SponsorID
JOIN ilsterms t ON t.ILSInstrumentID = i.ILSInstrumentID AND t.InuringSequenceNumber = 1
JOIN ilsactivitymonitor a ON a.AcctGrpId = t.ILSInstrumentID AND a.ActivityID = t.AnalysisSID
WHERE lower(rtrim(i.Status)) IN ('bound', 'on hold')
  AND i.IsILSDeleted = 0
  AND lower(rtrim(i.Security_or_Reinsurance_Type)) = 'cat bond'
  AND lower(i.ILSName) NOT LIKE '%test%'
  AND s.IsSponsorDeleted = 0
  AND lower(s.Sponsor) NOT LIKE '%demo%'
  AND lower(s.Sponsor) NOT LIKE '%test%'
  AND a.IsDefaultAnalysis = 1 AND a.AnalysisType = 12 AND lower(rtrim(a.Vendor)) = 'air'
ORDER BY t.InceptionDate ASC NULLS FIRST
"""

# The active book with the instrument's identifier, shared by the oracle texts below.
ACTIVE_BOOK_CTE = """
active_book AS (
  SELECT s.SponsorID, s.Sponsor, i.ILSInstrumentID, i.ILSName, t.InceptionDate, t.ExpirationDate,
         t.PrincipalAmount, t.PercentAnnualSpread, i.CUSIP_ID
  FROM ilsdata i
  JOIN sponsorlookup s ON s.SponsorID = i.SponsorID
  JOIN ilsterms t ON t.ILSInstrumentID = i.ILSInstrumentID AND t.InuringSequenceNumber = 1
  JOIN ilsactivitymonitor a ON a.AcctGrpId = t.ILSInstrumentID AND a.ActivityID = t.AnalysisSID
  WHERE lower(rtrim(i.Status)) IN ('bound', 'on hold')
    AND i.IsILSDeleted = 0
    AND lower(rtrim(i.Security_or_Reinsurance_Type)) = 'cat bond'
    AND lower(i.ILSName) NOT LIKE '%test%'
    AND s.IsSponsorDeleted = 0
    AND lower(s.Sponsor) NOT LIKE '%demo%'
    AND lower(s.Sponsor) NOT LIKE '%test%'
    AND a.IsDefaultAnalysis = 1 AND a.AnalysisType = 12 AND lower(rtrim(a.Vendor)) = 'air'
)
"""

MISSING_IDENTIFIERS_SQL = """
SELECT * FROM ilsdata
WHERE CUSIP_ID IS NULL AND IsILSDeleted = 0
  AND lower(rtrim(Security_or_Reinsurance_Type)) = 'cat bond'
  AND lower(ILSName) NOT LIKE '%test%'
"""
