"""Book-against-feed checks: value mismatches, coverage gaps and their history.

The mismatch checks compare the active book with a feed's *snapshot*: all rows on the feed's own
newest date on or before the run date. A bond missing from that snapshot gives no mismatch, even
if an older quote differs; ``unquoted_active_bonds`` and ``stale_active_bonds`` report that gap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import age_days, lit_date
from tidemark.functions.text import bond_key, book_key
from tidemark.operators.reconcile import compare_by_date, reconcile
from tidemark.operators.snapshots import DATE, latest_snapshot
from tidemark.plans.book import ACTIVE_BOOK_CTE, BOOK, load_active_book
from tidemark.sources.tables import load


def principal_check(book: DataFrame, marks: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active-book rows whose principal differs from the marks snapshot's notional."""
    snap = latest_snapshot(marks, DATE, as_of)
    return reconcile(book, snap, "CUSIP_ID", "CUSIP", "PrincipalAmount", "NotionalOutstanding", BOOK)


def spread_check(book: DataFrame, spreads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Active-book rows whose spread differs from the vendor snapshot's floating spread."""
    snap = latest_snapshot(spreads, DATE, as_of)
    return reconcile(book, snap, "CUSIP_ID", "CUSIP", "PercentAnnualSpread", "FLT_SPREAD", BOOK)


def principal_mismatches(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return principal_check(load_active_book(spark, tables_dir), load(spark, tables_dir, "dealer_marks"), as_of)


def spread_mismatches(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return spread_check(load_active_book(spark, tables_dir), load(spark, tables_dir, "vendor_spreads"), as_of)


def unquoted_active_bonds(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active instruments the marks snapshot does not quote (blank identifiers never match)."""
    book = load_active_book(spark, tables_dir)
    snap = latest_snapshot(load(spark, tables_dir, "dealer_marks"), DATE, as_of)
    quoted = snap.select(book_key("CUSIP").alias("_bk")).where(F.col("_bk").isNotNull()).distinct()
    instruments = book.select("ILSInstrumentID", "ILSName", "CUSIP_ID", "SponsorID").distinct()
    return (
        instruments.withColumn("_bk", book_key("CUSIP_ID"))
        .join(quoted, "_bk", "left_anti")
        .select("ILSInstrumentID", "ILSName", "CUSIP_ID", "SponsorID")
    )


def unbooked_snapshot_quotes(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Identifiers quoted in the marks snapshot that no instrument of the book carries.

    The snapshot is counted per identifier before the anti-join, so a heavily quoted bond
    reaches the join as one row.
    """
    snap = latest_snapshot(load(spark, tables_dir, "dealer_marks"), DATE, as_of)
    per_bond = (
        snap.where(F.col("CUSIP").isNotNull())
        .groupBy(bond_key("CUSIP").alias("cusip"))
        .agg(F.count(F.lit(1)).alias("quote_rows"))
    )
    booked = load(spark, tables_dir, "ilsdata").select(bond_key("CUSIP_ID").alias("cusip")).where(
        F.col("cusip").isNotNull()
    ).distinct()
    return per_bond.join(booked, "cusip", "left_anti")


def _mismatch_history(book: DataFrame, feed: DataFrame, as_of: _dt.date, book_col: str, feed_col: str) -> DataFrame:
    dated = feed.where(F.col(DATE) <= lit_date(as_of))
    counts = compare_by_date(book, dated, "CUSIP_ID", "CUSIP", book_col, feed_col, DATE)
    dates = dated.select(DATE).distinct()
    return (
        dates.join(counts, DATE, "left")
        .select(
            DATE,
            F.coalesce("compared_rows", F.lit(0)).cast("long").alias("compared_rows"),
            F.coalesce("mismatch_rows", F.lit(0)).cast("long").alias("mismatch_rows"),
        )
    )


def principal_mismatch_history(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per marks date: active-book pairs compared on principal, and how many disagree."""
    return _mismatch_history(
        load_active_book(spark, tables_dir), load(spark, tables_dir, "dealer_marks"), as_of,
        "PrincipalAmount", "NotionalOutstanding",
    )


def spread_mismatch_history(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per vendor-feed date: active-book pairs compared on spread, and how many disagree."""
    return _mismatch_history(
        load_active_book(spark, tables_dir), load(spark, tables_dir, "vendor_spreads"), as_of,
        "PercentAnnualSpread", "FLT_SPREAD",
    )


def stale_active_bonds(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, max_age_days: int = 100
) -> DataFrame:
    """Active instruments whose newest mark is missing or at least ``max_age_days`` old.

    Marks are reduced to one newest date per identifier (a partial aggregate) before the join.
    """
    book = load_active_book(spark, tables_dir)
    marks = load(spark, tables_dir, "dealer_marks")
    last = (
        marks.where(F.col(DATE) <= lit_date(as_of))
        .select(book_key("CUSIP").alias("_bk"), DATE)
        .where(F.col("_bk").isNotNull())
        .groupBy("_bk")
        .agg(F.max(DATE).alias("last_quote_date"))
    )
    instruments = book.select("ILSInstrumentID", "CUSIP_ID").distinct().withColumn("_bk", book_key("CUSIP_ID"))
    joined = instruments.join(last, "_bk", "left").withColumn(
        "age_days", age_days("last_quote_date", as_of).cast("int")
    )
    return joined.where(F.col("last_quote_date").isNull() | (F.col("age_days") >= max_age_days)).select(
        "ILSInstrumentID", "CUSIP_ID", "last_quote_date", "age_days"
    )


def expired_active_bonds(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active-book rows already past their expiration date on the run date."""
    book = load_active_book(spark, tables_dir)
    return book.where(F.col("ExpirationDate") < lit_date(as_of)).select(
        "SponsorID", "ILSInstrumentID", "ILSName", "ExpirationDate", "PrincipalAmount",
        age_days("ExpirationDate", as_of).cast("int").alias("days_expired"),
    )


_SNAPSHOT = "(SELECT * FROM {feed} WHERE DateOfIndication = (SELECT max(DateOfIndication) FROM {feed} WHERE DateOfIndication <= DATE '{as_of}'))"

PRINCIPAL_MISMATCHES_SQL = f"""
WITH {ACTIVE_BOOK_CTE}
SELECT b.SponsorID, b.Sponsor, b.ILSInstrumentID, b.ILSName, b.InceptionDate, b.ExpirationDate,
       b.PrincipalAmount, b.PercentAnnualSpread, m.NotionalOutstanding
FROM active_book b
JOIN {_SNAPSHOT.format(feed="dealer_marks", as_of="2024-06-28")} m
  ON upper(rtrim(m.CUSIP)) = upper(rtrim(b.CUSIP_ID)) AND rtrim(b.CUSIP_ID) <> ''
WHERE m.NotionalOutstanding <> b.PrincipalAmount
"""

SPREAD_MISMATCHES_SQL = f"""
WITH {ACTIVE_BOOK_CTE}
SELECT b.SponsorID, b.Sponsor, b.ILSInstrumentID, b.ILSName, b.InceptionDate, b.ExpirationDate,
       b.PrincipalAmount, b.PercentAnnualSpread, v.FLT_SPREAD
FROM active_book b
JOIN {_SNAPSHOT.format(feed="vendor_spreads", as_of="2024-06-28")} v
  ON upper(rtrim(v.CUSIP)) = upper(rtrim(b.CUSIP_ID)) AND rtrim(b.CUSIP_ID) <> ''
WHERE v.FLT_SPREAD <> b.PercentAnnualSpread
"""

UNQUOTED_ACTIVE_BONDS_SQL = f"""
WITH {ACTIVE_BOOK_CTE}
SELECT DISTINCT b.ILSInstrumentID, b.ILSName, b.CUSIP_ID, b.SponsorID
FROM active_book b
WHERE b.CUSIP_ID IS NULL OR rtrim(b.CUSIP_ID) = '' OR NOT EXISTS (
  SELECT 1 FROM {_SNAPSHOT.format(feed="dealer_marks", as_of="2024-06-28")} m
  WHERE upper(rtrim(m.CUSIP)) = upper(rtrim(b.CUSIP_ID)))
"""

UNBOOKED_SNAPSHOT_QUOTES_SQL = f"""
SELECT upper(rtrim(m.CUSIP)) AS cusip, count(*) AS quote_rows
FROM {_SNAPSHOT.format(feed="dealer_marks", as_of="2024-06-28")} m
WHERE m.CUSIP IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ilsdata i WHERE upper(rtrim(i.CUSIP_ID)) = upper(rtrim(m.CUSIP)))
GROUP BY 1
"""

_HISTORY_SQL = """
WITH {cte},
pairs AS (
  SELECT f.DateOfIndication, f.{feed_col} AS fv, b.{book_col} AS bv
  FROM {feed} f JOIN active_book b
    ON upper(rtrim(f.CUSIP)) = upper(rtrim(b.CUSIP_ID)) AND rtrim(b.CUSIP_ID) <> ''
  WHERE f.DateOfIndication <= DATE '2024-06-28'
)
SELECT d.DateOfIndication,
       CAST(count(p.fv) FILTER (WHERE p.fv IS NOT NULL AND p.bv IS NOT NULL) AS BIGINT) AS compared_rows,
       CAST(count(p.fv) FILTER (WHERE p.fv <> p.bv) AS BIGINT) AS mismatch_rows
FROM (SELECT DISTINCT DateOfIndication FROM {feed} WHERE DateOfIndication <= DATE '2024-06-28') d
LEFT JOIN pairs p ON p.DateOfIndication = d.DateOfIndication
GROUP BY d.DateOfIndication
"""

PRINCIPAL_MISMATCH_HISTORY_SQL = _HISTORY_SQL.format(
    cte=ACTIVE_BOOK_CTE, feed="dealer_marks", feed_col="NotionalOutstanding", book_col="PrincipalAmount"
)
SPREAD_MISMATCH_HISTORY_SQL = _HISTORY_SQL.format(
    cte=ACTIVE_BOOK_CTE, feed="vendor_spreads", feed_col="FLT_SPREAD", book_col="PercentAnnualSpread"
)

STALE_ACTIVE_BONDS_SQL = f"""
WITH {ACTIVE_BOOK_CTE},
inst AS (SELECT DISTINCT ILSInstrumentID, CUSIP_ID FROM active_book),
last AS (
  SELECT i.ILSInstrumentID, i.CUSIP_ID, max(m.DateOfIndication) AS last_quote_date
  FROM inst i LEFT JOIN dealer_marks m
    ON upper(rtrim(m.CUSIP)) = upper(rtrim(i.CUSIP_ID)) AND rtrim(i.CUSIP_ID) <> ''
   AND m.DateOfIndication <= DATE '2024-06-28'
  GROUP BY 1, 2
)
SELECT ILSInstrumentID, CUSIP_ID, last_quote_date,
       CAST(DATE '2024-06-28' - last_quote_date AS INTEGER) AS age_days
FROM last
WHERE last_quote_date IS NULL OR DATE '2024-06-28' - last_quote_date >= 100
"""

EXPIRED_ACTIVE_BONDS_SQL = f"""
WITH {ACTIVE_BOOK_CTE}
SELECT SponsorID, ILSInstrumentID, ILSName, ExpirationDate, PrincipalAmount,
       CAST(DATE '2024-06-28' - ExpirationDate AS INTEGER) AS days_expired
FROM active_book WHERE ExpirationDate < DATE '2024-06-28'
"""


def break_age(book: DataFrame, feed: DataFrame, as_of: _dt.date, book_col: str, feed_col: str) -> DataFrame:
    """How long each open break between a book value and a feed value has been open.

    For every active instrument and feed date on or before the run date on which it was
    compared (both values present), the date counts as broken when any compared pair differs.
    An instrument broken on its newest compared date is listed with the first date of its
    current unbroken run of broken dates (dates it was not quoted are skipped, not counted as
    fixed), the run's length in compared dates, and the feed and book values of the newest date
    (smallest of each when several rows compare).

    The feed side is reduced to (bond, date, value) before the join, and the per-instrument
    window runs over one row per compared date.
    """
    b = (
        book.where(F.col(book_col).isNotNull())
        .select(book_key("CUSIP_ID").alias("_bk"), "ILSInstrumentID", book_col)
        .distinct()
    )
    f = (
        feed.where(F.col(feed_col).isNotNull() & (F.col(DATE) <= lit_date(as_of)))
        .select(book_key("CUSIP").alias("_bk"), DATE, feed_col)
        .where(F.col("_bk").isNotNull())
        .distinct()
    )
    per_date = (
        f.join(b, "_bk")
        .groupBy("ILSInstrumentID", DATE)
        .agg(
            F.max((F.col(feed_col) != F.col(book_col)).cast("int")).alias("_broken"),
            F.min(feed_col).alias(feed_col),
            F.min(book_col).alias(book_col),
        )
    )
    newest_first = Window.partitionBy("ILSInstrumentID").orderBy(F.col(DATE).desc())
    fixed_since = F.sum(1 - F.col("_broken")).over(newest_first.rowsBetween(Window.unboundedPreceding, 0))
    trailing = per_date.withColumn("_fixed", fixed_since).where(F.col("_fixed") == 0)
    newest = F.max(F.struct(F.col(DATE), F.col(feed_col), F.col(book_col)))
    runs = trailing.groupBy("ILSInstrumentID").agg(
        F.min(DATE).alias("open_since"), F.count(F.lit(1)).alias("dates_open"), newest.alias("_n")
    )
    return runs.select(
        "ILSInstrumentID", "open_since", F.col(f"_n.{DATE}").alias("latest_date"), "dates_open",
        F.col(f"_n.{feed_col}").alias(feed_col), F.col(f"_n.{book_col}").alias(book_col),
    )


def principal_break_age(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Since when each active instrument's principal has disagreed with its marks' notional."""
    return break_age(
        load_active_book(spark, tables_dir), load(spark, tables_dir, "dealer_marks"), as_of,
        "PrincipalAmount", "NotionalOutstanding",
    )


def spread_break_age(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Since when each active instrument's spread has disagreed with the vendor's floating spread."""
    return break_age(
        load_active_book(spark, tables_dir), load(spark, tables_dir, "vendor_spreads"), as_of,
        "PercentAnnualSpread", "FLT_SPREAD",
    )


_BREAK_AGE_SQL = """
WITH {cte},
feed AS (SELECT DISTINCT upper(rtrim(CUSIP)) AS k, DateOfIndication, {feed_col} FROM {feed}
         WHERE {feed_col} IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' AND CUSIP IS NOT NULL),
b AS (SELECT DISTINCT upper(rtrim(CUSIP_ID)) AS k, ILSInstrumentID, {book_col} FROM active_book
      WHERE {book_col} IS NOT NULL AND CUSIP_ID IS NOT NULL AND rtrim(CUSIP_ID) <> ''),
d AS (SELECT ILSInstrumentID, DateOfIndication, max(CAST({feed_col} <> {book_col} AS INTEGER)) AS broken,
             min({feed_col}) AS fv, min({book_col}) AS bv
      FROM feed JOIN b USING (k) GROUP BY 1, 2),
r AS (SELECT *, sum(1 - broken) OVER (PARTITION BY ILSInstrumentID ORDER BY DateOfIndication DESC ROWS UNBOUNDED PRECEDING) AS fixed,
             row_number() OVER (PARTITION BY ILSInstrumentID ORDER BY DateOfIndication DESC) AS rn FROM d),
t AS (SELECT * FROM r WHERE fixed = 0)
SELECT l.ILSInstrumentID, s.open_since, l.DateOfIndication AS latest_date, s.dates_open, l.fv AS {feed_col}, l.bv AS {book_col}
FROM (SELECT * FROM t WHERE rn = 1) l
JOIN (SELECT ILSInstrumentID, min(DateOfIndication) AS open_since, CAST(count(*) AS BIGINT) AS dates_open FROM t GROUP BY 1) s USING (ILSInstrumentID)
"""

PRINCIPAL_BREAK_AGE_SQL = _BREAK_AGE_SQL.format(
    cte=ACTIVE_BOOK_CTE, feed="dealer_marks", feed_col="NotionalOutstanding", book_col="PrincipalAmount"
)
SPREAD_BREAK_AGE_SQL = _BREAK_AGE_SQL.format(
    cte=ACTIVE_BOOK_CTE, feed="vendor_spreads", feed_col="FLT_SPREAD", book_col="PercentAnnualSpread"
)


def sponsor_break_summary(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per sponsor, the run date's principal and spread breaks and the instruments behind them.

    A roll-up of the two snapshot checks over one shared active book: ``principal_breaks`` and
    ``spread_breaks`` count break rows as the checks report them (repeats included);
    ``instruments`` counts distinct instruments with a break of either kind. Sponsors without
    breaks are not listed.
    """
    book = load_active_book(spark, tables_dir)
    p = principal_check(book, load(spark, tables_dir, "dealer_marks"), as_of).select(
        "SponsorID", "Sponsor", "ILSInstrumentID", F.lit(1).alias("_p"), F.lit(0).alias("_s")
    )
    s = spread_check(book, load(spark, tables_dir, "vendor_spreads"), as_of).select(
        "SponsorID", "Sponsor", "ILSInstrumentID", F.lit(0).alias("_p"), F.lit(1).alias("_s")
    )
    return p.unionByName(s).groupBy("SponsorID", "Sponsor").agg(
        F.sum("_p").cast("long").alias("principal_breaks"),
        F.sum("_s").cast("long").alias("spread_breaks"),
        F.countDistinct("ILSInstrumentID").alias("instruments"),
    )


SPONSOR_BREAK_SUMMARY_SQL = f"""
WITH b AS (
  SELECT SponsorID, Sponsor, ILSInstrumentID, 1 AS p, 0 AS s FROM ({PRINCIPAL_MISMATCHES_SQL})
  UNION ALL
  SELECT SponsorID, Sponsor, ILSInstrumentID, 0, 1 FROM ({SPREAD_MISMATCHES_SQL})
)
SELECT SponsorID, Sponsor, CAST(sum(p) AS BIGINT) AS principal_breaks, CAST(sum(s) AS BIGINT) AS spread_breaks,
       CAST(count(DISTINCT ILSInstrumentID) AS BIGINT) AS instruments
FROM b GROUP BY SponsorID, Sponsor
"""
