"""Latest quotes per bond across the broker feeds, and how fresh each feed is."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import age_days, lit_date
from tidemark.functions.text import bond_key, group_key
from tidemark.operators.filters import recent
from tidemark.operators.snapshots import DATE, latest_per_key, latest_snapshot, orderable, rank_by_recency
from tidemark.schemas import FEEDS
from tidemark.sources.tables import load

# How each broker feed breaks ties between rows of one bond on its newest date.
RECENT_ORDER = {
    "dealer_marks": [DATE, "LoadedAt"],
    "dealer_prices": [DATE, "LoadedAt", "Price"],
    "dealer_bids": [DATE, "QuoteID"],
}


def latest_recent(feed: DataFrame, order: list[str], as_of: _dt.date, max_age_days: int = 100) -> DataFrame:
    """Each bond's newest row if it is under ``max_age_days`` old, newest first.

    ``RankID`` (always 1) leads, then every feed column unchanged. Identifiers group ignoring
    case and trailing blanks, and all NULL identifiers form one group. The age test runs first
    as a lower bound on the date: a bond's newest row passes exactly when any of its rows does,
    so the cut reaches the scan and the per-bond reduction sees only recent rows.
    """
    cut = recent(feed, DATE, as_of, max_age_days)
    best = latest_per_key(cut, [group_key("CUSIP")], order)
    return (
        best.select(F.lit(1).cast("long").alias("RankID"), *[F.col(f"`{c}`") for c in feed.columns])
        .orderBy(F.col(DATE).desc(), *([F.col("QuoteID").desc()] if "QuoteID" in feed.columns else []))
    )


def recent_feed(spark: SparkSession, tables_dir: str, feed: str, as_of: _dt.date = DEFAULT_AS_OF, max_age_days: int = 100) -> DataFrame:
    return latest_recent(load(spark, tables_dir, feed), RECENT_ORDER[feed], as_of, max_age_days)


def recent_marks(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Broker marks: each bond's newest row if under 100 days old, newest first."""
    return recent_feed(spark, tables_dir, "dealer_marks", as_of)


def recent_prices(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Broker prices: each bond's newest row if under 100 days old, newest first."""
    return recent_feed(spark, tables_dir, "dealer_prices", as_of)


def recent_bids(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Broker bids: each bond's newest row if under 100 days old, newest first."""
    return recent_feed(spark, tables_dir, "dealer_bids", as_of)


def latest_quote_per_bond(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every bond's latest mark on or before the run date, whatever its age, with its row count."""
    marks = load(spark, tables_dir, "dealer_marks").where(
        F.col("CUSIP").isNotNull() & (F.col(DATE) <= lit_date(as_of))
    )
    rest = [c for c in marks.columns if c not in (DATE, "LoadedAt") and orderable(marks.schema[c].dataType)]
    packed = F.struct(F.col(DATE), F.col("LoadedAt"), *[F.col(f"`{c}`") for c in rest])
    g = marks.groupBy(bond_key("CUSIP").alias("cusip")).agg(
        F.max(packed).alias("_b"), F.count(F.lit(1)).alias("quote_rows")
    )
    return g.select(
        "cusip",
        *[F.col(f"_b.{c}").alias(c) for c in (DATE, "NotionalOutstanding", "MidPrice", "Coupon", "LoadedAt")],
        "quote_rows",
    )


def quote_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid row numbered within its bond from newest to oldest (``RankID`` 1..n)."""
    bids = load(spark, tables_dir, "dealer_bids")
    ranked = rank_by_recency(bids, group_key("CUSIP"), DATE, tie_desc=["QuoteID"], split_col="QuoteID")
    return ranked.select("QuoteID", "CUSIP", DATE, "RankID")


def latest_snapshot_marks(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All mark rows dated on the feed's newest date on or before the run date."""
    return latest_snapshot(load(spark, tables_dir, "dealer_marks"), DATE, as_of)


def latest_feed_dates(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per feed: newest date on or before the run date, its row count, and the table's size.

    Each feed is reduced to one row per date (a partial aggregate over a single scan); the
    three figures come from that calendar-sized table.
    """
    parts = []
    for name in FEEDS:
        per_date = load(spark, tables_dir, name).groupBy(DATE).agg(F.count(F.lit(1)).alias("n"))
        due = F.col(DATE) <= lit_date(as_of)
        summary = per_date.agg(
            F.max(F.when(due, F.col(DATE))).alias("latest_date"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.max(F.when(due, F.struct(F.col(DATE), F.col("n")))).alias("_latest"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("feed"),
                "latest_date",
                F.coalesce(F.col("_latest.n"), F.lit(0)).cast("long").alias("snapshot_rows"),
                F.col("total_rows").cast("long").alias("total_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


AGE_BUCKETS = [("0-6", 0, 6), ("7-29", 7, 29), ("30-99", 30, 99), ("100+", 100, None)]


def quote_age_profile(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per feed and age bucket, bonds whose newest quote falls in it; all sixteen rows present."""
    parts = []
    for name in FEEDS:
        feed = load(spark, tables_dir, name)
        last = (
            feed.where(F.col("CUSIP").isNotNull() & (F.col(DATE) <= lit_date(as_of)))
            .groupBy(bond_key("CUSIP").alias("cusip"))
            .agg(F.max(DATE).alias("_last"))
        )
        age = age_days("_last", as_of)
        bucket = None
        for lab, lo, hi in AGE_BUCKETS:
            cond = (age >= lo) if hi is None else age.between(lo, hi)
            bucket = F.when(cond, F.lit(lab)) if bucket is None else bucket.when(cond, F.lit(lab))
        counts = last.groupBy(bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("bonds"))
        parts.append(
            counts.agg(*[F.sum(F.when(F.col("age_bucket") == lab, F.col("bonds"))).alias(lab) for lab, _, _ in AGE_BUCKETS])
            .select(
                F.explode(
                    F.array(*[F.struct(F.lit(lab).alias("age_bucket"), F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("long").alias("bonds")) for lab, _, _ in AGE_BUCKETS])
                ).alias("_b")
            )
            .select(F.lit(name).alias("feed"), "_b.age_bucket", "_b.bonds")
        )
    return reduce(DataFrame.unionByName, parts)


def _newest_per_bond(spark: SparkSession, tables_dir: str, feed: str, as_of: _dt.date, agg) -> DataFrame:
    return (
        load(spark, tables_dir, feed)
        .where(F.col("CUSIP").isNotNull() & (F.col(DATE) <= lit_date(as_of)))
        .groupBy(bond_key("CUSIP").alias("cusip"))
        .agg(agg(DATE).alias("_d"))
    )


def consolidated_latest_quotes(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per bond, its newest date in each price feed and the freshest feed (ties by feed order).

    Each feed is reduced to one row per bond before the three are combined, by a union and one
    more aggregation rather than two outer joins.
    """
    cols = {"dealer_marks": "marks_date", "dealer_prices": "prices_date", "dealer_bids": "bids_date"}
    parts = []
    for name, col in cols.items():
        per = _newest_per_bond(spark, tables_dir, name, as_of, F.max)
        parts.append(per.select("cusip", *[(F.col("_d") if c == col else F.lit(None).cast("date")).alias(c) for c in cols.values()]))
    merged = reduce(DataFrame.unionByName, parts).groupBy("cusip").agg(*[F.max(c).alias(c) for c in cols.values()])
    newest = F.greatest(*[F.col(c) for c in cols.values()])
    freshest = F.when(F.col("marks_date") == newest, F.lit("dealer_marks")).when(
        F.col("prices_date") == newest, F.lit("dealer_prices")
    ).otherwise(F.lit("dealer_bids"))
    return merged.select("cusip", *cols.values(), freshest.alias("freshest_feed"))


def _latest_average(feed: DataFrame, price: str, as_of: _dt.date) -> DataFrame:
    """Per bond: newest date with a non-NULL price on or before ``as_of``, and the average of
    that date's prices. Reduced per (bond, date) first, then per bond."""
    per_date = (
        feed.where(F.col("CUSIP").isNotNull() & F.col(price).isNotNull() & (F.col(DATE) <= lit_date(as_of)))
        .groupBy(bond_key("CUSIP").alias("cusip"), F.col(DATE))
        .agg(F.sum(price).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    best = per_date.groupBy("cusip").agg(F.max(F.struct(DATE, "_s", "_n")).alias("_b"))
    return best.select(
        "cusip", F.col(f"_b.{DATE}").alias("_date"), (F.col("_b._s").cast("double") / F.col("_b._n")).alias("_price"),
        F.col("_b._s").alias("_s"), F.col("_b._n").cast("decimal(9,0)").alias("_n"),
    )


def cross_feed_price_disagreement(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, threshold: str = "2"
) -> DataFrame:
    """Bonds whose latest mark and latest broker price differ by more than ``threshold`` points.

    The comparison is exact: sums and counts are compared as decimals, not rounded averages.
    """
    m = _latest_average(load(spark, tables_dir, "dealer_marks"), "MidPrice", as_of).select(
        "cusip", F.col("_date").alias("marks_date"), F.col("_price").alias("marks_price"), F.col("_s").alias("_ms"), F.col("_n").alias("_mn")
    )
    p = _latest_average(load(spark, tables_dir, "dealer_prices"), "Price", as_of).select(
        "cusip", F.col("_date").alias("prices_date"), F.col("_price").alias("prices_price"), F.col("_s").alias("_ps"), F.col("_n").alias("_pn")
    )
    apart = F.abs(F.col("_ms") * F.col("_pn") - F.col("_ps") * F.col("_mn")) > F.lit(Decimal(threshold)) * F.col("_mn") * F.col("_pn")
    return m.join(p, "cusip").where(apart).select(
        "cusip", "marks_date", "marks_price", "prices_date", "prices_price", (F.col("marks_price") - F.col("prices_price")).alias("difference")
    )


def new_bond_listings(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, window_days: int = 30
) -> DataFrame:
    """Bonds first quoted by any broker feed fewer than ``window_days`` days before the run date."""
    order = {name: i for i, name in enumerate(("dealer_marks", "dealer_prices", "dealer_bids"))}
    parts = [
        _newest_per_bond(spark, tables_dir, name, as_of, F.min).select("cusip", "_d", F.lit(i).alias("_feed"))
        for name, i in order.items()
    ]
    merged = reduce(DataFrame.unionByName, parts).groupBy("cusip").agg(
        F.min(F.struct("_d", "_feed")).alias("_first"), F.count(F.lit(1)).cast("int").alias("feeds")
    )
    feed_name = F.element_at(F.array(*[F.lit(n) for n in order]), F.col("_first._feed") + 1)
    return merged.where(age_days(F.col("_first._d"), as_of) < window_days).select(
        "cusip", F.col("_first._d").alias("first_seen"), feed_name.alias("first_feed"), "feeds"
    )


def _recent_sql(feed: str, order: str) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY upper(rtrim(CUSIP)) ORDER BY {order}) AS BIGINT) AS RankID, *
  FROM {feed}
) WHERE RankID = 1 AND DATE '2024-06-28' - DateOfIndication < 100
"""


RECENT_MARKS_SQL = _recent_sql(
    "dealer_marks",
    "DateOfIndication DESC, LoadedAt DESC, CUSIP DESC NULLS LAST, NotionalOutstanding DESC NULLS LAST, "
    "Bond DESC NULLS LAST, MidPrice DESC NULLS LAST, BidPrice DESC NULLS LAST, AskPrice DESC NULLS LAST, "
    "Coupon DESC NULLS LAST",
)
RECENT_PRICES_SQL = _recent_sql("dealer_prices", "DateOfIndication DESC, LoadedAt DESC, Price DESC NULLS LAST, CUSIP DESC NULLS LAST")
RECENT_BIDS_SQL = _recent_sql("dealer_bids", "DateOfIndication DESC, QuoteID DESC")

LATEST_QUOTE_PER_BOND_SQL = """
SELECT cusip, DateOfIndication, NotionalOutstanding, MidPrice, Coupon, LoadedAt, quote_rows FROM (
  SELECT upper(rtrim(CUSIP)) AS cusip, *,
         row_number() OVER (PARTITION BY upper(rtrim(CUSIP)) ORDER BY DateOfIndication DESC, LoadedAt DESC,
           CUSIP DESC NULLS LAST, NotionalOutstanding DESC NULLS LAST, Bond DESC NULLS LAST,
           MidPrice DESC NULLS LAST, BidPrice DESC NULLS LAST, AskPrice DESC NULLS LAST, Coupon DESC NULLS LAST) AS rn,
         CAST(count(*) OVER (PARTITION BY upper(rtrim(CUSIP))) AS BIGINT) AS quote_rows
  FROM dealer_marks WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28'
) WHERE rn = 1
"""

QUOTE_RECENCY_RANK_SQL = """
SELECT QuoteID, CUSIP, DateOfIndication,
       CAST(row_number() OVER (PARTITION BY upper(rtrim(CUSIP)) ORDER BY DateOfIndication DESC, QuoteID DESC) AS BIGINT) AS RankID
FROM dealer_bids
"""

LATEST_SNAPSHOT_MARKS_SQL = """
SELECT * FROM dealer_marks
WHERE DateOfIndication = (SELECT max(DateOfIndication) FROM dealer_marks WHERE DateOfIndication <= DATE '2024-06-28')
"""

LATEST_FEED_DATES_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, (SELECT max(DateOfIndication) FROM {f} WHERE DateOfIndication <= DATE '2024-06-28') AS latest_date,
       (SELECT CAST(count(*) AS BIGINT) FROM {f} WHERE DateOfIndication = (SELECT max(DateOfIndication) FROM {f} WHERE DateOfIndication <= DATE '2024-06-28')) AS snapshot_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM {f}) AS total_rows"""
    for f in FEEDS
)

QUOTE_AGE_PROFILE_SQL = f"""
WITH last AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS feed, upper(rtrim(CUSIP)) AS cusip, max(DateOfIndication) AS d FROM {f} WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 2" for f in FEEDS)}
), b AS (
  SELECT feed, CASE WHEN DATE '2024-06-28' - d <= 6 THEN '0-6' WHEN DATE '2024-06-28' - d <= 29 THEN '7-29'
                    WHEN DATE '2024-06-28' - d <= 99 THEN '30-99' ELSE '100+' END AS age_bucket FROM last
), grid AS (
  SELECT f.feed, a.age_bucket FROM (VALUES {", ".join(f"('{f}')" for f in FEEDS)}) f(feed),
       (VALUES ('0-6'), ('7-29'), ('30-99'), ('100+')) a(age_bucket)
)
SELECT g.feed, g.age_bucket, CAST(count(b.feed) AS BIGINT) AS bonds
FROM grid g LEFT JOIN b ON b.feed = g.feed AND b.age_bucket = g.age_bucket
GROUP BY 1, 2
"""

CONSOLIDATED_LATEST_QUOTES_SQL = """
WITH m AS (SELECT upper(rtrim(CUSIP)) AS cusip, max(DateOfIndication) AS d FROM dealer_marks WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1),
p AS (SELECT upper(rtrim(CUSIP)) AS cusip, max(DateOfIndication) AS d FROM dealer_prices WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1),
b AS (SELECT upper(rtrim(CUSIP)) AS cusip, max(DateOfIndication) AS d FROM dealer_bids WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1),
k AS (SELECT cusip FROM m UNION SELECT cusip FROM p UNION SELECT cusip FROM b)
SELECT k.cusip, m.d AS marks_date, p.d AS prices_date, b.d AS bids_date,
  CASE WHEN m.d IS NOT NULL AND m.d >= coalesce(p.d, m.d) AND m.d >= coalesce(b.d, m.d) THEN 'dealer_marks'
       WHEN p.d IS NOT NULL AND p.d >= coalesce(b.d, p.d) THEN 'dealer_prices'
       ELSE 'dealer_bids' END AS freshest_feed
FROM k LEFT JOIN m USING (cusip) LEFT JOIN p USING (cusip) LEFT JOIN b USING (cusip)
"""

CROSS_FEED_PRICE_DISAGREEMENT_SQL = """
WITH m AS (
  SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication AS d, avg(MidPrice) AS px,
         row_number() OVER (PARTITION BY upper(rtrim(CUSIP)) ORDER BY DateOfIndication DESC) AS rn
  FROM dealer_marks WHERE CUSIP IS NOT NULL AND MidPrice IS NOT NULL AND DateOfIndication <= DATE '2024-06-28'
  GROUP BY 1, 2
), p AS (
  SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication AS d, avg(Price) AS px,
         row_number() OVER (PARTITION BY upper(rtrim(CUSIP)) ORDER BY DateOfIndication DESC) AS rn
  FROM dealer_prices WHERE CUSIP IS NOT NULL AND Price IS NOT NULL AND DateOfIndication <= DATE '2024-06-28'
  GROUP BY 1, 2
)
SELECT m.cusip, m.d AS marks_date, CAST(m.px AS DOUBLE) AS marks_price, p.d AS prices_date,
       CAST(p.px AS DOUBLE) AS prices_price, CAST(m.px AS DOUBLE) - CAST(p.px AS DOUBLE) AS difference
FROM m JOIN p ON m.cusip = p.cusip AND m.rn = 1 AND p.rn = 1
WHERE abs(CAST(m.px AS DOUBLE) - CAST(p.px AS DOUBLE)) > 2
"""

NEW_BOND_LISTINGS_SQL = """
WITH f AS (
  SELECT upper(rtrim(CUSIP)) AS cusip, min(DateOfIndication) AS d, 0 AS o FROM dealer_marks WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1
  UNION ALL
  SELECT upper(rtrim(CUSIP)), min(DateOfIndication), 1 FROM dealer_prices WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1
  UNION ALL
  SELECT upper(rtrim(CUSIP)), min(DateOfIndication), 2 FROM dealer_bids WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1
), r AS (
  SELECT cusip, d, o, row_number() OVER (PARTITION BY cusip ORDER BY d, o) AS rn, CAST(count(*) OVER (PARTITION BY cusip) AS INTEGER) AS feeds FROM f
)
SELECT cusip, d AS first_seen, CASE o WHEN 0 THEN 'dealer_marks' WHEN 1 THEN 'dealer_prices' ELSE 'dealer_bids' END AS first_feed, feeds
FROM r WHERE rn = 1 AND DATE '2024-06-28' - d < 30
"""
