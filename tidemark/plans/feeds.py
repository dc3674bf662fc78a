"""Quality and coverage of the quote feeds: repeats, restatements, lateness, coverage, volume."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import shared_dir
from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.functions.text import bond_key, book_key
from tidemark.operators.snapshots import DATE, orderable
from tidemark.plans.book import ACTIVE_BOOK_CTE, load_active_book
from tidemark.schemas import FEEDS
from tidemark.sources.tables import load

LATE_AFTER_DAYS = 3
#: Hashes of repeated rows that every task gets whole (about 100 MB); a longer list is joined by a shuffle.
MAX_SHARED_HASHES = 4_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), with ``copies`` >= 2.

    Two passes keep the wide rows out of the big shuffle: first only a 64-bit hash of each row
    is counted (a partial aggregate over 8-byte keys), then only rows whose hash occurs more
    than once are grouped on all their columns. The list of those hashes is stored and counted,
    so that it can go to the rows; Spark's own limit for that would shuffle every feed of size. Hash collisions are harmless: the second,
    exact grouping separates rows that merely share a hash. Columns with maps have no hash and
    count in the second pass only.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(*(F.col(f"`{f.name}`") for f in df.schema if orderable(f.dataType))))
    shared_dir(df.sparkSession)
    candidates = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h").checkpoint()
    if candidates.count() <= MAX_SHARED_HASHES:
        candidates = F.broadcast(candidates)
    repeated = hashed.join(candidates, "_h", "left_semi").drop("_h")
    return repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows delivered more than once, identical in every column, in each feed."""
    parts = []
    for name in FEEDS:
        groups = repeated_rows(load(spark, tables_dir, name))
        parts.append(groups.select(F.lit(name).alias("feed"), "CUSIP", DATE, "LoadedAt", "copies"))
    return _union(parts)


def feed_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond-dates for which the marks feed delivered two or more different mid prices."""
    marks = load(spark, tables_dir, "dealer_marks").where(F.col("CUSIP").isNotNull())
    return (
        marks.groupBy(bond_key("CUSIP").alias("cusip"), F.col(DATE))
        .agg(
            F.countDistinct("MidPrice").alias("versions"),
            F.min("MidPrice").alias("low_price"),
            F.max("MidPrice").alias("high_price"),
            F.min("LoadedAt").alias("first_loaded"),
            F.max("LoadedAt").alias("last_loaded"),
        )
        .where(F.col("versions") >= 2)
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and date: rows, rows loaded more than 72 hours after the date's UTC start, and
    the largest delay in whole UTC days. Computed on epoch microseconds, so the session time
    zone does not matter."""
    parts = []
    for name in FEEDS:
        feed = load(spark, tables_dir, name)
        start = F.unix_date(F.col(DATE)).cast("long") * MICROS_PER_DAY
        loaded = F.unix_micros("LoadedAt")
        delay_days = F.floor(loaded / MICROS_PER_DAY) - F.unix_date(F.col(DATE))
        parts.append(
            feed.groupBy(DATE)
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(loaded > start + LATE_AFTER_DAYS * MICROS_PER_DAY, F.lit(1))).alias("late_rows"),
                F.max(delay_days).cast("int").alias("max_delay_days"),
            )
            .select(F.lit(name).alias("feed"), DATE, "row_count", "late_rows", "max_delay_days")
        )
    return _union(parts)


def book_identifiers(instruments: DataFrame) -> DataFrame:
    """Distinct normalised identifiers of every instrument row (``cusip``)."""
    return instruments.select(bond_key("CUSIP_ID").alias("cusip")).where(F.col("cusip").isNotNull()).distinct()


def orphan_feed_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: bonds ever quoted, those no instrument carries, and the rows of those.

    Each feed is counted per bond before the join, so the join sees one row per bond.
    """
    booked = book_identifiers(load(spark, tables_dir, "ilsdata")).withColumn("_booked", F.lit(True))
    parts = []
    for name in FEEDS:
        per_bond = (
            load(spark, tables_dir, name)
            .where(F.col("CUSIP").isNotNull())
            .groupBy(bond_key("CUSIP").alias("cusip"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        j = per_bond.join(booked, "cusip", "left")
        orphan = F.col("_booked").isNull()
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("bonds"),
                F.count(F.when(orphan, F.lit(1))).alias("orphan_bonds"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
            ).select(F.lit(name).alias("feed"), "bonds", "orphan_bonds", "orphan_rows")
        )
    return _union(parts)


def feed_coverage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and date: distinct bonds quoted and how many are active-book identifiers.

    A date on which no row names a bond is listed with 0.
    """
    active = (
        load_active_book(spark, tables_dir).select(book_key("CUSIP_ID").alias("cusip")).where(F.col("cusip").isNotNull())
        .distinct().withColumn("_active", F.lit(True))
    )
    parts = []
    for name in FEEDS:
        pairs = (
            load(spark, tables_dir, name)
            .select(bond_key("CUSIP").alias("cusip"), DATE)
            .distinct()
        )
        parts.append(
            pairs.join(active, "cusip", "left")
            .groupBy(DATE)
            .agg(F.count("cusip").alias("bonds"), F.count("_active").alias("active_quoted"))
            .select(F.lit(name).alias("feed"), DATE, "bonds", "active_quoted")
        )
    return _union(parts)


def bid_offer_spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: two-sided bid quotes, average and widest bid-offer width, crossed quotes."""
    bids = load(spark, tables_dir, "dealer_bids").where(F.col("Bid").isNotNull() & F.col("Offer").isNotNull())
    width = F.col("Offer") - F.col("Bid")
    return bids.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("quotes"),
        (F.sum(width).cast("double") / F.count(F.lit(1))).alias("avg_width"),
        F.max(width).alias("max_width"),
        F.count(F.when(F.col("Offer") < F.col("Bid"), F.lit(1))).alias("crossed"),
    )


def most_quoted_bonds(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` bonds with the most mark rows (ties by identifier), ranked 1..n.

    Per-bond counts come from a partial aggregate; the ranking is a distributed top-k.
    """
    marks = load(spark, tables_dir, "dealer_marks").where(F.col("CUSIP").isNotNull())
    per_bond = marks.groupBy(bond_key("CUSIP").alias("cusip")).agg(
        F.count(F.lit(1)).alias("quote_rows"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    order = [F.col("quote_rows").desc(), F.col("cusip").asc()]
    top = per_bond.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("quote_rank"),
        "cusip", "quote_rows", "first_date", "last_date",
    )


def approx_distinct_bonds_by_date(spark: SparkSession, tables_dir: str, rsd: float = 0.015) -> DataFrame:
    """Per feed and date, a HyperLogLog++ estimate of distinct bonds (relative s.d. ``rsd``).

    Each task keeps one fixed-size sketch per date, so the shuffle carries sketches, not bonds.
    The default keeps a 5% error bound more than four standard errors away (8,192 registers
    per sketch), so thousands of (feed, date) rows all stay within it.
    """
    parts = []
    for name in FEEDS:
        feed = load(spark, tables_dir, name)
        parts.append(
            feed.groupBy(DATE)
            .agg(F.approx_count_distinct(bond_key("CUSIP"), rsd).cast("double").alias("bonds_estimate"))
            .select(F.lit(name).alias("feed"), DATE, "bonds_estimate")
        )
    return _union(parts)


def approx_price_quantiles_by_date(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per date, the 5th, 50th and 95th percentiles of mid prices from a mergeable quantile sketch."""
    marks = load(spark, tables_dir, "dealer_marks").where(F.col("MidPrice").isNotNull())
    q = F.percentile_approx(F.col("MidPrice").cast("double"), [0.05, 0.5, 0.95], accuracy)
    return marks.groupBy(DATE).agg(q.alias("_q")).select(
        DATE, F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def approx_heavy_quoted_bonds(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Bonds holding at least ``min_share`` of all mark rows, with their share.

    Counts are combined inside each task before the shuffle, so a heavily quoted bond crosses it
    as one row per task and the shares are exact.
    """
    counts = load(spark, tables_dir, "dealer_marks").groupBy(bond_key("CUSIP").alias("cusip")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").cast("double").alias("_total"))
    share = F.col("_n") / F.col("_total")
    return counts.crossJoin(F.broadcast(total)).where(F.col("cusip").isNotNull() & (share >= min_share)).select("cusip", share.alias("row_share"))


_FEED_COLUMNS = {
    "dealer_marks": "CUSIP, DateOfIndication, NotionalOutstanding, Bond, MidPrice, BidPrice, AskPrice, Coupon, LoadedAt",
    "vendor_spreads": "CUSIP, DateOfIndication, FLT_SPREAD, LoadedAt",
    "dealer_prices": "CUSIP, DateOfIndication, Price, LoadedAt",
    "dealer_bids": "QuoteID, CUSIP, DateOfIndication, Bid, Offer, LoadedAt",
}

DUPLICATE_FEED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, CUSIP, DateOfIndication, LoadedAt, CAST(count(*) AS BIGINT) AS copies "
    f"FROM {f} GROUP BY {cols} HAVING count(*) >= 2"
    for f, cols in _FEED_COLUMNS.items()
)

FEED_RESTATEMENTS_SQL = """
SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication, CAST(count(DISTINCT MidPrice) AS BIGINT) AS versions,
       min(MidPrice) AS low_price, max(MidPrice) AS high_price, min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded
FROM dealer_marks WHERE CUSIP IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT MidPrice) >= 2
"""

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, DateOfIndication, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE epoch_us(LoadedAt) > (CAST(DateOfIndication - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000) AS BIGINT) AS late_rows,
       CAST(max(floor(epoch_us(LoadedAt) / 86400000000) - (DateOfIndication - DATE '1970-01-01')) AS INTEGER) AS max_delay_days
FROM {f} GROUP BY DateOfIndication"""
    for f in FEEDS
)

ORPHAN_FEED_BONDS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, CAST(count(*) AS BIGINT) AS bonds,
       CAST(count(*) FILTER (WHERE NOT booked) AS BIGINT) AS orphan_bonds,
       CAST(coalesce(sum(n) FILTER (WHERE NOT booked), 0) AS BIGINT) AS orphan_rows
FROM (SELECT upper(rtrim(CUSIP)) AS cusip, count(*) AS n,
             upper(rtrim(CUSIP)) IN (SELECT upper(rtrim(CUSIP_ID)) FROM ilsdata WHERE CUSIP_ID IS NOT NULL) AS booked
      FROM {f} WHERE CUSIP IS NOT NULL GROUP BY 1)"""
    for f in FEEDS
)

FEED_COVERAGE_BY_DATE_SQL = f"""
WITH {ACTIVE_BOOK_CTE},
act AS (SELECT DISTINCT upper(rtrim(CUSIP_ID)) AS cusip FROM active_book WHERE CUSIP_ID IS NOT NULL AND rtrim(CUSIP_ID) <> ''),
q AS ({" UNION ALL ".join(f"SELECT DISTINCT '{f}' AS feed, DateOfIndication, upper(rtrim(CUSIP)) AS cusip FROM {f}" for f in FEEDS)})
SELECT q.feed, q.DateOfIndication, CAST(count(q.cusip) AS BIGINT) AS bonds, CAST(count(act.cusip) AS BIGINT) AS active_quoted
FROM q LEFT JOIN act ON act.cusip = q.cusip GROUP BY 1, 2
"""

BID_OFFER_SPREAD_STATS_SQL = """
SELECT DateOfIndication, CAST(count(*) AS BIGINT) AS quotes, CAST(avg(Offer - Bid) AS DOUBLE) AS avg_width,
       CAST(max(Offer - Bid) AS DECIMAL(10,4)) AS max_width, CAST(count(*) FILTER (WHERE Offer < Bid) AS BIGINT) AS crossed
FROM dealer_bids WHERE Bid IS NOT NULL AND Offer IS NOT NULL GROUP BY 1
"""

MOST_QUOTED_BONDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quote_rows DESC, cusip) AS INTEGER) AS quote_rank, * FROM (
  SELECT upper(rtrim(CUSIP)) AS cusip, CAST(count(*) AS BIGINT) AS quote_rows, min(DateOfIndication) AS first_date,
         max(DateOfIndication) AS last_date
  FROM dealer_marks WHERE CUSIP IS NOT NULL GROUP BY 1
) ORDER BY quote_rank LIMIT 10
"""
