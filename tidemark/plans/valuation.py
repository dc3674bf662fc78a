"""Valuation of the active book at the freshest broker price."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidemark.config import DEFAULT_AS_OF, output_root
from tidemark.functions.dates import lit_date
from tidemark.functions.text import bond_key, book_key
from tidemark.operators.filters import recent
from tidemark.operators.snapshots import DATE
from tidemark.plans.book import ACTIVE_BOOK_CTE, load_active_book
from tidemark.sources.sinks import dated_path, write_report
from tidemark.sources.tables import load

# Feeds in order of preference on the same date, with their price column.
PRICES = {"dealer_marks": "MidPrice", "dealer_prices": "Price", "dealer_bids": "Bid"}


def freshest_prices(feeds: dict[str, DataFrame], as_of: _dt.date, max_age_days: int = 100) -> DataFrame:
    """``cusip, price, price_date, price_feed``: each bond's newest usable price over all feeds.

    One aggregation: every task keeps one candidate per bond, so heavily quoted bonds stay small.
    """
    parts = []
    for rank, (name, feed) in enumerate(feeds.items()):
        usable = F.col(PRICES[name]).isNotNull() & (F.col(DATE) <= lit_date(as_of))
        parts.append(recent(feed, DATE, as_of, max_age_days).where(usable & F.col("CUSIP").isNotNull()).select(
            bond_key("CUSIP").alias("cusip"), F.struct(
                F.col(DATE).alias("day"), F.lit(-rank).alias("rank"), "LoadedAt", F.col(PRICES[name]).alias("price"), F.lit(name).alias("feed")
            ).alias("q"),
        ))
    best = reduce(DataFrame.unionByName, parts).groupBy("cusip").agg(F.max("q").alias("q"))
    return best.select("cusip", F.col("q.price").alias("price"), F.col("q.day").alias("price_date"), F.col("q.feed").alias("price_feed"))


def value_book(book: DataFrame, instruments: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per active instrument with principal, price and market value (price is in percent)."""
    principal = book.groupBy("ILSInstrumentID").agg(F.max("PrincipalAmount").alias("principal"))
    own = instruments.select("ILSInstrumentID", "Currency", book_key("CUSIP_ID").alias("cusip"))
    value = F.col("principal").cast("double") * F.col("price").cast("double") / 100
    return principal.join(own, "ILSInstrumentID").join(prices, "cusip", "left").select(
        "ILSInstrumentID", "Currency", "principal", "price", "price_date", "price_feed", value.alias("market_value")
    )


def portfolio_valuation(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Value the active book and write it under the run date, with what has no value as a section of its own."""
    prices = freshest_prices({name: load(spark, tables_dir, name) for name in PRICES}, as_of)
    valued = value_book(load_active_book(spark, tables_dir), load(spark, tables_dir, "ilsdata"), prices).persist(StorageLevel.MEMORY_AND_DISK)
    path = dated_path(output_root(spark, out_root), "portfolio_valuation", as_of)
    try:
        write_report({"Valuation": valued, "Unpriced": valued.where("market_value is null")}, path, "parquet")
    finally:
        valued.unpersist()
    return spark.read.parquet(f"{path}/Valuation")


PORTFOLIO_VALUATION_SQL = f"""
WITH {ACTIVE_BOOK_CTE},
q AS (
  SELECT upper(rtrim(CUSIP)) k, DateOfIndication d, 0 r, LoadedAt l, MidPrice v, 'dealer_marks' f FROM dealer_marks
  UNION ALL SELECT upper(rtrim(CUSIP)), DateOfIndication, 1, LoadedAt, Price, 'dealer_prices' FROM dealer_prices
  UNION ALL SELECT upper(rtrim(CUSIP)), DateOfIndication, 2, LoadedAt, Bid, 'dealer_bids' FROM dealer_bids),
best AS (SELECT * FROM q WHERE k IS NOT NULL AND k <> '' AND v IS NOT NULL AND d <= DATE '2024-06-28' AND DATE '2024-06-28' - d < 100
         QUALIFY row_number() OVER (PARTITION BY k ORDER BY d DESC, r, l DESC, v DESC) = 1),
a AS (SELECT ILSInstrumentID, max(PrincipalAmount) AS principal FROM active_book GROUP BY 1)
SELECT a.ILSInstrumentID, i.Currency, a.principal, best.v AS price, best.d AS price_date, best.f AS price_feed,
       CAST(a.principal AS DOUBLE) * CAST(best.v AS DOUBLE) / 100 AS market_value
FROM a JOIN ilsdata i USING (ILSInstrumentID) LEFT JOIN best ON best.k = upper(rtrim(i.CUSIP_ID))
"""
