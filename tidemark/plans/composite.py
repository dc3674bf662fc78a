"""One weekly price per bond from three broker feeds."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import output_root
from tidemark.functions.text import book_key
from tidemark.operators.snapshots import DATE
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import load

# What each feed quotes as a price; exact, so that medians and means are too.
PRICES = {"dealer_marks": "MidPrice", "dealer_prices": "Price", "dealer_bids": "(Bid + Offer) * 0.5"}


def weekly_composite(feeds: dict[str, DataFrame]) -> DataFrame:
    """``cusip, week_start, price, feeds, low_price, high_price``: the median of the feeds' newest
    prices of each week, from Monday to Sunday, and how far they lie apart."""
    week = F.trunc(DATE, "week").alias("week_start")
    parts = []
    for name, feed in feeds.items():
        price = F.expr(PRICES[name]).cast("decimal(14,5)")
        quotes = feed.select(book_key("CUSIP").alias("cusip"), week, F.struct(F.col(DATE), F.col("LoadedAt"), price.alias("price")).alias("q"))
        usable = F.col("cusip").isNotNull() & F.col("q.price").isNotNull()
        parts.append(quotes.where(usable).groupBy("cusip", "week_start").agg(F.max("q").alias("q")).select("cusip", "week_start", "q.price"))
    g = reduce(DataFrame.union, parts).groupBy("cusip", "week_start").agg(
        F.count(F.lit(1)).cast("int").alias("feeds"), F.min("price").alias("low"), F.max("price").alias("high"), F.sum("price").alias("total")
    )
    middle = F.when(F.col("feeds") == 3, (F.col("total") - F.col("low") - F.col("high")).cast("double")).otherwise(F.col("total").cast("double") / F.col("feeds"))
    return g.select(
        "cusip", "week_start", middle.alias("price"), "feeds", F.col("low").cast("double").alias("low_price"), F.col("high").cast("double").alias("high_price")
    )


def composite_price_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the weekly composite prices as a table of their own and return it."""
    path = os.path.join(output_root(spark, out_root), "composite_prices")
    write_table(weekly_composite({name: load(spark, tables_dir, name) for name in PRICES}), path, "parquet")
    return spark.read.parquet(path)


COMPOSITE_PRICE_HISTORY_SQL = """
WITH q AS (
  SELECT 1 AS f, CUSIP, DateOfIndication AS d, LoadedAt AS l, CAST(MidPrice AS DOUBLE) AS v FROM dealer_marks
  UNION ALL SELECT 2, CUSIP, DateOfIndication, LoadedAt, CAST(Price AS DOUBLE) FROM dealer_prices
  UNION ALL SELECT 3, CUSIP, DateOfIndication, LoadedAt, (CAST(Bid AS DOUBLE) + CAST(Offer AS DOUBLE)) / 2 FROM dealer_bids),
n AS (SELECT f, upper(rtrim(CUSIP)) AS cusip, CAST(date_trunc('week', d) AS DATE) AS week_start, v FROM q WHERE rtrim(CUSIP) <> '' AND v IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY f, upper(rtrim(q.CUSIP)), date_trunc('week', d) ORDER BY d DESC, l DESC, v DESC) = 1)
SELECT cusip, week_start, median(v) AS price, CAST(count(*) AS INTEGER) AS feeds, min(v) AS low_price, max(v) AS high_price
FROM n GROUP BY cusip, week_start
"""
