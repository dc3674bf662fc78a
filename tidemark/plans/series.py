"""Price and terms history of each bond: smoothing, returns, market index, change events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import lit_date
from tidemark.functions.text import bond_key
from tidemark.operators.history import (
    average_by_date,
    change_events,
    feed_calendar,
    gaps,
    latest_value_by_date,
    longest_runs,
    quoted_dates,
)
from tidemark.operators.snapshots import DATE
from tidemark.sources.tables import load


def mid_prices(marks: DataFrame) -> DataFrame:
    """``cusip, DateOfIndication, mid_price``: a bond's average mid price per marked date."""
    return average_by_date(marks, bond_key("CUSIP"), "MidPrice").withColumnRenamed("MidPrice", "mid_price")


def price_moving_average(spark: SparkSession, tables_dir: str, periods: int = 4) -> DataFrame:
    """Each bond's mid price with a trailing average over its last ``periods`` priced dates."""
    prices = mid_prices(load(spark, tables_dir, "dealer_marks"))
    w = Window.partitionBy("cusip").orderBy(DATE).rowsBetween(-(periods - 1), 0)
    return prices.withColumn("ma_4", F.avg("mid_price").over(w))


def bond_returns(prices: DataFrame) -> DataFrame:
    """``cusip, DateOfIndication, ret``: price over the bond's previous priced date, minus 1.

    A price of 0 before gives no return.
    """
    w = Window.partitionBy("cusip").orderBy(DATE)
    prev = F.lag("mid_price").over(w)
    return prices.select("cusip", DATE, "mid_price", (F.try_divide(F.col("mid_price"), prev) - 1).alias("ret")).where(
        F.col("ret").isNotNull()
    )


def weekly_return_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bond with two or more returns: count, mean, sample standard deviation and worst return."""
    rets = bond_returns(mid_prices(load(spark, tables_dir, "dealer_marks")))
    return (
        rets.groupBy("cusip")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.avg("ret").alias("mean_return"),
            F.stddev_samp("ret").alias("volatility"),
            F.min("ret").alias("worst_return"),
        )
        .where(F.col("returns") >= 2)
    )


def price_index(marks: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weighted chained price index over the feed calendar.

    On each date the index moves by the plain average return of the bonds priced on both that
    date and the previous feed date; with no such bond it stays. Returns are computed per bond
    (windows over one row per bond and date), averaged per date (a partial aggregate), and only
    the calendar-sized result is chained in one ordered window.
    """
    prices = mid_prices(marks)
    calendar = feed_calendar(marks)
    indexed = prices.join(F.broadcast(calendar), DATE)
    w = Window.partitionBy("cusip").orderBy("date_idx")
    linked = indexed.select(
        "date_idx",
        F.lag("date_idx").over(w).alias("_prev_idx"),
        F.try_divide(F.col("mid_price"), F.lag("mid_price").over(w)).alias("_ratio"),
    ).where(F.col("_ratio").isNotNull() & (F.col("_prev_idx") == F.col("date_idx") - 1))
    per_date = linked.groupBy("date_idx").agg(F.count(F.lit(1)).alias("bonds_used"), F.avg(F.col("_ratio") - 1).alias("_avg_ret"))
    chain = Window.orderBy("date_idx").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(per_date, "date_idx", "left")
        .select(
            DATE,
            "date_idx",
            F.coalesce("bonds_used", F.lit(0)).cast("long").alias("bonds_used"),
            F.coalesce(F.lit(1.0) + F.col("_avg_ret"), F.lit(1.0)).alias("_factor"),
        )
        .withColumn("index_value", F.lit(base) * F.product("_factor").over(chain))
        .select(DATE, "bonds_used", "index_value")
    )


def cat_bond_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index(load(spark, tables_dir, "dealer_marks"))


def mid_price_panel(marks: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """One row per bond, one column per snapshot date (``yyyy-MM-dd``) holding its mid price.

    The pivot values are the feed's snapshot dates, a calendar-sized list; each bond's row is
    assembled by one aggregation over that bond's per-date prices.
    """
    dated = marks if as_of is None else marks.where(F.col(DATE) <= lit_date(as_of))
    prices = mid_prices(dated).withColumn("_d", F.date_format(DATE, "yyyy-MM-dd"))
    return prices.groupBy("cusip").pivot("_d").agg(F.first("mid_price"))


def weekly_mid_price_panel(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return mid_price_panel(load(spark, tables_dir, "dealer_marks"), as_of)


def coupon_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a bond's quoted coupon differs from its previous quoted coupon."""
    marks = load(spark, tables_dir, "dealer_marks")
    daily = latest_value_by_date(marks, bond_key("CUSIP"), "Coupon")
    return change_events(daily, "Coupon").select(
        "cusip", DATE, "previous_date", F.col("_prev").alias("previous_coupon"), F.col("Coupon").alias("coupon")
    )


def spread_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which the vendor's floating spread for a bond differs from its previous value."""
    spreads = load(spark, tables_dir, "vendor_spreads")
    daily = latest_value_by_date(spreads, bond_key("CUSIP"), "FLT_SPREAD")
    return change_events(daily, "FLT_SPREAD").select(
        "cusip", DATE, "previous_date", F.col("_prev").alias("previous_spread"), F.col("FLT_SPREAD").alias("spread")
    )


def notional_reductions(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bonds whose notional outstanding fell between their first and latest marked date."""
    marks = load(spark, tables_dir, "dealer_marks").where(F.col(DATE) <= lit_date(as_of))
    daily = latest_value_by_date(marks, bond_key("CUSIP"), "NotionalOutstanding", smallest_on_tie=True)
    ends = daily.groupBy("cusip").agg(
        F.min(F.struct(DATE, "NotionalOutstanding")).alias("_first"),
        F.max(F.struct(DATE, "NotionalOutstanding")).alias("_last"),
    )
    out = ends.select(
        "cusip",
        F.col(f"_first.{DATE}").alias("first_date"),
        F.col("_first.NotionalOutstanding").alias("first_notional"),
        F.col(f"_last.{DATE}").alias("last_date"),
        F.col("_last.NotionalOutstanding").alias("last_notional"),
    )
    return out.where(F.col("last_notional") < F.col("first_notional")).withColumn(
        "reduction", F.col("first_notional") - F.col("last_notional")
    )


def quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed dates inside a bond's quoted span on which it has no mark."""
    marks = load(spark, tables_dir, "dealer_marks")
    return gaps(quoted_dates(marks, bond_key("CUSIP")), feed_calendar(marks))


def quote_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bond's longest run of consecutive feed dates with a mark."""
    marks = load(spark, tables_dir, "dealer_marks")
    return longest_runs(quoted_dates(marks, bond_key("CUSIP")), feed_calendar(marks))


_PRICES_SQL = """
prices AS (
  SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication, CAST(avg(MidPrice) AS DOUBLE) AS mid_price
  FROM dealer_marks WHERE CUSIP IS NOT NULL AND MidPrice IS NOT NULL GROUP BY 1, 2
)"""

PRICE_MOVING_AVERAGE_SQL = f"""
WITH {_PRICES_SQL}
SELECT cusip, DateOfIndication, mid_price,
       avg(mid_price) OVER (PARTITION BY cusip ORDER BY DateOfIndication ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ma_4
FROM prices
"""

WEEKLY_RETURN_VOLATILITY_SQL = f"""
WITH {_PRICES_SQL},
r AS (SELECT cusip, mid_price / lag(mid_price) OVER (PARTITION BY cusip ORDER BY DateOfIndication) - 1 AS ret FROM prices)
SELECT cusip, CAST(count(*) AS BIGINT) AS returns, avg(ret) AS mean_return, stddev_samp(ret) AS volatility, min(ret) AS worst_return
FROM r WHERE ret IS NOT NULL GROUP BY cusip HAVING count(*) >= 2
"""

CAT_BOND_PRICE_INDEX_SQL = f"""
WITH RECURSIVE {_PRICES_SQL},
cal AS (SELECT DateOfIndication, row_number() OVER (ORDER BY DateOfIndication) AS i
        FROM (SELECT DISTINCT DateOfIndication FROM dealer_marks)),
px AS (SELECT p.cusip, c.i, p.mid_price FROM prices p JOIN cal c USING (DateOfIndication)),
step AS (
  SELECT b.i, count(*) AS bonds_used, avg(b.mid_price / a.mid_price - 1) AS avg_ret
  FROM px b JOIN px a ON a.cusip = b.cusip AND a.i = b.i - 1
  GROUP BY b.i
),
steps AS (SELECT c.i, coalesce(s.bonds_used, 0) AS bonds_used, s.avg_ret FROM cal c LEFT JOIN step s USING (i)),
chain AS (
  SELECT i, bonds_used, CAST(100.0 AS DOUBLE) AS v FROM steps WHERE i = 1
  UNION ALL
  SELECT s.i, s.bonds_used, ch.v * (1 + coalesce(s.avg_ret, 0)) FROM chain ch JOIN steps s ON s.i = ch.i + 1
)
SELECT c.DateOfIndication, CAST(ch.bonds_used AS BIGINT) AS bonds_used, ch.v AS index_value
FROM chain ch JOIN cal c USING (i)
"""

_DAILY_LATEST_SQL = """
SELECT cusip, DateOfIndication, v FROM (
  SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication, {col} AS v,
         row_number() OVER (PARTITION BY upper(rtrim(CUSIP)), DateOfIndication ORDER BY LoadedAt DESC, {col} {tie}) AS rn
  FROM {feed} WHERE CUSIP IS NOT NULL AND {col} IS NOT NULL {extra}
) WHERE rn = 1
"""

_CHANGE_EVENTS_SQL = """
WITH d AS ({daily}),
l AS (SELECT cusip, DateOfIndication, lag(DateOfIndication) OVER w AS previous_date, lag(v) OVER w AS pv, v
      FROM d WINDOW w AS (PARTITION BY cusip ORDER BY DateOfIndication))
SELECT cusip, DateOfIndication, previous_date, pv AS previous_{name}, v AS {name}
FROM l WHERE previous_date IS NOT NULL AND pv <> v
"""

COUPON_CHANGE_EVENTS_SQL = _CHANGE_EVENTS_SQL.format(
    daily=_DAILY_LATEST_SQL.format(col="Coupon", tie="DESC", feed="dealer_marks", extra=""), name="coupon"
)
SPREAD_CHANGE_EVENTS_SQL = _CHANGE_EVENTS_SQL.format(
    daily=_DAILY_LATEST_SQL.format(col="FLT_SPREAD", tie="DESC", feed="vendor_spreads", extra=""), name="spread"
)

NOTIONAL_REDUCTIONS_SQL = f"""
WITH d AS ({_DAILY_LATEST_SQL.format(col="NotionalOutstanding", tie="ASC", feed="dealer_marks", extra="AND DateOfIndication <= DATE '2024-06-28'")}),
e AS (SELECT cusip, arg_min(v, DateOfIndication) AS first_notional, min(DateOfIndication) AS first_date,
             arg_max(v, DateOfIndication) AS last_notional, max(DateOfIndication) AS last_date FROM d GROUP BY cusip)
SELECT cusip, first_date, first_notional, last_date, last_notional,
       CAST(first_notional - last_notional AS DECIMAL(20,4)) AS reduction
FROM e WHERE last_notional < first_notional
"""

QUOTE_GAPS_SQL = """
WITH q AS (SELECT DISTINCT upper(rtrim(CUSIP)) AS cusip, DateOfIndication FROM dealer_marks WHERE CUSIP IS NOT NULL),
span AS (SELECT cusip, min(DateOfIndication) AS lo, max(DateOfIndication) AS hi FROM q GROUP BY cusip),
cal AS (SELECT DISTINCT DateOfIndication FROM dealer_marks)
SELECT s.cusip, c.DateOfIndication AS missing_date
FROM span s JOIN cal c ON c.DateOfIndication > s.lo AND c.DateOfIndication < s.hi
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.cusip = s.cusip AND q.DateOfIndication = c.DateOfIndication)
"""

QUOTE_STREAKS_SQL = """
WITH q AS (SELECT DISTINCT upper(rtrim(CUSIP)) AS cusip, DateOfIndication FROM dealer_marks WHERE CUSIP IS NOT NULL),
cal AS (SELECT DateOfIndication, row_number() OVER (ORDER BY DateOfIndication) AS i FROM (SELECT DISTINCT DateOfIndication FROM dealer_marks)),
g AS (SELECT q.cusip, q.DateOfIndication, c.i - row_number() OVER (PARTITION BY q.cusip ORDER BY c.i) AS grp FROM q JOIN cal c USING (DateOfIndication)),
r AS (SELECT cusip, count(*) AS n, min(DateOfIndication) AS s, max(DateOfIndication) AS e FROM g GROUP BY cusip, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY cusip ORDER BY n DESC, s) AS rn FROM r)
SELECT cusip, CAST(n AS INTEGER) AS longest_run, s AS run_start, e AS run_end FROM b WHERE rn = 1
"""
