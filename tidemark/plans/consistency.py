"""Do a bond's vendor spread and its broker price tell the same story?"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_AS_OF
from tidemark.sources.tables import load, query_as_of

# The two dates are scalar subqueries, so each feed is read for them only, and reduced to one
# row per bond before the join. Dates common to both are counted, since INTERSECT would join all rows of the feeds.
SPREAD_VS_PRICE = """
WITH common AS (
  SELECT d FROM (
    SELECT DISTINCT DateOfIndication AS d FROM {marks} WHERE DateOfIndication <= :as_of
    UNION ALL SELECT DISTINCT DateOfIndication FROM {spreads} WHERE DateOfIndication <= :as_of
  ) GROUP BY d HAVING count(*) = 2
), newest AS (SELECT max(d) AS d FROM common
), previous AS (SELECT max(d) AS d FROM common WHERE d <= date_sub((SELECT d FROM newest), 7)
), s AS (
  SELECT upper(rtrim(CUSIP)) AS cusip,
         max_by(FLT_SPREAD, struct(LoadedAt, FLT_SPREAD)) FILTER (WHERE is_current) AS spread,
         max_by(FLT_SPREAD, struct(LoadedAt, FLT_SPREAD)) FILTER (WHERE NOT is_current) AS previous_spread
  FROM (SELECT CUSIP, FLT_SPREAD, LoadedAt, DateOfIndication = (SELECT d FROM newest) AS is_current FROM {spreads}
        WHERE DateOfIndication = (SELECT d FROM newest) OR DateOfIndication = (SELECT d FROM previous))
  WHERE CUSIP IS NOT NULL AND FLT_SPREAD IS NOT NULL GROUP BY 1
), p AS (
  SELECT upper(rtrim(CUSIP)) AS cusip,
         max_by(MidPrice, struct(LoadedAt, MidPrice)) FILTER (WHERE is_current) AS price,
         max_by(MidPrice, struct(LoadedAt, MidPrice)) FILTER (WHERE NOT is_current) AS previous_price
  FROM (SELECT CUSIP, MidPrice, LoadedAt, DateOfIndication = (SELECT d FROM newest) AS is_current FROM {marks}
        WHERE DateOfIndication = (SELECT d FROM newest) OR DateOfIndication = (SELECT d FROM previous))
  WHERE CUSIP IS NOT NULL AND MidPrice IS NOT NULL GROUP BY 1
), moved AS (
  SELECT *, spread <> previous_spread AS spread_moved,
         abs(price - previous_price) > 0.03 * abs(previous_price) AS price_moved
  FROM s JOIN p USING (cusip)
  WHERE spread IS NOT NULL AND previous_spread IS NOT NULL AND price IS NOT NULL AND previous_price IS NOT NULL
)
SELECT cusip, CASE WHEN spread_moved THEN 'spread_only' ELSE 'price_only' END AS finding,
       previous_spread, spread, previous_price, price
FROM moved WHERE spread_moved <> price_moved
"""


def spread_vs_price_consistency(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bonds whose spread moved over the last common week while the price stayed within 3%, and the reverse."""
    marks, spreads = load(spark, tables_dir, "dealer_marks"), load(spark, tables_dir, "vendor_spreads")
    return query_as_of(spark, SPREAD_VS_PRICE, as_of, marks=marks, spreads=spreads)


SPREAD_VS_PRICE_CONSISTENCY_SQL = """
WITH dd AS (SELECT DateOfIndication d FROM dealer_marks INTERSECT SELECT DateOfIndication FROM vendor_spreads),
c AS (SELECT max(d) d FROM dd WHERE d <= DATE '2024-06-28'),
b AS (SELECT max(d) d FROM dd WHERE d <= (SELECT d FROM c) - 7),
s AS (SELECT upper(rtrim(CUSIP)) k, DateOfIndication d, FLT_SPREAD v FROM vendor_spreads WHERE CUSIP IS NOT NULL AND FLT_SPREAD IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY LoadedAt DESC, v DESC) = 1),
p AS (SELECT upper(rtrim(CUSIP)) k, DateOfIndication d, MidPrice v FROM dealer_marks WHERE CUSIP IS NOT NULL AND MidPrice IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY LoadedAt DESC, v DESC) = 1),
j AS (SELECT s1.k AS cusip, s0.v AS previous_spread, s1.v AS spread, p0.v AS previous_price, p1.v AS price,
             s0.v <> s1.v AS sm, abs(p1.v - p0.v) > 0.03 * abs(p0.v) AS pm
      FROM s s1 JOIN s s0 ON s1.k = s0.k JOIN p p1 ON p1.k = s1.k JOIN p p0 ON p0.k = s1.k
      WHERE s1.d = (SELECT d FROM c) AND p1.d = s1.d AND s0.d = (SELECT d FROM b) AND p0.d = s0.d)
SELECT cusip, CASE WHEN sm THEN 'spread_only' ELSE 'price_only' END AS finding, previous_spread, spread, previous_price, price
FROM j WHERE sm <> pm
"""
