"""Exposure of the active book: by sponsor, by expiry year and by named peril."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.book import BOOK, ACTIVE_BOOK_CTE, load_active_book
from tidemark.sources.tables import load


def distinct_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active-book rows with exact repeats removed (rows equal in all eight columns count once)."""
    return load_active_book(spark, tables_dir).select(*BOOK).distinct()


def sponsor_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sponsor: distinct active bonds and their summed principal.

    Aggregates run partial-then-final, so a sponsor holding a large share of the book adds one
    row per input partition to the shuffle, not one per bond.
    """
    return distinct_book(spark, tables_dir).groupBy("SponsorID", "Sponsor").agg(
        F.countDistinct("ILSInstrumentID").alias("instruments"), F.sum("PrincipalAmount").alias("principal")
    )


def maturity_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active principal and bonds by calendar year of expiry (NULL year for unknown expiry)."""
    return distinct_book(spark, tables_dir).groupBy(F.year("ExpirationDate").alias("expiry_year")).agg(
        F.countDistinct("ILSInstrumentID").alias("instruments"), F.sum("PrincipalAmount").alias("principal")
    )


def listed_perils(column: str) -> Column:
    """The perils of a comma-separated list, each once; NULL stays NULL."""
    items = F.transform(F.split(F.col(column), ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(items, lambda p: p != ""))


def instrument_perils(instruments: DataFrame) -> DataFrame:
    """``ILSInstrumentID, peril``: each listed peril once per instrument; 'unknown' when unlisted."""
    perils = F.coalesce(listed_perils("Perils"), F.array(F.lit("unknown")))
    return instruments.select("ILSInstrumentID", F.explode(perils).alias("peril"))


def peril_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named peril: active instruments exposed and their principal (largest per instrument)."""
    book = load_active_book(spark, tables_dir)
    per_instrument = book.groupBy("ILSInstrumentID").agg(F.max("PrincipalAmount").alias("_p"))
    perils = instrument_perils(load(spark, tables_dir, "ilsdata"))
    return (
        per_instrument.join(perils, "ILSInstrumentID")
        .groupBy("peril")
        .agg(F.count(F.lit(1)).alias("instruments"), F.sum("_p").cast("decimal(29,4)").alias("principal"))
    )


SPONSOR_EXPOSURE_SQL = f"""
WITH {ACTIVE_BOOK_CTE}, d AS (SELECT DISTINCT SponsorID, Sponsor, ILSInstrumentID, ILSName, InceptionDate, ExpirationDate, PrincipalAmount, PercentAnnualSpread FROM active_book)
SELECT SponsorID, Sponsor, CAST(count(DISTINCT ILSInstrumentID) AS BIGINT) AS instruments,
       CAST(sum(PrincipalAmount) AS DECIMAL(29,4)) AS principal
FROM d GROUP BY SponsorID, Sponsor
"""

MATURITY_LADDER_SQL = f"""
WITH {ACTIVE_BOOK_CTE}, d AS (SELECT DISTINCT SponsorID, Sponsor, ILSInstrumentID, ILSName, InceptionDate, ExpirationDate, PrincipalAmount, PercentAnnualSpread FROM active_book)
SELECT CAST(year(ExpirationDate) AS INTEGER) AS expiry_year, CAST(count(DISTINCT ILSInstrumentID) AS BIGINT) AS instruments,
       CAST(sum(PrincipalAmount) AS DECIMAL(29,4)) AS principal
FROM d GROUP BY 1
"""

PERIL_EXPOSURE_SQL = f"""
WITH {ACTIVE_BOOK_CTE},
p AS (SELECT ILSInstrumentID, max(PrincipalAmount) AS principal FROM active_book GROUP BY 1),
e AS (
  SELECT DISTINCT ILSInstrumentID, peril FROM (
    SELECT ILSInstrumentID, trim(unnest(string_split(Perils, ','))) AS peril FROM ilsdata WHERE Perils IS NOT NULL
    UNION ALL SELECT ILSInstrumentID, 'unknown' FROM ilsdata WHERE Perils IS NULL
  ) WHERE peril <> ''
)
SELECT e.peril, CAST(count(*) AS BIGINT) AS instruments, CAST(sum(p.principal) AS DECIMAL(29,4)) AS principal
FROM p JOIN e USING (ILSInstrumentID) GROUP BY e.peril
"""
