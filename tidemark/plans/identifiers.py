"""Review of the book's bond identifiers against the names brokers quote them under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import bond_key, book_key
from tidemark.operators.snapshots import DATE
from tidemark.plans.book import instrument_checks
from tidemark.sources.tables import load


def name_key(c: str) -> Column:
    """Comparison form of a bond name: lower case without any blanks; NULL if nothing is left."""
    key = F.lower(F.replace(F.col(c), F.lit(" "), F.lit("")))
    return F.when(key != "", key)


def quoted_names(marks: DataFrame) -> DataFrame:
    """``cusip, name, last_date``: every identifier with each name it was quoted under."""
    return (
        marks.select(book_key("CUSIP").alias("cusip"), name_key("Bond").alias("name"), DATE)
        .where(F.col("cusip").isNotNull() & F.col("name").isNotNull())
        .groupBy("cusip", "name").agg(F.max(DATE).alias("last_date"))
    )


def review_identifiers(instruments: DataFrame, marks: DataFrame) -> DataFrame:
    """Live CAT-bond instruments whose identifier is missing, blank or quoted only under other
    names, with each identifier quoted under their own name as a proposal."""
    checks = instrument_checks()
    quoted = quoted_names(marks)
    live = instruments.where(checks["not_deleted"] & checks["cat_bond"] & checks["name_ok"]).select(
        "ILSInstrumentID", "ILSName", "CUSIP_ID", bond_key("CUSIP_ID").alias("own"), name_key("ILSName").alias("name")
    )
    known = quoted.select(F.col("cusip").alias("own")).distinct().withColumn("is_quoted", F.lit(True))
    under_name = quoted.select(F.col("cusip").alias("own"), "name", F.lit(True).alias("is_named"))
    issue = (
        F.when(F.col("own").isNull(), "missing")
        .when(F.col("own") == "", "blank")
        .when(F.col("is_quoted") & F.col("is_named").isNull(), "other_name")
    )
    listed = live.join(known, "own", "left").join(under_name, ["own", "name"], "left").withColumn("issue", issue).where("issue is not null")
    holders = instruments.groupBy(book_key("CUSIP_ID").alias("cusip")).agg(F.count(F.lit(1)).alias("n"))
    return listed.join(quoted, "name", "left").join(holders, "cusip", "left").select(
        "ILSInstrumentID", "ILSName", "CUSIP_ID", "issue", F.col("cusip").alias("proposed_cusip"), "last_date",
        F.when(F.col("cusip").isNotNull(), F.coalesce("n", F.lit(0))).cast("long").alias("holders"),
    )


def identifier_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_identifiers(load(spark, tables_dir, "ilsdata"), load(spark, tables_dir, "dealer_marks"))


IDENTIFIER_REVIEW_SQL = """
WITH q AS (SELECT upper(rtrim(CUSIP)) AS k, lower(replace(Bond, ' ', '')) AS name, max(DateOfIndication) AS last_date
           FROM dealer_marks WHERE rtrim(CUSIP) <> '' AND rtrim(Bond) <> '' GROUP BY 1, 2),
i AS (SELECT *, upper(rtrim(CUSIP_ID)) AS k, lower(replace(ILSName, ' ', '')) AS name FROM ilsdata
      WHERE IsILSDeleted = 0 AND lower(rtrim(Security_or_Reinsurance_Type)) = 'cat bond' AND lower(ILSName) NOT LIKE '%test%'),
l AS (SELECT *, CASE WHEN k IS NULL THEN 'missing' WHEN k = '' THEN 'blank'
        WHEN k IN (SELECT k FROM q) AND NOT EXISTS (SELECT 1 FROM q WHERE q.k = i.k AND q.name = i.name) THEN 'other_name' END AS issue FROM i)
SELECT l.ILSInstrumentID, l.ILSName, l.CUSIP_ID, l.issue, q.k AS proposed_cusip, q.last_date,
       CASE WHEN q.k IS NOT NULL THEN (SELECT count(*) FROM ilsdata h WHERE upper(rtrim(h.CUSIP_ID)) = q.k) END AS holders
FROM l LEFT JOIN q ON q.name = l.name WHERE l.issue IS NOT NULL
"""
