"""Checks for people: a weighted sample of mismatches, and reports made of the users' own SQL."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, output_root
from tidemark.plans.reconciliation import principal_mismatches
from tidemark.schemas import TABLES
from tidemark.sources.sinks import counts_frame, dated_path, write_report
from tidemark.sources.tables import load, read_query


def priority_sample(rows: DataFrame, weight: Column, size: int, seed: int, name: str) -> DataFrame:
    """``size`` of the distinct ``rows``, large weights likelier, with the weight each stands for.

    Every row gets a number between 0 and 1 from its content and the seed; the rows with the most
    weight per number win. Each stands for its own weight or that of the first loser, whichever
    is more, which makes sums over the sample, or over any part of it, unbiased. Every task
    needs to keep only ``size`` + 1 rows. Rows without a positive weight are never drawn.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]), 11) + F.lit(0.5)) / F.lit(2.0**53)
    kept = rows.where(weight > 0).distinct().withColumn("_weight", weight.cast("double")).withColumn("_priority", F.col("_weight") / chance)
    best = kept.orderBy(F.desc("_priority"), *rows.columns).limit(size + 1)
    loser = best.agg(F.when(F.count(F.lit(1)) > size, F.min("_priority"))).scalar()
    stands_for = F.greatest("_weight", loser).alias(name)  # without a loser, the row's own weight
    return best.where(loser.isNull() | (F.col("_priority") > loser)).select(*[F.col(f"`{c}`") for c in rows.columns], stands_for)


def break_review_sample(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, size: int = 50, seed: int = 1) -> DataFrame:
    """Principal mismatches to review by hand, and the principal that each stands for."""
    return priority_sample(principal_mismatches(spark, tables_dir, as_of), F.col("PrincipalAmount"), size, seed, "estimated_principal")


#: The packaged checks; a job may pass others.
CHECKS = {
    "NoCurrency": "SELECT * FROM ilsdata WHERE Currency IS NULL AND IsILSDeleted = 0",
    "NotIncepted": "SELECT * FROM ilsterms WHERE InceptionDate > :as_of",
    "QuotedAfterExpiry": """
        SELECT i.ILSInstrumentID, MAX(t.ExpirationDate) AS Expiry, MAX(m.DateOfIndication) AS LastMark
        FROM ilsdata i JOIN ilsterms t ON t.ILSInstrumentID = i.ILSInstrumentID JOIN dealer_marks m ON m.CUSIP = i.CUSIP_ID
        WHERE m.DateOfIndication <= :as_of GROUP BY i.ILSInstrumentID HAVING MAX(m.DateOfIndication) > MAX(t.ExpirationDate)""",
}


def sql_checks_report(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, out_root: str | None = None, checks: Mapping[str, str] = CHECKS
) -> DataFrame:
    """Run checks kept as SQL texts and write each result as a section of one dated report.

    The texts see the tables under their names and the run date as ``:as_of``. They run in a
    session of their own, so their table names meet no views of the caller. Returns the rows
    found per section.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in TABLES:
        if any(re.search(rf"\b{name}\b", text, re.I) for text in checks.values()):
            load(own, tables_dir, name).createOrReplaceTempView(name)
    sections = {name: read_query(own, text, args={"as_of": as_of}) for name, text in checks.items()}
    written = write_report(sections, dated_path(output_root(spark, out_root), "sql_checks", as_of))
    return counts_frame(spark, written).select("section", "row_count")


SQL_CHECKS_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS row_count FROM ({text})".replace(":as_of", "DATE '2024-06-28'") for name, text in CHECKS.items()
)
