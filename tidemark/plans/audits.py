"""Checks of the master tables: filter audit, identifier quality, repeats and broken keys."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, output_root
from tidemark.functions.text import bond_key, in_ci
from tidemark.operators.filters import where_equal
from tidemark.operators.similar_names import similar_names
from tidemark.plans.feeds import repeated_rows
from tidemark.plans.book import ACTIVE_STATUSES, LAYER, analysis_ok, book_tables, instrument_checks, layer_terms, sponsor_ok
from tidemark.sources.sinks import dated_path, write_table
from tidemark.sources.tables import load


def book_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument, which active-book conditions it passes; ``active`` when all six do.

    Sponsor and terms conditions are reduced to one flag per sponsor and per instrument before
    they are joined back, so no join fans out.
    """
    sponsors, instruments, terms, activity = book_tables(spark, tables_dir)
    s_ok = sponsors.groupBy("SponsorID").agg(F.max(F.coalesce(sponsor_ok(), F.lit(False))).alias("sponsor_ok"))
    t_ok = layer_terms(terms, activity).select("ILSInstrumentID").distinct().withColumn("terms_ok", F.lit(True))
    checks = instrument_checks()
    flags = instruments.select(
        "ILSInstrumentID", "SponsorID", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()]
    )
    out = flags.join(s_ok, "SponsorID", "left").join(t_ok, "ILSInstrumentID", "left").select(
        "ILSInstrumentID", *checks, F.coalesce("sponsor_ok", F.lit(False)).alias("sponsor_ok"),
        F.coalesce("terms_ok", F.lit(False)).alias("terms_ok"),
    )
    names = [*checks, "sponsor_ok", "terms_ok"]
    return out.withColumn("active", reduce(lambda a, b: a & b, [F.col(n) for n in names]))


def shared_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond identifiers carried by more than one instrument, whatever their status."""
    inst = load(spark, tables_dir, "ilsdata")
    k = bond_key("CUSIP_ID")
    return (
        inst.where(k.isNotNull() & (k != ""))
        .groupBy(k.alias("cusip"))
        .agg(F.countDistinct("ILSInstrumentID").alias("instruments"), F.min("ILSInstrumentID").alias("first_instrument_id"))
        .where(F.col("instruments") >= 2)
    )


def identifier_issue(c: str) -> F.Column:
    """First problem of a stored identifier, or NULL for a well-formed one."""
    v = F.col(c)
    return (
        F.when(F.trim(v) == "", F.lit("blank"))
        .when(v.startswith(" "), F.lit("leading_blank"))
        .when(v.endswith(" "), F.lit("trailing_blank"))
        .when(v.rlike("[a-z]"), F.lit("lower_case"))
        .when(~v.rlike(r"\A[A-Z0-9]{9}\z"), F.lit("bad_format"))
    )


def cusip_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments whose stored identifier is malformed, with the first issue found."""
    inst = load(spark, tables_dir, "ilsdata").where(F.col("CUSIP_ID").isNotNull())
    return inst.select("ILSInstrumentID", "CUSIP_ID", identifier_issue("CUSIP_ID").alias("issue")).where(
        F.col("issue").isNotNull()
    )


def status_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status value, its frequency, and whether the active filter accepts it."""
    inst = load(spark, tables_dir, "ilsdata")
    return inst.groupBy(F.col("Status").alias("status")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "status", "row_count", F.coalesce(in_ci("status", ACTIVE_STATUSES), F.lit(False)).alias("counts_as_active")
    )


def terms_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer-1 terms matching two or more qualifying analysis rows (each repeats in the book).

    Both sides are counted per key first; the join then pairs one row per key on each side.
    """
    terms = where_equal(load(spark, tables_dir, "ilsterms"), {"InuringSequenceNumber": LAYER})
    activity = load(spark, tables_dir, "ilsactivitymonitor")
    activity = activity.where(analysis_ok(activity))
    t = terms.groupBy("ILSInstrumentID", "AnalysisSID").agg(F.count(F.lit(1)).alias("terms_rows"))
    a = activity.groupBy(
        F.col("AcctGrpId").alias("ILSInstrumentID"), F.col("ActivityID").alias("AnalysisSID")
    ).agg(F.count(F.lit(1)).alias("analysis_rows"))
    return t.join(a.where(F.col("analysis_rows") >= 2), ["ILSInstrumentID", "AnalysisSID"])


def sponsor_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sponsor names shared by several sponsor ids once case and outer blanks are ignored."""
    s = load(spark, tables_dir, "sponsorlookup").where(F.col("Sponsor").isNotNull())
    return (
        s.groupBy(F.lower(F.trim("Sponsor")).alias("name_key"))
        .agg(
            F.countDistinct("SponsorID").alias("sponsors"),
            F.min("SponsorID").alias("first_sponsor_id"),
            F.countDistinct(F.when(F.col("IsSponsorDeleted") == 1, F.col("SponsorID"))).alias("deleted_sponsors"),
        )
        .where(F.col("sponsors") >= 2)
    )


def sponsor_name_variants(spark: SparkSession, tables_dir: str, edits: int = 2) -> DataFrame:
    """Sponsor names that one or two typing errors turn into another sponsor's name, case and outer blanks ignored."""
    name = F.lower(F.trim("Sponsor"))
    held = load(spark, tables_dir, "sponsorlookup").where(name != "").groupBy(name.alias("name")).agg(F.countDistinct("SponsorID").alias("sponsors"))
    pairs = similar_names(held, edits)
    for side in "ab":
        pairs = pairs.join(held.select(F.col("name").alias(f"name_{side}"), F.col("sponsors").alias(f"sponsors_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "sponsors_a", "sponsors_b")


def master_checks(sponsors: DataFrame, instruments: DataFrame, terms: DataFrame, activity: DataFrame) -> DataFrame:
    """The nine key and repeat checks of the master tables, one row each (zeros included)."""

    def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("v")
        )

    def count_where(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count(F.when(cond, F.lit(1))).alias("v"))

    def orphans(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
        keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
        return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti").agg(
            F.count(F.lit(1)).alias("v")
        )

    def beyond_first_copy(df: DataFrame) -> DataFrame:
        return repeated_rows(df).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("v"))

    checks = [
        ("sponsorlookup", "duplicate_key", repeated_keys(sponsors, ["SponsorID"])),
        ("ilsdata", "duplicate_key", repeated_keys(instruments, ["ILSInstrumentID"])),
        ("ilsdata", "null_sponsor", count_where(instruments, F.col("SponsorID").isNull())),
        ("ilsdata", "orphan_sponsor", orphans(instruments, "SponsorID", sponsors, "SponsorID")),
        ("ilsterms", "orphan_instrument", orphans(terms, "ILSInstrumentID", instruments, "ILSInstrumentID")),
        ("ilsterms", "repeated_row", beyond_first_copy(terms)),
        ("ilsterms", "null_sequence", count_where(terms, F.col("InuringSequenceNumber").isNull())),
        ("ilsactivitymonitor", "orphan_instrument", orphans(activity, "AcctGrpId", instruments, "ILSInstrumentID")),
        ("ilsactivitymonitor", "repeated_pair", repeated_keys(activity, ["AcctGrpId", "ActivityID"])),
    ]
    parts = [
        df.select(F.lit(t).alias("table_name"), F.lit(c).alias("check_name"), F.col("v").cast("long").alias("violations"))
        for t, c, df in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def master_table_validation(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """Run the master-table checks and write them for the run date; returns what was written."""
    result = master_checks(*book_tables(spark, tables_dir))
    path = dated_path(output_root(spark, out_root), "master_table_validation", as_of)
    write_table(result, path, "parquet")
    return spark.read.parquet(path)


BOOK_FILTER_AUDIT_SQL = """
WITH s AS (
  SELECT SponsorID, bool_or(coalesce(IsSponsorDeleted = 0 AND lower(Sponsor) NOT LIKE '%demo%' AND lower(Sponsor) NOT LIKE '%test%', false)) AS ok
  FROM sponsorlookup GROUP BY 1
), t AS (
  SELECT DISTINCT t.ILSInstrumentID FROM ilsterms t JOIN ilsactivitymonitor a
    ON a.AcctGrpId = t.ILSInstrumentID AND a.ActivityID = t.AnalysisSID
  WHERE t.InuringSequenceNumber = 1 AND a.IsDefaultAnalysis = 1 AND a.AnalysisType = 12 AND lower(rtrim(a.Vendor)) = 'air'
), f AS (
  SELECT i.ILSInstrumentID,
    coalesce(lower(rtrim(i.Status)) IN ('bound', 'on hold'), false) AS status_ok,
    coalesce(i.IsILSDeleted = 0, false) AS not_deleted,
    coalesce(lower(rtrim(i.Security_or_Reinsurance_Type)) = 'cat bond', false) AS cat_bond,
    coalesce(lower(i.ILSName) NOT LIKE '%test%', false) AS name_ok,
    coalesce(s.ok, false) AS sponsor_ok,
    t.ILSInstrumentID IS NOT NULL AS terms_ok
  FROM ilsdata i LEFT JOIN s ON s.SponsorID = i.SponsorID LEFT JOIN t ON t.ILSInstrumentID = i.ILSInstrumentID
)
SELECT *, status_ok AND not_deleted AND cat_bond AND name_ok AND sponsor_ok AND terms_ok AS active FROM f
"""

SHARED_IDENTIFIERS_SQL = """
SELECT upper(rtrim(CUSIP_ID)) AS cusip, CAST(count(DISTINCT ILSInstrumentID) AS BIGINT) AS instruments,
       min(ILSInstrumentID) AS first_instrument_id
FROM ilsdata WHERE CUSIP_ID IS NOT NULL AND rtrim(CUSIP_ID) <> ''
GROUP BY 1 HAVING count(DISTINCT ILSInstrumentID) >= 2
"""

CUSIP_FORMAT_ISSUES_SQL = """
SELECT * FROM (
  SELECT ILSInstrumentID, CUSIP_ID,
    CASE WHEN trim(CUSIP_ID) = '' THEN 'blank'
         WHEN starts_with(CUSIP_ID, ' ') THEN 'leading_blank'
         WHEN ends_with(CUSIP_ID, ' ') THEN 'trailing_blank'
         WHEN regexp_matches(CUSIP_ID, '[a-z]') THEN 'lower_case'
         WHEN NOT regexp_full_match(CUSIP_ID, '[A-Z0-9]{9}') THEN 'bad_format'
    END AS issue
  FROM ilsdata WHERE CUSIP_ID IS NOT NULL
) WHERE issue IS NOT NULL
"""

STATUS_VALUE_AUDIT_SQL = """
SELECT Status AS status, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(lower(rtrim(Status)) IN ('bound', 'on hold'), false) AS counts_as_active
FROM ilsdata GROUP BY Status
"""

TERMS_FANOUT_AUDIT_SQL = """
WITH t AS (SELECT ILSInstrumentID, AnalysisSID, CAST(count(*) AS BIGINT) AS terms_rows FROM ilsterms WHERE InuringSequenceNumber = 1 GROUP BY 1, 2),
a AS (SELECT AcctGrpId, ActivityID, CAST(count(*) AS BIGINT) AS analysis_rows FROM ilsactivitymonitor
      WHERE IsDefaultAnalysis = 1 AND AnalysisType = 12 AND lower(rtrim(Vendor)) = 'air' GROUP BY 1, 2)
SELECT t.ILSInstrumentID, t.AnalysisSID, t.terms_rows, a.analysis_rows
FROM t JOIN a ON a.AcctGrpId = t.ILSInstrumentID AND a.ActivityID = t.AnalysisSID
WHERE a.analysis_rows >= 2
"""

SPONSOR_NAME_COLLISIONS_SQL = """
SELECT lower(trim(Sponsor)) AS name_key, CAST(count(DISTINCT SponsorID) AS BIGINT) AS sponsors,
       min(SponsorID) AS first_sponsor_id,
       CAST(count(DISTINCT CASE WHEN IsSponsorDeleted = 1 THEN SponsorID END) AS BIGINT) AS deleted_sponsors
FROM sponsorlookup WHERE Sponsor IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT SponsorID) >= 2
"""

MASTER_TABLE_VALIDATION_SQL = """
SELECT 'sponsorlookup' AS table_name, 'duplicate_key' AS check_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sponsorlookup GROUP BY SponsorID HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'ilsdata', 'duplicate_key',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ilsdata GROUP BY ILSInstrumentID HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'ilsdata', 'null_sponsor', (SELECT CAST(count(*) AS BIGINT) FROM ilsdata WHERE SponsorID IS NULL)
UNION ALL SELECT 'ilsdata', 'orphan_sponsor', (SELECT CAST(count(*) AS BIGINT) FROM ilsdata i WHERE SponsorID IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM sponsorlookup s WHERE s.SponsorID = i.SponsorID))
UNION ALL SELECT 'ilsterms', 'orphan_instrument', (SELECT CAST(count(*) AS BIGINT) FROM ilsterms t WHERE ILSInstrumentID IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM ilsdata i WHERE i.ILSInstrumentID = t.ILSInstrumentID))
UNION ALL SELECT 'ilsterms', 'repeated_row',
       CAST(coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM ilsterms
       GROUP BY ILSInstrumentID, InuringSequenceNumber, AnalysisSID, InceptionDate, ExpirationDate, PrincipalAmount, PercentAnnualSpread)), 0) AS BIGINT)
UNION ALL SELECT 'ilsterms', 'null_sequence', (SELECT CAST(count(*) AS BIGINT) FROM ilsterms WHERE InuringSequenceNumber IS NULL)
UNION ALL SELECT 'ilsactivitymonitor', 'orphan_instrument', (SELECT CAST(count(*) AS BIGINT) FROM ilsactivitymonitor a WHERE AcctGrpId IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM ilsdata i WHERE i.ILSInstrumentID = a.AcctGrpId))
UNION ALL SELECT 'ilsactivitymonitor', 'repeated_pair',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ilsactivitymonitor GROUP BY AcctGrpId, ActivityID HAVING count(*) > 1)), 0) AS BIGINT)
"""
