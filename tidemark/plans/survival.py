"""How long bonds stay quoted after listing, by trigger type."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF
from tidemark.functions.dates import days_before, lit_date
from tidemark.functions.text import bond_key
from tidemark.operators.snapshots import DATE
from tidemark.sources.tables import load


def quoted_lives(marks: DataFrame, as_of: _dt.date, quiet_days: int = 28) -> DataFrame:
    """``cusip, weeks, ended``: whole weeks from a bond's first mark to its last.

    Bonds marked within ``quiet_days`` of the run date still run: they are followed up to that
    cut-off. Bonds listed after it, or on the feed's first date, whose true listing is unknown,
    are left out.
    """
    past = marks.where(F.col(DATE) <= lit_date(as_of))
    cutoff = lit_date(days_before(as_of, quiet_days))
    span = past.where(F.col("CUSIP").isNotNull()).groupBy(bond_key("CUSIP").alias("cusip")).agg(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    known = span.where((F.col("first") > past.select(F.min(DATE)).scalar()) & (F.col("first") <= cutoff))
    weeks = F.floor(F.datediff(F.least("last", cutoff), "first") / 7).cast("int")
    return known.select("cusip", weeks.alias("weeks"), (F.col("last") < cutoff).alias("ended"))


def still_quoted_curves(lives: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Product-limit estimate per group: the share of bonds still quoted after so many weeks.

    ``groups`` has ``cusip`` and ``group``, each pair once. Bonds are counted per group and week
    first, so the running totals go over weeks, not bonds.
    """
    counts = lives.join(groups, "cusip").groupBy(group, "weeks").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("ended"), 1)).alias("ended"))
    by_week = Window.partitionBy(group).orderBy("weeks")
    later = by_week.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = counts.select(group, "weeks", F.sum("n").over(later).alias("at_risk"), "ended").where(F.col("ended") > 0)
    return risk.withColumn("still_quoted", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_week))


def redemption_curves(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per trigger type, what share of bonds is still quoted so many weeks after listing."""
    trigger = F.coalesce("TriggerType", F.lit("unknown")).alias("trigger_type")
    types = load(spark, tables_dir, "ilsdata").select(bond_key("CUSIP_ID").alias("cusip"), trigger).distinct()
    return still_quoted_curves(quoted_lives(load(spark, tables_dir, "dealer_marks"), as_of), types, "trigger_type")


REDEMPTION_CURVES_SQL = """
WITH m AS (SELECT upper(rtrim(CUSIP)) AS k, DateOfIndication AS d FROM dealer_marks WHERE DateOfIndication <= DATE '2024-06-28'),
b AS (SELECT k, min(d) AS f, max(d) AS l FROM m WHERE k IS NOT NULL GROUP BY k
      HAVING min(d) > (SELECT min(d) FROM m) AND min(d) <= DATE '2024-05-31'),
t AS (SELECT DISTINCT upper(rtrim(CUSIP_ID)) AS k, coalesce(TriggerType, 'unknown') AS trigger_type FROM ilsdata),
w AS (SELECT trigger_type, CAST((least(l, DATE '2024-05-31') - f) // 7 AS INTEGER) AS weeks, l < DATE '2024-05-31' AS ended FROM b JOIN t USING (k)),
e AS (SELECT x.trigger_type, x.weeks, (SELECT count(*) FROM w WHERE w.trigger_type = x.trigger_type AND w.weeks >= x.weeks) AS at_risk,
             count(*) FILTER (WHERE x.ended) AS ended FROM w x GROUP BY 1, 2 HAVING count(*) FILTER (WHERE x.ended) > 0)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY trigger_type ORDER BY weeks) AS still_quoted FROM e
"""
