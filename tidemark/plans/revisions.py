"""Which labels of past weekly change reports late or restated marks have since proved wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import MICROS_PER_DAY
from tidemark.functions.text import bond_key
from tidemark.operators.snapshots import DATE, change_status, orderable, prior_dates
from tidemark.sources.tables import load, shuffle_tasks


def change_revisions(marks: DataFrame, lookback_days: int = 7, threshold: str = "0.03", sent_after_days: int = 3) -> DataFrame:
    """Bonds whose label differs between the report as sent and the same report on all rows.

    A report for date D is sent ``sent_after_days`` after D began and knows the rows loaded by
    then. Reports of one snapshot date part its rows by load time; of a bond's rows in each part
    only the newest matters, and of that only price and coupon go on. Per (report, bond) four
    marks are then picked: the current and the previous one, each as known then and as known now.
    """
    runs = prior_dates(marks.select(DATE).distinct(), DATE, lookback_days).where(F.col("prev_date").isNotNull())
    roles = F.broadcast(runs.select("as_of_date", F.explode(F.array(
        F.struct(F.col("as_of_date").alias("day"), F.lit(True).alias("is_current")),
        F.struct(F.col("prev_date").alias("day"), F.lit(False).alias("is_current")),
    )).alias("role")).select(
        "as_of_date", F.col("role.day").alias(DATE), "role.is_current",
        ((F.unix_date("as_of_date").cast("long") + sent_after_days) * MICROS_PER_DAY).alias("sent_at"),
    ))  # two rows per snapshot date
    times = F.broadcast(roles.groupBy(DATE).agg(F.collect_set("sent_at").alias("times")))
    missed = F.size(F.filter("times", lambda t: F.unix_micros("LoadedAt") > t))
    newest = F.struct("LoadedAt", *(c for c in marks.columns if c not in (DATE, "LoadedAt") and orderable(marks.schema[c].dataType)))
    tasks = shuffle_tasks(marks)
    rows = marks.where(F.col("CUSIP").isNotNull()).join(times, DATE).select(
        bond_key("CUSIP").alias("cusip"), DATE, missed.alias("missed"), newest.alias("mark")
    )
    parts = rows.repartition(tasks, "cusip", DATE).groupBy("cusip", DATE, "missed").agg(F.max("mark").alias("mark"))
    mark, current, sent = F.col("mark"), F.col("is_current"), F.col("is_sent")
    picked = (
        parts.select("cusip", DATE, F.struct("mark.LoadedAt", "mark.MidPrice", "mark.Coupon").alias("mark")).join(roles, DATE)
        .select("as_of_date", "cusip", "is_current", (F.unix_micros("mark.LoadedAt") <= F.col("sent_at")).alias("is_sent"), "mark")
        .repartition(tasks, "as_of_date", "cusip").groupBy("as_of_date", "cusip").agg(
            F.max(F.when(current, mark)).alias("curr"), F.max(F.when(~current, mark)).alias("prev"),
            F.max(F.when(current & sent, mark)).alias("sent_curr"), F.max(F.when(~current & sent, mark)).alias("sent_prev"),
        )
    )

    def status(curr: str, prev: str) -> Column:
        c, p = F.col(curr), F.col(prev)
        label = change_status(c, p, c["MidPrice"], p["MidPrice"], c["Coupon"], p["Coupon"], threshold)
        return F.when(c.isNotNull() | p.isNotNull(), label)

    both = picked.select(
        "as_of_date", "cusip", status("sent_curr", "sent_prev").alias("sent_status"), status("curr", "prev").alias("revised_status")
    )
    return both.where(~F.col("sent_status").eqNullSafe(F.col("revised_status")))


def weekly_change_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_revisions(load(spark, tables_dir, "dealer_marks"))


_LABELS = """
  SELECT r.d, k, CASE WHEN p.k IS NULL THEN 'New' WHEN c.k IS NULL THEN 'Expired'
         WHEN c.Coupon IS DISTINCT FROM p.Coupon THEN 'Coupon Changed'
         WHEN abs(c.MidPrice - p.MidPrice) > 0.03 * abs(p.MidPrice) THEN 'Price Changed' END AS status
  FROM (SELECT * FROM side WHERE cur {when}) c FULL JOIN (SELECT * FROM side WHERE NOT cur {when}) p USING (d, k) JOIN runs r USING (d)
"""
_SIDE = """
  SELECT r.d, m.DateOfIndication = r.d AS cur, upper(rtrim(CUSIP)) AS k, m.* FROM runs r
  JOIN dealer_marks m ON m.DateOfIndication IN (r.d, r.prev) WHERE CUSIP IS NOT NULL {when}
  QUALIFY row_number() OVER (PARTITION BY r.d, cur, upper(rtrim(CUSIP)) ORDER BY LoadedAt DESC, CUSIP DESC NULLS LAST,
    NotionalOutstanding DESC NULLS LAST, Bond DESC NULLS LAST, MidPrice DESC NULLS LAST, BidPrice DESC NULLS LAST,
    AskPrice DESC NULLS LAST, Coupon DESC NULLS LAST) = 1
"""
WEEKLY_CHANGE_REVISIONS_SQL = f"""
WITH days AS (SELECT DISTINCT DateOfIndication AS d FROM dealer_marks),
runs AS (SELECT * FROM (SELECT d, (SELECT max(e.d) FROM days e WHERE e.d <= days.d - 7) AS prev FROM days) WHERE prev IS NOT NULL),
now_known AS ({_SIDE.format(when="")}),
then_known AS ({_SIDE.format(when="AND epoch_us(LoadedAt) <= (CAST(r.d - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000")}),
revised AS ({_LABELS.format(when="").replace("side", "now_known")}),
sent AS ({_LABELS.format(when="").replace("side", "then_known")})
SELECT d AS as_of_date, k AS cusip, sent.status AS sent_status, revised.status AS revised_status
FROM (SELECT * FROM sent WHERE status IS NOT NULL) sent FULL JOIN (SELECT * FROM revised WHERE status IS NOT NULL) revised USING (d, k)
WHERE sent.status IS DISTINCT FROM revised.status
"""
