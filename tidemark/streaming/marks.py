"""Continuous jobs over arriving broker-mark files (Structured Streaming).

Each job reads a folder of delivery files as a stream (``pathGlobFilter`` selects the feed's
files), keeps its progress and state in a checkpoint folder, and writes to a table. Restarting a
job with the same checkpoint resumes after the last committed micro-batch: no file is read twice
and every sink write is idempotent per batch, so nothing is lost or applied twice.

All run with ``availableNow`` by default: process what has arrived, then stop, which is how
a scheduled job keeps a table current; pass another trigger for an always-on query.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, output_root, shared_dir, stable_name
from tidemark.functions.dates import MICROS_PER_DAY, lit_date
from tidemark.functions.text import bond_key, book_key
from tidemark.operators.history import change_events, latest_value_by_date
from tidemark.operators.snapshots import DATE
from tidemark.plans.book import ACTIVE_BOOK_CTE, load_active_book
from tidemark.schemas import DEALER_MARKS
from tidemark.sources.tables import is_folder, stamp, table_path
from tidemark.sources.versions import complete_versions, remove_version, write_version

LATEST_COLUMNS = ["cusip", DATE, "NotionalOutstanding", "MidPrice", "Coupon", "LoadedAt"]


def mark_stream(spark: SparkSession, source_dir: str, pattern: str = "dealer_marks*.parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DEALER_MARKS).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(writer, trigger: dict | None):
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def _replace_table(table_path: str, build: Callable[[DataFrame], DataFrame]):
    """foreachBatch sink: ``build`` of the whole running aggregate becomes the table's next version.

    Running a batch again writes the same rows again. Of the versions written by this run only
    the newest two stay, the second for readers that have just opened it.
    """
    written: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        written.append(write_version(build(batch), table_path))
        while len(written) > 2:
            remove_version(batch.sparkSession, written.pop(0))

    return apply


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of a table kept by one of the jobs below."""
    return spark.read.parquet(complete_versions(spark, table_path)[-1])


def run_latest_marks(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
    pattern: str = "dealer_marks*.parquet", max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Keep ``table_path`` holding each bond's latest mark: newest date, then latest load, then
    the greatest row. A late row for an older date never displaces a newer one."""
    marks = mark_stream(spark, source_dir, pattern, max_files).where(F.col("CUSIP").isNotNull())
    rest = [c for c in DEALER_MARKS.fieldNames() if c not in (DATE, "LoadedAt")]
    best = F.max(F.struct(F.col(DATE), F.col("LoadedAt"), *[F.col(c) for c in rest])).alias("_b")
    latest = marks.groupBy(bond_key("CUSIP").alias("cusip")).agg(best).select(
        "cusip", *[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS[1:]]
    )
    sink = _replace_table(table_path, lambda rows: rows)
    _start(latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink), trigger).awaitTermination()


def price_alerts(prices: DataFrame, threshold: str = "0.03") -> DataFrame:
    """Rows of ``cusip, DateOfIndication, MidPrice`` that moved by more than ``threshold`` times
    the bond's price on its previous priced date."""
    before = F.col("_prev")
    moved = F.abs(F.col("MidPrice") - before) > F.lit(threshold).cast("decimal(9,4)") * F.abs(before)
    return change_events(prices, "MidPrice").where(moved).select(
        "cusip", DATE, "previous_date", before.alias("previous_price"), F.col("MidPrice").alias("price")
    )


def run_price_alerts(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
    pattern: str = "dealer_marks*.parquet", max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Keep ``table_path`` holding the price alerts that follow from all marks received so far.

    The state is one price per bond and date. Every batch derives the alerts from it anew, so a
    late or restated mark adds, corrects or withdraws alerts, also those of the date after it.
    """
    prices = latest_value_by_date(mark_stream(spark, source_dir, pattern, max_files), bond_key("CUSIP"), "MidPrice")
    sink = _replace_table(table_path, price_alerts)
    _start(prices.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink), trigger).awaitTermination()


def run_principal_alerts(
    spark: SparkSession, source_dir: str, book: DataFrame, alerts_path: str, checkpoint: str,
    pattern: str = "dealer_marks*.parquet", max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Append an alert for every arriving mark whose notional differs from the principal of an
    active-book row for the same bond. Stream-static join; the file sink commits each batch
    once through its log, so a restart never duplicates an alert.

    The book side is computed once per run. The stream keeps no state, so adaptive execution
    plans each batch's join by measured sizes and splits a heavily quoted bond."""
    shared_dir(spark)
    marks = mark_stream(spark, source_dir, pattern, max_files).where(F.col("NotionalOutstanding").isNotNull())
    b = (
        book.where(F.col("PrincipalAmount").isNotNull())
        .select(book_key("CUSIP_ID").alias("_bk"), "ILSInstrumentID", "PrincipalAmount")
        .where(F.col("_bk").isNotNull())
        .checkpoint()
    )
    alerts = (
        marks.withColumn("_bk", book_key("CUSIP"))
        .join(b, "_bk")
        .where(F.col("NotionalOutstanding") != F.col("PrincipalAmount"))
        .select("CUSIP", DATE, "LoadedAt", "NotionalOutstanding", "ILSInstrumentID", "PrincipalAmount")
    )
    q = _start(
        alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", alerts_path),
        trigger,
    )
    q.awaitTermination()


def _write_partials(partials_path: str):
    """foreachBatch sink: this batch's counts per (date, bond), stored under its batch id; a
    replayed batch overwrites its own folder instead of adding to the totals."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        start = F.unix_date(F.col(DATE)).cast("long") * MICROS_PER_DAY
        late = F.unix_micros("LoadedAt") > start + 3 * MICROS_PER_DAY
        part = batch.groupBy(DATE, bond_key("CUSIP").alias("cusip")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows")
        )
        part.write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    return apply


def run_feed_arrivals(
    spark: SparkSession, source_dir: str, partials_path: str, checkpoint: str,
    pattern: str = "dealer_marks*.parquet", max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Record per-batch arrival counts per (date, bond); :func:`arrivals` totals them."""
    marks = mark_stream(spark, source_dir, pattern, max_files)
    q = _start(marks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_partials(partials_path)), trigger)
    q.awaitTermination()


def arrivals(spark: SparkSession, partials_path: str) -> DataFrame:
    """Per snapshot date: rows received, distinct bonds, and late rows, over all batches."""
    p = spark.read.parquet(partials_path)
    return p.groupBy(DATE).agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.countDistinct("cusip").alias("bonds"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def silent_bonds(last_dates: DataFrame, silence_days: int = 21) -> DataFrame:
    """``cusip, last_date, silent_days``: bonds whose last mark is ``silence_days`` or more before
    the newest mark of all. ``last_dates`` has one row per bond; marks without an identifier
    count, as a NULL bond, for the newest date only."""
    clock = last_dates.select(F.max("last_date")).scalar()
    silent = last_dates.where(F.col("cusip").isNotNull()).withColumn("silent_days", F.datediff(clock, "last_date"))
    return silent.where(F.col("silent_days") >= silence_days).select("cusip", "last_date", "silent_days")


def _record_silence(table_path: str, silence_days: int):
    """foreachBatch sink: every bond's last date after this batch, and the alerts that it raised or withdrew.

    Both are stored under the batch's number and compared with the batch before, so a batch that
    runs again after a stop writes the same alerts in the same place.
    """
    written: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folders = [f"{table_path}/bonds/version={i:010d}" for i in (batch_id - 1, batch_id)]
        batch.write.mode("overwrite").parquet(folders[1])
        now = spark.read.schema(batch.schema).parquet(folders[1])
        before = spark.read.schema(batch.schema).parquet(folders[0]) if batch_id else now.limit(0)
        was, is_ = (silent_bonds(d, silence_days) for d in (before, now))
        raised = is_.join(was, "cusip", "left_anti").select(F.lit("raised").alias("event"), "cusip", "last_date")
        withdrawn = was.join(is_, "cusip", "left_anti").select(F.lit("withdrawn").alias("event"), "cusip", "last_date")
        raised.union(withdrawn).write.mode("overwrite").parquet(f"{table_path}/events/batch_id={batch_id}")
        if folders[1] not in written:
            written.append(folders[1])
        while len(written) > 2:
            remove_version(spark, written.pop(0))

    return apply


def run_silent_bonds(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, as_of: _dt.date = DEFAULT_AS_OF, silence_days: int = 21,
    pattern: str = "dealer_marks*.parquet", max_files: int | None = None, trigger: dict | None = None,
) -> None:
    """Raise an alert when a bond has had no mark for ``silence_days``, and withdraw it when one arrives.

    The clock is the newest date of any mark received, so other bonds' marks raise a silent bond's
    alert. The state is one date per bond; late marks are never dropped. ``<table_path>/events``
    lists alerts as they are raised and withdrawn, by batch; :func:`current_silence` gives those in force.
    """
    marks = mark_stream(spark, source_dir, pattern, max_files).where(F.col(DATE) <= lit_date(as_of))
    last = marks.groupBy(bond_key("CUSIP").alias("cusip")).agg(F.max(DATE).alias("last_date"))
    sink = _record_silence(table_path, silence_days)
    _start(last.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink), trigger).awaitTermination()


def current_silence(spark: SparkSession, table_path: str, silence_days: int = 21) -> DataFrame:
    """The alerts in force after the newest complete batch."""
    return silent_bonds(current_table(spark, f"{table_path}/bonds"), silence_days)


def marks_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file name pattern that a stream over the marks table reads.

    A table in one file is picked by name from the folder of all tables; one in many files is a
    folder of its own.
    """
    source = table_path(tables_dir, "dealer_marks")
    return (source, "*") if is_folder(spark, source) else (tables_dir, "dealer_marks.parquet")


def _state_dir(spark: SparkSession, name: str, source_dir: str, out_root: str | None) -> str:
    """A job's folder for one state of its source: a replaced marks table is read afresh."""
    source = table_path(os.path.abspath(source_dir) if "://" not in source_dir else source_dir, "dealer_marks")
    return os.path.join(output_root(spark, out_root), "streams", f"{name}-{stable_name(source, *map(str, stamp(spark, source)))}")


def stream_latest_marks(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Latest mark per bond, kept current from the marks feed read as a stream."""
    base = _state_dir(spark, "latest_marks", tables_dir, out_root)
    folder, pattern = marks_files(spark, tables_dir)
    run_latest_marks(spark, folder, f"{base}/table", f"{base}/checkpoint", pattern)
    return current_table(spark, f"{base}/table")


def stream_price_alerts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Bonds whose mid price moved more than 3% since their previous marked date, from the marks stream."""
    base = _state_dir(spark, "price_alerts", tables_dir, out_root)
    folder, pattern = marks_files(spark, tables_dir)
    run_price_alerts(spark, folder, f"{base}/table", f"{base}/checkpoint", pattern)
    return current_table(spark, f"{base}/table")


def stream_principal_alerts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Alerts for marks whose notional disagrees with the active book, from the marks stream."""
    base = _state_dir(spark, "principal_alerts", tables_dir, out_root)
    folder, pattern = marks_files(spark, tables_dir)
    run_principal_alerts(spark, folder, load_active_book(spark, tables_dir), f"{base}/alerts", f"{base}/checkpoint", pattern)
    return spark.read.parquet(f"{base}/alerts")


def stream_feed_arrivals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows, bonds and late rows received per snapshot date, from the marks stream."""
    base = _state_dir(spark, "feed_arrivals", tables_dir, out_root)
    folder, pattern = marks_files(spark, tables_dir)
    run_feed_arrivals(spark, folder, f"{base}/partials", f"{base}/checkpoint", pattern)
    return arrivals(spark, f"{base}/partials")


def stream_silent_bonds(spark: SparkSession, tables_dir: str, out_root: str | None = None, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bonds without a mark for three weeks, from the marks stream."""
    base = _state_dir(spark, f"silent_bonds-{as_of}", tables_dir, out_root)
    folder, pattern = marks_files(spark, tables_dir)
    run_silent_bonds(spark, folder, f"{base}/table", f"{base}/checkpoint", as_of, pattern=pattern)
    return current_silence(spark, f"{base}/table")


STREAM_LATEST_MARKS_SQL = """
SELECT cusip, DateOfIndication, NotionalOutstanding, MidPrice, Coupon, LoadedAt FROM (
  SELECT upper(rtrim(CUSIP)) AS cusip, *, row_number() OVER (PARTITION BY upper(rtrim(CUSIP))
    ORDER BY DateOfIndication DESC, LoadedAt DESC, CUSIP DESC NULLS LAST, NotionalOutstanding DESC NULLS LAST,
    Bond DESC NULLS LAST, MidPrice DESC NULLS LAST, BidPrice DESC NULLS LAST, AskPrice DESC NULLS LAST,
    Coupon DESC NULLS LAST) AS rn
  FROM dealer_marks WHERE CUSIP IS NOT NULL
) WHERE rn = 1
"""

STREAM_FEED_ARRIVALS_SQL = """
SELECT DateOfIndication, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT upper(rtrim(CUSIP))) AS BIGINT) AS bonds,
       CAST(count(*) FILTER (WHERE epoch_us(LoadedAt) > (CAST(DateOfIndication - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000) AS BIGINT) AS late_rows
FROM dealer_marks GROUP BY 1
"""

STREAM_PRINCIPAL_ALERTS_SQL = f"""
WITH {ACTIVE_BOOK_CTE}
SELECT m.CUSIP, m.DateOfIndication, m.LoadedAt, m.NotionalOutstanding, b.ILSInstrumentID, b.PrincipalAmount
FROM dealer_marks m JOIN active_book b
  ON upper(rtrim(m.CUSIP)) = upper(rtrim(b.CUSIP_ID)) AND rtrim(b.CUSIP_ID) <> ''
WHERE m.NotionalOutstanding <> b.PrincipalAmount
"""

STREAM_PRICE_ALERTS_SQL = """
WITH p AS (SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication AS d, MidPrice AS price FROM dealer_marks
           WHERE CUSIP IS NOT NULL AND MidPrice IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY upper(rtrim(CUSIP)), d ORDER BY LoadedAt DESC, price DESC) = 1),
m AS (SELECT *, lag(d) OVER w AS previous_date, lag(price) OVER w AS previous_price FROM p WINDOW w AS (PARTITION BY cusip ORDER BY d))
SELECT cusip, d AS DateOfIndication, previous_date, previous_price, price FROM m
WHERE abs(price - previous_price) > 0.03 * abs(previous_price)
"""

STREAM_SILENT_BONDS_SQL = """
WITH m AS (SELECT upper(rtrim(CUSIP)) AS cusip, DateOfIndication AS d FROM dealer_marks WHERE DateOfIndication <= DATE '2024-06-28')
SELECT cusip, max(d) AS last_date, CAST((SELECT max(d) FROM m) - max(d) AS INTEGER) AS silent_days
FROM m WHERE cusip IS NOT NULL GROUP BY cusip HAVING (SELECT max(d) FROM m) - max(d) >= 21
"""
