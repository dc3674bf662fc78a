"""Files for other tools: each bond's mark history as a file set of its own."""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_AS_OF, output_root, shared_dir
from tidemark.functions.dates import lit_date
from tidemark.operators.snapshots import DATE
from tidemark.plans.deliveries import HISTORY_COLUMNS, history_rows
from tidemark.sources.sinks import dated_path, mounted_folder
from tidemark.sources.tables import load


def file_set_name(cusip: Column) -> Column:
    """Folder name of a bond: its identifier, or a digest of one that is unfit for a file name."""
    return F.when(cusip.rlike(r"\A[A-Z0-9]{1,40}\z"), cusip).otherwise(F.concat(F.lit("other-"), F.sha2(cusip, 256)))


def _write_file_sets(folder: str):
    """Task that writes each bond's marks to ``file_set=<name>/marks.parquet`` under ``folder``.

    A file appears under its name only once it is whole, and a task that runs again replaces its own files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            rows, ends = pa.table(pa.RecordBatch.from_struct_array(marks.values)), marks.offsets.to_pylist()
            for name, start, end in zip(batch.column("file_set").to_pylist(), ends, ends[1:]):
                own = os.path.join(folder, f"file_set={name}")
                os.makedirs(own, exist_ok=True)
                unfinished = os.path.join(own, f".{uuid.uuid4().hex}")
                pq.write_table(rows.slice(start, end - start), unfinished, use_deprecated_int96_timestamps=True, store_schema=False)
                os.replace(unfinished, os.path.join(own, "marks.parquet"))
            yield batch.select(["file_set"])

    return run


def export_histories(history: DataFrame, path: str) -> None:
    """Write ``file_set=<name>`` folders under ``path``, replacing those of an earlier run.

    A bond has one row per snapshot date, so its rows meet in one task and make one file. The
    number of tasks is stated: small rows in many files take time, not space, and adaptive
    execution would give them all to one task.

    On a mounted file system the tasks write the files through Arrow: Spark's writer starts several
    processes there to set the permissions of each file, which takes far longer than its rows.
    """
    spark = history.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = history.withColumn("file_set", file_set_name(F.col("cusip"))).repartition(tasks, "file_set")
    folder = mounted_folder(spark, path)
    if folder is None:
        named.write.mode("overwrite").partitionBy("file_set").parquet(path)
        return
    # An overwrite without rows removes the earlier run, its success marker too.
    cleared = named.limit(0).write.mode("overwrite").partitionBy("file_set").option("partitionOverwriteMode", "static")
    cleared.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    sets = named.groupBy("file_set").agg(F.collect_list(F.struct(*history.columns)).alias("marks"))
    sets.mapInArrow(_write_file_sets(folder), "file_set string").write.format("noop").mode("overwrite").save()
    with open(os.path.join(folder, "_SUCCESS"), "w"):
        pass


def bond_history_export(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Export every bond's merged marks up to the run date; returns what each file set holds."""
    shared_dir(spark)
    marks = load(spark, tables_dir, "dealer_marks").where(F.col(DATE) <= lit_date(as_of))
    # Kept for the counts: listing one folder per bond again would take longer than the export.
    history = history_rows(marks).select(*HISTORY_COLUMNS).checkpoint()
    export_histories(history, dated_path(output_root(spark, out_root), "bond_history", as_of))
    return history.groupBy("cusip").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"), F.max("LoadedAt").alias("last_loaded")
    )


BOND_HISTORY_EXPORT_SQL = """
SELECT upper(rtrim(CUSIP)) AS cusip, count(DISTINCT DateOfIndication) AS row_count,
       min(DateOfIndication) AS first_date, max(DateOfIndication) AS last_date, max(LoadedAt) AS last_loaded
FROM dealer_marks WHERE CUSIP IS NOT NULL AND DateOfIndication <= DATE '2024-06-28' GROUP BY 1
"""
