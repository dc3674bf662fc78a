"""Distinct bonds over any period, from small daily summaries instead of the feeds.

A summary is a mergeable sketch of the identifiers quoted on one date: a few kilobytes, whatever
the feed's size. Counts per date cannot be added up, since bonds are quoted on many dates;
sketches can be merged.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import output_root
from tidemark.functions.text import bond_key
from tidemark.operators.snapshots import DATE
from tidemark.sources.tables import load
from tidemark.sources.versions import newest_partitions, write_version

FEEDS = ("dealer_marks", "vendor_spreads", "dealer_prices", "dealer_bids")
#: Logarithm of a sketch's size; its standard error is 0.8%.
SKETCH_SIZE = 14
HALF_YEARS = (("2023-07-01", "2023-12-31"), ("2024-01-01", "2024-06-28"), ("2024-03-21", "2024-06-28"), ("2023-06-28", "2024-06-28"))


def _summaries(spark: SparkSession, path: str, dates: set[str] | None = None) -> DataFrame:
    folders = [folder for date, folder in newest_partitions(spark, path, DATE).items() if dates is None or date in dates]
    if not folders:
        return spark.createDataFrame([], f"{DATE} date, bonds binary")
    return spark.read.schema(f"bonds binary, {DATE} date").option("basePath", path).parquet(*folders).select(DATE, "bonds")


def summarise_delivery(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Merge a delivery of one feed into its daily summaries; only the delivery's dates are written."""
    named = delivery.where(F.col("CUSIP").isNotNull() & F.col(DATE).isNotNull())
    new = named.groupBy(DATE).agg(F.hll_sketch_agg(bond_key("CUSIP"), SKETCH_SIZE).alias("bonds")).persist()  # one row per date
    try:
        dates = {str(r[0]) for r in new.select(DATE).collect()}
        merged = new.union(_summaries(spark, path, dates)).groupBy(DATE).agg(F.hll_union_agg("bonds").alias("bonds"))
        write_version(merged.coalesce(1), path, partition_by=DATE)
    finally:
        new.unpersist()


def estimate_distinct_bonds(spark: SparkSession, paths: dict[str, str], periods: Sequence[tuple[str, str]]) -> DataFrame:
    """``feed, first_date, last_date, bonds_estimate`` for every feed and period, from the summaries
    stored at ``paths`` (feed name to folder). Periods include both their dates."""
    dates = [(_dt.date.fromisoformat(a), _dt.date.fromisoformat(b)) for a, b in periods]
    asked = spark.createDataFrame([(feed, a, b) for feed in paths for a, b in dates], "feed string, first_date date, last_date date")
    spans = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in dates])
    found = None
    for feed, path in paths.items():
        covers = F.filter(spans, lambda s: (F.col(DATE) >= s["first_date"]) & (F.col(DATE) <= s["last_date"]))
        rows = _summaries(spark, path).select(F.lit(feed).alias("feed"), "bonds", F.explode(covers).alias("s")).select("feed", "s.*", "bonds")
        found = rows if found is None else found.union(rows)
    keys = ["feed", "first_date", "last_date"]
    counted = found.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("bonds")).cast("double").alias("n"))
    return asked.distinct().join(counted, keys, "left").select(*keys, F.coalesce("n", F.lit(0.0)).alias("bonds_estimate"))


def distinct_bonds_over_period(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, periods: Sequence[tuple[str, str]] = HALF_YEARS
) -> DataFrame:
    """Summarise the four feeds by date, then answer the periods from the summaries alone."""
    base = os.path.join(output_root(spark, out_root), "daily_bonds", f"build-{uuid.uuid4().hex}")
    paths = {feed: f"{base}/{feed}" for feed in FEEDS}
    for feed, path in paths.items():
        summarise_delivery(spark, load(spark, tables_dir, feed), path)
    return estimate_distinct_bonds(spark, paths, periods)
