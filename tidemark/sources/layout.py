"""Storage layout of the feeds for large deployments.

Feeds are stored partitioned by snapshot date and sorted by bond within each file. The reports'
date cuts and the feed-snapshot subquery then prune whole date folders (a snapshot reads one
folder of a year of history), and Parquet min/max statistics on the sorted identifier let bond
filters skip row groups. Readers need no change: a folder written here is read like a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import group_key
from tidemark.operators.snapshots import DATE

# Target rows per output file; a date with more rows is spread over several tasks and files.
ROWS_PER_FILE = 5_000_000


def write_feed_by_date(feed: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a feed partitioned by ``DateOfIndication``, rows sorted by bond and load time.

    Rows are range-partitioned on (date, bond, load time), so a date is split across as many
    tasks as its size needs and a bond quoted very often is split by load time instead of
    landing in a single task. ``path`` must not exist yet: the layout is written as a new table,
    never over an existing one.
    """
    n = partitions or max(1, feed.sparkSession.sparkContext.defaultParallelism)
    ordered = feed.repartitionByRange(n, F.col(DATE), group_key("CUSIP"), F.col("LoadedAt"))
    (
        ordered.sortWithinPartitions(DATE, group_key("CUSIP"), "LoadedAt")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(DATE)
        .parquet(path)
    )
