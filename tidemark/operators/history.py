"""Per-bond history over snapshot dates: daily values, change events, gaps, runs.

Every operator first reduces a feed to one row per (bond, date) with a partial aggregate, so the
windows that follow are partitioned by bond over at most one row per snapshot date: a bond
quoted thousands of times a week still has only one row per week in its window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.snapshots import DATE


def average_by_date(df: DataFrame, key: Column, value: str, date_col: str = DATE) -> DataFrame:
    """``(cusip, date, value)``: the average of a bond's non-NULL values per date, repeats
    counted, as a double. The exact decimal sum is divided once, at the end."""
    return (
        df.where(key.isNotNull() & F.col(value).isNotNull())
        .groupBy(key.alias("cusip"), F.col(date_col))
        .agg((F.sum(value).cast("double") / F.count(F.lit(1))).alias(value))
    )


def latest_value_by_date(
    df: DataFrame,
    key: Column,
    value: str,
    loaded_col: str = "LoadedAt",
    date_col: str = DATE,
    smallest_on_tie: bool = False,
) -> DataFrame:
    """``(cusip, date, value)``: per bond and date, the non-NULL value of the row loaded last;
    ties go to the greatest value (or the smallest with ``smallest_on_tie``)."""
    v = F.col(value)
    pick = F.max(F.struct(F.col(loaded_col).alias("t"), (-v if smallest_on_tie else v).alias("v")))
    out = (
        df.where(key.isNotNull() & v.isNotNull())
        .groupBy(key.alias("cusip"), F.col(date_col))
        .agg(pick.alias("_p"))
    )
    chosen = -F.col("_p.v") if smallest_on_tie else F.col("_p.v")
    return out.select("cusip", date_col, chosen.alias(value))


def change_events(daily: DataFrame, value: str, date_col: str = DATE) -> DataFrame:
    """Rows of a one-row-per-(cusip, date) series whose value differs from the bond's value on
    its previous date: ``cusip, date, previous_date, previous_<value>, <value>``."""
    w = Window.partitionBy("cusip").orderBy(date_col)
    return (
        daily.select(
            "cusip",
            date_col,
            F.lag(date_col).over(w).alias("previous_date"),
            F.lag(value).over(w).alias("_prev"),
            F.col(value),
        )
        .where(F.col("previous_date").isNotNull() & (F.col("_prev") != F.col(value)))
    )


def feed_calendar(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """Distinct snapshot dates numbered 1..n in order (``date_idx``).

    The calendar has one row per snapshot date, so numbering it in one ordered window is cheap
    at any data size.
    """
    dates = df.select(date_col).distinct()
    return dates.withColumn("date_idx", F.row_number().over(Window.orderBy(date_col)))


def quoted_dates(df: DataFrame, key: Column, date_col: str = DATE) -> DataFrame:
    """Distinct ``(cusip, date)`` pairs with at least one row, NULL identifiers left out."""
    return df.where(key.isNotNull()).select(key.alias("cusip"), F.col(date_col)).distinct()


def indexed(pairs: DataFrame, calendar: DataFrame, date_col: str = DATE) -> DataFrame:
    """Attach each date's position in the calendar (a broadcast of a calendar-sized table)."""
    return pairs.join(F.broadcast(calendar), date_col)


def gaps(pairs: DataFrame, calendar: DataFrame, date_col: str = DATE) -> DataFrame:
    """``cusip, missing_date``: calendar dates strictly inside a bond's quoted span with no row.

    Consecutive quoted dates are compared by calendar position; each jump of more than one
    position expands into the positions it skips, which are mapped back to dates.
    """
    w = Window.partitionBy("cusip").orderBy("date_idx")
    jumps = (
        indexed(pairs, calendar, date_col)
        .select("cusip", "date_idx", F.lag("date_idx").over(w).alias("_prev_idx"))
        .where(F.col("date_idx") - F.col("_prev_idx") > 1)
    )
    missing = jumps.select(
        "cusip", F.explode(F.sequence(F.col("_prev_idx") + 1, F.col("date_idx") - 1)).alias("date_idx")
    )
    return missing.join(F.broadcast(calendar), "date_idx").select("cusip", F.col(date_col).alias("missing_date"))


def longest_runs(pairs: DataFrame, calendar: DataFrame, date_col: str = DATE) -> DataFrame:
    """``cusip, longest_run, run_start, run_end``: each bond's longest stretch of consecutive
    calendar dates with a row, the earliest on ties (gaps-and-islands on calendar positions)."""
    w = Window.partitionBy("cusip").orderBy("date_idx")
    islands = indexed(pairs, calendar, date_col).withColumn(
        "_island", F.col("date_idx") - F.row_number().over(w)
    )
    runs = islands.groupBy("cusip", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min(date_col).alias("_start"), F.max(date_col).alias("_end"),
        F.min("date_idx").alias("_start_idx"),
    )
    best = runs.groupBy("cusip").agg(
        F.max(F.struct(F.col("_len"), (-F.col("_start_idx")).alias("_neg"), F.col("_start"), F.col("_end"))).alias("_b")
    )
    return best.select(
        "cusip",
        F.col("_b._len").cast("int").alias("longest_run"),
        F.col("_b._start").alias("run_start"),
        F.col("_b._end").alias("run_end"),
    )
