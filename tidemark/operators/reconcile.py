"""Reconciliation of book rows against a feed: join on the bond identifier, keep differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import book_key


def reconcile(
    book: DataFrame,
    snapshot: DataFrame,
    book_id: str,
    feed_id: str,
    book_col: str,
    feed_col: str,
    keep: list[str],
) -> DataFrame:
    """Pairs of a book row and a feed row for the same bond whose values differ exactly.

    Identifiers match ignoring case and trailing blanks; blank identifiers match nothing. NULL on
    either side is not a difference. Repeated rows on either side repeat the pair. Returns the
    ``keep`` book columns followed by ``feed_col``.
    """
    b = book.withColumn("_bk", book_key(book_id))
    f = snapshot.select(book_key(feed_id).alias("_bk"), F.col(feed_col))
    return (
        b.join(f, "_bk")
        .where(F.col(feed_col) != F.col(book_col))
        .select(*keep, feed_col)
    )


def compare_by_date(
    book: DataFrame,
    feed: DataFrame,
    book_id: str,
    feed_id: str,
    book_col: str,
    feed_col: str,
    date_col: str,
) -> DataFrame:
    """Per feed date: pairs compared (both values present) and pairs that differ.

    Both sides are first reduced to (identifier, value, count) so repeated rows and a heavily
    quoted bond travel through the shuffle as one counted row per distinct value; pair counts
    are the products of the two counts.
    """
    b = (
        book.where(F.col(book_col).isNotNull())
        .select(book_key(book_id).alias("_bk"), F.col(book_col).alias("_bv"))
        .where(F.col("_bk").isNotNull())
        .groupBy("_bk", "_bv")
        .agg(F.count(F.lit(1)).alias("_bn"))
    )
    f = (
        feed.where(F.col(feed_col).isNotNull())
        .select(book_key(feed_id).alias("_bk"), F.col(date_col), F.col(feed_col).alias("_fv"))
        .where(F.col("_bk").isNotNull())
        .groupBy("_bk", date_col, "_fv")
        .agg(F.count(F.lit(1)).alias("_fn"))
    )
    pairs = f.join(b, "_bk").withColumn("_pairs", F.col("_fn") * F.col("_bn"))
    return pairs.groupBy(date_col).agg(
        F.sum("_pairs").alias("compared_rows"),
        F.sum(F.when(F.col("_fv") != F.col("_bv"), F.col("_pairs")).otherwise(F.lit(0))).alias("mismatch_rows"),
    )
