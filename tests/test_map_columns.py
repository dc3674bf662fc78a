"""Feeds may bring columns with maps, which Spark can neither sort nor hash."""

import os

from pyspark.sql import functions as F

from tidemark.plans.feeds import repeated_rows
from tidemark.plans.quotes import latest_quote_per_bond
from tidemark.plans.revisions import change_revisions


def test_maps_do_not_change_the_latest_quotes(spark, tiny, scratch_dir):
    marks = spark.read.parquet(os.path.join(tiny, "dealer_marks.parquet"))
    tagged = marks.withColumn("tags", F.create_map(F.lit("source"), F.col("Bond")))
    tagged.write.parquet(os.path.join(scratch_dir, "dealer_marks.parquet"))
    plain, got = latest_quote_per_bond(spark, tiny), latest_quote_per_bond(spark, scratch_dir)
    assert got.columns == plain.columns and got.count() == plain.count() > 0
    assert got.exceptAll(plain).count() == 0
    assert change_revisions(tagged).exceptAll(change_revisions(marks)).count() == 0


def test_rows_repeat_only_if_their_maps_are_equal(spark):
    df = spark.sql("""
        SELECT * FROM VALUES (1, map('a', 1, 'b', 2)), (1, map('b', 2, 'a', 1)), (1, map('a', 1)), (2, map('a', 1)), (3, null), (3, null) AS t(id, tags)
    """)
    assert sorted((r["id"], r.copies) for r in repeated_rows(df).collect()) == [(1, 2), (3, 2)]
