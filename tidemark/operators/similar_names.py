"""Pairs of names that a few typing errors turn into one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3


def _shorter(names: DataFrame, most: int) -> DataFrame:
    """``name, mark``: each name with up to ``most`` characters left out, in every possible way."""
    forms = F.array(F.col("name"))
    for _ in range(most):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, lambda f: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(f)), lambda i: i < F.length(f)),
            lambda i: F.concat(F.substring(f, F.lit(1), i), F.substring(f, i + 2, F.length(f))),
        )))))
    return names.select("name", F.explode(forms).alias("mark"))


def _rarest_grams(names: DataFrame, count: int) -> DataFrame:
    """``name, mark``: the ``count`` runs of ``GRAM`` characters of each name that fewest names
    have. The second occurrence of a run in a name is a run of its own, and so on."""
    starts = F.sequence(F.lit(1), F.length("name") - (GRAM - 1))
    grams = names.where(F.length("name") >= GRAM).select("name", F.explode(F.transform(starts, lambda i: F.substring(F.col("name"), i, F.lit(GRAM)))).alias("gram"))
    counted = grams.groupBy("name", "gram").count()
    marks = counted.select("name", F.explode(F.transform(F.sequence(F.lit(1), F.col("count").cast("int")), lambda i: F.concat("gram", i.cast("string")))).alias("mark"))
    found = marks.join(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("names")), "mark")
    rank = F.row_number().over(Window.partitionBy("name").orderBy("names", "mark"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= count).select("name", "mark")


def similar_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """``name_a, name_b, edits``: all pairs of different names within ``edits`` insertions,
    deletions or replacements of single characters; ``name_a`` is the smaller.

    One edit changes at most ``GRAM`` of a name's runs of characters. Two names within reach thus
    share one of their ``edits * GRAM + 1`` rarest runs, if one of them is long enough. So names
    only meet over rare runs, however many have a word in common. Short names meet over what is
    left when characters are taken out. Every candidate pair is measured.
    """
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    changed = edits * GRAM
    short = F.length("name") < changed + GRAM  # two such names may share no run at all
    kinds = [_rarest_grams(distinct, changed + 1), _shorter(distinct.where(short), edits)]
    pairs = None
    for marks in kinds:
        sized = marks.withColumn("size", F.length("name"))
        a, b = (sized.select("mark", F.col("name").alias(f"name_{s}"), F.col("size").alias(f"size_{s}")) for s in "ab")
        close = a.join(b, "mark").where((F.col("name_a") < F.col("name_b")) & (F.abs(F.col("size_a") - F.col("size_b")) <= edits))
        near = close.withColumn("edits", F.levenshtein("name_a", "name_b", edits)).where(F.col("edits") >= 0).select("name_a", "name_b", "edits")
        pairs = near if pairs is None else pairs.union(near)
    return pairs.distinct()
