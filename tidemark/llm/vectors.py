"""Which rows of a vector table can be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector has only finite components, and the length of these vectors.

    If lengths differ, only the rows of the most frequent length stay (the shorter on ties).
    Null and empty vectors never stay. The length is 0 if no row does.
    """
    whole = vectors.where(F.size(column) > 0).where(
        F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )
    usual = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    return whole.where(F.size(column) == length), length
