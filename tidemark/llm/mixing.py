"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate that brings its share of the mix to its target weight. A
document's number of copies is a Poisson draw with that mean: the distribution is inverted at a
number that only the seed and the document decide, so a rerun, a retried task or another
partitioning gives the same copies. The copies are then dealt over the partitions and ordered
inside them by hashes, which shuffles the corpus globally in a single exchange.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, read

UNIT = float(1 << 53)


def poisson_thresholds(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to what a 53-bit number can reach."""
    if rate <= 0:
        return [1.0]
    out, k, total = [], 0, 0.0
    while k <= rate or 1.0 - total > 1 / UNIT and k < 2 * rate + 200:
        total = min(1.0, total + math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)))
        out.append(total)
        k += 1
    return out


def uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that the seed and the parts decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(UNIT)


def repetition_rates(
    sizes: Mapping[str | None, float], weights: Mapping[str | None, float] | None, temperature: float, size: float | None
) -> dict[str | None, float]:
    """Mean copies per source: target share of the mix over the source's share of the input.

    Without ``weights`` the targets are the sources' sizes to the power ``temperature``, which
    lifts small sources. ``size`` is the size of the mix; default: that of the input.
    """
    target = {s: (n**temperature if weights is None else weights.get(s, 0.0)) if n > 0 else 0.0 for s, n in sizes.items()}
    total = sum(target.values())
    size = sum(sizes.values()) if size is None else size
    return {s: size * target[s] / total / n if n > 0 and total > 0 else 0.0 for s, n in sizes.items()}


def mix(
    documents: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.7,
    size: float | None = None, seed: int = 17, source_column: str = "source", id_column: str = "doc_id",
    copy_column: str | None = "copy",
) -> DataFrame:
    """Replicate and shuffle ``documents``; returns their columns and the copy's number from 0.

    Sizes are characters, at least one a document. A null source is a source of its own; sources
    missing from ``weights`` have weight 0 and leave the mix. Rows equal in id and text draw the same
    number of copies. Sources are few: their sizes and rates pass through the driver. An empty
    table gives an empty result. ``copy_column`` None leaves the number out; a name that the
    documents use already becomes ``__copy``.
    """
    source, doc = F.col(f"`{source_column}`"), F.col(f"`{id_column}`")
    length = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("double")
    sizes = {r[0]: r[1] for r in documents.groupBy(source).agg(F.sum(length)).collect()}
    rates = repetition_rates(sizes, weights, temperature, size)
    spark = documents.sparkSession
    copies, key = free_name(documents, "copies"), free_name(documents, "source_key")
    table = F.broadcast(  # one row per source
        spark.createDataFrame([(s, poisson_thresholds(r)) for s, r in rates.items()], f"{key} string, {copies} array<double>")
    )
    drawn = documents.join(table, source.cast("string").eqNullSafe(F.col(key)), "left")
    draw = uniform(seed, doc, F.xxhash64("text"))
    number = F.size(F.filter(copies, lambda c: c <= draw))
    taken = copy_column is None or copy_column.lower() in {c.lower() for c in documents.columns}
    copy = free_name(documents, "copy") if taken else copy_column
    spread = drawn.withColumn(copies, number).where(F.col(copies) > 0).select(
        *(F.col(f"`{c}`") for c in documents.columns), F.explode(F.sequence(F.lit(0), F.col(copies) - 1)).alias(copy)
    )
    shuffled = spread.repartition(F.xxhash64(F.lit(seed + 1), doc, F.col(copy))).sortWithinPartitions(
        F.xxhash64(F.lit(seed + 2), doc, F.col(copy))
    )
    return shuffled if copy_column else shuffled.drop(copy)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its sources brought to size**0.7 of their size, shuffled; same total length."""
    return mix(read(spark, tables_dir, "documents"))
