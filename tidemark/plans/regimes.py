"""When a bond's price level changed for good, as against passing swings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import bond_key
from tidemark.operators.history import latest_value_by_date
from tidemark.operators.snapshots import DATE
from tidemark.sources.tables import load


def best_cuts(values: np.ndarray, least: int = 4, penalty: float = 36.0) -> tuple[int, ...]:
    """Where to cut a series into levels so that squared distances from the levels' averages plus
    ``penalty`` per level are least. Levels have ``least`` values or more, unless there is one.

    Of equally good cuts the one with fewer levels counts, then the one that cuts earlier. Exact:
    the best cuts of every beginning of the series follow from those of shorter ones.
    """
    n = len(values)
    x = values - values.mean() if n else values
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(min(n, least), n + 1):
        start = np.arange(0, max(end - least, 0) + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty
        cost[end] = total.min()
        # Rounding must not decide between equally good cuts.
        equal = np.flatnonzero(total <= cost[end] + 1e-9 * (1 + cost[end]))
        options = [cuts[i] + ((int(i),) if i else ()) for i in equal]
        cuts[end] = min(options, key=lambda c: (len(c), c))
    return cuts[n]


def level_changes(prices: DataFrame, least: int = 4, penalty: float = 36.0) -> DataFrame:
    """``cusip, change_date, level_before, level_after`` from one price per bond and date.

    A bond's series is as long as the feed has snapshot dates, so it fits a task many times over.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for cusip, series in zip(batch.column("cusip").to_pylist(), batch.column("series")):
                days, values = series.values.field("day"), series.values.field("price").to_numpy()
                cuts = best_cuts(values, least, penalty)
                levels = [float(part.mean()) for part in np.split(values, cuts)]
                out += [(cusip, days[c].as_py(), before, after) for c, before, after in zip(cuts, levels, levels[1:])]
            columns = zip(*out) if out else ([], [], [], [])
            kinds = (pa.string(), pa.date32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["cusip", "change_date", "level_before", "level_after"])

    point = F.struct(F.col(DATE).alias("day"), F.col("MidPrice").cast("double").alias("price"))
    series = prices.groupBy("cusip").agg(F.sort_array(F.collect_list(point)).alias("series"))
    return series.mapInArrow(run, "cusip string, change_date date, level_before double, level_after double")


def price_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a bond's price moved to another level, by at least about 3 points for 4 dates."""
    return level_changes(latest_value_by_date(load(spark, tables_dir, "dealer_marks"), bond_key("CUSIP"), "MidPrice"))
