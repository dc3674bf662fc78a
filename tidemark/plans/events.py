"""How bonds exposed to a peril moved in price against the rest, week by week."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import book_key
from tidemark.operators.history import feed_calendar, indexed, latest_value_by_date
from tidemark.operators.snapshots import DATE
from tidemark.plans.exposure import listed_perils
from tidemark.sources.tables import load


def price_moves(marks: DataFrame) -> DataFrame:
    """``cusip, DateOfIndication, move``: price over the price on the feed's previous date.

    A bond that lacks a price on either date, or was priced 0 before, has no move.
    """
    prices = indexed(latest_value_by_date(marks, book_key("CUSIP"), "MidPrice"), feed_calendar(marks))
    w = Window.partitionBy("cusip").orderBy("date_idx")
    price = F.col("MidPrice").cast("double")
    linked = prices.select(
        "cusip", DATE, "date_idx", F.lag("date_idx").over(w).alias("_prev_idx"), F.try_divide(price, F.lag(price).over(w)).alias("move")
    )
    return linked.where((F.col("_prev_idx") == F.col("date_idx") - 1) & F.col("move").isNotNull()).select("cusip", DATE, "move")


def bond_perils(instruments: DataFrame) -> DataFrame:
    """``cusip, perils``: each bond's perils over all instruments that carry its identifier."""
    return (
        instruments.select(book_key("CUSIP_ID").alias("cusip"), F.explode(listed_perils("Perils")).alias("peril"))
        .where(F.col("cusip").isNotNull())
        .groupBy("cusip").agg(F.collect_set("peril").alias("perils"))
    )


def peril_moves(moves: DataFrame, instruments: DataFrame) -> DataFrame:
    """Average move of the bonds with and without each peril, per date.

    Every move counts once for each of its bond's perils and once, under a NULL peril, for the
    date's total, so one aggregation gives both; what is left of the total is the other bonds.
    """
    counted = (
        moves.join(bond_perils(instruments), "cusip")
        .select(DATE, "move", F.explode(F.concat("perils", F.array(F.lit(None).cast("string")))).alias("peril"))
        .groupBy(DATE, "peril").agg(F.count(F.lit(1)).alias("n"), F.sum("move").alias("total"))
    )
    date = Window.partitionBy(DATE)
    whole = {c: F.max(F.when(F.col("peril").isNull(), F.col(c))).over(date) for c in ("n", "total")}
    both = counted.select("*", (whole["n"] - F.col("n")).alias("other_n"), (whole["total"] - F.col("total")).alias("other_total"))
    return both.where(F.col("peril").isNotNull()).select(
        DATE, "peril",
        F.col("n").alias("exposed_bonds"), (F.col("total") / F.col("n")).alias("exposed_move"),
        F.col("other_n").alias("other_bonds"), F.try_divide("other_total", "other_n").alias("other_move"),
    )


def peril_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tells losses from one peril (its bonds fall, the rest hold) from moves of the whole market."""
    return peril_moves(price_moves(load(spark, tables_dir, "dealer_marks")), load(spark, tables_dir, "ilsdata"))


def _solve(key: tuple, rows: pa.Table) -> pa.Table:
    """The least-squares effects of one date from its normal equations; the smallest if several fit as well."""
    first, second = (rows.column(c).to_pylist() for c in ("first", "second"))
    names = sorted(set(first))  # the market's term, an empty name, comes first
    at = {name: i for i, name in enumerate(names)}
    i, j = [at[x] for x in first], [at[x] for x in second]
    together, total = np.zeros((len(names), len(names))), np.zeros(len(names))
    together[i, j] = together[j, i] = rows.column("n").to_numpy()
    own = np.equal(i, j)
    total[np.array(i)[own]] = rows.column("total").to_numpy()[own]
    effects = np.linalg.pinv(together, rcond=1e-12, hermitian=True) @ total
    n = len(names) - 1
    return pa.table({
        DATE: pa.array([key[0].as_py()] * n, pa.date32()), "peril": pa.array(names[1:], pa.string()),
        "bonds": pa.array(np.diag(together)[1:].astype(np.int64)), "effect": pa.array(effects[1:]), "market_return": pa.array([float(effects[0])] * n, pa.float64()),
    })


def peril_effects(moves: DataFrame, instruments: DataFrame) -> DataFrame:
    """What each peril added to the bonds' returns of a date, beside the market's return.

    The fit needs only how many bonds have each pair of perils and the sum of their returns.
    These are aggregated over all bonds; what is left to solve is as wide as the list of perils.
    """
    terms = F.concat(F.array(F.lit("")), "perils")
    pairs = F.flatten(F.transform(terms, lambda a: F.transform(F.filter(terms, lambda b: b >= a), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    sums = (
        moves.join(bond_perils(instruments), "cusip")
        .select(DATE, (F.col("move") - 1).alias("return"), F.explode(pairs).alias("pair"))
        .groupBy(DATE, "pair.first", "pair.second").agg(F.count(F.lit(1)).alias("n"), F.sum("return").alias("total"))
    )
    return sums.groupBy(DATE).applyInArrow(_solve, f"{DATE} date, peril string, bonds long, effect double, market_return double")


def peril_price_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits each week's price moves into the market's and each peril's share, also for bonds with several perils."""
    return peril_effects(price_moves(load(spark, tables_dir, "dealer_marks")), load(spark, tables_dir, "ilsdata"))


PERIL_EVENT_STUDY_SQL = """
WITH days AS (SELECT d, lag(d) OVER (ORDER BY d) AS e FROM (SELECT DISTINCT DateOfIndication AS d FROM dealer_marks)),
p AS (SELECT upper(rtrim(CUSIP)) AS k, DateOfIndication AS d, MidPrice AS v FROM dealer_marks
      WHERE MidPrice IS NOT NULL AND rtrim(CUSIP) <> ''
      QUALIFY row_number() OVER (PARTITION BY k, d ORDER BY LoadedAt DESC, v DESC) = 1),
b AS (SELECT DISTINCT k, peril FROM (SELECT upper(rtrim(CUSIP_ID)) AS k, trim(unnest(string_split(Perils, ','))) AS peril
      FROM ilsdata WHERE rtrim(CUSIP_ID) <> '') WHERE peril <> ''),
m AS (SELECT x.k, x.d, CAST(x.v AS DOUBLE) / CAST(y.v AS DOUBLE) AS move
      FROM p x JOIN days ON days.d = x.d JOIN p y ON y.k = x.k AND y.d = days.e
      WHERE y.v <> 0 AND x.k IN (SELECT k FROM b)),
g AS (SELECT DISTINCT m.d, b.peril FROM m JOIN b USING (k))
SELECT g.d AS DateOfIndication, g.peril,
       count(b.k) AS exposed_bonds, avg(m.move) FILTER (WHERE b.k IS NOT NULL) AS exposed_move,
       count(*) FILTER (WHERE b.k IS NULL) AS other_bonds, avg(m.move) FILTER (WHERE b.k IS NULL) AS other_move
FROM g JOIN m ON m.d = g.d LEFT JOIN b ON b.k = m.k AND b.peril = g.peril
GROUP BY ALL
"""
