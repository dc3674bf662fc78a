"""Snapshots of dated feeds: newest date, newest row per key, recency rank, snapshot diff.

"Latest" has two meanings in the reports. A feed's *snapshot* is every row on the feed's newest
date, table-wide (:func:`latest_snapshot`); a bond last quoted earlier is absent from it. A
bond's *latest row* is its own newest row, whatever the feed's newest date
(:func:`latest_per_key`).

Latest-per-key is an aggregation, not a window: ``max`` over a struct whose leading fields are
the ordering columns picks one whole row per key, and its partial (map-side) step collapses a
key to one row per input partition before the shuffle. A bond holding a third of a feed costs
no more than any other bond.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import lit_date

DATE = "DateOfIndication"


def latest_date(feed: DataFrame, date_col: str = DATE, as_of: _dt.date | None = None) -> Column:
    """The feed's largest date on or before ``as_of``, as a scalar subquery (NULL if none)."""
    dated = feed if as_of is None else feed.where(F.col(date_col) <= lit_date(as_of))
    return dated.select(F.max(date_col)).scalar()


def latest_snapshot(feed: DataFrame, date_col: str = DATE, as_of: _dt.date | None = None) -> DataFrame:
    """All rows dated on the feed's newest date (on or before ``as_of``); ties all kept."""
    return feed.where(F.col(date_col) == latest_date(feed, date_col, as_of))


def _key_cols(keys: Sequence[Column | str]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def orderable(kind: T.DataType) -> bool:
    """Whether values of a type can be sorted and hashed; maps cannot."""
    if isinstance(kind, T.StructType):
        return all(orderable(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return orderable(kind.elementType)
    return not isinstance(kind, (T.MapType, T.VariantType))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    key_names: Sequence[str] | None = None,
    descending: Sequence[str] = (),
) -> DataFrame:
    """One whole row per key: the greatest by ``order``, remaining ties broken by the other
    columns in table order, NULL lowest. All NULL keys form one group.

    Columns named in ``descending`` rank smallest-first (e.g. "ties to the smallest notional").
    Returns the key columns (named ``key_names``, default ``_k0, _k1, ...``) then every input
    column of the chosen row.
    """
    names = list(key_names) if key_names else [f"_k{i}" for i in range(len(keys))]
    order = list(order)
    rest = [c for c in df.columns if c not in order and orderable(df.schema[c].dataType)]
    carried = [c for c in df.columns if c not in order and c not in rest]
    packed = []
    for c in order + rest:
        v = F.col(f"`{c}`")
        packed.append((-v if c in descending else v).alias(c))
    best = F.max(F.struct(*packed)).alias("_best")
    chosen = [best]
    if carried:  # maps have no order: they follow the row that the other columns choose
        chosen.append(F.max_by(F.struct(*(F.col(f"`{c}`") for c in carried)), F.struct(*packed)).alias("_carried"))
    grouped = df.groupBy(*[k.alias(n) for k, n in zip(_key_cols(keys), names)]).agg(*chosen)
    out = []
    for c in df.columns:
        v = F.col(f"{'_carried' if c in carried else '_best'}.`{c}`")
        out.append((-v if c in descending else v).alias(c))
    return grouped.select(*names, *out)


def rank_by_recency(
    df: DataFrame,
    key: Column,
    date_col: str = DATE,
    tie_desc: Sequence[str] = (),
    rank_name: str = "RankID",
    split_col: str | None = None,
    split_width: int = 1_000_000,
) -> DataFrame:
    """Number each key's rows from newest (1) to oldest, as ``rank_name`` (BIGINT).

    A window partitioned by the key alone would put a hot key into one task. Instead rows are
    counted per (key, date[, range of ``split_col``]) with a partial aggregate, running offsets
    are computed over those counts (one small row per group), and the final numbering runs in
    windows partitioned by the groups. ``split_col`` must be the first ``tie_desc`` column (a
    number); each group then holds at most ``split_width`` of its values, so even a bond quoted
    millions of times on one date is numbered in bounded pieces. ``key`` must never be NULL
    (see ``group_key``).
    """
    keyed = df.withColumn("_rk", key)
    groups = ["_rk", date_col]
    order = [F.col(date_col).desc()]
    if split_col is not None:
        if not tie_desc or tie_desc[0] != split_col:
            raise ValueError("split_col must lead the tie-break columns")
        keyed = keyed.withColumn("_split", F.floor(F.col(split_col) / F.lit(split_width)))
        groups.append("_split")
        order.append(F.col("_split").desc())
    counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy("_rk").orderBy(*order)
    offsets = counts.select(
        *groups,
        F.coalesce(
            F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy(*groups).orderBy(*[F.col(c).desc() for c in tie_desc])
    return (
        keyed.join(offsets, groups)
        .withColumn(rank_name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop(*groups[:1], *groups[2:], "_offset")
    )


def prior_dates(dates: DataFrame, date_col: str, lookback_days: int, run_col: str = "as_of_date") -> DataFrame:
    """For each run date D in ``dates``, the newest date on or before ``D - lookback_days``.

    An as-of lookup on a one-column date dimension: dates and probes are merged in one sorted
    sequence and each probe takes the last real date before it. Returns ``run_col`` and
    ``prev_date`` (NULL when nothing is old enough). The dimension is a calendar, bounded by the
    number of snapshot dates, so its single ordered window stays small at any data size.
    """
    real = dates.select(F.col(date_col).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("date").alias(run_col))
    probes = dates.select(
        F.date_sub(F.col(date_col), lookback_days).alias("_t"), F.lit(2).alias("_kind"), F.col(date_col).alias(run_col)
    )
    w = Window.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = real.unionByName(probes).withColumn(
        "prev_date", F.last(F.when(F.col("_kind") == 1, F.col("_t")), ignorenulls=True).over(w)
    )
    return merged.where(F.col("_kind") == 2).select(run_col, "prev_date")


def change_status(
    in_curr: Column, in_prev: Column, cp: Column, pp: Column, cc: Column, pc: Column, threshold: str = "0.03"
) -> Column:
    """The weekly change label of one key; NULL when nothing changed. The first true rule wins.

    Only current: ``New``. Only previous: ``Expired``. Coupons differ (NULL against a value
    counts as different): ``Coupon Changed``. Both prices present and
    ``|curr - prev| > threshold * |prev|``: ``Price Changed``. The test multiplies instead of
    dividing, so a zero price needs no special case, and stays in exact decimals.
    """
    thr = F.lit(threshold).cast("decimal(9,4)")
    return (
        F.when(in_prev.isNull(), F.lit("New"))
        .when(in_curr.isNull(), F.lit("Expired"))
        .when(~cc.eqNullSafe(pc), F.lit("Coupon Changed"))
        .when(cp.isNotNull() & pp.isNotNull() & (F.abs(cp - pp) > thr * F.abs(pp)), F.lit("Price Changed"))
    )


def snapshot_diff(
    curr: DataFrame,
    prev: DataFrame,
    keys: Sequence[str],
    price: str = "MidPrice",
    coupon: str = "Coupon",
    threshold: str = "0.03",
) -> DataFrame:
    """Label keys between two one-row-per-key snapshots (see :func:`change_status`).

    A full outer join of the two sides; every non-key column ``x`` comes out as ``c_x`` and
    ``p_x`` (NULL on a missing side), with ``_in_curr``/``_in_prev`` flags and ``Status``. Keys
    that did not change are dropped. :func:`tagged_diff` does the same from one tagged frame.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        vals = [c for c in df.columns if c not in keys]
        return df.select(*keys, F.lit(True).alias(f"_in_{tag}"), *[F.col(c).alias(f"{tag[0]}_{c}") for c in vals])

    joined = side(curr, "curr").join(side(prev, "prev"), list(keys), "full_outer")
    status = change_status(
        F.col("_in_curr"), F.col("_in_prev"), F.col(f"c_{price}"), F.col(f"p_{price}"),
        F.col(f"c_{coupon}"), F.col(f"p_{coupon}"), threshold,
    )
    return joined.withColumn("Status", status).where(F.col("Status").isNotNull())


def tagged_diff(
    tagged: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    side_col: str = "_side",
    price: str = "MidPrice",
    coupon: str = "Coupon",
    threshold: str = "0.03",
) -> DataFrame:
    """:func:`snapshot_diff` over one frame whose rows are tagged ``c`` (current) or ``p``
    (previous), at most one row per key and side.

    One aggregation pivots the two sides per key, so the input is computed and shuffled once
    (a row may carry both tags when both snapshots are the same date). Output columns are as in
    :func:`snapshot_diff`.
    """
    def pick(tag: str) -> Column:
        row = F.struct(F.lit(True).alias("_in"), *[F.col(f"`{v}`").alias(v) for v in values])
        return F.max(F.when(F.col(side_col) == tag, row)).alias(f"_{tag}")

    g = tagged.groupBy(*keys).agg(pick("c"), pick("p"))
    flat = g.select(
        *keys,
        F.col("_c._in").alias("_in_curr"),
        F.col("_p._in").alias("_in_prev"),
        *[F.col(f"_c.`{v}`").alias(f"c_{v}") for v in values],
        *[F.col(f"_p.`{v}`").alias(f"p_{v}") for v in values],
    )
    status = change_status(
        F.col("_in_curr"), F.col("_in_prev"), F.col(f"c_{price}"), F.col(f"p_{price}"),
        F.col(f"c_{coupon}"), F.col(f"p_{coupon}"), threshold,
    )
    return flat.withColumn("Status", status).where(F.col("Status").isNotNull())
