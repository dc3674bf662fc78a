"""Hard negatives: rows of another label that score almost as high as a positive.

Every anchor is compared with the whole table, but seldom with every row. Anchors are clustered
by direction. For a cluster, the rows are sorted once by the highest score that any member could
reach with them, which follows from their length, their angle to the cluster's centre and the
cluster's widest angle. All members walk down this shared list, and each stops when no later row
can enter its result. What it returns is exact.

The table is read where it lies: every task sorts and walks its own rows and returns the best of
them per anchor, and the few survivors are merged. Anchors reach the tasks in groups of a fixed
size, one reading of the table for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.vectors import usable

#: Anchors that go to the tasks at a time; with 1,024 components they take 256 MB.
GROUP = 32_768
#: Anchors of a cluster, on average.
CLUSTER = 64
#: Rows of a sorted list that are scored at a time.
STEP = 512


def _directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the rows, and the rows at length 1; a zero row stays zero."""
    length = np.linalg.norm(x, axis=1)
    return length, x / np.where(length > 0, length, 1)[:, None]


class Anchors:
    """A bounded group of anchors, clustered by direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rounds: int = 5):
        _, unit = _directions(vectors)
        centres = unit[:: max(1, min(len(unit), CLUSTER))].copy()
        for _ in range(rounds):
            own = self._nearest(unit, centres)
            total = np.zeros_like(centres)
            np.add.at(total, own, unit)
            length, moved = _directions(total)
            centres = np.where(length[:, None] > 0, moved, centres)
        own = self._nearest(unit, centres)
        order = np.argsort(own, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        used, first = np.unique(own[order], return_index=True)
        self.centres, self.bounds = centres[used], np.append(first, len(order))
        cosine = np.einsum("ij,ij->i", unit[order], centres[own[order]])
        self.spreads = np.array([np.arccos(np.clip(cosine[a:b].min(), -1, 1)) for a, b in zip(self.bounds, self.bounds[1:])])

    @staticmethod
    def _nearest(unit: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.concatenate([np.argmax(unit[i : i + 4096] @ centres.T, axis=1) for i in range(0, len(unit), 4096)])


class Best:
    """For every anchor, the first ``count`` rows of each of its score ranges (low, high), both included."""

    def __init__(self, anchors: Anchors, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.anchors, self.low, self.high, self.same_label = anchors, low, high, same_label
        self.scores = np.full((*low.shape, count), -np.inf)
        self.rows = np.full((*low.shape, count), np.iinfo(np.int64).max)

    def _needed(self, members: np.ndarray) -> np.ndarray:
        """The least score that could still enter each range; infinite for ranges that hold nothing."""
        least = np.maximum(self.low[members], self.scores[members, :, -1])
        return np.where(self.low[members] <= self.high[members], least, np.inf)

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every anchor go through more rows, best bound first."""
        a = self.anchors
        lengths, unit = _directions(vectors)
        for c, (begin, end) in enumerate(zip(a.bounds, a.bounds[1:])):
            angle = np.arccos(np.clip(unit @ a.centres[c], -1, 1)) - a.spreads[c]
            bound = lengths * np.cos(np.maximum(angle, 0))
            order = np.argsort(-bound, kind="stable")
            walking = np.arange(begin, end)
            for at in range(0, len(order), STEP):
                # What the angles may lose by rounding is added.
                reach = a.lengths[walking] * (bound[order[at]] + 1e-6 * lengths.max())
                walking = walking[reach >= self._needed(walking).min(axis=1)]
                if not len(walking):
                    break
                self._take(walking, ids, labels, vectors, order[at : at + STEP])

    def _take(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        a = self.anchors
        scores = a.vectors[members] @ vectors[rows].T
        fits = (a.labels[members][:, None] == labels[rows]) == self.same_label
        if self.same_label:
            fits &= a.ids[members][:, None] != ids[rows]
        needed = self._needed(members)
        count = self.scores.shape[2]
        for r in range(self.low.shape[1]):
            who, which = np.nonzero(fits & (scores >= needed[:, r, None]) & (scores <= self.high[members, r, None]))
            if not len(who):
                continue
            some = np.unique(who)
            owner = np.concatenate([who, np.repeat(some, count)])
            score = np.concatenate([scores[who, which], self.scores[members[some], r].ravel()])
            row = np.concatenate([ids[rows[which]], self.rows[members[some], r].ravel()])
            order = np.lexsort((row, -score, owner))
            start = np.searchsorted(owner[order], some)
            kept = order[start[:, None] + np.arange(count)]
            self.scores[members[some], r], self.rows[members[some], r] = score[kept], row[kept]

    def table(self) -> pa.RecordBatch:
        who, place, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.ids[who]), pa.array(place.astype(np.int32)), pa.array(self.rows[who, place, rank]), pa.array(self.scores[who, place, rank])],
            names=["anchor_id", "place", "row_id", "score"],
        )


def _search(rows: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """``anchor_id, place, row_id, score, rank``: the first ``count`` rows per anchor and range."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*sent.value, count, same_label)
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                best.walk(batch.column("id").to_numpy(), batch.column("label").to_numpy(), flat.reshape(batch.num_rows, -1))
        yield best.table()

    found = rows.mapInArrow(run, "anchor_id long, place int, row_id long, score double")
    w = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (distinct longs), ``embedding`` and ``label`` (whole numbers);
    ``is_anchor`` is the SQL condition that makes a row an anchor. A score is an inner product;
    it is exact for vectors of whole numbers. An anchor's positives are its best other rows of
    the same label. For each of them, the best rows of another label follow whose score lies
    within ``low_percent`` and ``high_percent`` of the positive's; higher scores come first, then
    smaller ids. A positive with a negative score has none.

    Rows with a null label, or a vector that is null or has null or non-finite components, take
    no part, nor do vectors of an unusual length. Repeated vectors are rows of their own. An
    anchor without positives, or a positive without negatives, gives no row.
    """
    rows, _ = usable(vectors.where("id is not null and label is not null").select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), F.expr(is_anchor).alias("is_anchor")
    ))
    asking = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    groups = -(-asking.count() // GROUP)
    found = []
    for group in range(groups):
        own = asking.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).orderBy("id").toArrow()  # about GROUP rows
        if not own.num_rows:
            continue
        flat = own.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        anchors = Anchors(own.column("id").to_numpy(), own.column("label").to_numpy(), flat.reshape(own.num_rows, -1))
        n = len(anchors.ids)
        best = stored(_search(rows, anchors, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), positives, True), "positives")
        known = best.toArrow()  # at most ``positives`` rows for each anchor of the group
        order = np.argsort(anchors.ids)
        who = order[np.searchsorted(anchors.ids[order], known.column("anchor_id").to_numpy())]
        score, rank = known.column("score").to_numpy(), known.column("rank").to_numpy() - 1
        low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
        low[who, rank], high[who, rank] = score * low_percent / 100, score * high_percent / 100
        near = _search(rows, anchors, low, high, negatives, False)
        found.append(stored(near.join(
            best.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")),
            ["anchor_id", "place"],
        ).select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
        )
    return reduce(DataFrame.union, found)
