"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction, and a vector passes the ones that its inner product exceeds by its own
threshold, set so that every vector passes equally many. Two vectors at a small angle pass many
of the same filters, so links are searched only among vectors that share one, and verified by
exact cosine in double precision.

Directions come from random product codes: the rotated vector is cut into blocks, each block has
its own random code words, and a direction joins one word per block. There are
``words ** BLOCKS`` directions, but the ones a vector passes are listed from the inner products
with ``words * BLOCKS`` code words, without going through all. The number of words grows with the
table, so that a filter holds about as many vectors at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import read, stored

BLOCKS = 3
#: Code words per block. With the most of them, a filter holds more vectors as the table grows.
LEAST_WORDS, MOST_WORDS = 8, 1024
#: Rows of one label that a filter should hold on average.
FILTER_ROWS = 256
#: Rows of one filter that are compared with one another at a time.
TILE = 2048


def code_words(rows: int) -> int:
    """Words per block, a power of 2, for labels of up to ``rows`` vectors."""
    words = LEAST_WORDS
    while words < MOST_WORDS and rows * passed_filters(words) > FILTER_ROWS * words**BLOCKS:
        words *= 2
    return words


def passed_filters(words: int) -> int:
    """Filters per vector; with these, over 99.5% of pairs at cosine 0.93 in 64 dimensions share one."""
    return int(8 * words**0.5)


class ProductCode:
    """Random code words for unit vectors of ``dimension`` components."""

    def __init__(self, dimension: int, words: int = LEAST_WORDS, seed: int = 99):
        rng = np.random.default_rng(seed)
        self.size, self.count = words, passed_filters(words)
        self.rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        self.cuts = np.array_split(np.arange(dimension), BLOCKS)
        self.words = []
        for cut in self.cuts:
            w = rng.standard_normal((words, len(cut)))
            self.words.append(w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-12))
        # A direction of the i-th, j-th and k-th best words has i * j * k - 1 better ones at least.
        n = self.count
        self.ranks = np.array([
            (i, j, k) for i in range(min(words, n)) for j in range(min(words, n // (i + 1))) for k in range(min(words, n // ((i + 1) * (j + 1))))
        ])

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """The filters that each unit vector passes, in ascending order: one row of ``count`` for each."""
        turned = vectors @ self.rotation
        total, code = np.zeros((len(vectors), len(self.ranks))), np.zeros((len(vectors), len(self.ranks)), np.int64)
        for cut, words, rank in zip(self.cuts, self.words, self.ranks.T):
            scores = turned[:, cut] @ words.T
            order = np.argsort(-scores, axis=1, kind="stable")
            total += np.take_along_axis(scores, order, axis=1)[:, rank]
            code = code * self.size + order[:, rank]
        best = np.argsort(-total, axis=1, kind="stable")[:, : self.count]
        return np.sort(np.take_along_axis(code, best, axis=1), axis=1)


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows; null components become nan."""
    return lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # neither squares of huge nor of tiny components get lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _filters(vectors: DataFrame, words: int) -> DataFrame:
    """The vectors that can be compared, with the filters that each passes."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sizes = pc.list_value_length(part.column("embedding")).to_numpy()
                for size in np.unique(sizes[sizes > 0]).tolist():
                    own = part.take(pa.array(np.flatnonzero(sizes == size)))
                    x = _matrix(own.column("embedding"), size)
                    good = np.flatnonzero(np.isfinite(x).all(axis=1) & x.any(axis=1))
                    if not len(good):
                        continue
                    if size not in codes:
                        codes[size] = ProductCode(size, words)
                    code = codes[size].passed(_unit(x[good]))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, code.size + 1, code.shape[1]), pa.int32()), pa.array(code.ravel(), pa.int32()))
                    kept = own.take(pa.array(good))
                    yield pa.RecordBatch.from_arrays([*kept.columns, lists], names=[*kept.schema.names, "filters"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(assign, f"{columns}, filters array<int>")


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links that connect whatever the links (a, b) among ``n`` rows connect."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keep = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            keep.append(i)
    return keep


def _met_before(filters: np.ndarray, code: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j share a filter below ``code``, which both pass; rows of ``filters`` ascend."""
    met, open_ = np.zeros(len(i), bool), np.arange(len(i))
    p, q = np.zeros(len(i), np.intp), np.zeros(len(i), np.intp)
    while len(open_):
        a, b = filters[i[open_], p[open_]], filters[j[open_], q[open_]]
        met[open_[(a == b) & (a < code)]] = True
        p[open_] += a < b
        q[open_] += b < a
        open_ = open_[(a != b) & (np.maximum(a, b) < code)]
    return met


def _links(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links inside one pair of tiles of one filter: each vector's number, and a spanning set."""
    code, left, right = (rows.column(c)[0].as_py() for c in ("filter", "left", "right"))
    code &= (1 << 32) - 1
    ids, copies, tile = (rows.column(c).to_numpy() for c in ("id", "copies", "tile"))
    lists = rows.column("embedding").combine_chunks()
    x = _unit(_matrix(lists, len(lists[0])))
    filters = rows.column("filters").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    one, two = np.flatnonzero(tile == left), np.flatnonzero(tile == right)
    counts, edges = np.zeros(len(ids), np.int64), []
    for at in range(0, len(one), 256):
        own = one[at : at + 256]
        i, j = np.nonzero(x[own] @ x[two].T >= threshold)
        i, j = own[i], two[j]
        if left == right:
            i, j = i[i < j], j[i < j]
        # A pair counts only in the first filter that both vectors pass.
        new = ~_met_before(filters, code, i, j)
        i, j = i[new], j[new]
        if not len(i):
            continue
        counts += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        keep = _spanning(len(ids), i, j)
        edges.append((ids[i[keep]], ids[j[keep]]))
    some = np.flatnonzero(counts)
    a = np.concatenate([ids[some], *(e[0] for e in edges)])
    b = np.concatenate([ids[some], *(e[1] for e in edges)])
    n = np.concatenate([counts[some], np.zeros(len(a) - len(some), np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])


def _compare(threshold: float):
    """Run ``_links`` over the groups of a sorted partition; a group has at most two tiles of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy() for c in ("label_key", "filter", "left", "right")])
            cut = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            bounds = [0, *cut.tolist()]
            for a, b in zip(bounds, bounds[1:]):
                if b - a > 1:
                    yield _links(table.slice(a, b - a), threshold)
            rest = table.slice(bounds[-1])
        if rest is not None and rest.num_rows > 1:
            yield _links(rest, threshold)

    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` for every row of (id, embedding, label).

    Rows link when their labels are equal and not null and their cosine reaches ``threshold``.
    Null or zero vectors and those with null or non-finite components link with nothing. Equal
    vectors of one label are compared once and counted by their number, so a large group of
    copies costs no more than one vector. Rows of a filter are compared tile by tile, each pair
    of tiles in a group of its own; links leave the tasks as counts and spanning sets, never as
    all pairs. Rows that share an id count as one vector (that of the smallest label, then digest)
    and all get its result. Rows without an id link with nothing.
    """
    digest = vectors.where("id is not null and label is not null and embedding is not null").select(
        "id", "label", "embedding", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")
    )
    member = stored(digest.groupBy("id").agg(F.min(F.struct("label", "k1", "k2")).alias("k")).select("id", "k.*"), "vector-digests")
    copies = stored(member.groupBy("label", "k1", "k2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    largest = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    distinct = digest.join(copies.withColumnRenamed("first", "id"), ["id", "label", "k1", "k2"]).dropDuplicates(["id"])
    # The passed filters of a vector travel with it, to count a pair once.
    found = stored(_filters(distinct.select("id", "label", "copies", "embedding"), code_words(largest)), "filters")
    # Vectors of different lengths never meet.
    spread = found.withColumn("filter", F.explode("filters")).withColumn("filter", F.col("filter") + F.shiftleft(F.size("embedding").cast("long"), 32))
    # Only filters of more than one tile are listed, so this table is short and the vectors need no shuffle to find theirs.
    tiles = stored(
        spread.groupBy("label", "filter").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1"), "large-filters"
    )
    placed = spread.join(tiles, ["label", "filter"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    # A tile goes to every pair of tiles it is part of.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    group = ["label_key", "filter", "left", "right"]
    paired = placed.select("*", other).select(
        F.xxhash64("label").alias("label_key"), "filter", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"),
        "tile", "id", "copies", "embedding", "filters",
    )
    compared = paired.repartition(*group).sortWithinPartitions(*group, "id").mapInArrow(_compare(threshold), "a long, b long, n long")
    result = stored(compared, "vector-links")
    counts = result.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(result.where("n = 0").select("a", "b")).withColumnRenamed("id", "first")
    valid = found.select(F.col("id").alias("first"))
    classes = copies.join(valid, "first").join(counts, "first", "left").join(groups, "first", "left").select(
        "label", "k1", "k2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    known = member.join(classes, ["label", "k1", "k2"]).select("id", "n_links", "component_id")
    return vectors.select("id").join(known, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its number of links at cosine 0.93 and its component."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding", "label")
    return linked_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
