"""Sharding by a K-d tree over document metadata.

The tree cuts the corpus along its widest metadata dimension at a weighted quantile, again and
again, until each leaf holds the target share of the bytes. A leaf is one shard, so documents
that are alike in length, language and content digest lie together, and shards are equal in size.

Cuts come from distributed histograms: a document's place along a dimension is a number of
``DIGITS`` digits; each pass sums the weights per digit and descends into the digit that holds
the quantile. The driver sees at most 4096 sums a node and pass, whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

BITS, DIGITS = 12, 5
TOP = BITS * DIGITS
RECORD_BYTES = 8


def _place(value: Column, digest: Column, row: Column) -> Column:
    """60 bits: 20 of the dimension's value, 24 of the text's digest, 16 of the row's.

    Rows that tie in the dimension are ordered by content, so equal texts stay together unless a
    cut has to pass through them.
    """
    return (
        F.shiftleft(F.least(F.greatest(value.cast("long"), F.lit(0)), F.lit((1 << 20) - 1)), 40)
        + F.shiftleft(F.shiftright(digest, 8), 16)
        + F.pmod(F.xxhash64(row), F.lit(1 << 16))
    )


def _small(points: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """One row per tree node; a node stands for at least one shard, so there are few."""
    return F.broadcast(points.sparkSession.createDataFrame(rows, schema))


def _cuts(points: DataFrame, plan: dict[int, tuple[int, float]], tolerance: float) -> dict[int, int]:
    """For each node (dimension, share of its bytes to the left) the place below which rows go left."""
    low, before = dict.fromkeys(plan, 0), dict.fromkeys(plan, 0.0)
    target: dict[int, float] = {}
    cuts: dict[int, int] = {}
    for digit in range(1, DIGITS + 1):
        shift = TOP - BITS * digit
        open_ = [n for n in plan if n not in cuts]
        if not open_:
            break
        nodes = _small(points, [(n, plan[n][0], low[n]) for n in open_], "node int, axis int, low long")
        place = F.shiftright(F.element_at("places", F.col("axis")) - F.col("low"), shift)
        sums = (
            points.join(nodes, "node").select("node", "size", place.alias("digit"))
            .where(F.col("digit").between(0, (1 << BITS) - 1)).groupBy("node", "digit").agg(F.sum("size").alias("w"))
        )
        bins: dict[int, list[tuple[int, int]]] = {n: [] for n in open_}
        for r in sums.collect():
            bins[r["node"]].append((r["digit"], r["w"]))
        for n in open_:
            target.setdefault(n, plan[n][1] * sum(w for _, w in bins[n]))
            for d, w in sorted(bins[n]):
                if before[n] + w > target[n]:
                    low[n] += d << shift
                    if w <= tolerance or digit == DIGITS:  # small enough to stay whole, on the side that balances better
                        cuts[n] = low[n] + ((1 << shift) if target[n] - before[n] > w / 2 else 0)
                    break
                before[n] += w
            else:
                cuts[n] = low[n]
    return cuts


def kd_tree_shards(
    documents: DataFrame, dimensions: list[Column], shards: int, digest: Column, row: Column, weight: Column,
    imbalance: float = 0.002,
) -> DataFrame:
    """Assign every row a shard from 0 to ``shards`` - 1; returns the rows with ``size``, ``shard``, ``slot``.

    ``dimensions`` are numbers from 0 to 2**20, scaled so that equal distances mean equally much
    (null counts as 0); ``imbalance`` is the part of a shard's bytes by which one cut may miss
    its quantile. Slots number the rows of each shard from 0 without gaps. ``documents`` should
    be narrow: it is stored once per level of the tree. An empty table gives an empty result. Columns
    that are already named ``size``, ``shard`` or ``slot`` can be used above, but give way to the new ones.
    """
    places = F.array(*(_place(F.coalesce(c, F.lit(0)), digest, row) for c in dimensions))
    points = stored(
        documents.select(
            F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("own"), row.alias("order"),
            weight.cast("long").alias("size"), places.alias("places"), F.lit(0).alias("node"),
        ),
        "shard-points",
    )
    total = points.agg(F.sum("size")).first()[0] or 0
    tolerance = max(1.0, imbalance * total / shards)
    leaves = {0: (0, shards)}  # node: first shard, number of shards
    while any(k > 1 for _, k in leaves.values()):
        extent = points.groupBy("node").agg(
            *((F.max(F.col("places")[i]) - F.min(F.col("places")[i])).alias(f"d{i}") for i in range(len(dimensions)))
        )
        widest = {r["node"]: 1 + max(range(len(dimensions)), key=lambda i, r=r: r[f"d{i}"]) for r in extent.collect()}
        plan = {n: (widest.get(n, 1), (k // 2) / k) for n, (_, k) in leaves.items() if k > 1}
        cuts = _cuts(points, plan, tolerance)
        split = _small(points, [(n, plan[n][0], c) for n, c in cuts.items()], "node int, axis int, cut long")
        right = (F.element_at("places", F.col("axis")) >= F.col("cut")).cast("int")
        node = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + 1 + right)
        points = stored(points.join(split, "node", "left").select("own", "order", "size", "places", node.alias("node")), "shard-points")
        for n in cuts:
            first, k = leaves.pop(n)
            leaves[2 * n + 1], leaves[2 * n + 2] = (first, k // 2), (first + k // 2, k - k // 2)
    shard = _small(points, [(n, first) for n, (first, _) in leaves.items()], "node int, shard int")
    placed = with_slots(points.join(shard, "node").select("own", "order", "size", "shard"), "shard", F.col("order"))
    new = ("size", "shard", "slot")
    return placed.select(*(F.col("own").getField(c).alias(c) for c in documents.columns if c.lower() not in new), *new)


def with_slots(rows: DataFrame, shard: str, order: Column, per_bucket: int = 50_000) -> DataFrame:
    """Number the rows of every shard from 0 without gaps as ``slot``.

    Rows are dealt into hash buckets inside each shard, so no task holds a whole shard; bucket
    counts give each bucket its first number.
    """
    n = rows.count()
    shards = max(1, rows.select(shard).distinct().count())
    buckets = max(16, -(-n // (per_bucket * shards)))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy(shard, "bucket").agg(F.count("*").alias("n"))
    before = W.partitionBy(shard).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    first = counts.select(shard, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(W.partitionBy(shard, "bucket").orderBy(order))
    # One row per shard and bucket of ``per_bucket`` rows: small next to the rows themselves.
    return (
        dealt.withColumn("inside", inside)
        .join(first, [shard, "bucket"])
        .select(*rows.columns, (F.col("first") + F.col("inside") - 1).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes (UTF-8 text plus 8 for the record).

    Dimensions: length on a logarithmic scale, language, and the text's digest.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables_dir, "documents").select(
        "doc_id",
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.octet_length(text).cast("long").alias("text_bytes"),
        F.coalesce(F.crc32(F.encode(F.lower("lang"), "utf-8")), F.lit(0)).alias("lang_digest"),
    )
    placed = kd_tree_shards(
        rows,
        [
            F.log2(F.col("text_bytes") + 1) * 32768,  # 4 GB: the whole range
            F.pmod(F.col("lang_digest"), F.lit(1 << 19)),
            F.shiftright("text_crc32", 13),
        ],
        shards,
        digest=F.col("text_crc32"), row=F.col("doc_id"), weight=F.col("text_bytes") + RECORD_BYTES,
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
