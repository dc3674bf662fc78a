"""Toxicity by class-conditional Kneser-Ney language models.

Two models, one of toxic and one of ordinary texts, predict each character of a word from the
characters before it. They smooth through one shared set of backoff counts taken from the whole
corpus, so an expression that is rare in both classes gets nearly the same probability from both
and says little. A text is scored by how much likelier the toxic model finds it, per word: over
the whole text and in its most toxic passage, so that length neither hides nor makes toxicity.

Models work on UTF-8 bytes of lower-cased words: six in a row are one 48-bit number.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, read, stored
from tidemark.llm.text_arrays import in_pieces, prefix_sums, slices, span_hashes, words

ORDER = 6
DISCOUNT = 0.75
PASSAGE = 8
#: Largest table of likelihood ratios that every task gets whole; a larger one is joined.
MAX_SHARED = 10_000_000
#: Distinct grams whose counts a task holds before it sends them.
MAX_HELD = 500_000
CONTEXT = 1 << 48


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and distinct-word number of every word; start and end of each distinct word."""
    text, start, end = words(data, offsets)
    _, first, inverse = np.unique(span_hashes(prefix_sums(data), start, end), return_index=True, return_inverse=True)
    return text, inverse, start[first], end[first]


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes that ends in a word or the space after it, with its word's number."""
    length = end - start + 1
    word = np.repeat(np.arange(len(start)), length)
    inside = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    padded = np.append(data, np.uint8(32))
    at = start[word] + inside
    gram = np.zeros(len(word), np.int64)
    for back in range(ORDER - 1, -1, -1):
        byte = padded[np.maximum(at - back, 0)].astype(np.int64)
        byte[inside < back] = 32
        if back == 0:
            byte[inside == length[word] - 1] = 32
        gram = (gram << 8) | byte
    return gram, word


def _counted(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts, and how often each is in toxic, in ordinary and in all of them."""
    text, word, start, end = _distinct_words(data, offsets)
    label = labels[text]
    gram, of = _grams(data, start, end)
    unique, inverse = np.unique(gram, return_inverse=True)
    per_word = (np.bincount(word if own is None else word[own], minlength=len(start)) for own in (label == 1, label == 0, None))
    return unique, np.stack([np.bincount(inverse, n[of], len(unique)).astype(np.int64) for n in per_word])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, class) rows to gram counts: in toxic, in ordinary and in all texts.

    Small slices need little memory; their counts are added up here before they are sent.
    """
    grams, counts = np.zeros(0, np.int64), np.zeros((3, 0), np.int64)

    def sent() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, counts)], names=["gram", "toxic", "ordinary", "every"])

    for batch in batches:
        texts = ((part.column(1), *piece) for part, data, offsets in slices(batch, 0) if len(data) for piece in in_pieces(data, offsets))
        for labels, data, offsets in texts:
            new, own = _counted(data, offsets, labels.to_numpy(zero_copy_only=False))
            both, added = np.concatenate((grams, new)), np.concatenate((counts, own), axis=1)
            order = np.argsort(both, kind="stable")
            both = both[order]
            first = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
            grams, counts = both[first], np.add.reduceat(added[:, order], first, axis=1)
            if len(grams) > MAX_HELD:
                yield sent()
                grams, counts = grams[:0], counts[:, :0]
    yield sent()


def _backoff(grams: DataFrame) -> DataFrame:
    """Shared probability of a gram's last byte after the four before it.

    Kneser-Ney lower orders count in how many different contexts a shorter gram occurs, not how
    often. Two steps: four bytes of context, then two, then all bytes alike.
    """
    def level(longer: DataFrame, bytes_: int, lower: DataFrame | None) -> DataFrame:
        key, last = f"g{bytes_}", f"g{bytes_ - 2}"
        own = longer.groupBy((F.col(longer.columns[0]).bitwiseAND((1 << 8 * bytes_) - 1)).alias(key)).agg(F.count("*").alias("n"))
        context = own.groupBy(F.shiftright(key, 8).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("types"))
        joined = own.withColumn("context", F.shiftright(key, 8)).join(context, "context")
        rest = F.lit(1 / 256)
        if lower is not None:
            joined = joined.withColumn(last, F.col(key).bitwiseAND((1 << 8 * (bytes_ - 2)) - 1)).join(lower, last)
            rest = F.col(f"p{bytes_ - 2}")
        p = (F.col("n") - DISCOUNT + DISCOUNT * F.col("types") * rest) / F.col("total")
        return joined.select(key, p.alias(f"p{bytes_}"))

    return level(grams.select("gram"), 5, level(grams.select("gram"), 3, None))


def fit_models(labelled: DataFrame) -> tuple[DataFrame, int]:
    """Log-likelihood ratios of both models from ``text`` and ``toxic`` (1, 0 or null: only backoff).

    Returns ``key`` and ``ratio`` of every gram seen in either class, and about how many there are.
    A key is a gram, or a context plus ``CONTEXT`` for the bytes that neither class has after it;
    what has no key has ratio 0. Without texts of both classes there are none.
    """
    rows = labelled.select(F.lower("text").alias("text"), F.coalesce(F.col("toxic").cast("int"), F.lit(-1)).alias("toxic"))
    counted = rows.mapInArrow(_gram_counts, "gram long, toxic long, ordinary long, every long")
    grams = stored(counted.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "every"))), "gram-counts")
    seen = grams.where((F.col("toxic") > 0) | (F.col("ordinary") > 0)).withColumn("context", F.shiftright("gram", 8))
    toxic, ordinary, n, contexts = seen.agg(F.sum("toxic"), F.sum("ordinary"), F.count("*"), F.approx_count_distinct("context")).first()
    if not toxic or not ordinary:
        return grams.sparkSession.createDataFrame([], "key long, ratio double"), 0
    context = seen.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")),
        *(F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_types") for c in ("toxic", "ordinary")),
    )

    def left_over(c: str) -> Column:
        return F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_types") / F.col(f"{c}_total")).otherwise(1.0)

    def probability(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{c}_total"), F.lit(1))
        return own + left_over(c) * F.col("p5")

    known = (
        seen.join(context, "context")
        .withColumn("g5", F.col("gram").bitwiseAND((1 << 40) - 1)).join(_backoff(grams), "g5")
        .select(F.col("gram").alias("key"), F.log(probability("toxic") / probability("ordinary")).alias("ratio"))
    )
    unseen = context.select(
        (F.col("context") + CONTEXT).alias("key"), F.log(left_over("toxic") / left_over("ordinary")).alias("ratio")
    )
    return known.union(unseen), n + contexts


def _sorted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, ratios = table.column("key").to_numpy(), table.column("ratio").to_numpy()
    order = np.argsort(keys)
    return keys[order], ratios[order]


def _looked_up(keys: np.ndarray, ratios: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, ratios[at]


def _word_ratios(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and log-likelihood ratio of every word."""
    text, word, start, end = _distinct_words(data, offsets)
    gram, of = _grams(data, start, end)
    unique, inverse = np.unique(gram, return_inverse=True)
    known, ratio = _looked_up(keys, ratios, unique)
    fallback, other = _looked_up(keys, ratios, (unique >> 8) + CONTEXT)
    ratio = np.where(known, ratio, np.where(fallback, other, 0.0))
    return text, np.bincount(of, ratio[inverse], len(start))[word]


def _scores(batch: pa.RecordBatch, keys: np.ndarray, ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to ``id``, ``whole`` and ``passage``."""
    for part, data, offsets in slices(batch, 1):
        n = part.num_rows
        whole, passage = np.zeros(n), np.zeros(n)
        if len(data) and len(keys):
            pieces = [_word_ratios(*piece, keys, ratios) for piece in in_pieces(data, offsets)]
            text, each = (np.concatenate(columns) for columns in zip(*pieces))
            count = np.bincount(text, minlength=n)
            whole = np.bincount(text, each, n) / np.maximum(count, 1)
            if len(each):
                # Sums of the last PASSAGE words that belong to the same text.
                sums = np.append(0.0, np.cumsum(each))
                first = np.cumsum(count) - count
                at = np.arange(len(each)) + 1
                window = sums[at] - sums[np.maximum(at - PASSAGE, first[text])]
                some = np.flatnonzero(count)
                passage[some] = np.maximum.reduceat(window, first[some]) / PASSAGE
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(whole), pa.array(passage)], names=["id", "whole", "passage"])


def _slice_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slice, id, text) rows to the distinct keys that each slice looks up."""
    for batch in batches:
        own = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True]))) if len(own) else own
        for a, b in zip(cuts[:-1], cuts[1:]):
            for _, data, offsets in slices(batch.slice(a, b - a), 2):
                for piece, ends in in_pieces(data, offsets) if len(data) else ():
                    gram = np.unique(_grams(piece, *_distinct_words(piece, ends)[2:])[0])
                    keys = np.concatenate((gram, np.unique(gram >> 8) + CONTEXT))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), own[a])), pa.array(keys)], names=["slice", "key"])


def with_likelihoods(documents: DataFrame, models: tuple[DataFrame, int], id_column: str, max_shared: int = MAX_SHARED) -> DataFrame:
    """``id``, and per word the log-likelihood ratio of the whole text and of its most toxic passage.

    A text without words has 0 for both. Passages are ``PASSAGE`` words long; shorter texts count
    as if filled up with neutral words. Models of more than ``max_shared`` entries stay distributed:
    slices of a few megabytes of text are joined with the entries that they need.
    """
    table, size = models
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.lower("text").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, whole double, passage double"
    if size <= max_shared:
        shared = documents.sparkSession.sparkContext.broadcast(_sorted(table.toArrow()))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _scores(batch, *shared.value)

        return rows.mapInArrow(score, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in slices(batch, 1):
                own = pa.array(np.full(part.num_rows, uuid.uuid4().int >> 65, np.int64))
                yield pa.RecordBatch.from_arrays([own, *part.columns], names=["slice", "id", "text"])

    def score_slice(texts: pa.Table, found: pa.Table) -> pa.Table:
        ratios = _sorted(found)
        batches = texts.select(["id", "text"]).combine_chunks().to_batches()
        return pa.Table.from_batches([scored for batch in batches for scored in _scores(batch, *ratios)])

    # Stored, since slices get their numbers at random.
    sliced = stored(rows.mapInArrow(cut, f"slice long, id {kind}, text string"), "text-slices")
    found = sliced.mapInArrow(_slice_keys, "slice long, key long").join(table, "key").select("slice", "key", "ratio")
    return sliced.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(score_slice, schema)


def _with_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of every row: a left join on ``label_id`` that moves few texts.

    Long texts are dear to shuffle. A table of bits, 16 for each label, goes to all tasks and tells
    nearly every text without a label; only the others are joined.
    """
    kind = texts.select("label_id").union(labels.select("label_id")).schema["label_id"].dataType
    bits = 64 * max(1, -(-labels.count() // 4))
    place = F.pmod(F.xxhash64(F.col("label_id").cast(kind)), F.lit(bits))
    group, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    table = labels.groupBy(group.alias("group")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    marked = texts.withColumn("group", group).join(F.broadcast(table), "group", "left")
    perhaps = F.getbit(F.coalesce("bits", F.lit(0).cast("long")), bit) == 1
    joined = marked.where(perhaps).select("label_id", "text").join(labels.select("label_id", "toxic"), "label_id", "left")
    return joined.select("text", "toxic").union(marked.where(~perhaps).select("text", F.lit(None).cast("int")))


def toxicity_scores(documents: DataFrame, labels: DataFrame, trainable: Column, id_column: str = "doc_id") -> DataFrame:
    """``id``, ``whole``, ``passage`` and ``score`` (0 to 1) of every document.

    ``labels`` has the id and ``toxic``; ``trainable`` says which of its rows may be learnt from.
    All of those are used: three quarters for the models, the rest, chosen by a hash, to turn
    likelihoods into a probability by logistic regression. Without labels of both classes every
    score is 0.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    doc, turn = F.col(f"`{id_column}`"), F.xxhash64(F.lit(5), F.col(f"`{id_column}`"))
    sample = labels.where(trainable & F.col("toxic").isin(0, 1)).select(doc.alias("label_id"), F.col("toxic"), turn.alias("turn"))
    # Stored, so that their true size is known: Spark sends them to the texts only while they are few.
    sample = stored(sample, "toxicity-labels")
    to_models = F.pmod("turn", F.lit(4)) != 0
    models = fit_models(_with_labels(documents.select(doc.alias("label_id"), "text"), sample.where(to_models)))
    likely = stored(with_likelihoods(documents, models, id_column), "likelihoods")
    held = likely.join(sample.where(~to_models), F.col("id") == F.col("label_id"))
    if held.select("toxic").distinct().count() < 2:
        return likely.withColumn("score", F.lit(0.0))
    features = VectorAssembler(inputCols=["whole", "passage"], outputCol="features").transform(held.withColumn("label", F.col("toxic").cast("double")))
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(features)
    a, b = fitted.coefficients.toArray().tolist()
    z = F.lit(float(fitted.intercept)) + a * F.col("whole") + b * F.col("passage")
    return likely.withColumn("score", 1 / (1 + F.exp(-z)))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the ids, chosen by checksum, is never learnt from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "whole", "passage"
    )


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, id_column: str = "doc_id") -> DataFrame:
    """``documents`` without those scored as toxic; all columns and repeated rows stay."""
    scores = toxicity_scores(documents, labels, F.lit(True), id_column)
    key = free_name(documents, "id")
    toxic = scores.where(F.col("score") >= threshold).select(F.col("id").alias(key)).distinct()
    return documents.join(toxic, F.col(f"`{id_column}`") == F.col(key), "left_anti")
