"""Removal of long passages that repeat anywhere in the corpus.

A suffix array would order every suffix; here it is built over a sparse set of them. A suffix is
an anchor when the hash of its first ``ANCHOR`` bytes is the smallest among the ``SPAN`` suffixes
of some ``LENGTH``-byte string. Equal strings have their anchor at the same place, so every
repeated string shows as an anchor that repeats, and one suffix in about 170 is enough.

Tasks sort the anchors of their texts into runs and exchange them front-coded: each suffix only
as what differs from the one before. Runs are combined by a loser tree that carries the length
of the prefix each suffix has in common with the last one written and never compares it again.
Around anchors that repeat, an exact check then compares every ``LENGTH``-byte string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored
from tidemark.llm.text_arrays import prefix_sums, slices, span_hashes

LENGTH = 400
ANCHOR = 64
SPAN = LENGTH - ANCHOR + 1
#: Suffixes in a block of a run, and about how many a merging task gets.
BLOCK, PER_MERGE = 2048, 75_000
#: About how many bytes of string hashes one task compares, if every byte of the texts began a string.
PART_BYTES = 96 << 20
RUN = 500_000
#: Bytes of text handled at once. Arrays over them take many times as much, and a worker process keeps what it once used.
SLICE = 256 << 10
#: Into how many ranges a task divides its string hashes, to sort one range at a time.
SORTS = 8
EMPTY = hashlib.sha256(b"").hexdigest()


def anchors_of(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every ``LENGTH``-byte string that lies in one text, and its anchor."""
    n = len(data) - ANCHOR + 1
    size = np.diff(offsets)
    if n < SPAN or not (size >= LENGTH).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n)
    low = np.uint64((1 << 31) - 1)
    value = (span_hashes(sums, at, at + ANCHOR) & ~low) | at.astype(np.uint64)
    # Sliding minimum over SPAN: minima up to and from every SPAN-th place.
    padded = np.full(-(-n // SPAN) * SPAN, np.uint64(2**64 - 1))
    padded[:n] = value
    rows = padded.reshape(-1, SPAN)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    whole = np.flatnonzero(size >= LENGTH)
    count = size[whole] - LENGTH + 1
    start = np.repeat(offsets[whole] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return start, (np.minimum(down[start], up[start + SPAN - 1]) & low).astype(np.int64)


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Common prefix with the suffix before (0 for the first), and what follows it, of sorted rows of bytes."""
    common = np.zeros(len(suffixes), np.uint8)
    if len(suffixes) > 1:
        differs = suffixes[1:] != suffixes[:-1]
        common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
    return common, suffixes[np.arange(suffixes.shape[1]) >= common[:, None]].tobytes()


def decode(common: bytes, tails: bytes, width: int) -> list[bytes]:
    out, before, at = [], b"", 0
    for c in common:
        before = before[:c] + tails[at : at + width - c]
        at += width - c
        out.append(before)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Combine sorted runs of equally long suffixes; yields (run, place in it, common prefix with the last).

    Each run comes with the common prefix of every suffix and the one before it in the run. A
    contender keeps the length it has in common with the last winner: the one with more in
    common is the smaller; only at equal lengths are bytes compared, from there on.
    """
    k = 1
    while k < max(1, len(runs)):
        k *= 2
    place = [0] * k
    current: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (k - len(runs))
    common = [0] * k
    losers = [-1] * k

    def contest(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix becomes the one it has with the winner."""
        x, y = current[a], current[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        known = common[a]
        p, q = x[known:], y[known:]
        if p == q:
            common[b] = len(x)
            return a, b
        different = int.from_bytes(p, "big") ^ int.from_bytes(q, "big")
        prefix = known + len(p) - (different.bit_length() + 7) // 8
        if p < q:
            common[b] = prefix
            return a, b
        common[a] = prefix
        return b, a

    winners = list(range(k))
    node = k
    while len(winners) > 1:
        node //= 2
        level = []
        for i in range(0, len(winners), 2):
            w, loser = contest(winners[i], winners[i + 1])
            losers[node + i // 2] = loser
            level.append(w)
        winners = level
    winner = winners[0]
    while current[winner] is not None:
        i = place[winner]
        yield winner, i, common[winner]
        suffixes, shared = runs[winner]
        place[winner] = i = i + 1
        if i < len(suffixes):
            current[winner], common[winner] = suffixes[i], shared[i]
        else:
            current[winner] = None
        node = (winner + k) // 2
        while node:
            winner, losers[node] = contest(winner, losers[node])
            node //= 2


def _run_blocks(suffixes: np.ndarray, texts: np.ndarray) -> Iterator[tuple]:
    """Sort anchors into a run without repeats and cut it into front-coded blocks.

    Each suffix keeps the smallest and largest digest of the texts it is in; a suffix that one
    text has twice gets two digests that differ.
    """
    whole = suffixes.view(f"S{ANCHOR}").ravel()
    order = np.lexsort((texts, whole))
    texts = texts[order]
    new = np.ones(len(order), bool)
    for at in range(1, len(order), BLOCK):
        here = whole[order[at - 1 : at + BLOCK]]
        new[at : at + BLOCK] = here[1:] != here[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(texts)) - 1
    low, high = texts[first], texts[last].copy()
    twice = np.zeros(len(texts), bool)
    twice[1:] = ~new[1:] & (texts[1:] == texts[:-1])
    own = np.logical_or.reduceat(twice, first) & (low == high)
    low[own], high[own] = np.minimum(low[own], ~low[own]), np.maximum(low[own], ~low[own])
    for at in range(0, len(first), BLOCK):
        block = suffixes[order[first[at : at + BLOCK]]]
        common, tails = front_code(block)
        yield block[0].tobytes(), block[-1].tobytes(), common.tobytes(), tails, low[at : at + BLOCK].tobytes(), high[at : at + BLOCK].tobytes()


_BLOCKS = "first binary, last binary, common binary, tails binary, low binary, high binary"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, digest, text) to one row of anchor hashes per text, and the blocks of this task's runs."""
    names = ["id", "anchors", *(c.split()[0] for c in _BLOCKS.split(", "))]
    types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 6]
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def blocks() -> pa.RecordBatch:
        suffixes, texts = (np.concatenate(w) for w in zip(*waiting))
        waiting.clear()
        rows = list(_run_blocks(suffixes, texts))
        empty = [pa.nulls(len(rows), t) for t in types[:2]]
        return pa.RecordBatch.from_arrays([*empty, *(pa.array(c, pa.binary()) for c in zip(*rows))], names=names)

    for batch in batches:
        for part, data, offsets in slices(batch, 2, SLICE):
            sums = prefix_sums(data)
            start, anchor = anchors_of(data, offsets, sums)
            place = np.unique(anchor)
            text = np.searchsorted(offsets, place, "right") - 1
            if len(place):
                suffixes = np.lib.stride_tricks.sliding_window_view(data, ANCHOR)[place]
                waiting.append((np.ascontiguousarray(suffixes), part.column(1).to_numpy()[text]))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32()), pa.array(span_hashes(sums, place, place + ANCHOR).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([part.column(0), lists, *(pa.nulls(part.num_rows, t) for t in types[2:])], names=names)
            if sum(len(w[1]) for w in waiting) >= RUN:
                yield blocks()
    if waiting:
        yield blocks()


def _merge(key: tuple, blocks: pa.Table) -> pa.Table:
    """Anchors that more than one text has, or one text twice, from all blocks of one range."""
    low_end, high_end = blocks.column("from")[0].as_py(), blocks.column("to")[0].as_py()
    runs, lows, highs = [], [], []
    for row in blocks.select(["common", "tails", "low", "high"]).to_pylist():
        suffixes, shared = decode(row["common"], row["tails"], ANCHOR), list(row["common"])
        inside = [i for i, s in enumerate(suffixes) if (low_end is None or s >= low_end) and (high_end is None or s < high_end)]
        if inside:  # a block on the edge of two ranges goes to both
            a, b = inside[0], inside[-1] + 1
            runs.append((suffixes[a:b], [0, *shared[a + 1 : b]]))
            lows.append(np.frombuffer(row["low"], np.int64)[a:b].tolist())
            highs.append(np.frombuffer(row["high"], np.int64)[a:b].tolist())
    found, low, high, last = [], 0, 0, None
    for run, i, common in merge_runs(runs):
        if last is not None and common == ANCHOR:
            low, high = min(low, lows[run][i]), max(high, highs[run][i])
            continue
        if last is not None and low != high:
            found.append(last)
        last, low, high = runs[run][0][i], lows[run][i], highs[run][i]
    if last is not None and low != high:
        found.append(last)
    data = np.frombuffer(b"".join(found), np.uint8)
    start = np.arange(len(found)) * ANCHOR
    hashes = span_hashes(prefix_sums(data), start, start + ANCHOR) if found else np.zeros(0, np.uint64)
    return pa.table({"anchor": pa.array(hashes.view(np.int64))})


def repeated_anchors(blocks: DataFrame) -> DataFrame:
    """Hashes of the anchors that repeat, by a merge sort over ranges of suffixes.

    Range borders come from up to 20,000 block heads; they steer only which task merges what.
    """
    n = blocks.count()
    ranges = max(1, -(-n * BLOCK // PER_MERGE))
    heads = sorted(bytes(r[0]) for r in blocks.select("first").orderBy(F.xxhash64("first")).limit(20_000).collect())
    borders = sorted({heads[len(heads) * i // ranges] for i in range(1, ranges)}) if heads else []
    edges = [None, *borders, None]
    table = F.broadcast(
        blocks.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:]))], "range int, `from` binary, `to` binary")
    )
    inside = (F.col("from").isNull() | (F.col("last") >= F.col("from"))) & (F.col("to").isNull() | (F.col("first") < F.col("to")))
    return blocks.join(table, inside).groupBy("range").applyInArrow(_merge, "anchor long")


def _strings(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every ``LENGTH``-byte string whose anchor's hash is wanted."""
    sums = prefix_sums(data)
    start, anchor = anchors_of(data, offsets, sums)
    if not len(start):
        return start, np.zeros(0, np.uint64)
    place, inverse = np.unique(anchor, return_inverse=True)
    start = start[np.isin(span_hashes(sums, place, place + ANCHOR), wanted)[inverse]]
    return start, span_hashes(sums, start, start + LENGTH)


def _hash_parts(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, 1, SLICE):
                wanted = part.column(2).flatten().to_numpy().view(np.uint64)
                start, hashes = _strings(data, offsets, wanted)
                text = np.searchsorted(offsets, start, "right") - 1
                to = (hashes % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((hashes, text, to))
                hashes, group = hashes[order], (to * part.num_rows + text)[order]
                cut = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, int)
                ends = np.append(cut[1:], len(group))
                ids = part.column(0).to_numpy()[group[cut] % part.num_rows] if len(cut) else np.zeros(0, np.int64)
                blobs = [hashes[a:b].tobytes() for a, b in zip(cut, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(group[cut] // part.num_rows, pa.int32()), pa.array(ids, pa.int64()), pa.array(blobs, pa.binary())], names=["part", "id", "hashes"])

    return run


def _between(hashes: np.ndarray, low: np.uint64, high: np.uint64) -> np.ndarray:
    """Those from ``low`` to ``high``, picked in steps, so that no mask is as long as the hashes."""
    steps = [hashes[at : at + RUN] for at in range(0, len(hashes), RUN)]
    return np.concatenate([s[(s >= low) & (s <= high)] for s in steps]) if steps else hashes


def _repeated(key: tuple, rows: pa.Table) -> pa.Table:
    """Of each text's strings in one part of the hash space, those that occur more than once."""
    chunks = [c for c in rows.column("hashes").chunks if len(c)]
    # Views of the received buffers: the part exists once, and one range of its hashes a second time.
    ends = [np.frombuffer(c.buffers()[1], np.int32, len(c) + 1, 4 * c.offset) // 8 for c in chunks]
    views = [np.frombuffer(c.buffers()[2], np.uint64, e[-1])[e[0] :] for c, e in zip(chunks, ends)]
    repeats = []
    for i in range(SORTS):
        low, high = np.uint64((i << 64) // SORTS), np.uint64(((i + 1 << 64) // SORTS) - 1)
        ordered = np.concatenate([_between(v, low, high) for v in views])
        ordered.sort()
        same = ordered[1:][ordered[1:] == ordered[:-1]]
        repeats.append(same[np.concatenate(([True], same[1:] != same[:-1]))] if len(same) else same)
    again = np.concatenate(repeats)
    ids, found = rows.column("id").to_numpy(), []
    at = 0
    for view, end in zip(views, ends):
        for a, b in zip(end - end[0], end[1:] - end[0]):
            own = view[a:b]
            if len(again):
                hit = own[again[np.minimum(np.searchsorted(again, own), len(again) - 1)] == own]
                if len(hit):
                    found.append((ids[at], hit.tobytes()))
            at += 1
    return pa.table({"id": pa.array([i for i, _ in found], pa.int64()), "hashes": pa.array([h for _, h in found], pa.binary())})


def kept_bytes(text: bytes, starts: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the ``LENGTH`` bytes from each start, and the number of removed runs."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + LENGTH, -1)
    removed = np.cumsum(change[:-1]) > 0
    runs = int((removed & ~np.concatenate(([False], removed[:-1]))).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), runs


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, _ in slices(batch, batch.schema.get_field_index("text"), SLICE):
            out = []
            for id_, text, anchors, hashes in zip(*(part.column(c) for c in ("id", "text", "anchors", "hashes"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                start, own = _strings(data, np.array([0, len(data)]), anchors.values.to_numpy().view(np.uint64))
                repeated = np.frombuffer(b"".join(hashes.values.to_pylist()), np.uint64)
                out.append((id_.as_py(), *kept_bytes(data.tobytes(), start[np.isin(own, repeated)])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64()))], names=["id", "kept", "runs"])


def without_repeats(documents: DataFrame, parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Texts with repeated passages cut out: (texts, changed).

    ``texts`` has one row per document: ``id``, ``n_bytes``, ``sha256`` of the whole text,
    ``same`` (id of the first equal text) and ``copies``. ``changed`` has ``id``, ``kept`` (the
    remaining bytes) and ``runs`` for first texts that share a passage of ``LENGTH`` bytes with a
    different text or with themselves. A text of that length with copies is removed whole and
    may lack a row in ``changed``. Null texts count as empty; ids must be distinct integers.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stored(
        rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")), "text-digests"
    )
    first = texts.groupBy("sha256").agg(F.min("id").alias("same"), F.count("*").alias("copies"))
    texts = texts.join(first, "sha256")
    scanned = stored(
        rows.select("id", F.xxhash64("text").alias("digest"), "text").mapInArrow(_scan, f"id long, anchors array<long>, {_BLOCKS}"), "suffix-runs"
    )
    repeated = repeated_anchors(scanned.where("first is not null"))
    anchors = scanned.where("first is null and size(anchors) > 0").select("id", "anchors")
    firsts = anchors.join(first.select(F.col("same").alias("id")), "id", "left_semi")
    wanted = firsts.select("id", F.explode("anchors").alias("anchor")).join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    suspects = stored(rows.join(wanted, "id").select("id", "text", "anchors"), "texts-with-repeats")
    size = suspects.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts or max(32, -(-size * 8 // PART_BYTES))  # at most one 8-byte hash for each byte of text
    hashes = suspects.mapInArrow(_hash_parts(parts), "part int, id long, hashes binary")
    again = hashes.groupBy("part").applyInArrow(_repeated, "id long, hashes binary").groupBy("id").agg(F.collect_list("hashes").alias("hashes"))
    return texts, suspects.join(again, "id").mapInArrow(_remove, "id long, kept binary, runs long")


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when all passages of 400 bytes that occur elsewhere are cut out."""
    texts, changed = without_repeats(read(spark, tables_dir, "documents"))
    changed = changed.select(F.col("id").alias("same"), F.octet_length("kept").cast("long").alias("left"), F.sha2("kept", 256).alias("kept_sha"), "runs")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    cut = F.col("left").isNotNull()
    return texts.join(changed, "same", "left").select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.when(whole, F.col("n_bytes")).when(cut, F.col("n_bytes") - F.col("left")).otherwise(0).alias("n_removed"),
        F.when(whole, 1).when(cut, F.col("runs")).otherwise(0).cast("long").alias("n_spans"),
        F.when(whole, EMPTY).when(cut, F.col("kept_sha")).otherwise(F.col("sha256")).alias("kept_sha256"),
    )
