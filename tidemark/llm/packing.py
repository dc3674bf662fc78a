"""Packing documents into training sequences by bounded-space online best fit.

Documents are tokenized once and leave the tokenizing tasks as lengths. Packers then place the
pieces as they come: at most ``open_bins`` sequences are open at a time, found through a bitset
with one bit per amount of free space, and when all are taken the fullest closes first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, read, stored
from tidemark.llm.text_arrays import in_pieces, prefix_sums, slices, span_hashes, words

#: Characters after which nothing of a word before them can change how it is tokenized.
_TAIL = np.zeros(256, bool)
_TAIL[[ord(c) for c in '!"#$%&()*+,-./:;<=>?@[]^_`{|}~']] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MARK = "\x01"
CACHE = 1_000_000


class WordTokenizer:
    """Token ids of whole texts for tokenizers that drop white space.

    Such a tokenizer treats every word on its own, so each distinct word is encoded once and
    texts are put together from their words' ids. Cached words are dropped after ``CACHE``.
    """

    def __init__(self, path: str):
        os.environ["RAYON_NUM_THREADS"] = "1"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        spans, parts, total = np.zeros((len(texts), 2), np.int64), [], len(self.ids)
        for i in range(0, len(texts), 4096):
            group = b" \x01 ".join(texts[i : i + 4096])
            if len(self.mark) == 1 and group.count(b"\x01") == len(texts[i : i + 4096]) - 1:
                ids = np.array(self.tokenizer.encode_batch_fast([group.decode()], add_special_tokens=False)[0].ids, np.uint32)
                cut = np.flatnonzero(ids == self.mark[0])
                start, end = np.append(0, cut + 1), np.append(cut, len(ids))
            else:  # a word holds the mark itself
                each = [self.tokenizer.encode(t.decode(), add_special_tokens=False).ids for t in texts[i : i + 4096]]
                ids = np.array([x for e in each for x in e], np.uint32)
                end = np.cumsum([len(e) for e in each])
                start = end - [len(e) for e in each]
            spans[i : i + 4096, 0], spans[i : i + 4096, 1] = start + total, end + total
            parts.append(ids)
            total += len(ids)
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known, self.at = known[order], np.concatenate((self.at, spans))[order]
        self.ids = np.concatenate((self.ids, *parts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the n + 1 places where texts begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text, start, end = words(data, offsets)
        # Cut off punctuation that follows a letter or digit, so that "word," shares the entry of "word".
        last = end - 1
        cut = (last > start) & _TAIL[data[last]] & _ALNUM[data[np.maximum(last - 1, 0)]]
        at = np.repeat(np.arange(len(start)), 1 + cut)
        tail = np.concatenate(([False], at[1:] == at[:-1])) if len(at) else np.zeros(0, bool)
        head = np.concatenate((at[1:] == at[:-1], [False])) if len(at) else np.zeros(0, bool)
        text, start, end = text[at], np.where(tail, last[at], start[at]), np.where(head, last[at], end[at])
        hashes = span_hashes(prefix_sums(data), start, end)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHE:
            self.clear()
        place = np.minimum(np.searchsorted(self.known, unique), max(0, len(self.known) - 1))
        new = self.known[place] != unique if len(self.known) else np.ones(len(unique), bool)
        if new.any():
            raw = data.tobytes()
            self.learn(unique[new], [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            place = np.searchsorted(self.known, unique)
        spans = self.at[place[inverse]]
        length = spans[:, 1] - spans[:, 0]
        stop = np.cumsum(length)
        ids = self.ids[np.repeat(spans[:, 0] - (stop - length), length) + np.arange(stop[-1] if len(stop) else 0)]
        return ids, np.append(0, stop)[np.searchsorted(text, np.arange(len(offsets)))]


def token_pieces(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, id_column: str = "doc_id") -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and cut those longer than ``size``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` per piece. A null or
    empty text is the end id alone. The tokenizer must drop white space.
    """
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for part, data, offsets in slices(batch, 1):
                encoded = [encoder.encode(*piece) for piece in in_pieces(data, offsets)]
                ids, at = encoded[0]
                if len(encoded) > 1:  # one long text
                    ids = np.concatenate([own for own, _ in encoded])
                    at = np.array([0, len(ids)])
                out = []
                for doc, a, b in zip(part.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for i, k in enumerate(range(0, len(own), size)):
                        x = own[k : k + size]
                        out.append((doc, i, k, len(x), zlib.crc32(x.tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Open sequences by free space: a bitset finds the tightest fit, lists hold the sequences."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.open_bins, self.count, self.next = size, open_bins, 0, 0
        self.free, self.bins = 0, [[] for _ in range(size + 1)]

    def _take(self, space: int) -> int:
        sequence = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            space, sequence = self.size, self.next
            self.next += 1
        if space > length:
            self.bins[space - length].append(sequence)
            self.free |= 1 << (space - length)
            self.count += 1
        return sequence, self.size - space


def pack(pieces: DataFrame, size: int = 4096, open_bins: int = 1024, per_packer: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    ``pieces`` should be stored, as it is counted first. Each packer works on its own share of
    about ``per_packer`` pieces, in an order that only the ids decide, so a repeated task gives
    the same sequences.
    """
    packers = max(1, -(-pieces.count() // per_packer))
    schema = pieces.schema
    spread = pieces.repartition(packers, F.xxhash64(*pieces.columns)).sortWithinPartitions(F.xxhash64(F.lit(1), *pieces.columns), *pieces.columns)
    tagged = free_name(pieces, "packer")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, packer = BestFit(size, open_bins), None
        for batch in batches:
            if batch.num_rows:
                packer = batch.column(tagged)[0].as_py() if packer is None else packer
                placed = [best.place(n) for n in batch.column("length").to_pylist()]
                ids = pa.array([(packer << 40) + s for s, _ in placed], pa.int64())
                own = batch.select(schema.names)
                yield pa.RecordBatch.from_arrays([*own.columns, ids, pa.array([o for _, o in placed], pa.int64())], names=[*schema.names, "sequence_id", "offset"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return spread.withColumn(tagged, F.spark_partition_id()).mapInArrow(fill, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces placed in sequences of at most 4096 tokens.

    ``tokenizer`` is a file; default: ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(documents, tokenizer), "token-pieces"))
