"""Words and shingles of many texts at once, as numpy arrays over Arrow buffers.

Texts are handled in slices of a few megabytes, so a task's memory does not depend on how many
rows a batch has. A single longer text makes a slice longer; ``in_pieces`` cuts it between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240628).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of at most ``limit`` bytes of text (one row at least).

    Yields the rows, the UTF-8 bytes of their texts one after another, and the n + 1 places
    where texts begin and end. A null text is empty.
    """
    column = batch.column(text)
    if column.null_count:  # filling copies the texts
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, count=n + 1, offset=8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        end = min(end, n)
        yield batch.slice(begin, end - begin), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def in_pieces(data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of a slice as they are, or one longer text in pieces that begin at white space.

    Pieces have about ``limit`` bytes; only a single longer word makes one longer.
    """
    if len(data) <= limit or len(offsets) != 2:
        yield data, offsets
        return
    begin = 0
    while begin < len(data):
        end = begin + limit
        while end < len(data):
            white = _WHITE[data[end : end + limit]]
            if white.any():
                end += int(white.argmax())
                break
            end += limit
        end = min(end, len(data))
        yield data[begin:end], np.array([0, end - begin])
        begin = end


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data`` in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data) + 1)[0][:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every word: a run of anything but ASCII white space."""
    inner = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inner & (edge[:-1] | ~np.concatenate(([False], inner[:-1]))))
    end = np.flatnonzero(inner & (edge[1:] | ~np.concatenate((inner[1:], [False])))) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def shingles(text: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text with words has one shingle."""
    if not len(text):
        return text, hashes
    n = len(hashes) - size + 1
    step = powers(size + 1)[0]
    whole, own = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        same = text[:n] == text[size - 1 :]
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += hashes[k : k + n] * step[k]
        whole, own = mixed(total[same]), text[:n][same]
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(text)))
    short = first[count < size]
    if len(short):
        inside = np.arange(len(text)) - np.repeat(first, count)
        parts = np.where(np.repeat(count, count) < size, hashes * step[np.minimum(inside, size)], np.uint64(0))
        sums = np.add.reduceat(parts, first)[count < size]
        own = np.concatenate((own, text[short]))
        whole = np.concatenate((whole, mixed(sums + count[count < size].astype(np.uint64))))
        order = np.argsort(own, kind="stable")
        own, whole = own[order], whole[order]
    return own, whole
