"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the model will see. Here
every document is encoded once, each token's character span is joined to the sections, and a
token that crosses a boundary is allocated by a stated rule.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read
from tidemark.llm.text_arrays import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")


def encoding(rank_file: str):
    """A byte-level encoding from a rank file, and the number of bytes of each of its tokens."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    size[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), size


def _line_bounds(data: np.ndarray) -> np.ndarray:
    """Where lines begin; a newline belongs to the line it ends."""
    starts = np.append(0, np.flatnonzero(data == 10) + 1)
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(data) else starts


def allocate(token_bytes: np.ndarray, bounds: np.ndarray, total: int, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and tokens per section that also reach into the next.

    ``bounds`` are the first bytes of the sections; the first is 0. ``first`` gives a token to
    the section in which it begins, ``most`` to the one that holds most of its bytes (ties: the
    earliest).
    """
    end = np.cumsum(token_bytes)
    start = end - token_bytes
    first = np.searchsorted(bounds, start, "right") - 1
    last = np.searchsorted(bounds, np.maximum(end - 1, start), "right") - 1
    owner = first.copy()
    if rule == "most":
        edge = np.append(bounds, total)
        for i in np.flatnonzero(last > first):
            part = np.minimum(edge[first[i] + 1 : last[i] + 2], end[i]) - np.maximum(edge[first[i] : last[i] + 1], start[i])
            owner[i] = first[i] + int(np.argmax(part))
    n = len(bounds)
    return np.bincount(owner, minlength=n), np.bincount(first[last > first], minlength=n)


def section_tokens(documents: DataFrame, rank_file: str, rule: str = "first", id_column: str = "doc_id") -> DataFrame:
    """One row per document and line: character span, tokens, and tokens that cross its end.

    The counts of a document's sections add up to the tokens of its whole text. A null or empty
    text has one empty section with no tokens. Other columns are not carried; rows with equal
    ids are counted separately.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col("text"))
    names = ["doc_id", "section", "start_char", "end_char", "n_tokens", "n_crossing"]
    schema = pa.schema([(n, pa.int32() if n == "section" else pa.int64()) for n in names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = encoding(rank_file)
        for batch in batches:
            for part, data, offsets in slices(batch, 1):
                columns: list[list[np.ndarray]] = [[] for _ in names]
                for doc, a, b in zip(range(part.num_rows), offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = data[a:b]
                    bounds = _line_bounds(own)
                    ids = np.array(encoder.encode_ordinary(own.tobytes().decode()), np.int64)
                    tokens, crossing = allocate(size[ids], bounds, len(own), rule)
                    chars = np.append(0, np.cumsum((own & 0xC0) != 0x80))[np.append(bounds, len(own))]
                    for c, x in zip(columns, (np.full(len(bounds), doc), np.arange(len(bounds)), chars[:-1], chars[1:], tokens, crossing)):
                        c.append(x)
                arrays = [pa.array(np.concatenate(c)).cast(t) for c, t in zip(columns, schema.types)]
                arrays[0] = part.column(0).take(arrays[0])
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return rows.mapInArrow(count, ", ".join(f"{n} {'int' if n == 'section' else 'long'}" for n in names))


def document_section_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a token counts where it begins.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(read(spark, tables_dir, "documents"), rank_file)
