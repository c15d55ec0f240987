"""Packing of whole documents into few training sequences.

A document is cut only if it is longer than a sequence. Full cuts are
sequences by themselves. Whatever remains is an item with three demands:
tokens, one document, and attention cost (the square of its tokens). Items of
a pool go from the largest to the smallest into the open sequence that has
room in all three respects and is left with the smallest weighted residual;
without such a sequence a new one is opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.packing import PER_TASK, Encoder

#: Tokens of the documents that are packed together.
POOL_TOKENS = 1 << 24
#: What a free share of tokens, documents and attention cost counts.
WEIGHTS = 1.0, 1e-6, 1e-3

_encoders: dict[str, Encoder] = {}


def best_fit(sizes: np.ndarray, capacity: int, max_documents: int | None = None,
             max_attention: int | None = None) -> np.ndarray:
    """The bin of every item of `sizes` (1 to `capacity` tokens each).

    A bin holds at most `capacity` tokens, `max_documents` items and
    `max_attention` summed squares; without the last two limits only tokens
    count. An item beyond `max_attention` by itself is refused.
    """
    limits = np.array([capacity, max_documents or capacity, max_attention or capacity**2], np.float64)
    if len(sizes) and float(sizes.max()) ** 2 > limits[2]:
        raise ValueError("an item alone exceeds the attention cost of a sequence")
    demands = np.stack([sizes, np.ones_like(sizes), sizes * sizes]).astype(np.float64) / limits[:, None]
    weights = np.array(WEIGHTS)[:, None]
    bins, order = np.zeros(len(sizes), np.int64), np.argsort(-sizes, kind="stable")
    least = demands.min(axis=1, initial=2.0)
    free, names, opened, total = np.zeros((3, 1024)), np.zeros(1024, np.int64), 0, 0
    slack = -1e-12  # shares are rounded, demands are whole numbers
    for item in order:
        left = free[:, :opened] - demands[:, item, None]
        rest = (weights * left * left).sum(axis=0)
        rest[(left < slack).any(axis=0)] = np.inf
        at = int(rest.argmin()) if opened else -1
        if at < 0 or rest[at] == np.inf:
            if opened == len(names):
                free, names = np.concatenate([free, np.zeros_like(free)], axis=1), np.concatenate([names, names])
            at, opened, total = opened, opened + 1, total + 1
            free[:, at], names[at] = 1 - demands[:, item], total - 1
        else:
            free[:, at] = left[:, at]
        bins[item] = names[at]
        if (free[:, at] < least + slack).any():  # no item fits any more
            opened -= 1
            free[:, at], names[at] = free[:, opened], names[opened]
    return bins


def pack_whole(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
               max_documents: int | None = None, max_attention: int | None = None, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """All tokens of `docs` in few sequences of at most `capacity`, with no
    document cut that fits in one.

    `tokenizer` is the path of a tokenizer file on every executor; each
    document ends with `end_id`. One row per piece: `id_col`, `piece` (from
    0), `start` (the document's ids before it), `length`, `ids` (little-endian
    32-bit numbers), `sequence_id` and `offset` within the sequence. At most
    `max_documents` share a sequence, and the squares of their lengths add up
    to at most `max_attention`.

    Null and empty texts are the end id alone. Repeated rows are packed as
    often as they come, and rows without an id keep a null. Every task packs
    the rows that it reads, so no row is shuffled.
    """
    if max_attention is not None and max_attention < capacity**2:
        raise ValueError("max_attention must leave room for one full sequence")
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = Encoder(tokenizer)
        encode, number = _encoders[tokenizer], count(TaskContext.get().partitionId() * PER_TASK)

        def placed(rows: list[tuple], sequences, offsets) -> pa.RecordBatch:
            columns = [*zip(*rows), sequences, offsets]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                [id_col, "piece", "start", "length", "ids", "sequence_id", "offset"])

        def packed(pool: list[tuple]) -> pa.RecordBatch:
            sizes = np.array([row[3] for row in pool])
            bins = best_fit(sizes, capacity, max_documents, max_attention)
            order = bins.argsort(kind="stable")
            before = sizes[order].cumsum() - sizes[order]
            first = np.searchsorted(bins[order], bins[order])
            names = np.array([next(number) for _ in range(int(bins.max()) + 1)])
            return placed([pool[i] for i in order], names[bins[order]], before - before[first])

        pool, held = [], 0
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            full = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode.ids(text.as_py() or "") + end
                tokens = len(ids) // 4
                for piece, start in enumerate(range(0, tokens, capacity)):
                    length = min(capacity, tokens - start)
                    row = doc, piece, start, length, ids[4 * start:4 * (start + length)]
                    (full if length == capacity else pool).append(row)
                    held += length % capacity
            if full:
                yield placed(full, [next(number) for _ in full], [0] * len(full))
            if held >= POOL_TOKENS:
                yield packed(pool)
                pool, held = [], 0
        if pool:
            yield packed(pool)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
