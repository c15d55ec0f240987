"""Packing of documents into training sequences of a fixed token capacity.

Documents are tokenized, ended with a separator id and cut at the capacity;
full cuts are sequences by themselves. The remainders of a pool of documents
are spread over as few windows as can hold them by Karmarkar-Karp multiway
differencing: each remainder starts as a partition of its own, with one filled
window and the rest empty, and the two most uneven partitions are merged again
and again, the fullest window of one with the emptiest of the other. If the
fullest window of the result exceeds the capacity, the pool gets one window
more and is spread anew.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Windows that a pool of remainders fills.
POOL_WINDOWS = 256
#: Largest piece, as a share of the capacity, that a remainder is cut into.
PIECES = 8
#: Sequences that one task may number.
PER_TASK = 1 << 32

_encoders: dict[str, "Encoder"] = {}


class Encoder(dict):
    """The ids of white-space-parted words, as little-endian 32-bit numbers.

    A word's ids do not depend on its neighbours, because the tokenizer drops
    white space and never joins across it. Plain words (letters of Latin-1
    with ASCII marks behind them) go straight to the merge model, part by
    part; any other is encoded by the whole tokenizer.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.shown = {i: shown(chr(i))[0][0] for i in range(0xDF, 0x100) if i != 0xF7}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            ids = np.array([t.id for t in self.model.tokenize(part.translate(self.shown))], "<u4").tobytes()
            self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word)
        if plain:
            ids = self._part(plain[1].lower()) + (self._part(plain[2]) if plain[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # split() takes them for white space
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals the numbers of `sizes` into `windows` near-equal sums by multiway
    differencing; returns the places in `sizes` of each window."""
    order, parents = count(len(sizes)), {}
    alone = np.zeros((len(sizes), windows), np.int64)
    alone[:, -1] = sizes
    heap = [(-size, place, sums) for place, (size, sums) in enumerate(zip(sizes, alone))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, one, sums = heapq.heappop(heap)
        _, two, more = heapq.heappop(heap)
        sums = sums + more[::-1]
        by_sum = sums.argsort(kind="stable")
        sums = sums[by_sum] - sums[by_sum[0]]
        merged = next(order)
        parents[merged] = one, two, by_sum
        heapq.heappush(heap, (-int(sums[-1]), merged, sums))
    dealt: list[list[int]] = [[] for _ in range(windows)]
    open_parts = [(heap[0][1], np.arange(windows))] if heap else []
    while open_parts:  # back down the merges: where did each window of a part end up?
        part, window = open_parts.pop()
        if part < len(sizes):
            dealt[window[-1]].append(part)
            continue
        one, two, by_sum = parents[part]
        before = np.empty_like(window)
        before[by_sum] = window
        open_parts += [(one, before), (two, before[::-1])]
    return dealt


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows for `sizes`, none above `capacity`."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = spread(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return dealt
        windows += 1


def _rows(pool: list[tuple], capacity: int, number: Iterator[int], schema: pa.Schema) -> pa.RecordBatch:
    """The pieces of `pool` (id, start, ids, tokens of the document), placed."""
    out = []
    for window in fill([len(piece[2]) // 4 for piece in pool], capacity):
        sequence, offset = next(number), 0
        for place in window:
            doc, start, ids, tokens = pool[place]
            out.append((doc, start, len(ids) // 4, ids, tokens, sequence, offset))
            offset += len(ids) // 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * len(schema), schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All tokens of `docs` in sequences of at most `capacity`.

    `tokenizer` is the path of a tokenizer file on every executor; each
    document ends with `end_id`. One row per piece: `id_col`, `start` (the
    document's ids before it), `length`, `ids` (little-endian 32-bit numbers),
    `doc_tokens`, `sequence_id` and `offset` within the sequence. Sequences
    have no gaps; what is missing to `capacity` at their end is padding.

    Null and empty texts are the end id alone. Repeated rows are packed as
    often as they come, and rows without an id keep a null. Every task packs
    the rows that it reads, so no row is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    limit = max(1, capacity // PIECES)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = Encoder(tokenizer)
        encode = _encoders[tokenizer]
        number, pool, held, schema = count(TaskContext.get().partitionId() * PER_TASK), [], 0, None
        for batch in batches:
            schema = schema or pa.schema([
                (id_col, batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()),
                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode.ids(text.as_py() or "") + end
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                cuts = [*range(0, whole, capacity), *range(whole, tokens, limit), tokens]
                for start, stop in zip(cuts, cuts[1:]):
                    pool.append((doc, start, ids[4 * start:4 * stop], tokens))
                held += tokens
                if held >= POOL_WINDOWS * capacity:
                    yield _rows(pool, capacity, number, schema)
                    pool, held = [], 0
        if pool:
            yield _rows(pool, capacity, number, schema)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
