"""Which tokens of two tokenizers cover the same text, and how often.

Both tokenizers cut a text into tokens of known bytes. Tokens of either side
that share a byte are linked. The first pass over the documents gathers the
distinct linked pairs of ids with the links that each task saw. A minimal
perfect hash gives every pair a slot of its own, so counts are dense vectors
that are summed over a tree of tasks. The second pass aligns the documents
again and looks the counts up; the pair kept at a slot tells whether it is the
one asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import stored

#: Pairs in one hash table; a table is sent to every task.
PAIRS_PER_TABLE = 1 << 22
#: Links that a task holds before it adds them up.
LINKS_AT_ONCE = 1 << 22
#: Rows aligned at once; their links and groups are larger than their texts.
ROWS_AT_ONCE = 256
#: Text units, of at most so many characters, that a Python worker remembers.
REMEMBERED, UNIT_CHARS = 500_000, 40

#: A lone space between two other characters: neither tokenizer joins across it.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: White space besides the space and the line feed.
_RARE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
#: How byte-level BPE cuts a text before it merges.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NOTHING = 0, 0, 0, b"", ""
_aligners: dict[tuple[str, str], "Aligner"] = {}


class Aligner:
    """Aligns texts unit by unit, and remembers the units."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that entries show as themselves
        byte = {chr(b): b for b in shown}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        whole = Tokenizer.from_file(byte_level)
        special = whole.get_added_tokens_decoder()
        entries = {bytes(byte[c] for c in entry): i for entry, i in whole.get_vocab().items() if i not in special}
        self.encode_a = Encoding("entries", pat_str=_PATTERN, mergeable_ranks=entries, special_tokens={}).encode_ordinary
        model = SentencePieceProcessor(model_file=pieces)
        self.encode_b = partial(model.encode, num_threads=1)
        self.bytes_a = {i: entry for entry, i in entries.items()}
        self.bytes_b = {i: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))}
        self.sizes_a, self.sizes_b = (
            np.array([len(entries.get(i, b"")) for i in range(max(entries) + 1)]) for entries in (self.bytes_a, self.bytes_b))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(1 << 16)], object)
        self.known: dict[str, tuple | None] = {}

    def _units(self, text: str) -> list[str]:
        runs = (any(pair in text for pair in ("  ", " \n", "\n ")) or text[0] == " " or text[-1] == " "
                or any(c in text for c in _RARE_SPACE))
        return _LONE_SPACE.split(text) if runs else text.split(" ")

    def _learn(self, units: list[str]) -> dict[str, tuple | None]:
        """`(n_a, n_b, n_groups, links, groups)` of each unit, or None where
        the tokens do not give the text back."""
        raw = [b" " + unit.encode() for unit in units]
        a, b = [self.encode_a(" " + unit) for unit in units], self.encode_b(units)

        def given_back(raw, a, b) -> bool:
            return all(b"".join(map(entries.__getitem__, chain.from_iterable(ids))) == b"".join(raw)
                       for entries, ids in ((self.bytes_a, a), (self.bytes_b, b)))

        found = {}
        if not given_back(raw, a, b):
            good = [given_back([r], [x], [y]) for r, x, y in zip(raw, a, b)]
            found = {unit: None for unit, fits in zip(units, good) if not fits}
            units, a, b = (list(compress(values, good)) for values in (units, a, b))
        if not units:
            return found
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = np.array(list(chain.from_iterable(a))), np.array(list(chain.from_iterable(b)))
        end_a, end_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)]  # every stretch between two of them is one link
        at_a, at_b = end_a.searchsorted(ends), end_b.searchsorted(ends)
        links = (a[at_a] << 32 | b[at_b]).astype("<i8")
        shared = end_a[at_a] == end_b[at_b]
        side = np.concatenate([end_a, end_b])
        side = 2 * ends[shared].searchsorted(side) + np.repeat([0, 1], [len(a), len(b)])
        order = side.argsort(kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        last = np.append(side[1:] != side[:-1], True)
        groups = self.written[ids + (last * (1 + side % 2) << 16)].tolist()
        of_links = ends.searchsorted(end_a[n_a.cumsum() - 1]) + 1
        n_groups = np.diff(shared.cumsum()[of_links - 1], prepend=0).tolist()
        raw, link, token = links.tobytes(), 0, 0
        for unit, x, y, z, to in zip(units, n_a.tolist(), n_b.tolist(), n_groups, of_links.tolist()):
            found[unit] = x, y, z, raw[8 * link:8 * to], "".join(groups[token:token + x + y])
            link, token = to, token + x + y
        return found

    def align(self, texts: list[str | None]) -> list[tuple]:
        """`(n_a, n_b, n_groups, links, groups)` of whole texts; `links` are
        pairs of ids in one number each."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        cut = [self._units(text) if text else [] for text in texts]
        new = list(set().union(*cut).difference(known))
        known.update(self._learn(new))
        out = []
        for units in cut:
            found = list(map(known.__getitem__, units))
            if not found or None in found:
                out.append(_NOTHING)
                continue
            n_a, n_b, n_groups, links, groups = zip(*found)
            out.append((sum(n_a), sum(n_b), sum(n_groups), b"".join(links), "".join(groups)[:-1]))
        for unit in new:
            if len(unit) > UNIT_CHARS:
                del known[unit]
        return out


def _aligner(paths: tuple[str, str]) -> Aligner:
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives `n` distinct whole numbers the slots 0 to `n - 1`.

    Level by level, keys are hashed into twice as many places as there are
    keys; those alone in their place stay there and the others go on to the
    next level. A key's slot is the number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, taken = [], 0
        while len(keys):
            words = -(-2 * len(keys) // 64)
            place = (_mixed(keys, len(self.levels)) % np.uint64(64 * words)).astype(np.int64)
            alone = np.bincount(place, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, taken + ones.cumsum() - ones))
            taken += int(ones.sum())
            keys = keys[~alone[place]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slots of `keys`; that of an unknown key means nothing."""
        slots, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            place = _mixed(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            hit = (bits[word] >> bit & np.uint64(1)).astype(bool)
            slots[left[hit]] = (before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return slots


@dataclass
class PairTable:
    """Pairs at their slots, their counts, and whether no other pair with the
    same second id has more."""

    slot: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, links: np.ndarray) -> tuple[int, int]:
        """How many of `links` are best, and their counts added up. Pairs of
        other tables count as nothing."""
        if not len(links):
            return 0, 0
        slots = self.slot(links)
        known = self.keys[slots] == links
        return int((self.best[slots] & known).sum()), int(self.counts[slots[known]].sum())


def _tables(seen: DataFrame) -> Iterator[PairTable]:
    """Hash tables over the pairs of `seen(pair, n)`, all pairs of one second
    id in the same table."""
    spark, pairs = seen.sparkSession, stored(seen.select("pair").distinct())
    tables = max(1, -(-pairs.count() // PAIRS_PER_TABLE))
    table = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(tables))
    for number in range(tables):
        found = pairs.where(table == number).toArrow().column(0).to_numpy()
        if not len(found):
            continue
        slot = PerfectHash(found)
        keys = np.empty_like(found)
        keys[slot(found)] = found
        sent, size = spark.sparkContext.broadcast(slot), len(keys)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size, np.int64)
            for batch in batches:
                np.add.at(counts, sent.value(batch.column(0).to_numpy()), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

        parts = seen.where(table == number).coalesce(spark.sparkContext.defaultParallelism)
        vectors = parts.mapInArrow(summed, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
        counts = vectors.treeReduce(np.add)
        _, second = np.unique(keys & 0xFFFFFFFF, return_inverse=True)
        highest = np.zeros(second.max() + 1, np.int64)
        np.maximum.at(highest, second, counts)
        yield PairTable(slot, keys, counts, counts == highest[second])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row of `docs`: `id_col`, `n_a` and `n_b` (tokens of both sides),
    `n_groups`, `n_links`, `n_best` (links whose pair no other pair with its
    second id outnumbers), `count_sum` (the links' counts added up) and
    `groups`, the aligned ids as text.

    `byte_level` and `pieces` are paths, on every executor, of a byte-level
    BPE tokenizer and a sentence-piece model. Both read the text with a space
    before it. Byte offsets at which tokens of both end cut the tokens into
    groups, written `a1,a2|b1;a3|b2,b3`. A pair's count is the number of links
    that join its two ids in all of `docs`.

    Null and empty texts, and those whose tokens do not give back the text
    (one side may normalise it), have no tokens: zeros, and empty `groups`.
    Repeated rows each give a row and each count; other columns are not read.
    """
    paths = byte_level, pieces
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added_up() -> pa.RecordBatch:
            found = np.unique(np.frombuffer(b"".join(held), "<i8"), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["pair", "n"])

        for batch in batches:
            for few in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = _aligner(paths).align(batch.column(1).slice(few, ROWS_AT_ONCE).to_pylist())
                held += [links for _, _, _, links, _ in found]
                size += sum(len(links) // 8 for _, _, _, links, _ in found)
                if size >= LINKS_AT_ONCE:
                    yield added_up()
                    held, size = [], 0
        if size:
            yield added_up()

    columns = ["n_a", "n_b", "n_groups", "links", "groups", "n_best", "count_sum"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, links binary, groups string, "
              "n_best long, count_sum long")

    def counted(table: PairTable | None, aligned: bool):
        sent = docs.sparkSession.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for few in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(few, ROWS_AT_ONCE)
                    rows = (zip(*(c.to_pylist() for c in part.columns[1:])) if aligned else
                            [(*found, 0, 0) for found in _aligner(paths).align(part.column(1).to_pylist())])
                    out = []
                    for *head, best, total in rows:
                        more = sent.value.look_up(np.frombuffer(head[3], "<i8")) if sent.value else (0, 0)
                        out.append((*head, best + more[0], total + more[1]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), *(pa.array(c, pa.binary() if name == "links" else None)
                                           for name, c in zip(columns, zip(*out)))], [id_col, *columns])

        return run

    rows = None
    for table in _tables(stored(texts.mapInArrow(pairs, "pair long, n long"))):
        rows = (texts if rows is None else stored(rows)).mapInArrow(counted(table, rows is not None), schema)
    if rows is None:  # no text has tokens
        rows = texts.mapInArrow(counted(None, False), schema)
    return rows.select(id_col, "n_a", "n_b", "n_groups", (F.octet_length("links") / 8).cast("long").alias("n_links"),
                       "n_best", "count_sum", "groups")
