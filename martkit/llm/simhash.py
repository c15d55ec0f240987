"""Near-duplicate documents by SimHash fingerprints.

Each text becomes 64 bits: the majority, bit by bit, over the hashes of its
word shingles. Fingerprints at most `max_bits` apart are linked. Equal
fingerprints are folded into one first. The 64 bits are cut into `max_bits + 2`
blocks, of which at least two must agree between linked fingerprints; every
pair of blocks deals the fingerprints into shards, each shard gets a tree of
its own (see `bktree`), and the trees are searched where they are built. A
shard that many fingerprints share is cut into parts, and every two parts meet
in a tree of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import bktree
from martkit.llm.components import connected_components
from martkit.llm.text import stored

#: Fingerprints in one part of a crowded shard; two parts make a tree.
PART = 1024
#: Rows gathered before their trees are built.
ROWS_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of the words of `text` (A-Z lower-cased, parted
    by ASCII white space); 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([digest(line[i:j], 42) for i, j in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):  # at most 255 a step, so that bytes can hold the sums
        bits = np.unpackbits(hashes[i:i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """`(id, print)`: the fingerprint of every row as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"id {kind}, print long")


def _shards(max_bits: int) -> F.Column:
    """One key for every pair of blocks: the pair's number and both blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    keys = []
    for number, pair in enumerate(combinations(range(max_bits + 2), 2)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"), F.col("print").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _linked(max_bits: int):
    """Builds and searches the trees of whole shards; gives back, for each
    row of a shard, the first row that it is connected to there."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        columns = [rows.column(c).to_numpy() for c in ("pair", "bits", "part")]
        new = np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)]
        node = rows.column("print").to_numpy()
        label = bktree.joined(len(node), bktree.neighbours(node.view(np.uint64), new.cumsum(), max_bits))
        moved = label != np.arange(len(node))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held.num_rows < ROWS_AT_ONCE:
                continue
            last = [held.column(c)[-1].as_py() for c in ("pair", "bits", "part")]
            same = np.all([held.column(c).to_numpy() == v for c, v in zip(("pair", "bits", "part"), last)], axis=0)
            whole = int(np.argmax(same))
            if whole:
                yield search(held.slice(0, whole))
                held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield search(held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of `docs`: `id_col` (whole numbers), `fingerprint` (16 hex
    digits) and `component_id`, the smallest id reachable over links.

    Null, empty and all-space texts have fingerprint zero and link like any
    other. Rows without an id link too, but never name a component; one of
    only such rows is null. Repeated rows each give a row, and
    other columns are not read.
    """
    prints = stored(with_fingerprints(docs, shingle, id_col, text_col))
    folded = stored(prints.groupBy("print").agg(F.min("id").alias("least")))
    dealt = folded.select("print", F.explode(_shards(max_bits)).alias("s")).select("print", "s.pair", "s.bits")
    shard = ["pair", "bits"]
    sizes = dealt.groupBy(*shard).count()
    crowded = stored(sizes.where(F.col("count") > 2 * PART).select(
        F.col("pair").alias("_pair"), F.col("bits").alias("_bits"), F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != own)
    meets = F.transform(others, lambda i: F.least(i, own) * F.col("parts") + F.greatest(i, own))
    at = (F.col("pair") == F.col("_pair")) & (F.col("bits") == F.col("_bits"))
    placed = dealt.join(crowded, at, "left").select(
        "print", *shard, F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("part"))
    together = placed.repartition(*shard, "part").sortWithinPartitions(*shard, "part")
    links = together.mapInArrow(_linked(max_bits), "a long, b long")
    groups = connected_components(links)
    members = stored(folded.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("group")))
    names = stored(members.groupBy(F.col("group").alias("_group")).agg(F.min("least").alias("component_id")))
    named = stored(members.join(names, F.col("group") == F.col("_group")).select(
        F.col("print").alias("_print"), "component_id"))
    return prints.join(named, F.col("print") == F.col("_print")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
