"""Toxicity scores from a sparse linear model over hashed word patterns.

A text's features are its distinct words, word pairs and pairs with one word
skipped between them, hashed into a fixed number of slots. The weights are
learned by FTRL-proximal: every slot has a learning rate of its own, and its
L1 term keeps slots at exactly zero until they have earned a weight. Only the
few other weights are sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

SLOTS = 1 << 20
#: Words whose hashes a Python worker remembers.
REMEMBERED = 500_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) >> 1
        return value


_hashes = _Hashes()
_MARKS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """The slots of a text's patterns, in order and with repeats."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_MARKS).split()
    one = np.fromiter(map(_hashes.__getitem__, words), np.int64, len(words)).view(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    pairs = one[:-1] * odd + one[1:]
    skips = one[:-2] * odd * odd + one[2:]
    return (np.concatenate([one, pairs * odd, skips * odd]) >> np.uint64(44)).astype(np.int64)


@dataclass
class Weights:
    """The non-zero weights by slot, and the bias."""

    slots: np.ndarray
    values: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(SLOTS, np.float32)
        out[self.slots] = self.values
        return out


def score(found: np.ndarray, dense: np.ndarray, bias: float) -> float:
    hit = np.unique(found[dense[found] != 0])
    return float(1 / (1 + np.exp(-np.clip(bias + dense[hit].sum(dtype=np.float64), -500, 500))))


def learn(texts: list[str | None], labels: list[int], epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 6.0, l2: float = 1.0) -> Weights:
    """FTRL-proximal over the rows in the order given, `epochs` times."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    rows = [np.append(np.unique(features(t)), SLOTS) for t in texts]
    free = np.zeros(SLOTS + 1)
    free[:SLOTS] = l1  # the bias, in the last place, is not held at zero

    def weigh(at):
        short = np.maximum(np.abs(z[at]) - free[at], 0)
        return -np.sign(z[at]) * short / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            w = weigh(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    all_weights = weigh(np.arange(SLOTS + 1))
    slots = np.flatnonzero(all_weights[:SLOTS])
    return Weights(slots, all_weights[slots].astype(np.float32), float(all_weights[SLOTS]))


def held_out(id_column: Column) -> Column:
    """Whether a row is kept from learning, for a fair measure."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> Weights:
    """Learns from at most `max_rows` labelled documents that are not held
    out, chosen by the hash of their id; the model is fitted in one task.

    Rows without an id or label teach nothing; of a repeated id, one label and
    one text count. With nothing to learn from, no text scores as toxic.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(F.col(id_col)))
    chosen = (known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).groupBy(
        "_id", "_label").agg(F.min_by("_text", F.xxhash64("_text")).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True)
        rows = rows.iloc[np.argsort([xxhash.xxh64_intdigest(f"{i}") for i in rows["_id"]], kind="stable")]
        found = learn([t if isinstance(t, str) else None for t in rows["_text"]], rows["_label"].tolist())
        yield pd.DataFrame({"slots": [found.slots.tolist()], "values": [found.values.tolist()], "bias": [found.bias]})

    model = sample.repartition(1).mapInPandas(run, "slots array<long>, values array<float>, bias double").first()
    if model is None:  # no rows, so no task ran
        return Weights(np.zeros(0, np.int64), np.zeros(0, np.float32), -30.0)
    return Weights(np.array(model.slots, np.int64), np.array(model["values"], np.float32), model.bias)


def score_toxicity(docs: DataFrame, weights: Weights, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 from `threshold` on).

    Null and empty texts get the score of the bias. Columns that happen to
    have the two names are replaced, and repeated rows all stay.
    """
    base = docs.drop("score", "predicted")
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    place = base.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense, bias = sent.value.dense(), sent.value.bias
        for batch in batches:
            scores = pa.array([score(features(t.as_py()), dense, bias) for t in batch.column(place)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    schema = StructType([*base.schema, StructField("score", DoubleType())])
    return base.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
