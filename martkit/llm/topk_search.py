"""Exact search for the best-scoring rows by inner product.

Rows are sparse vectors of whole-number weights. Queries and candidates are
gathered into blocks; every query block meets every candidate block. Within
two blocks the search goes term by term: the candidates' weights for a term
(its postings) are multiplied by each query's weight and added to one dense
array of scores. The best rows of a block are selected by partition, and the
selections of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 4096
#: Candidates scored at once, so that the scores stay in a core's cache.
CANDIDATES_AT_ONCE = 512


def scaled_terms(vector: Column, scale: int = 64) -> Column:
    """Every component `x` as floor(scale * x), or null for a vector that is
    null or has a null or non-finite component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return F.when(vector.isNotNull() & ~F.exists(vector, bad),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """`(number, rows)`, `size` rows or so a block, dealt by id; and how many."""
    count = max(1, -(-rows.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias("number")
    return rows.groupBy(block).agg(F.collect_list(F.struct("id", "weights")).alias("rows")), count


def _dense(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and weights with a row per term."""
    rows = rows.values
    weights = rows.field("weights")
    sizes = weights.value_lengths().to_numpy()
    out = np.zeros((int(sizes.max(initial=0)), len(rows)), np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    out[np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes), row] = weights.flatten().to_numpy()
    return rows.field("id").to_numpy(), out


def best_in_block(ids: np.ndarray, terms: np.ndarray, others: np.ndarray, postings: np.ndarray, k: int):
    """For the queries `ids` with weights `terms`, the `k` best of `others`:
    arrays of query ids, candidate ids and scores."""
    shared = min(len(terms), len(postings))
    largest = float(np.abs(terms).max(initial=0)) * float(np.abs(postings).max(initial=0)) * max(shared, 1)
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64  # all exact
    order = np.argsort(others, kind="stable")
    others, postings = others[order], postings[:, order]
    found = []
    for low in range(0, len(others), CANDIDATES_AT_ONCE):
        some = others[low:low + CANDIDATES_AT_ONCE]
        scores = np.zeros((len(ids), len(some)), kind)
        part = np.empty_like(scores)
        for term in range(shared):
            weights = postings[term, low:low + len(some)].astype(kind)
            np.multiply(terms[term].astype(kind)[:, None], weights, out=part)
            scores += part
        found.append(scores)
    scores = np.concatenate(found, axis=1).astype(np.int64) if found else np.zeros((len(ids), 0), np.int64)
    open_pairs = ids[:, None] != others
    # One number ranks by score, then by the smaller id (candidates are in order).
    rank = np.where(open_pairs, scores, np.iinfo(np.int64).min)
    if len(others) > k:
        edge = -np.partition(-np.maximum(rank, -np.iinfo(np.int64).max), k - 1, axis=1)[:, k - 1]
        above = rank > edge[:, None]
        ties = (rank == edge[:, None]) & open_pairs
        taken = above | (ties & (ties.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
        open_pairs = open_pairs & taken
    query, candidate = np.nonzero(open_pairs)
    return ids[query], others[candidate], scores[query, candidate]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, others in zip(batch.column(0), batch.column(1)):
                found = best_in_block(*_dense(queries), *_dense(others), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    return run


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The `k` candidates of highest inner product for every query, as
    `(query_id, rank, vec_id, score)`; ties go to the smaller id, and a
    candidate with the query's own id is passed over.

    Both tables are `(id long, weights array<long>)`, a shorter vector having
    zeros for what it lacks. Rows with a null id or vector take no part. A
    repeated id counts as one row per copy, among queries and candidates.
    """
    whole = "id is not null and weights is not null"
    asked, query_blocks = _blocks(queries.where(whole), QUERIES_PER_BLOCK)
    dealt, other_blocks = _blocks(candidates.where(whole), CANDIDATES_PER_BLOCK)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Both numbers are the key, so the pairs of blocks spread over all tasks.
    pairs = asked.select("rows", "number", every(other_blocks).alias("other")).join(
        dealt.select(F.col("rows").alias("others"), F.col("number").alias("other"), every(query_blocks).alias("number")),
        ["number", "other"]).select("rows", "others")
    best = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
