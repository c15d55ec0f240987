"""Forests of Burkhard-Keller trees over 64-bit fingerprints, in numpy.

A node's children are keyed by their whole-number Hamming distance to it. By
the triangle inequality, whatever lies within `radius` of a query at distance
`d` from a node hangs below edges `d - radius` to `d + radius`, and a search
follows only those. All trees of a forest are built and searched together,
one level at a time.
"""

from __future__ import annotations

import numpy as np

#: Query-node pairs looked at together, which bounds a search's memory.
PAIRS_AT_ONCE = 2_000_000
EDGE = 128


def build(prints: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Builds one tree per run of equal `tree` values, rooted at its first
    row. Returns the edges, sorted: `parent * EDGE + distance`, and the child."""
    rows = np.arange(len(prints))
    first = np.r_[True, tree[1:] != tree[:-1]] if len(tree) else np.zeros(0, bool)
    at = np.maximum.accumulate(np.where(first, rows, 0))
    keys, children, left = [], [], rows[~first]
    while len(left):
        key = at[left] * EDGE + np.bitwise_count(prints[left] ^ prints[at[left]])
        new, where, place = np.unique(key, return_index=True, return_inverse=True)
        child = left[where]
        keys.append(new)
        children.append(child)
        at[left] = child[place]
        left = left[at[left] != left]
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return key[order], child[order]


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges `low` to `high`, one after the other."""
    size = high - low
    return np.repeat(high - size.cumsum(), size) + np.arange(size.sum())


def neighbours(prints: np.ndarray, tree: np.ndarray, radius: int):
    """Yields arrays `(a, b)` of rows of one tree at `radius` bits or fewer."""
    key, child = build(prints, tree)
    starts = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]]) if len(tree) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(tree)])
    root, work = np.repeat(starts, sizes), np.repeat(sizes, sizes).cumsum()
    for lot in np.split(np.arange(len(prints)),
                        np.searchsorted(work, np.arange(PAIRS_AT_ONCE, work[-1] if len(work) else 0, PAIRS_AT_ONCE))):
        query, node = lot, root[lot]
        while len(query):
            far = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (far <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(key, node * EDGE + np.maximum(far - radius, 0))
            high = np.searchsorted(key, node * EDGE + far + radius, side="right")
            query, node = np.repeat(query, high - low), child[_spread(low, high)]


def joined(count: int, links) -> np.ndarray:
    """For each of `count` rows the first row that `links` connect it to."""
    label = np.arange(count)
    for a, b in links:
        while len(a):
            one, two = label[a], label[b]
            apart = one != two
            a, b, one, two = a[apart], b[apart], one[apart], two[apart]
            np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
            while (label != label[label]).any():
                label = label[label]
    return label
