"""Plain single-machine statements of what the text operators compute."""

import hashlib
import math
import re
from collections import defaultdict

import xxhash

UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def line_dedup(rows, min_docs, min_chars=1):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    gone = {k for k, ids in docs.items() if len(ids) >= min_docs and len(k) >= min_chars}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in gone]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def simhash(rows, shingle, max_bits):
    prints = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        grams = [" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                label[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [(doc, f"{p:016x}", least[root(i)]) for i, ((doc, _), p) in enumerate(zip(rows, prints))]


def passages(rows, items, window):
    grams = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            grams[tuple(w[i:i + window])].add(str(item))
    sizes = {len(g) for g in grams}
    out = []
    for doc, text in rows:
        w = words(text)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (g := tuple(w[i:i + size])) in grams:
                    hit.update(range(i, i + size))
                    found |= grams[g]
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return out


def phrases(rows, labels):
    out = []
    for doc, text in rows:
        w = words(text)
        places = [(i, label) for phrase, label in labels.items() for p in [phrase.split(" ")]
                  for i in range(len(w)) if w[i:i + len(p)] == p]
        at = [i for i, _ in places]
        out.append((doc, len(w), len(at), min(at, default=None), max(at, default=None),
                    ",".join(sorted({label for _, label in places}))))
    return out


def top(queries, rows, k):
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    scaled = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and good(v)]
    out = []
    for i, v in scaled:
        if i in queries:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in scaled if j != i)[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return out


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()
