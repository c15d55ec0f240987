"""Line removal, fingerprints, passages, licences, search and packing against
plain versions. All rows, licence notices included, are made up here."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from martkit.llm.decontaminate import find_passages
from martkit.llm.licences import scan_licences, signature_rules
from martkit.llm.line_dedup import drop_shared_lines
from martkit.llm.packing import fill, pack_documents
from martkit.llm.simhash import near_duplicates
from martkit.llm.topk_search import scaled_terms, search

VOCABULARY = ["alpha", "Beta", "été", "Ñu", "x1", "the", "of", "mit", "日本", "GAMMA"]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SCHEMA = "doc_id long, text string, score string, _id int"


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))
    shared = ["Home | About", "  home | ABOUT\t", "", "ALL rights reserved. ÉTÉ", "\x1c odd"]
    texts = [None, "", " ", "\n", "\n\n", "a", "MIT License", "the the the the", "tail\n", "x" * 50_000]
    for _ in range(60):
        body = [line(rng.randint(0, 40)) for _ in range(rng.randint(1, 5))] + rng.sample(shared, rng.randint(0, 4))
        rng.shuffle(body)
        texts.append("\n".join(body))
    texts += ["Under the GNU General\nPublic License, version 3 or later; CC BY-NC 4.0. mit license/MIT-license",
              "apache license version 2 0 " * 3000, "gnu lesser general public license v2.1"]
    texts += [texts[20]] * 5 + [texts[21] + " alpha", texts[22].upper()]
    return list(enumerate(texts))


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in ROWS], SCHEMA).repartition(3)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("min_docs,min_chars", [(3, 1), (2, 0), (10, 5)])
def test_shared_lines_go(docs, min_docs, min_chars):
    out = drop_shared_lines(docs, min_docs, min_chars)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert rows(out, "doc_id", "n_lines", "n_dropped", "text") == plain.line_dedup(ROWS, min_docs, min_chars)


def test_lines_of_repeated_rows_and_rows_without_id(spark):
    odd = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (1, "b"), (None, "b"), (None, "b"), (2, "c")],
                                "doc_id long, text string")
    out = rows(drop_shared_lines(odd, 2), "doc_id", "text", "n_dropped")
    assert out == [(1, "", 1), (1, "a", 1), (1, "a", 1), (2, "c", 0), (None, "", 1), (None, "", 1)]


@pytest.mark.parametrize("shingle,bits", [(4, 4), (2, 0), (3, 9)])
def test_near_duplicates_match_all_pairs(docs, shingle, bits):
    out = near_duplicates(docs, shingle, bits)
    assert rows(out, "doc_id", "fingerprint", "component_id") == plain.simhash(ROWS, shingle, bits)


def test_rows_without_id_link_others(spark):
    """Texts 1 and 3 are near only through the one without an id."""
    texts = {}
    rng = random.Random(12)
    base = [f"w{i}" for i in range(400)]
    while len(texts) < 3:  # words are changed until the chain of distances fits
        some = [" ".join(rng.choice(base) if rng.random() < share else w for w in base) for share in (0.0, 0.05, 0.1)]
        a, b, c = (int(plain.simhash([(0, t)], 4, 0)[0][1], 16) for t in some)
        if max((a ^ b).bit_count(), (b ^ c).bit_count()) < (a ^ c).bit_count():
            texts = dict(zip((1, None, 3), some))
            bits = max((a ^ b).bit_count(), (b ^ c).bit_count())
    out = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4, bits).collect()
    assert {r.doc_id: r.component_id for r in out} == {1: 1, None: 1, 3: 1}


def test_search_with_repeated_ids_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("martkit.llm.topk_search.QUERIES_PER_BLOCK", 3)
    monkeypatch.setattr("martkit.llm.topk_search.CANDIDATES_PER_BLOCK", 7)
    vectors = [(i, [float(i % 5), float(i % 7)]) for i in range(60)] + [(4, [9.0, 9.0]), (4, [9.0, 9.0])]
    table = spark.createDataFrame(vectors, "id long, v array<double>").select("id", scaled_terms(F.col("v")).alias("weights"))
    out = rows(search(table.where("id in (0, 20, 40)"), table, 5), "query_id", "rank", "vec_id", "score")
    assert out == sorted(plain.top({0, 20, 40}, vectors, 5))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000, 0])
def test_passages_match_every_window(spark, docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("martkit.llm.decontaminate.BROADCAST_BYTES", broadcast_bytes)
    items = [(3, ROWS[30][1]), (11, "the the the"), (2, None), (5, ""), (7, "MIT license"), (7, "x1"),
             (None, "beta gamma"), (20, ROWS[40][1]), (21, ROWS[40][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    out = find_passages(docs, table, 5)
    known = [(i, t) for i, t in items if i is not None]
    unknown = {d: h for d, _, h, _ in plain.passages(ROWS, items, 5)}
    got = rows(out, "doc_id", "n_words", "n_hit", "items")
    assert [(d, n, tuple(i)) for d, n, _, i in got] == [(d, n, i) for d, n, _, i in plain.passages(ROWS, known, 5)]
    assert {d: h for d, _, h, _ in got} == unknown


def test_licence_phrases_are_all_found(docs):
    out = scan_licences(docs, PHRASES)
    got = rows(out, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == plain.phrases(ROWS, PHRASES)
    labels = {r.doc_id: r for r in out.collect()}
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
               for r in labels.values())
    assert labels[70].labels == "cc-by,cc-by-nc-4.0,gpl,gpl-3.0-or-later,mit"
    assert labels[72].labels == "lgpl-2.1-only"


def sample_of(pattern, whole):
    """A text that `pattern` fits: with all its optional parts, or with none."""
    text = re.sub(r"^\^|\(\?= \|\$\)$", "", pattern)
    while found := re.search(r"\(\?:([^()]*)\)(\??)", text):
        kept = "" if found[2] and not whole else found[1].split("|")[0]
        text = text[:found.start()] + kept + text[found.end():]
    return re.sub(r"(.)\?", r"\1" if whole else "", text)


def test_every_licence_rule_fires(spark):
    rules = signature_rules(PHRASES)
    texts = [(i, sample_of(r["pattern"], whole)) for i, r in enumerate(rules) for whole in (False, True)]
    out = scan_licences(spark.createDataFrame(texts, "doc_id long, text string"), PHRASES).collect()
    assert len(out) == 2 * len(rules)
    assert [(rules[r.doc_id], r.labels) for r in out if rules[r.doc_id]["label"] not in r.labels.split(",")] == []


def test_short_licence_names(spark):
    expected = {"GPL-3.0-or-later": "gpl-3.0-or-later", "GPLv2 or later": "gpl-2.0-or-later",
                "GPLv2.0 or later": "gpl-2.0-or-later", "LGPLv2.1": "lgpl-2.1-only", "CC0": "cc0-1.0",
                "CC0 1.0": "cc0-1.0", "AGPL v3": "agpl-3.0-only", "GPL": "gpl"}
    texts = spark.createDataFrame([(t, f"Released under {t}.") for t in expected], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licences(texts, PHRASES).collect()} == expected


def test_search_matches_all_pairs(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.choice([-1.0, -0.26, 0.0, 0.01, 0.5]) for _ in range(6)]) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf"), 0.0]), (304, []),
                (305, [1.5]), (None, [1.0]), (306, [1e6] * 6), (307, [-3e5] * 6)]
    table = spark.createDataFrame(vectors, "id long, v array<double>").select("id", scaled_terms(F.col("v")).alias("weights"))
    out = search(table.where("id % 20 = 0 or id = 306"), table, 7)
    expected = plain.top({i for i, _ in vectors if i is not None and (i % 20 == 0 or i == 306)}, vectors, 7)
    assert rows(out, "query_id", "rank", "vec_id", "score") == sorted(expected)


def test_windows_hold_everything_once():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(1, 60))]
        windows = fill(sizes, 100)
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in w) <= 100 for w in windows)


def test_packed_pieces_give_back_every_document(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = pack_documents(docs, path, 256).collect()
    back = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(back.setdefault(p.doc_id, []))
        back[p.doc_id] += ids
    assert back == {i: encode(t or "", add_special_tokens=False).ids + [2] for i, t in ROWS}
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 256 and sum(end.values()) > 0.9 * 256 * len(end)


def test_empty_tables(spark, docs):
    none, vectors = docs.limit(0), spark.createDataFrame([], "id long, weights array<long>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (drop_shared_lines(none), near_duplicates(none), find_passages(none, items),
                scan_licences(none, PHRASES), search(vectors, vectors), pack_documents(none, path)):
        assert out.collect() == []
    assert not find_passages(docs, items).where("contaminated").collect()


def test_crc_is_of_the_little_endian_ids(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\0\0\0"))).first()[0] == zlib.crc32(b"\x01\0\0\0")
