"""Token alignment against a plain version that compares all byte ranges. All
texts are made up here."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martkit.llm import alignment
from martkit.llm.alignment import PerfectHash, align_tokenizers

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = [" ", " ", " ", "\n", "word", "ing", "'s", "Été", "ß", "12", ".", "\t", "日本", " ", "　", "é", "\x1f"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "a", "the cat sat. " * 3000, "x" * 20_000, "a ▁ b", "<|endoftext|> <s> </s>", "it's  two  spaces ",
            *texts, texts[0], texts[0]]


def plain(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    byte_level = Tokenizer.from_file(TOKENIZERS[0])
    byte_level.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=TOKENIZERS[1])
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else \
        model.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a, b = (byte_level.encode(" " + text).ids, model.encode(text)) if text else ([], [])
        if not text or b"".join(map(piece, b)) != raw or decoders.ByteLevel().decode(
                [byte_level.id_to_token(i) for i in a]).encode() != raw:
            rows.append(([], [], [], ""))
            continue
        # Byte-level tokens may end inside a character, so their sizes come from the entries' own letters.
        spans = []
        for ids, size in ((a, lambda i: len(byte_level.id_to_token(i))), (b, lambda i: len(piece(i)))):
            ends = np.cumsum([size(i) for i in ids]).tolist()
            spans.append(list(zip(ids, [0, *ends], ends)))
        links = [(i, j) for i, low, high in spans[0] for j, start, end in spans[1] if low < end and start < high] \
            if len(a) < 3000 else None
        shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        cut = lambda side, low, high: ",".join(str(i) for i, _, end in spans[side] if low < end <= high)
        groups = ";".join(f"{cut(0, low, high)}|{cut(1, low, high)}" for low, high in zip([0, *shared], shared)) \
            if len(a) < 3000 else None
        rows.append((a, b, links, groups))
    return rows


@pytest.mark.parametrize("pairs_per_table", [1 << 22, 60])
def test_alignment_matches_byte_ranges(spark, monkeypatch, pairs_per_table):
    monkeypatch.setattr(alignment, "PAIRS_PER_TABLE", pairs_per_table)
    texts = [t for t in made_up_texts() if not t or len(t) < 5000]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, links string")
    expected = plain(texts)
    counts = Counter(link for _, _, links, _ in expected for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = sorted(align_tokenizers(docs.repartition(3), *TOKENIZERS).collect(), key=lambda r: r.doc_id)
    assert [tuple(r) for r in out] == [
        (i, len(a), len(b), len(groups.split(";")) if a else 0, len(links),
         sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for i, (a, b, links, groups) in enumerate(expected)]


def test_long_texts_and_rows_without_id(spark):
    texts = [(None, "the cat sat. " * 30_000), (None, "x" * 200_000), (1, None), (1, "a"), (1, "a")]
    out = align_tokenizers(spark.createDataFrame(texts, "doc_id long, text string"), *TOKENIZERS).collect()
    assert sorted((r.doc_id is None, r.n_a > 0) for r in out) == [(False, False), (False, True), (False, True),
                                                                  (True, True), (True, True)]
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups for r in out)


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align_tokenizers(docs, *TOKENIZERS).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokenizers(docs.limit(0), *TOKENIZERS).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 48, size))
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
