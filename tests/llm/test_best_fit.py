"""Best-fit packing by exact round trips. All texts are made up here."""

import os
import random

import numpy as np
import pytest

from martkit.llm.best_fit import best_fit, pack_whole

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("documents,attention", [(None, None), (3, None), (None, 12_000), (4, 15_000)])
def test_every_limit_holds(documents, attention):
    rng = np.random.default_rng(3)
    for count in (0, 1, 40, 3000):
        sizes = rng.integers(1, 101, count)
        bins = best_fit(sizes, 100, documents, attention)
        used = np.bincount(bins) if count else np.zeros(0)
        assert len(bins) == count and (used > 0).all()
        if count:
            assert np.bincount(bins, sizes).max() <= 100 and used.max() <= (documents or 100)
            assert np.bincount(bins, sizes * sizes).max() <= (attention or 10_000)


def test_few_bins_are_used():
    sizes = np.random.default_rng(5).integers(1, 60, 4000)
    assert best_fit(sizes, 100).max() + 1 <= -(-sizes.sum() // 100) + 2
    assert best_fit(np.array([60, 50, 50, 40]), 100).max() + 1 == 2


def test_items_beyond_the_attention_limit_are_refused():
    with pytest.raises(ValueError):
        best_fit(np.array([50]), 100, max_attention=2000)


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}])
def test_documents_come_back_whole(spark, limits):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    texts = [" ".join(rng.choice(["alpha", "Été!", "日本", "x1"]) for _ in range(rng.randint(0, 150))) for _ in range(200)]
    texts += [None, "", " ", "long " * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = pack_whole(docs.repartition(2), TOKENIZER, 256, 1, **limits).collect()
    encode, back, end = Tokenizer.from_file(TOKENIZER).encode, {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(back.setdefault(p.doc_id, [])) == 256 * p.piece and p.length == len(ids)
        back[p.doc_id] += ids
    assert back == {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 256


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string")
    out = pack_whole(docs.coalesce(1), TOKENIZER, 4096).collect()
    assert sorted((r.doc_id or 0, r.length) for r in out) == [(0, 3), (0, 3), (1, 2), (1, 2)]
    assert len({r.sequence_id for r in out}) == 1
    assert pack_whole(docs.limit(0), TOKENIZER).collect() == []
