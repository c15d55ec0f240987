"""Stages of the corpus pipeline on odd rows. All texts are made up for these
tests."""

import os

import pytest

from corpus_pipeline import STAGES, drop_boilerplate, drop_contaminated, drop_near_duplicates, drop_toxic, pack

SCHEMA = "doc_id long, text string"
TEXTS = [" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar", "fir")]


def kept(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    ash, birch, cedar, fir = TEXTS
    rows = [(2, ash), (1, ash), (None, ash), (3, birch), (3, birch), (None, cedar), (None, cedar), (2, fir)]
    out = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert out.columns == ["doc_id", "text"]
    assert kept(out) == sorted([(1, ash), (3, birch), (None, cedar), (2, fir)], key=str)


def test_contaminated_rows_go_by_their_text(spark, scratch_dir):
    ash, birch, cedar, _ = TEXTS
    spark.createDataFrame([(1, ash)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(None, f"see {ash}"), (1, ash), (1, birch), (2, cedar), (2, cedar), (None, cedar), (3, None)]
    out = drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir)
    assert kept(out) == sorted([(1, birch), (2, cedar), (2, cedar), (None, cedar), (3, None)], key=str)


#: Every name that a stage uses for columns of its own.
CLASHING = ["row", "_row", "_gone", "score", "predicted", "n_lines", "n_dropped", "text_id", "order", "ids", "_all"]


@pytest.fixture
def tables(spark, scratch_dir):
    """Labels by which any text with "dolt" is toxic, and a one-line benchmark."""
    labels = [(i, 1, i % 2) for i in range(100, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, TEXTS[0])], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    taught = [(i, f"word{i} dolt dolt{i % 9}" if i % 2 else f"word{i} kind{i % 9}") for i in range(100, 400)]
    return scratch_dir, taught


def clashing(spark, rows):
    schema = ", ".join(["doc_id long", "text string", "n_chars int", *(f"{c} string" for c in CLASHING)])
    return spark.createDataFrame([(i, t, len(t or ""), *CLASHING) for i, t in rows], schema)


def test_stages_keep_columns_of_any_name(spark, tables):
    folder, taught = tables
    docs = clashing(spark, [*taught, (1, "a dolt dolt1"), (2, TEXTS[1]), (3, TEXTS[0]), (4, TEXTS[1]), (5, None)])
    for (name, stage), gone in zip(STAGES[:4], ({1}, set(), {4}, {3})):
        before = {r.doc_id for r in docs.collect()}
        out = stage(spark, docs, folder)
        rows = out.collect()
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert all([r[c] for c in CLASHING] == CLASHING for r in rows), name
        small = {r.doc_id for r in rows if r.doc_id < 100}
        assert {i for i in before if i < 100} - small == gone, name
        docs = spark.createDataFrame(rows, docs.schema)
    assert {r.doc_id for r in pack(spark, docs, folder).collect()} == {r.doc_id for r in docs.collect()}


def test_shared_lines_change_the_length(spark):
    docs = clashing(spark, [(i, f"Home\nbody {i}") for i in range(12)])
    out = drop_boilerplate(spark, docs, "").collect()
    assert sorted(r.text for r in out) == sorted(f"body {i}" for i in range(12))
    assert all(r.n_chars == len(r.text) for r in out)


def test_toxic_rows_go_whatever_their_id(spark, tables):
    folder, taught = tables
    rows = [(None, "a dolt dolt1"), (None, "a kind kind1"), (7, "a dolt dolt1"), (7, "a kind kind1"), (8, "")]
    kept = drop_toxic(spark, clashing(spark, taught + rows), folder).where("doc_id is null or doc_id < 100").collect()
    assert sorted(r.text for r in kept) == ["", "a kind kind1", "a kind kind1"]


def test_stages_on_no_rows(spark, tables):
    for name, stage in STAGES:
        assert stage(spark, clashing(spark, []), tables[0]).collect() == [], name
