"""Turns raw documents into packed training sequences, stage by stage.

Every stage works on all that the one before kept, and its result is written
before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.decontaminate import find_passages
from martkit.llm.line_dedup import drop_shared_lines
from martkit.llm.packing import pack_documents
from martkit.llm.queries import tokenizer_path
from martkit.llm.simhash import near_duplicates
from martkit.llm.text import stored
from martkit.llm.toxicity import fit_toxicity, score_toxicity
from martkit.session import join, read_input, work_dir


def _boxed(docs: DataFrame) -> DataFrame:
    """`(row, doc_id, text)`: all columns but the text in the struct `row`, so
    that none can clash with a name that a stage uses itself."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(others.alias("row"), "doc_id", "text")


def _unboxed(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, some of them `changed`."""
    return rows.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c])
                         .cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def _without(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """`rows` without those whose `key` is in the one column of `keys`."""
    gone = stored(keys.toDF("_gone"))
    return rows.join(gone, key == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    weights = fit_toxicity(docs, read_input(spark, sf_dir, "labels"))
    return _unboxed(score_toxicity(_boxed(docs), weights, 0.3).where("predicted = 0"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_shared_lines(_boxed(docs), min_docs=10, min_chars=1)
    return _unboxed(kept, docs, n_chars=F.length("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, of the smallest id, from every near-duplicate group.

    Rows are told apart by a number of their own, stored with them, so ids may
    repeat or be null; a row without an id stays only if its group has none.
    """
    rows = stored(_boxed(docs).withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    groups = near_duplicates(rows, shingle=4, max_bits=4, id_col="_row")
    members = stored(groups.join(rows.select("_row", order.alias("order")), "_row").select("_row", "component_id", "order"))
    # Stored, so that the join below can split a large group over many tasks.
    first = stored(members.groupBy(F.col("component_id").alias("_group")).agg(
        F.min("order").alias("first"), F.count("*").alias("size")).where("size > 1"))
    copies = members.join(first, F.col("component_id") == F.col("_group")).where(F.col("_row") != F.col("first._row"))
    return _unboxed(_without(rows, F.col("_row"), copies.select("_row")), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark, judged by their
    text alone, whatever their id."""
    text_id = F.sha2("text", 256)
    found = find_passages(docs.select(text_id.alias("text_id"), "text"), read_input(spark, sf_dir, "benchmark"), 10,
                          id_col="text_id")
    return _unboxed(_without(_boxed(docs), text_id, found.where("contaminated").select("text_id")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_path(), 4096, 2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed pieces."""
    folder, docs = work_dir(spark, "corpus"), read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
