"""Removal of lines that many documents share.

Boilerplate such as menus, footers and licence notices repeats across
documents. Each line is reduced to a key (outer white space stripped, A-Z
lower-cased) and hashed; the documents holding each key are counted exactly,
and the lines of frequent keys are dropped everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import ASCII_SPACE, ascii_lower, stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the lines whose key is found in `min_docs` or more
    documents; adds `n_lines` (before dropping) and `n_dropped`.

    Keys shorter than `min_chars` characters are never dropped. A document is
    a distinct `id_col` value; rows without one count together as one. A null
    or empty text is one empty line. Repeated rows all stay, and columns that
    happen to be named like the two new ones are replaced. Only line hashes
    are exploded and counted; texts are shuffled once, to meet their flags.
    """
    base = docs.drop("n_lines", "n_dropped")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    version = F.xxhash64("text").alias("version")  # tells apart the texts of a repeated id
    key = lambda line: F.btrim(line, F.lit(ASCII_SPACE))
    hashed = F.transform(_lines(ascii_lower(F.col("text"))), lambda line: F.when(
        F.length(key(line)) >= min_chars, F.unhex(F.md5(key(line)))))
    lines = stored(texts.select("id", version, F.posexplode(hashed).alias("place", "key")))
    shared = (lines.where("key is not null").groupBy("key")
              .agg(F.count_distinct(F.struct("id")).alias("docs"))
              .where(F.col("docs") >= min_docs).select("key", F.lit(True).alias("shared")))
    flag = F.struct("place", F.col("shared").isNotNull().alias("drop"))
    flags = lines.join(stored(shared), "key", "left").groupBy("id", "version").agg(
        F.array_sort(F.collect_set(flag)).alias("flags"))

    rows = base.select(F.struct("*").alias("row")).select(
        "row", F.col("row")[id_col].alias("own_id"), F.xxhash64(F.col("row")[text_col]).alias("own_version"))
    kept = F.zip_with(_lines(F.col("row")[text_col]), "flags", lambda line, flag: F.when(~flag["drop"], line))
    return rows.join(flags, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_version") == F.col("version"))).select(
        *[F.array_join(kept, "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in base.columns],
        F.size("flags").cast("long").alias("n_lines"),
        F.size(F.filter("flags", lambda flag: flag["drop"])).cast("long").alias("n_dropped"))
