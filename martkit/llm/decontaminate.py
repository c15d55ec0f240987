"""Benchmark passages found inside documents.

An exact set join on shingles with a prefix filter. Each benchmark item is cut
into windows of consecutive words. The words of a window are ordered by how
often the documents use them; as a window must occur whole, its rarest word is the
only prefix token needed. Documents emit a candidate only where such a word
stands, with the words around it; length and position rule out windows that
would reach over either end, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import stored, words

#: Bytes of a table that may go to every task; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def item_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows `(gram, items)`: `window` consecutive words, or all
    words of an item with fewer; `items` holds the ids as text."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.slice("all", i, window))
    return (split.where(F.size("all") > 0).select("item", F.explode(grams).alias("gram"))
            .groupBy("gram").agg(F.collect_set("item").alias("items")))


def _is_small(table: DataFrame, *texts: str) -> bool:
    """Whether `table`, which holds mostly `texts`, may go to every task."""
    size = table.agg(F.sum(F.octet_length(F.concat_ws(" ", *texts)) + 100)).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: `id_col`, `n_words`, `n_hit` (words inside any occurrence
    of an item's window), `items` (sorted ids, as text, of the items with an
    occurring window) and `contaminated` (`n_hit` over 0).

    Null and empty texts, of documents or items, have no words and match
    nothing. Rows that repeat both id and text give one row; other columns
    are not read. Without items every document is clean.
    """
    grams = stored(item_windows(items, window, item_id, item_text))
    vocabulary = stored(grams.select(F.explode("gram").alias("token")).distinct())
    split = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version"),
                        words(F.col(text_col)).alias("_words"))
    known = F.broadcast(vocabulary) if _is_small(vocabulary, "token") else vocabulary
    # The outer forms of explode, as the others would split each text twice.
    counts = split.select(F.explode_outer("_words").alias("token")).join(known, "token").groupBy("token").count()
    rarity = vocabulary.join(counts, "token", "left").select("token", F.coalesce("count", F.lit(0)).alias("places"))
    placed = grams.select("gram", "items", F.posexplode("gram").alias("offset", "token")).join(rarity, "token")
    needed = stored(placed.groupBy("gram").agg(
        F.first("items").alias("items"), F.min(F.struct("places", "token", "offset")).alias("rarest")).select(
        "gram", "items", F.size("gram").alias("length"), "rarest.token", "rarest.offset"))

    # An empty word before each text, which no window holds, keeps every document.
    prefix = stored(needed.select("token").union(docs.sparkSession.range(1).select(F.lit(""))).distinct())
    places = split.select("*", F.posexplode_outer(F.concat(F.array(F.lit("")), "_words")).alias("at", "token"))
    before = F.least(F.col("at"), F.lit(window)) - 1
    near = F.slice("_words", F.greatest(F.col("at") - before, F.lit(1)), F.greatest(before, F.lit(0)) + window)
    around = ["_id", "_version", F.size("_words").alias("n_words"), "at", "token", before.alias("before"), near.alias("near")]
    if _is_small(prefix, "token"):
        hits = places.join(F.broadcast(prefix), "token").select(*around)
    else:  # what goes through the shuffle is the words around each place, not the text
        hits = places.select(*around).join(prefix, "token")
    windows = needed.withColumnRenamed("token", "rarest")
    first = F.col("before") - F.col("offset")
    fits = (F.col("token") == F.col("rarest")) & (first >= 0) & (first + F.col("length") <= F.size("near"))
    checked = hits.join(F.broadcast(windows) if _is_small(needed, "gram", "items") else windows, fits & (
        F.slice("near", F.greatest(first, F.lit(0)) + 1, F.col("length")) == F.col("gram")), "left")
    start = F.col("at") - F.col("offset")
    span = F.when(F.col("gram").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
    merged = checked.groupBy("_id", "_version").agg(
        F.first("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set(span)).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate("_spans", nothing, lambda done, s: F.struct(
        (done["hit"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("hit"),
        F.greatest(s["end"], done["end"]).alias("end")))["hit"]
    return merged.select(F.col("_id").alias(id_col), "n_words", covered.alias("n_hit"), "items").withColumn(
        "contaminated", F.col("n_hit") > 0)
