"""The text operators applied to whole tables, with production settings.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.alignment import align_tokenizers
from martkit.llm.best_fit import pack_whole
from martkit.llm.decontaminate import find_passages
from martkit.llm.licences import scan_licences
from martkit.llm.line_dedup import drop_shared_lines
from martkit.llm.packing import pack_documents
from martkit.llm.quality import score_quality
from martkit.llm.simhash import near_duplicates
from martkit.llm.surrogates import replace_personal_data
from martkit.llm.topk_search import scaled_terms, search
from martkit.llm.toxicity import fit_toxicity, held_out, score_toxicity
from martkit.llm.url_decisions import judge_urls
from martkit.session import read_input

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
LICENCE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                   "mit license": "mit"}
#: Every so-manieth vector is searched for.
QUERY_EVERY = 20


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file, the word-level one by default, in the folder that
    `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in ten or more documents dropped: what is left of each
    document, as a digest, with the lines it had and lost."""
    kept = drop_shared_lines(read_input(spark, data_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked, by its own rule or by its aliases."""
    return judge_urls(read_input(spark, data_dir, "pages"), URL_RULES)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by stand-ins.

    The session's setting `spark.martkit.surrogateKey` keeps stand-ins alike from
    run to run; without it each run draws a key of its own and forgets it.
    """
    key = spark.conf.get("spark.martkit.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_input(spark, data_dir, "documents"), key).select(
        "doc_id", "text", "n_replaced")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best of all vectors for every twentieth one, by inner product."""
    rows = read_input(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled_terms(F.col("embedding")).alias("weights"))
    return search(rows.where(F.col("id") % QUERY_EVERY == 0), rows, 20)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_input(spark, data_dir, "documents"), LICENCE_PHRASES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: four-word shingles, at most 4 bits apart."""
    return near_duplicates(read_input(spark, data_dir, "documents"), shingle=4, max_bits=4)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = find_passages(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the level of its source and language."""
    return score_quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter is never learned from."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit_toxicity(docs, read_input(spark, data_dir, "labels"))
    return score_toxicity(docs, weights, 0.3).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row per piece."""
    pieces = pack_documents(read_input(spark, data_dir, "documents"), tokenizer_path(), 4096, 2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer cover
    every document, with corpus-wide counts of the ids that meet."""
    aligned = align_tokenizers(read_input(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                               tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in few sequences of 4096 tokens, only longer ones cut."""
    pieces = pack_whole(read_input(spark, data_dir, "documents"), tokenizer_path(), 4096, 1)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
