"""Document quality from the text itself and from where it was found.

A logistic model over a few shape measures (marks, capitals, repetition, line
and word lengths) gives each document's own evidence. Sites and the sections
within them have a quality level of their own: an empirical-Bayes posterior,
in which a section's documents are weighed against the site's level and the
site's against that of all documents, so that places with few documents stay
close to the level above. A document's score joins its own evidence with the
odds of its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from martkit.llm.text import stored

_LOWER, _UPPER = bytes(range(97, 123)), bytes(range(65, 91))
_WORDS = bytes(range(128, 256)) + _LOWER + _UPPER + bytes(range(48, 58))
_PLAIN_MARKS = b".,;:'\"()- \t\r\n"
MEASURES = 9


def measures(text: str | None) -> list[float]:
    """`MEASURES` numbers on the shape of a text; all 0 without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * MEASURES
    size, lines = len(raw), [line for line in raw.split(b"\n") if line.strip()]
    capitals, small = size - len(raw.translate(None, _UPPER)), size - len(raw.translate(None, _LOWER))
    odd = len(raw.translate(None, _WORDS + _PLAIN_MARKS))
    return [
        1.0, float(np.log1p(len(words))), len(set(words)) / len(words) ** 0.9, odd / size * 10,
        (odd > 0.02 * size) * 1.0, capitals / max(capitals + small, 1), size / len(words) / 10,
        len(set(lines)) / len(lines), sum(a == b for a, b in zip(words, words[1:])) / len(words) * 10,
    ]


def _measured(docs: DataFrame, keys: list[Column], text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([measures(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "measures"])

    picked = docs.select(F.col(text_col).cast("string").alias("_text"), *keys)
    schema = StructType([*picked.drop("_text").schema, StructField("measures", ArrayType(DoubleType()))])
    return picked.mapInArrow(run, schema)


def _logit(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(safe / (1 - safe))


def _strength(levels: DataFrame) -> float:
    """How many documents the level above is worth: by moments, the spread
    within places over the spread between them, from 1 to a million."""
    row = levels.agg(F.avg("p").alias("mean"), F.avg("spread").alias("within"), F.avg(1 / F.col("n")).alias("share"),
                     F.var_pop("p").alias("between")).first()
    if row.mean is None:
        return 1.0
    between = (row.between or 0.0) - row.within * row.share
    return float(min(max(row.within / between, 1.0), 1e6)) if between > 0 else 1e6


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text", site_col: str = "source", section_col: str = "lang",
                  label_col: str = "quality") -> DataFrame:
    """Per row of `docs`: `id_col`, `evidence` (the text alone), `prior` (its
    section), `score` (0 to 1, higher is better) and `keep` (from `threshold`).

    Labels teach the text model only; rows without one count for the levels
    all the same. Null sites and sections are places of their own, null and
    empty texts have all measures 0, repeated rows each give a row. Without
    labels of both kinds the evidence is 0.5 for every document.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_known")).agg(
        F.max(label_col).cast("double").alias("label"))
    keys = [F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
            F.col(section_col).cast("string").alias("section")]
    rows = stored(_measured(docs, keys, text_col))
    taught = rows.join(known, F.col("id") == F.col("_known")).select(
        array_to_vector("measures").alias("features"), "label")
    if taught.select("label").distinct().count() > 1:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(taught)
        # Plain arithmetic, so that no model object is part of the plan.
        weighted = [F.col("measures")[i] * float(w) for i, w in enumerate(model.coefficients)]
        rows = rows.withColumn("evidence", 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept))))))
    else:
        rows = rows.withColumn("evidence", F.lit(0.5))
    rows = stored(rows.select("id", "site", "section", "evidence"))

    level = [F.count("*").alias("n"), F.avg("evidence").alias("p"), F.var_pop("evidence").alias("spread")]
    sections = stored(rows.groupBy("site", "section").agg(*level))
    sites = stored(rows.groupBy("site").agg(*level))
    base = rows.agg(F.avg("evidence")).first()[0] or 0.5
    by_site, by_section = _strength(sites), _strength(sections)
    site_level = (F.col("n") * F.col("p") + by_site * base) / (F.col("n") + by_site)
    above = sites.select(F.col("site").alias("_site"), site_level.alias("_level"))
    prior = (F.col("n") * F.col("p") + by_section * F.col("_level")) / (F.col("n") + by_section)
    places = stored(sections.join(above, F.col("site").eqNullSafe(F.col("_site"))).select(
        F.col("site").alias("_site"), F.col("section").alias("_section"), prior.alias("prior")))
    odds = _logit(F.col("evidence")) + _logit(F.col("prior")) - _logit(F.lit(float(base)))
    at = F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    return rows.join(places, at).select(
        F.col("id").alias(id_col), "evidence", "prior", (1 / (1 + F.exp(-odds))).alias("score")).withColumn(
        "keep", F.col("score") >= threshold)
