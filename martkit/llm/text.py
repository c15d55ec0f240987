"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import shared_dir

#: Everything below U+0080 that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of `text`: runs of digits, letters and characters beyond
    ASCII, with A-Z lower-cased. A null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the session's shared checkpoint folder,
    so that later reads survive a lost executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table given in code, as one constant of the plan."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))
