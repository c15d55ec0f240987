"""Delimited text files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", quote: str | None = "",
                   encoding: str = "UTF-8") -> DataFrame:
    """Read delimited text with a header into all-string columns named by the
    header. An empty field is NULL. All files must have the same header.

    The feed is tab-separated despite its '.csv' name. `quote=""` makes '"'
    an ordinary character, so a stray quote in a product name cannot swallow
    the rest of its line; pass quote='"' for quoted CSV. No type inference:
    the loader parses numbers itself.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("enforceSchema", False)  # a file with another header is an error
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if quote is not None:
        reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                    header: bool = True) -> str:
    """Write `df` as header + delimited lines, NULL as an empty field and no
    quoting, replacing what was at `path`. `single_file` is for small
    results only: it funnels every row through one task."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
