"""Column selection, renaming and checks driven by a contract."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.contract import Contract
from martkit.functions.numbers import parse_decimal_comma
from martkit.functions.text import trim_text


class MissingColumnsError(ValueError):
    """A table lacks columns that a contract requires."""

    def __init__(self, table: str, missing: list[str], kind: str = "Source table"):
        self.table = table
        self.missing = missing
        super().__init__(f"{kind} '{table}' is missing columns: {', '.join(missing)}")


def quoted(name: str) -> Column:
    """A column by its exact name, even with '-', '.' or spaces in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Required names absent from `df`, sorted; matching is case-sensitive."""
    present = set(df.columns)
    return sorted({n for n in names if n not in present})


def require_columns(
    df: DataFrame, names: Iterable[str], table: str, kind: str = "Source table"
) -> DataFrame:
    """Fail before any row is read when a required column is missing.

    The message names the table and the missing columns, sorted and
    comma-separated. Extra columns are allowed. Returns `df` unchanged.
    """
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(table, missing, kind)
    return df


def column_presence(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """One row per required column: (column_name, present)."""
    spark = df.sparkSession
    present = set(df.columns)
    rows = [(n, n in present) for n in names]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def map_columns(df: DataFrame, contract: Contract) -> DataFrame:
    """Pick the contract's raw columns and rename them to target names.

    Values are unchanged (still raw text). Awkward raw names such as
    'energy-kcal_100g' are quoted. A missing raw column is an error naming it.
    """
    pairs = contract.raw_columns
    require_columns(df, [raw for raw, _ in pairs], "raw feed", kind="Raw input")
    return df.select(*[quoted(raw).alias(target) for raw, target in pairs])


def load_projection(df: DataFrame, contract: Contract) -> DataFrame:
    """Raw feed to typed source rows in one projection: keys as they are,
    text trimmed of spaces, features parsed with the decimal-comma rule."""
    pairs = contract.raw_columns
    require_columns(df, [raw for raw, _ in pairs], "raw feed", kind="Raw input")
    cols = [quoted(k).alias(k) for k in contract.keys]
    cols += [trim_text(quoted(contract.text_source(t))).alias(t) for t in contract.text]
    cols += [parse_decimal_comma(quoted(f.raw)).alias(f.name) for f in contract.features]
    return df.select(*cols)


def project_mart(df: DataFrame, contract: Contract) -> DataFrame:
    """Keys as they are, text trimmed, features as doubles; no filter.

    A text value that is not a number becomes NULL (no comma handling here);
    NULL, NaN and infinities stay.
    """
    cols = [quoted(k).alias(k) for k in contract.keys]
    cols += [trim_text(quoted(t)).alias(t) for t in contract.text]
    cols += [quoted(f).try_cast("double").alias(f) for f in contract.feature_names]
    return df.select(*cols)


def project_training(df: DataFrame, contract: Contract, table: str = "mart") -> DataFrame:
    """The clustering job's columns: model text as stored, features as doubles."""
    require_columns(df, [*contract.model_text, *contract.feature_names], table,
                    kind="Training table")
    cols = [quoted(t).alias(t) for t in contract.model_text]
    cols += [quoted(f).try_cast("double").alias(f) for f in contract.feature_names]
    return df.select(*cols)
