"""Loading the raw product feed into the typed source table.

The feed is a tab-separated dump in which every column is text. Loading
picks the contract's columns, trims text of spaces and parses the features
with the decimal-comma rule. No row is dropped: validation is the mart's job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, SOURCE_TABLE, Contract
from martkit.operators.columns import load_projection
from martkit.sources.tables import ParquetStore


@dataclass(frozen=True)
class LoadResult:
    rows_read: int
    rows_written: int
    table: str


def load_source(raw: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """Raw feed rows to typed source rows (lazy; one projection)."""
    return load_projection(raw, contract)


def run_load(raw: DataFrame, store: ParquetStore, contract: Contract = NUTRITION,
             table: str = SOURCE_TABLE) -> LoadResult:
    """Replace the source table with the loaded feed and report rows read and
    rows written, both observed on the single write pass."""
    obs = Observation("load")
    typed = load_source(raw, contract).observe(obs, F.count(F.lit(1)).alias("rows"))
    store.overwrite(typed, table)
    rows = int(obs.get["rows"])
    return LoadResult(rows_read=rows, rows_written=rows, table=table)
