"""The rows that mart refreshes rejected, kept run by run.

A refresh replaces the mart, so what it dropped is gone with the next load of
the source. This history keeps those rows as they were stored, with the first
rule each one failed, to show how mistakes in the source change over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, Contract
from martkit.functions.numbers import parse_number
from martkit.operators.filters import KEPT, drop_reason
from martkit.session import read_input, work_dir
from martkit.sources.tables import ParquetStore

HISTORY_TABLE = "rejected_rows_history"
REPORT_TABLE = "rejected_rows_shares"


def rejected_by_run(snapshots: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """The rejected rows of untyped source snapshots, as stored, with `reason`."""
    numbers = [parse_number(f).alias(f) for f in contract.feature_names]
    judged = snapshots.select(F.struct("*").alias("row"), *numbers).select("row", drop_reason(contract).alias("reason"))
    return judged.where(F.col("reason") != KEPT).select("row.*", "reason")


def append_rejected(snapshots: DataFrame, store: ParquetStore, contract: Contract = NUTRITION,
                    table: str = HISTORY_TABLE) -> DataFrame:
    """Adds the rejected rows of every run that the history lacks; returns the
    whole history. A run that is already there adds nothing."""
    new = rejected_by_run(snapshots, contract)
    if store.exists(table):
        new = new.join(store.read(table).select("run_id").distinct(), "run_id", "left_anti")
    store.append(new, table)
    return store.read(table)


def reason_shares(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per run and reason: rejected rows and their share of the run's source rows."""
    read = snapshots.groupBy("run_id").agg(F.count("*").alias("source_rows"))
    return history.groupBy("run_id", "reason").agg(F.count("*").alias("rows")).join(read, "run_id").select(
        "run_id", "reason", "rows", (F.col("rows") / F.col("source_rows")).alias("share"))


def keep_rejected(snapshots: DataFrame, store: ParquetStore) -> DataFrame:
    """Brings the history up to date, stores the report of its shares, and
    returns the history."""
    history = append_rejected(snapshots, store)
    store.overwrite(reason_shares(history, snapshots), REPORT_TABLE)
    return history


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after all refreshes whose source snapshots are stored. The
    shares of its reasons are stored beside it."""
    return keep_rejected(read_input(spark, data_dir, "source_snapshots").select("run_id", *NUTRITION.required),
                         ParquetStore(spark, work_dir(spark, "quarantine")))
