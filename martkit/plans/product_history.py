"""Every mart row with the refreshes between which it was valid.

A refresh replaces the mart as a whole. This history keeps each distinct row
once per stretch of refreshes that held it equally often, so the mart of any
past refresh can be read back without storing them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.contract import NUTRITION, Contract
from martkit.plans.changes import _BOUNDS, _COLUMNS, _NUMBERS, _TEXTS, mart_bags, refresh_runs, repeated
from martkit.session import read_input, work_dir
from martkit.sources.tables import ParquetStore

HISTORY_TABLE = "product_history"


def validity_periods(snapshots: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """One row per distinct mart row and longest stretch of consecutive
    refreshes with the same number of `copies`, valid from `valid_from` up to,
    not including, `valid_to` (null if it still is).

    The windows run per distinct row, which has at most one entry a refresh.
    """
    runs, columns = refresh_runs(snapshots), contract.required
    held = mart_bags(snapshots, contract).join(F.broadcast(runs), F.col("_run") == F.col("run_id"))  # one row a refresh
    by_row = Window.partitionBy(*columns).orderBy("number")
    goes_on = (F.lag("number").over(by_row) == F.col("number") - 1) & (F.lag("n").over(by_row) == F.col("n"))
    begun = held.withColumn("_begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    stretches = begun.withColumn("_stretch", F.sum("_begins").over(by_row))
    return stretches.groupBy(*columns, "_stretch").agg(
        F.first("n").alias("copies"), F.min("run_id").alias("valid_from"),
        F.max_by("next_run", "number").alias("valid_to")).drop("_stretch")


def mart_at(history: DataFrame, run_id: str) -> DataFrame:
    """The mart as the refresh `run_id` left it, copies included."""
    then = (F.col("valid_from") <= run_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > run_id))
    return repeated(history.where(then), F.col("copies")).drop("copies", "valid_from", "valid_to")


def store_history(snapshots: DataFrame, store: ParquetStore, contract: Contract = NUTRITION,
                  table: str = HISTORY_TABLE) -> DataFrame:
    """Replaces the stored history by that of `snapshots` and returns it."""
    store.overwrite(validity_periods(snapshots, contract), table)
    return store.read(table)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of all refreshes whose source snapshots are kept."""
    store = ParquetStore(spark, work_dir(spark, "product-history"))
    return store_history(read_input(spark, data_dir, "source_snapshots"), store)


_STRETCHES_SQL = f"""
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS number, lead(run_id) OVER (ORDER BY run_id) AS next_run
              FROM (SELECT DISTINCT run_id FROM source_snapshots)),
mart AS (SELECT {_COLUMNS}, run_id, count(*) AS copies FROM (SELECT run_id, {_TEXTS}, {_NUMBERS} FROM source_snapshots)
         WHERE {_BOUNDS} GROUP BY ALL),
-- In one stretch the refresh's number grows as fast as the row's own place.
placed AS (SELECT mart.*, next_run, number, number - row_number() OVER (
    PARTITION BY {_COLUMNS}, copies ORDER BY number) AS stretch FROM mart JOIN runs USING (run_id))
SELECT {_COLUMNS}, copies, min(run_id) AS valid_from, arg_max(coalesce(next_run, ''), number) AS last
FROM placed GROUP BY {_COLUMNS}, copies, stretch
"""
PRODUCT_HISTORY_SQL = f"SELECT * EXCLUDE last, nullif(last, '') AS valid_to FROM ({_STRETCHES_SQL})"
