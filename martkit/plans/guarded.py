"""Mart refreshes that are held back when their source looks broken.

A refresh replaces the mart as a whole, so a truncated or spoiled source would
empty it. Here a refresh is published only if its source has not shrunk, and
its share of valid rows not fallen, by more than a set limit since the last
published one. Held refreshes are logged and leave the mart as it was.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, Contract
from martkit.functions.numbers import parse_number
from martkit.operators.filters import valid
from martkit.plans.changes import mart_rows
from martkit.session import read_input, work_dir
from martkit.sources.tables import ParquetStore

MART_TABLE = "guarded_mart"
LOG_TABLE = "guarded_refresh_log"
LOG_SCHEMA = "run_id string, rows_in_source bigint, rows_in_mart bigint, published boolean, mart_run_id string"


def accepts(source: int, mart: int, last: tuple[int, int] | None, least_source: str = "0.8", most_loss: str = "0.05") -> bool:
    """Whether a refresh with so many `source` and `mart` rows may replace the
    mart of the `last` published one. Limits are exact decimals and inclusive;
    without an earlier refresh any mart with rows will do."""
    if not mart:
        return False
    if last is None:
        return True
    return (source >= Fraction(least_source) * last[0]
            and Fraction(mart, source) >= Fraction(*reversed(last)) - Fraction(most_loss))


def refresh_guarded(snapshots: DataFrame, store: ParquetStore, least_source: str = "0.8", most_loss: str = "0.05",
                    contract: Contract = NUTRITION) -> DataFrame:
    """Runs the refreshes of `snapshots` that the log lacks, in order of
    `run_id`, and returns the log.

    All refreshes are counted in one pass, of which one row each reaches the
    driver, where they are judged in turn. Only the last published mart is
    written, before the log, so a job that stops in between can be run again.
    """
    numbers = {f: parse_number(f) for f in contract.feature_names}
    counts = snapshots.withColumns(numbers).groupBy("run_id").agg(
        F.count("*").alias("source"), F.count_if(valid(contract)).alias("mart")).orderBy("run_id").collect()
    logged = store.read(LOG_TABLE).orderBy("run_id").collect() if store.exists(LOG_TABLE) else []
    published = [r for r in logged if r.published]
    last = (published[-1].rows_in_source, published[-1].rows_in_mart) if published else None
    current, known, new = published[-1].run_id if published else None, {r.run_id for r in logged}, []
    for run in (r for r in counts if r.run_id not in known):
        passes = accepts(run.source, run.mart, last, least_source, most_loss)
        if passes:
            last, current = (run.source, run.mart), run.run_id
        new.append((run.run_id, run.source, run.mart, passes, current))
    if any(row[3] for row in new):
        store.overwrite(mart_rows(snapshots.where(F.col("run_id") == current), contract).drop("_run"), MART_TABLE)
    if new:
        store.append(snapshots.sparkSession.createDataFrame(new, LOG_SCHEMA).coalesce(1), LOG_TABLE)
    return (store.read(LOG_TABLE) if new or logged else snapshots.sparkSession.createDataFrame([], LOG_SCHEMA))


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log after all refreshes whose source snapshots are kept."""
    store = ParquetStore(spark, work_dir(spark, "guarded"))
    return refresh_guarded(read_input(spark, data_dir, "source_snapshots"), store)
