"""The whole nutrition job: load, mart refresh, clustering, in order.

A failing step stops the later ones. A rerun under the same run id resumes:
steps already finished are recognised (the load by its entry in a small
step ledger, the refresh and the clustering by their rows in the history
tables) and skipped, so no history row is written twice. Every step either
replaces a whole table or appends rows keyed by the run id, so running a
step again is harmless.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import (
    MART_TABLE,
    NUTRITION,
    REFRESH_LOG_TABLE,
    RESULTS_TABLE,
    SOURCE_TABLE,
    Contract,
)
from martkit.functions.runs import Run
from martkit.plans.ingest import run_load
from martkit.plans.mart import refresh_mart, run_recorded
from martkit.plans.segment import cluster_mart
from martkit.session import join
from martkit.sources.tables import ParquetStore

STEPS = ("load", "mart", "cluster")
LEDGER_TABLE = "pipeline_steps"


class StepInterrupted(RuntimeError):
    """Raised on purpose to stop a run after a given step."""


def _ledger_has(store: ParquetStore, run_id: str, step: str) -> bool:
    if not store.exists(LEDGER_TABLE):
        return False
    rows = store.read(LEDGER_TABLE).where((F.col("run_id") == run_id) & (F.col("step") == step))
    return bool(rows.limit(1).count())


def _ledger_add(spark: SparkSession, store: ParquetStore, run_id: str, step: str) -> None:
    row = spark.createDataFrame([(run_id, step, datetime.now(timezone.utc))],
                                "run_id string, step string, finished_at timestamp")
    store.append(row, LEDGER_TABLE)


def finished_steps(store: ParquetStore, run_id: str) -> set[str]:
    """Which steps of `run_id` are already done."""
    done = set()
    if _ledger_has(store, run_id, "load"):
        done.add("load")
    if run_recorded(store, REFRESH_LOG_TABLE, run_id):
        done.add("mart")
    if run_recorded(store, RESULTS_TABLE, run_id):
        done.add("cluster")
    return done


class MartReplacedError(RuntimeError):
    """Another run replaced the mart, and the store keeps no earlier one."""


def mart_of_run(store: ParquetStore, run_id: str) -> DataFrame:
    """The mart as the refresh of `run_id` left it, whatever ran since."""
    at = store.read(REFRESH_LOG_TABLE).where(F.col("run_id") == run_id).select("created_at", "rows_in_mart").first()
    for mart in store.snapshots(MART_TABLE):
        if not at.rows_in_mart or mart.where(F.col("refreshed_at") == F.lit(at.created_at)).limit(1).count():
            return mart.where(F.col("refreshed_at") == F.lit(at.created_at))
    raise MartReplacedError(f"The mart of run '{run_id}' is gone; start a new run")


def run_pipeline(
    raw: DataFrame,
    store: ParquetStore,
    run: Run,
    output_dir: str,
    contract: Contract = NUTRITION,
    k: int = 5,
    seed: int = 42,
    fraction: float = 1.0,
    resume: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Load -> refresh -> cluster; returns this run's cluster rows.

    With `resume`, finished steps of the same run id are skipped.
    `stop_after` names a step after which the run stops with
    StepInterrupted (used to exercise restarts).
    """
    spark = raw.sparkSession
    done = finished_steps(store, run.run_id) if resume else set()
    # A finished later step implies the earlier ones finished too.
    if "cluster" in done:
        done |= {"load", "mart"}
    if "mart" in done:
        done.add("load")

    if "load" not in done:
        run_load(raw, store, contract, SOURCE_TABLE)
        _ledger_add(spark, store, run.run_id, "load")
    if stop_after == "load":
        raise StepInterrupted("stopped after load")

    if "mart" not in done:
        refresh_mart(store.read(SOURCE_TABLE), store, run, contract,
                     source_table=SOURCE_TABLE, mart_table=MART_TABLE,
                     log_table=REFRESH_LOG_TABLE, records_dir=join(output_dir, "mart_runs"))
    if stop_after == "mart":
        raise StepInterrupted("stopped after mart")

    if "cluster" not in done:
        mart = mart_of_run(store, run.run_id) if "mart" in done else store.read(MART_TABLE)
        cluster_mart(mart, store, run, join(output_dir, "model_from_mart"),
                     contract, k, seed, fraction, source_table=MART_TABLE,
                     results_table=RESULTS_TABLE, url=getattr(store, "url", None))
    if stop_after == "cluster":
        raise StepInterrupted("stopped after cluster")
    return store.read(RESULTS_TABLE).where(F.col("run_id") == run.run_id)


def stored_row_counts(store: ParquetStore,
                      tables=(SOURCE_TABLE, MART_TABLE, REFRESH_LOG_TABLE, RESULTS_TABLE)) -> DataFrame:
    """(table_name, row_count) for each stored table, one count per table."""
    frames = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
