"""Refreshing the nutrition mart from the source table.

The mart is a full snapshot of the valid source rows (every feature present,
not NaN and inside its closed range), with text trimmed and two lineage
columns. Each refresh appends one row to the refresh log and writes a JSON
run record. Counts are observed on the same pass that writes the mart, so
the log always agrees with what was written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martkit.contract import (
    MART_TABLE,
    NUTRITION,
    REFRESH_LOG_RULES,
    REFRESH_LOG_TABLE,
    Contract,
)
from martkit.functions.runs import Run
from martkit.operators.audit import refresh_log_row, rejected_rows
from martkit.operators.columns import project_mart, require_columns
from martkit.operators.filters import keep_valid, valid
from martkit.operators.history import refuse_bad_append
from martkit.operators.lineage import add_lineage
from martkit.session import join
from martkit.sources.reports import mart_records, write_run_metrics
from martkit.sources.tables import ParquetStore


class RunAlreadyRecordedError(RuntimeError):
    """The run id is already in a history table."""


def build_mart(source: DataFrame, contract: Contract = NUTRITION,
               source_table: str = "product_nutrition", at=None) -> DataFrame:
    """Valid source rows with trimmed text and lineage (lazy).

    Columns are checked before anything is read; the filter and projection
    compile into one scan stage with no shuffle.
    """
    require_columns(source, contract.required, source_table)
    projected = project_mart(source, contract)
    kept = projected.where(keep_valid(contract))
    if at is None:
        return kept.withColumns({"source_table": F.lit(source_table),
                                 "refreshed_at": F.current_timestamp()})
    return add_lineage(kept, source_table, at)


def run_recorded(store: ParquetStore, table: str, run_id: str) -> bool:
    """Whether `table` already holds a row of `run_id` (a pushed-down filter)."""
    if not store.exists(table):
        return False
    return bool(store.read(table).where(F.col("run_id") == run_id).limit(1).count())


@dataclass(frozen=True)
class RefreshResult:
    run_id: str
    rows_in_source: int
    rows_in_mart: int
    log_row: DataFrame

    @property
    def dropped_rows(self) -> int:
        return self.rows_in_source - self.rows_in_mart


def refresh_mart(
    source: DataFrame,
    store: ParquetStore,
    run: Run,
    contract: Contract = NUTRITION,
    source_table: str = "product_nutrition",
    mart_table: str = MART_TABLE,
    log_table: str = REFRESH_LOG_TABLE,
    records_dir: str | None = None,
    quarantine_table: str | None = None,
) -> RefreshResult:
    """Replace the mart, append the log row and write the run record.

    Order of work: column, run-id and log-rule checks (nothing written yet), one
    pass that writes the mart while observing source and mart counts, then
    the log append and the JSON record.
    """
    require_columns(source, contract.required, source_table)
    if run_recorded(store, log_table, run.run_id):
        raise RunAlreadyRecordedError(f"Run id '{run.run_id}' is already in {log_table}")
    # The log row's rules hold or fail whatever its counts will be.
    existing = store.read(log_table) if store.exists(log_table) else None
    refuse_bad_append(refresh_log_row(source.sparkSession, run.run_id, source_table, mart_table, 0, 0, run.at),
                      existing, log_table, **REFRESH_LOG_RULES)
    obs = Observation(f"refresh-{run.run_id}")
    projected = project_mart(source, contract).observe(
        obs,
        F.count(F.lit(1)).alias("rows_in_source"),
        F.count_if(valid(contract)).alias("rows_in_mart"),
    )
    mart = add_lineage(projected.where(valid(contract)), source_table, run.at)
    store.overwrite(mart, mart_table)
    metrics = obs.get
    rows_in_source, rows_in_mart = int(metrics["rows_in_source"]), int(metrics["rows_in_mart"])
    if quarantine_table:
        store.overwrite(rejected_rows(source.select(*contract.required), contract),
                        quarantine_table)
    log_row = refresh_log_row(source.sparkSession, run.run_id, source_table, mart_table,
                              rows_in_source, rows_in_mart, run.at)
    if records_dir:
        write_run_metrics(mart_records(log_row), join(records_dir, f"mart_run={run.run_id}"),
                          mode="overwrite")
    # The log row marks the refresh as done, so it is written last.
    store.append(log_row, log_table)
    return RefreshResult(run.run_id, rows_in_source, rows_in_mart, log_row)
