"""Sources and sinks: delimited files, stored tables (Parquet, JDBC),
report files and persisted models."""

from martkit.sources.delimited import read_delimited, write_delimited
from martkit.sources.models import load_model, save_model
from martkit.sources.reports import (
    mart_records,
    model_record,
    read_csv_report,
    redact_url,
    write_csv_report,
    write_run_metrics,
)
from martkit.sources.tables import JdbcStore, ParquetStore, append_table, overwrite_table

__all__ = [
    "JdbcStore",
    "ParquetStore",
    "append_table",
    "load_model",
    "mart_records",
    "model_record",
    "overwrite_table",
    "read_csv_report",
    "read_delimited",
    "redact_url",
    "save_model",
    "write_csv_report",
    "write_delimited",
    "write_run_metrics",
]
