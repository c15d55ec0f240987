"""Lineage and run stamps attached to output rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Run-level columns of the cluster results table, in table order, with types.
RUN_COLUMNS = (
    ("run_id", "string"),
    ("source_table", "string"),
    ("k", "int"),
    ("seed", "int"),
    ("sample_fraction", "double"),
    ("rows_from_mart", "bigint"),
    ("rows_for_training", "bigint"),
    ("silhouette", "double"),
    ("model_path", "string"),
)


def add_lineage(df: DataFrame, source_table: str, at: datetime) -> DataFrame:
    """Add `source_table` and `refreshed_at` (one run time on every row)."""
    return df.withColumns(
        {
            "source_table": F.lit(source_table),
            "refreshed_at": F.lit(at).cast("timestamp"),
        }
    )


def attach_run(profile: DataFrame, run_values: Mapping[str, object], at: datetime,
               profile_columns: list[str]) -> DataFrame:
    """Stamp every profile row with the run's nine values and `created_at`.

    Output columns follow the results table: the run values, then the
    profile columns, then created_at.
    """
    stamped = [F.lit(run_values[name]).cast(t).alias(name) for name, t in RUN_COLUMNS]
    return profile.select(
        *stamped,
        *[F.col(c) for c in profile_columns],
        F.lit(at).cast("timestamp").alias("created_at"),
    )
