"""Counts and checks around a mart refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import Contract
from martkit.functions.numbers import parse_decimal_comma
from martkit.operators.filters import drop_reason, valid

REFRESH_LOG_SCHEMA = (
    "run_id string, source_table string, mart_table string, rows_in_source bigint, "
    "rows_in_mart bigint, dropped_rows bigint, created_at timestamp"
)


def source_and_valid_counts(source: DataFrame, contract: Contract) -> DataFrame:
    """One pass over the source: all rows and rows the mart rule keeps."""
    return source.agg(
        F.count(F.lit(1)).alias("rows_in_source"),
        F.count_if(valid(contract)).alias("rows_in_mart"),
    )


def refresh_log_row(
    spark: SparkSession,
    run_id: str,
    source_table: str,
    mart_table: str,
    rows_in_source: int,
    rows_in_mart: int,
    at: datetime,
) -> DataFrame:
    """The refresh log's row for one run; dropped rows are the difference."""
    return spark.createDataFrame(
        [(run_id, source_table, mart_table, int(rows_in_source), int(rows_in_mart),
          int(rows_in_source) - int(rows_in_mart), at)],
        REFRESH_LOG_SCHEMA,
    )


def refresh_audit(source: DataFrame, contract: Contract, run_id: str, source_table: str,
                  mart_table: str, at: datetime) -> DataFrame:
    """The log row of a refresh, with both counts from one aggregate over the
    source; it stays a lazy one-row DataFrame."""
    counts = source_and_valid_counts(source, contract)
    return counts.select(
        F.lit(run_id).alias("run_id"),
        F.lit(source_table).alias("source_table"),
        F.lit(mart_table).alias("mart_table"),
        "rows_in_source",
        "rows_in_mart",
        (F.col("rows_in_source") - F.col("rows_in_mart")).alias("dropped_rows"),
        F.lit(at).cast("timestamp").alias("created_at"),
    )


def drop_reasons(source: DataFrame, contract: Contract) -> DataFrame:
    """Rows per first failed rule ('incomplete', 'out_of_range:<feature>')
    and 'kept' for valid rows."""
    return source.groupBy(drop_reason(contract).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def rejected_rows(source: DataFrame, contract: Contract) -> DataFrame:
    """The source rows the mart drops, as stored, each with its reason."""
    return source.select(*source.columns, drop_reason(contract).alias("reason")).where(
        F.col("reason") != "kept"
    )


def parse_failures(feed: DataFrame, contract: Contract) -> DataFrame:
    """Per raw feature column: values present, unparseable, not finite and
    finite but out of range. Each value is parsed once in a projection, one
    aggregate pass counts, then the six result columns are unpivoted with
    `stack`."""
    parsed = feed.select(
        *[F.col("`" + f.raw + "`").alias(f"r{i}") for i, f in enumerate(contract.features)],
        *[parse_decimal_comma(F.col("`" + f.raw + "`")).alias(f"p{i}")
          for i, f in enumerate(contract.features)],
    )
    aggs = []
    for i, f in enumerate(contract.features):
        raw, value = F.col(f"r{i}"), F.col(f"p{i}")
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        aggs += [
            F.count(raw).alias(f"{f.name}__present"),
            F.count_if(raw.isNotNull() & value.isNull()).alias(f"{f.name}__unparsed"),
            F.count_if(value.isNotNull() & ~finite).alias(f"{f.name}__not_finite"),
            F.count_if(finite & ~value.between(f.low, f.high)).alias(f"{f.name}__out_of_range"),
        ]
    wide = parsed.agg(*aggs)
    names = contract.feature_names
    stack_args = ", ".join(
        f"'{n}', `{n}__present`, `{n}__unparsed`, `{n}__not_finite`, `{n}__out_of_range`"
        for n in names
    )
    return wide.selectExpr(
        f"stack({len(names)}, {stack_args}) as "
        "(column_name, present, unparsed, not_finite, out_of_range)"
    )


def inconsistent_log_rows(log: DataFrame) -> DataFrame:
    """Refresh-log rows whose counts do not add up, with the gap."""
    gap = F.col("rows_in_source") - F.col("rows_in_mart") - F.col("dropped_rows")
    bad = (
        (gap != 0)
        | (F.col("rows_in_mart") > F.col("rows_in_source"))
        | (F.col("rows_in_source") < 0)
        | (F.col("rows_in_mart") < 0)
        | (F.col("dropped_rows") < 0)
    )
    return log.where(F.coalesce(bad, F.lit(True))).select(
        "run_id", "created_at", "rows_in_source", "rows_in_mart", "dropped_rows",
        gap.alias("gap"),
    )
