"""Small report files: one-file CSV results and JSON run records."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv_report(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> str:
    """Write a small, already aggregated result as exactly one CSV part file
    with a header, replacing the previous report in `path`.

    Only for bounded results such as a k-row cluster profile: the rows pass
    through one task so that one file is written.
    """
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def redact_url(url: str | None) -> str | None:
    """What a record may say of a connection URL: its scheme, host, port and
    database, of the forms `jdbc:kind://host:port/name` and
    `jdbc:kind:...@//host:port/name`. User names, passwords and options can
    stand anywhere else, so everything else goes; of other forms, only the
    scheme is left."""
    if url is None:
        return None
    scheme = re.match(r"(?:jdbc:)?[A-Za-z][\w+.-]*:", url)
    if not scheme:
        return ""
    place = re.search(r"//(?:.*@(?://)?)?([A-Za-z0-9.-]+(?::\d+)?)(/[\w$-]+)?(?=[?;&#]|$)", url.split("?")[0].split(";")[0])
    return scheme[0] + (f"//{place[1]}{place[2] or ''}" if place else "")


def utc_text(at: datetime) -> str:
    """ISO-8601 UTC text 'yyyy-MM-ddTHH:mm:ssZ'."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


MART_RECORD_FIELDS = ("run_id", "source_table", "mart_table", "rows_in_source", "rows_in_mart",
                      "dropped_rows", "created_at_utc")
MODEL_RECORD_FIELDS = ("run_id", "created_at_utc", "url", "source_table", "results_table", "k",
                       "seed", "sample_fraction", "features", "rows_from_mart",
                       "rows_for_training", "silhouette", "model_path")


def utc_clock(column: str) -> Column:
    """A timestamp's whole seconds on the UTC clock, whatever the session's
    time zone, whose clock may skip or repeat hours."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({column}))")


def mart_records(log: DataFrame) -> DataFrame:
    """Refresh-log rows as mart run records (seven fields), distributed."""
    return log.select(
        "run_id", "source_table", "mart_table", "rows_in_source", "rows_in_mart", "dropped_rows",
        F.concat(F.replace(utc_clock("created_at").cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
        .alias("created_at_utc"),
    )


def model_record(spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
    """One clustering run record (thirteen fields); the URL is redacted."""
    v = dict(values)
    v["url"] = redact_url(v.get("url"))
    schema = (
        "run_id string, created_at_utc string, url string, source_table string, "
        "results_table string, k int, seed int, sample_fraction double, "
        "features array<string>, rows_from_mart bigint, rows_for_training bigint, "
        "silhouette double, model_path string"
    )
    row = tuple(v.get(f) for f in MODEL_RECORD_FIELDS)
    return spark.createDataFrame([row], schema)


def write_run_metrics(records: DataFrame, path: str, mode: str = "append") -> str:
    """Write run records as JSON documents, one per line (JSON Lines).

    Spark's JSON writer escapes quotes and backslashes, so text reads back
    unchanged; NULL fields are written as null.
    """
    records.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path