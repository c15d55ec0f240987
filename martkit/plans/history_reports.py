"""Reports over the stored history tables: the refresh log and the cluster
results. Each is a function of (spark, data_dir) reading `dm_refresh_log`
and `dm_kmeans_clusters` from `data_dir`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from martkit.contract import (
    CLUSTER_RESULTS_RULES,
    NUTRITION,
    REFRESH_LOG_RULES,
    REFRESH_LOG_TABLE,
    RESULTS_TABLE,
)
from martkit.operators import history
from martkit.operators.filters import valid
from martkit.operators.lineage import attach_run
from martkit.plans.oracle_sql import sql_round_half_away
from martkit.plans.segment import profile_columns
from martkit.session import join, read_input, work_dir
from martkit.sources.reports import mart_records, utc_clock, write_run_metrics

FEATURES = NUTRITION.feature_names
AVG_LIST = ", ".join(f"avg_{f}" for f in FEATURES)


def refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, REFRESH_LOG_TABLE)


def cluster_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, RESULTS_TABLE)


def latest_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three newest refresh-log rows with their counts."""
    return history.latest_refreshes(refresh_log(spark, data_dir), 3)


LATEST_REFRESHES_SQL = (
    "SELECT run_id, rows_in_source, rows_in_mart, dropped_rows FROM dm_refresh_log "
    "ORDER BY created_at DESC, run_id DESC, rows_in_source DESC, rows_in_mart DESC, "
    "dropped_rows DESC LIMIT 3"
)


def latest_cluster_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest cluster-result rows with the silhouette to 4 places."""
    return history.latest_cluster_results(cluster_results(spark, data_dir), 10)


LATEST_CLUSTER_RESULTS_SQL = (
    f"SELECT run_id, cluster_id, cluster_count, {sql_round_half_away('silhouette', 4)} AS silhouette "
    "FROM dm_kmeans_clusters ORDER BY created_at DESC, run_id DESC, cluster_id ASC, "
    "cluster_count DESC, silhouette DESC LIMIT 10"
)


def latest_run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run's distinct cluster rows, in cluster order."""
    return history.latest_run_clusters(cluster_results(spark, data_dir), FEATURES)


LATEST_RUN_CLUSTERS_SQL = (
    "WITH newest AS (SELECT run_id, created_at FROM dm_kmeans_clusters "
    "ORDER BY created_at DESC, run_id DESC LIMIT 1) "
    f"SELECT DISTINCT run_id, cluster_id, cluster_count, {AVG_LIST}, silhouette, created_at "
    "FROM dm_kmeans_clusters JOIN newest USING (run_id, created_at) ORDER BY cluster_id"
)


def cluster_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clustering run, newest first."""
    return history.cluster_run_history(cluster_results(spark, data_dir))


CLUSTER_RUN_HISTORY_SQL = (
    "SELECT run_id, created_at, source_table, k, seed, sample_fraction, rows_from_mart, "
    "rows_for_training, silhouette, count(DISTINCT cluster_id) AS clusters, "
    "CAST(sum(cluster_count) AS BIGINT) AS total_count FROM (SELECT DISTINCT * FROM dm_kmeans_clusters) "
    "GROUP BY ALL ORDER BY created_at DESC, run_id DESC"
)


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every results row's silhouette rounded to 4 places."""
    return history.round_metric(cluster_results(spark, data_dir), 4)


ROUND_METRIC_SQL = (
    f"SELECT run_id, cluster_id, {sql_round_half_away('silhouette', 4)} AS silhouette "
    "FROM dm_kmeans_clusters"
)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, NOT NULL and length violations in both history tables."""
    log = history.constraint_violations(refresh_log(spark, data_dir), REFRESH_LOG_TABLE,
                                        **REFRESH_LOG_RULES)
    res = history.constraint_violations(cluster_results(spark, data_dir), RESULTS_TABLE,
                                        **CLUSTER_RESULTS_RULES)
    return log.unionByName(res)


def _violations_sql(table: str, rules: dict) -> str:
    key = " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in rules["key"])
    parts = [f"SELECT '{table}' AS table_name, 'key' AS rule, {key} AS key_value, count(*) AS rows "
             f"FROM {table} GROUP BY 3 HAVING count(*) > 1"]
    for c in rules["not_null"]:
        parts.append(f"SELECT '{table}', 'not_null:{c}', {key}, count(*) FROM {table} "
                     f"WHERE {c} IS NULL GROUP BY 3")
    for c, n in rules["max_length"].items():
        parts.append(f"SELECT '{table}', 'length:{c}', {key}, count(*) FROM {table} "
                     f"WHERE length({c}) > {n} GROUP BY 3")
    return " UNION ALL ".join(parts)


CONSTRAINT_CHECK_SQL = (
    _violations_sql(REFRESH_LOG_TABLE, REFRESH_LOG_RULES) + " UNION ALL "
    + _violations_sql(RESULTS_TABLE, CLUSTER_RESULTS_RULES)
)

# The run stamped onto the profile rows by attach_run_metadata.
DEMO_RUN = {
    "run_id": "20260101T000000Z-0000abcd",
    "source_table": "dm_product_nutrition",
    "k": 5,
    "seed": 42,
    "sample_fraction": 1.0,
    "silhouette": 0.5,
    "model_path": "outputs/model_from_mart/model",
}


def attach_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every profile row of the results table with one run's values.

    rows_from_mart and rows_for_training are the profile's summed counts;
    that one number is a single aggregate, read once on the driver.
    """
    profile = cluster_results(spark, data_dir).select(*profile_columns(NUTRITION))
    total = profile.agg(F.sum("cluster_count")).first()[0] or 0
    values = dict(DEMO_RUN, rows_from_mart=int(total), rows_for_training=int(total))
    return attach_run(profile, values, datetime.now(timezone.utc), profile_columns(NUTRITION))


def verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment check in one table: source and mart row counts, the three
    newest refreshes and the ten newest cluster rows, tagged by section."""
    source = read_input(spark, data_dir, "typed_products")
    counts = source.agg(F.count(F.lit(1)).alias("source"),
                        F.count_if(valid(NUTRITION)).alias("mart"))
    schema_cols = ["section", "position", "run_id", "cluster_id", "row_count", "rows_in_source",
                   "rows_in_mart", "dropped_rows", "silhouette"]
    count_rows = counts.selectExpr(
        "stack(2, 'source_rows', source, 'mart_rows', mart) AS (section, row_count)"
    ).select(
        "section", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("int").alias("cluster_id"), "row_count",
        *[F.lit(None).cast("bigint").alias(c) for c in ("rows_in_source", "rows_in_mart", "dropped_rows")],
        F.lit(None).cast("double").alias("silhouette"),
    )
    refreshes = history.latest_refreshes(refresh_log(spark, data_dir), 3)
    refreshes = _numbered(refreshes, ["rows_in_source", "rows_in_mart", "dropped_rows", "run_id"]).select(
        F.lit("latest_refresh").alias("section"), "position", "run_id",
        F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("bigint").alias("row_count"),
        "rows_in_source", "rows_in_mart", "dropped_rows", F.lit(None).cast("double").alias("silhouette"),
    )
    clusters = history.latest_cluster_results(cluster_results(spark, data_dir), 10)
    clusters = _numbered(clusters, ["run_id", "cluster_id", "cluster_count", "silhouette"]).select(
        F.lit("latest_cluster_row").alias("section"), "position", "run_id", "cluster_id",
        F.col("cluster_count").alias("row_count"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("rows_in_source", "rows_in_mart", "dropped_rows")],
        "silhouette",
    )
    return count_rows.select(*schema_cols).unionByName(refreshes).unionByName(clusters)


def _numbered(top: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the report position to a small top-k result (at most k rows)."""
    rows = top.collect()
    spark = top.sparkSession
    data = [(i + 1, *[r[c] for c in cols]) for i, r in enumerate(rows)]
    schema = top.select(*cols).schema
    full = StructType([StructField("position", IntegerType())] + list(schema.fields))
    return spark.createDataFrame(data, full)


MART_RECORD_SCHEMA = (
    "run_id string, source_table string, mart_table string, rows_in_source bigint, "
    "rows_in_mart bigint, dropped_rows bigint, created_at_utc string"
)


def run_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refresh-log row written as a mart run record (JSON Lines), then
    read back from the written files."""
    path = join(work_dir(spark, "run_records"), "mart_runs")
    write_run_metrics(mart_records(refresh_log(spark, data_dir)), path, mode="overwrite")
    return spark.read.schema(MART_RECORD_SCHEMA).json(path)


RUN_METRICS_JSON_SQL = (
    "SELECT run_id, source_table, mart_table, rows_in_source, rows_in_mart, dropped_rows, "
    "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS created_at_utc FROM dm_refresh_log"
)


def refresh_drop_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and UTC month: refresh runs, rows read, rows dropped
    and the dropped share, from the refresh log (each log row counts)."""
    log = refresh_log(spark, data_dir)
    month = F.substring(utc_clock("created_at").cast("string"), 1, 7)
    return log.groupBy("source_table", month.alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_in_source").alias("rows_in_source"),
        F.sum("dropped_rows").alias("dropped_rows"),
    ).withColumn("dropped_share", F.try_divide(F.col("dropped_rows").cast("double"),
                                               F.col("rows_in_source").cast("double")))


REFRESH_DROP_TREND_SQL = (
    "SELECT source_table, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS runs, "
    "CAST(sum(rows_in_source) AS BIGINT) AS rows_in_source, CAST(sum(dropped_rows) AS BIGINT) AS dropped_rows, "
    "CASE WHEN sum(rows_in_source) = 0 THEN NULL ELSE sum(dropped_rows) / sum(rows_in_source) END "
    "AS dropped_share FROM dm_refresh_log GROUP BY 1, 2"
)
