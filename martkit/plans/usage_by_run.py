"""CPU time and memory of the pods under each clustering run.

Every new segmentation changes what the pods compute. Charging their use to
the run in force at the time shows what each change cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.asof import join_as_of
from martkit.operators.utilisation import BYTES_PER_MIB, SAMPLE, reading_steps
from martkit.plans.utilisation import _STEPS_SQL
from martkit.session import read_input


def usage_by_run(readings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per clustering run and app: rate samples, CPU seconds and greatest
    memory use of the time in which the run was the newest. Samples before
    the first run have none.

    Samples are added up per app and polling round first, so only those sums
    meet the runs. Of runs recorded at the same time the one with the greatest
    id counts.
    """
    steps = reading_steps(readings.select("app", "pod", "tick", "time_ns", "cpu_usage_ns", "memory_bytes"))
    used = (F.col("cpu_usage_ns") - F.col("prev_counter")).cast("decimal(20,0)")
    rounds = steps.where(F.col("step") == SAMPLE).groupBy("app", "tick").agg(
        F.count("*").alias("samples"), F.sum(used).alias("used"), F.max("memory_bytes").alias("memory"))
    runs = clusters.groupBy(F.col("created_at").alias("model_created_at")).agg(F.max("run_id").alias("model_run_id"))
    charged = join_as_of(rounds, "tick", runs, "model_created_at")
    return charged.groupBy("model_run_id", "model_created_at", "app").agg(
        F.sum("samples").alias("samples"), (F.sum("used").cast("double") / 1e9).alias("cpu_seconds"),
        (F.max("memory") / BYTES_PER_MIB).alias("peak_memory_mib"))


def usage_by_clustering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pod readings charged to the stored clustering runs."""
    return usage_by_run(read_input(spark, data_dir, "pod_readings"), read_input(spark, data_dir, "dm_kmeans_clusters"))


USAGE_BY_CLUSTERING_RUN_SQL = _STEPS_SQL + """,
samples AS (SELECT app, tick, cpu_usage_ns - prev_cpu AS delta, memory_bytes FROM steps WHERE step = 'sample'),
runs AS (SELECT created_at, max(run_id) AS run_id FROM dm_kmeans_clusters GROUP BY created_at)
SELECT runs.run_id AS model_run_id, runs.created_at AS model_created_at, app, count(*) AS samples,
       CAST(sum(delta) AS DOUBLE) / 1e9 AS cpu_seconds, max(memory_bytes) / 1048576.0 AS peak_memory_mib
FROM samples ASOF LEFT JOIN runs ON samples.tick >= runs.created_at
GROUP BY ALL
"""
