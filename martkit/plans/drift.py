"""How the segments' shares have moved since their model was trained.

Every refresh brings other products. Labelling its mart with the segmentation
that was in force at the time, and comparing the segments' shares with those at
training, shows when the model should be trained anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, Contract
from martkit.operators.asof import join_as_of
from martkit.plans.changes import _BOUNDS, _NUMBERS, mart_rows
from martkit.session import read_input

MART = "dm_product_nutrition"
STAMP = r"^(\d{8}T\d{6}Z)"


def usable_models(clusters: DataFrame, source_table: str = MART, contract: Contract = NUTRITION) -> DataFrame:
    """Stored clustering runs by the time they were recorded: `model_run_id`,
    `since`, `total` and their `centres`. Exact repeats count once; runs with
    a repeated cluster or an average that is not a number are left out."""
    averages = F.array(*[F.col(f"avg_{f}") for f in contract.feature_names])
    centre = F.struct("cluster_id", "cluster_count", averages.alias("at"))
    broken = F.exists(averages, lambda a: a.isNull() | F.isnan(a) | (F.abs(a) == float("inf")))
    runs = clusters.where(F.col("source_table") == source_table).distinct().groupBy("run_id", "created_at").agg(
        F.sort_array(F.collect_list(centre)).alias("centres"), F.sum("cluster_count").alias("total"),
        F.max(broken).alias("broken"), F.count_distinct("cluster_id").alias("ids"))
    whole = runs.where(~F.col("broken") & (F.col("ids") == F.size("centres")))
    return whole.groupBy(F.col("created_at").alias("since")).agg(
        F.max(F.struct("run_id", "total", "centres")).alias("model")).select(
        "since", F.col("model.run_id").alias("model_run_id"), "model.total", "model.centres")


def segment_shares(snapshots: DataFrame, clusters: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """Per refresh and cluster of the model in force: `rows` of the mart that
    are nearest to it, their `share`, and the cluster's `trained_share`.

    Distances are taken per feature in standard deviations of the refresh's
    mart; features that are constant there do not count. Refreshes without a
    time in their id, mart rows or an earlier model give none.
    """
    features = contract.feature_names
    marts = mart_rows(snapshots, contract)
    spread = F.array(*[F.when(F.min(f) < F.max(f), F.stddev_samp(f)) for f in features])
    refreshes = marts.groupBy("_run").agg(F.count("*").alias("size"), spread.alias("spread")).withColumn(
        "at", F.try_to_timestamp(F.concat(F.translate(F.regexp_extract("_run", STAMP, 1), "TZ", " "), F.lit("+0000")),
                                 F.lit("yyyyMMdd HHmmssZ"))).where("at is not null")
    judged = join_as_of(refreshes, "at", usable_models(clusters, contract=contract), "since").where("since is not null")
    model = F.broadcast(judged.withColumnRenamed("_run", "_of"))  # one row a refresh

    values = F.array(*[F.col(f) for f in features])
    steps = lambda centre: F.zip_with(F.zip_with(values, centre["at"], lambda v, a: v - a), "spread",
                                      lambda d, s: F.coalesce(F.pow(d / s, F.lit(2.0)), F.lit(0.0)))
    distances = F.transform("centres", lambda centre: F.struct(
        F.aggregate(steps(centre), F.lit(0.0), lambda total, x: total + x).alias("far"), centre["cluster_id"].alias("id")))
    nearest = marts.join(model, F.col("_run") == F.col("_of")).groupBy("_run", F.array_min(distances)["id"].alias("_id")).agg(
        F.count("*").alias("_rows"))
    every = judged.select("_run", "model_run_id", "size", "total", F.inline("centres"))
    found = nearest.withColumnRenamed("_run", "_of")
    rows = F.coalesce("_rows", F.lit(0).cast("bigint"))
    return every.join(found, (F.col("_run") == F.col("_of")) & (F.col("cluster_id") == F.col("_id")), "left").select(
        F.col("_run").alias("run_id"), "model_run_id", "cluster_id", rows.alias("rows"),
        (rows / F.col("size")).alias("share"), (F.col("cluster_count") / F.col("total")).alias("trained_share"))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares of every refresh whose source snapshot is kept."""
    return segment_shares(read_input(spark, data_dir, "source_snapshots"), read_input(spark, data_dir, "dm_kmeans_clusters"))


_AVERAGES = [f"avg_{f}" for f in NUTRITION.feature_names]
_BROKEN = " OR ".join(f"{a} IS NULL OR NOT isfinite({a})" for a in _AVERAGES)
_DISTANCE = " + ".join(f"coalesce(pow(({f} - avg_{f}) / nullif(s_{f}, 0), 2), 0)" for f in NUTRITION.feature_names)
_SPREADS = ", ".join(f"CASE WHEN min({f}) < max({f}) THEN stddev_samp({f}) END AS s_{f}" for f in NUTRITION.feature_names)
SEGMENT_DRIFT_SQL = f"""
WITH rows AS (SELECT *, row_number() OVER () AS row FROM (SELECT run_id, {_NUMBERS} FROM source_snapshots) WHERE {_BOUNDS}),
marts AS (SELECT run_id, count(*) AS size, {_SPREADS}, try_strptime(regexp_extract(run_id, '{STAMP}', 1), '%Y%m%dT%H%M%SZ') AS at
    FROM rows GROUP BY run_id),
clusters AS (SELECT DISTINCT * FROM dm_kmeans_clusters WHERE source_table = '{MART}'),
models AS (SELECT created_at, max(run_id) AS model_run_id FROM (SELECT created_at, run_id FROM clusters
    GROUP BY created_at, run_id HAVING count(*) = count(DISTINCT cluster_id) AND NOT bool_or({_BROKEN})) GROUP BY created_at),
used AS (SELECT marts.*, model_run_id, created_at FROM marts ASOF JOIN models ON marts.at >= models.created_at),
centres AS (SELECT used.*, clusters.* EXCLUDE (run_id, created_at), sum(cluster_count) OVER (PARTITION BY used.run_id) AS total
    FROM used JOIN clusters ON clusters.run_id = model_run_id AND clusters.created_at = used.created_at),
nearest AS (SELECT rows.run_id, arg_min(cluster_id, ({_DISTANCE}, cluster_id)) AS cluster_id
    FROM rows JOIN centres USING (run_id) GROUP BY rows.run_id, row),
counted AS (SELECT run_id, cluster_id, count(*) AS n FROM nearest GROUP BY ALL)
SELECT centres.run_id, model_run_id, cluster_id, coalesce(n, 0) AS rows, coalesce(n, 0) / size AS share,
       cluster_count / total AS trained_share FROM centres LEFT JOIN counted USING (run_id, cluster_id)
"""
