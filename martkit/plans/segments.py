"""Clustering jobs on the nutrition mart, each a function of (spark, data_dir).

The mart rows are build_mart's rows of `typed_products`. The fitted jobs use
MLlib (assembler, scaler, k-means, evaluator). The profile jobs label rows by
five fixed centres, so their output is exact and reproducible.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import MART_TABLE, NUTRITION
from martkit.functions.runs import new_run
from martkit.operators import clustering as cl
from martkit.operators.columns import project_training
from martkit.operators.filters import valid
from martkit.plans import mart, pipeline
from martkit.plans.nutrition import FEED, TYPED, loaded_feed, typed, typed_mart
from martkit.plans.oracle_sql import (
    sql_fixed_centre_labels,
    sql_silhouette,
    sql_trim,
    sql_valid,
)
from martkit.plans.segment import cluster_mart as run_cluster_job
from martkit.plans.segment import best_trial, sample_rows, segment, try_cluster_counts
from martkit.session import join, read_input, work_dir
from martkit.sources.models import load_model, save_model
from martkit.sources.tables import ParquetStore

FEATURES = NUTRITION.feature_names
K = 5
SEED = 42

# Five fixed centres in original units, each (energy_kcal, fat, carbohydrates,
# sugars, proteins, salt) per 100 g, numbered 0 to 4.
PROFILE_CENTRES = (
    (40.0, 0.2, 9.0, 8.0, 0.3, 0.03),
    (110.0, 5.0, 6.0, 5.0, 7.0, 0.25),
    (510.0, 28.0, 55.0, 4.0, 7.0, 1.4),
    (820.0, 91.0, 1.0, 0.5, 0.5, 0.6),
    (360.0, 4.0, 70.0, 9.0, 11.0, 0.9),
)

_MART_SQL = (
    f"SELECT {sql_trim('product_code')} AS product_code, {sql_trim('product_name')} AS product_name, "
    f"{sql_trim('brands')} AS brands, {', '.join(FEATURES)} FROM typed_products "
    f"WHERE {sql_valid(NUTRITION)}"
)
_LABELLED_SQL = sql_fixed_centre_labels(NUTRITION, PROFILE_CENTRES, _MART_SQL)


def fixed_centre_labels(rows: DataFrame) -> tuple[DataFrame, cl.FeatureStats]:
    """Rows with cluster_id = nearest fixed centre after standardising by the
    rows' own mean and sample standard deviation (one small aggregate), and
    those statistics."""
    stats = cl.feature_stats(rows, NUTRITION)
    return rows.withColumn(cl.CLUSTER, cl.nearest_centre(stats, PROFILE_CENTRES)), stats


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed-centre cluster: rows and mean features in original units."""
    labelled, _ = fixed_centre_labels(typed_mart(spark, data_dir))
    return cl.profile_clusters(labelled, NUTRITION)


_PROFILE_SELECT = (
    "SELECT cluster_id, count(*) AS cluster_count, "
    + ", ".join(f"avg({f}) AS avg_{f}" for f in FEATURES)
    + f" FROM ({_LABELLED_SQL}) GROUP BY cluster_id"
)
CLUSTER_PROFILE_SQL = _PROFILE_SELECT


def ordered_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-centre profile in ascending cluster_id."""
    return cluster_profile(spark, data_dir).orderBy("cluster_id")


ORDERED_PROFILE_SQL = _PROFILE_SELECT + " ORDER BY cluster_id"


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the fixed-centre labelling in standardised space."""
    labelled, stats = fixed_centre_labels(typed_mart(spark, data_dir))
    scaled = labelled.select(array_to_vector(cl.scaled_array(stats)).alias(cl.SCALED_VECTOR),
                             cl.CLUSTER)
    counts = labelled.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct(cl.CLUSTER).alias("clusters")).first()
    score = cl.silhouette(scaled)
    return spark.createDataFrame([(float(score), int(counts["rows"]), int(counts["clusters"]))],
                                 "silhouette double, rows bigint, clusters int")


SILHOUETTE_SQL = sql_silhouette(NUTRITION, _LABELLED_SQL)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with their six features packed in contract order."""
    assembled = cl.assemble(typed_mart(spark, data_dir), NUTRITION)
    return assembled.select("product_code", vector_to_array(cl.RAW_VECTOR).alias("features"))


ASSEMBLE_FEATURES_SQL = (
    f"SELECT product_code, [{', '.join(FEATURES)}] AS features FROM ({_MART_SQL})"
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with features standardised by the mart's mean and sample
    standard deviation (MLlib StandardScaler)."""
    assembled = cl.assemble(typed_mart(spark, data_dir), NUTRITION)
    _, scaled = cl.standardize(assembled)
    return scaled.select("product_code", vector_to_array(cl.SCALED_VECTOR).alias("scaled"))


STANDARDIZE_FEATURES_SQL = (
    f"WITH l AS ({_LABELLED_SQL}) SELECT product_code, "
    f"[{', '.join('z_' + f for f in FEATURES)}] AS scaled FROM l"
)


def _fit_typed_mart(spark: SparkSession, data_dir: str):
    rows = project_training_with_code(typed_mart(spark, data_dir))
    model = cl.fit_clusters(rows, NUTRITION, K, SEED)
    return model, rows


def project_training_with_code(mart_rows: DataFrame) -> DataFrame:
    return mart_rows.select("product_code", *FEATURES)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres (standardised space) and sizes of a k=5, seed 42 fit."""
    model, rows = _fit_typed_mart(spark, data_dir)
    return cl.centres_frame(model, cl.assign_clusters(model, rows))


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows labelled with the nearest fitted centre."""
    model, rows = _fit_typed_mart(spark, data_dir)
    return cl.assign_clusters(model, rows).select("product_code", *FEATURES, cl.CLUSTER)


def cluster_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from typed_products, then run the clustering job on
    it: model, CSV profile, run record and appended results rows."""
    root = work_dir(spark, "cluster_mart")
    store = ParquetStore(spark, join(root, "tables"))
    run = new_run()
    mart.refresh_mart(typed(spark, data_dir), store, run, NUTRITION, source_table=TYPED)
    return run_cluster_job(store.read(MART_TABLE), store, run, join(root, "model_from_mart"),
                           NUTRITION, K, SEED, 1.0, source_table=MART_TABLE)


def sampled_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a 10 % Bernoulli sample of the mart and profile that sample."""
    seg = segment(typed_mart(spark, data_dir), NUTRITION, K, SEED, fraction=0.1,
                  source_table=MART_TABLE)
    seg.release()
    return seg.profile.withColumns({
        "rows_from_mart": F.lit(seg.rows_from_mart).cast("bigint"),
        "rows_for_training": F.lit(seg.rows_for_training).cast("bigint"),
        "silhouette": F.lit(float(seg.silhouette)),
    })


def training_projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_training(typed_mart(spark, data_dir), NUTRITION, MART_TABLE)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10 % Bernoulli sample of the training projection."""
    return sample_rows(training_projection_rows(spark, data_dir), 0.1, SEED)


def min_rows_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for training at fraction 1 and k; fails when rows < k."""
    rows = project_training(typed_mart(spark, data_dir), NUTRITION, MART_TABLE)
    n = cl.require_rows(sample_rows(rows, 1.0, SEED).count(), K)
    return spark.createDataFrame([(n, K)], "rows_for_training bigint, k int")


MIN_ROWS_GUARD_SQL = f"SELECT count(*) AS rows_for_training, 5 AS k FROM ({_MART_SQL})"


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on typed_products' mart, save, load back, and label the feed's
    valid rows with the loaded model (its own means, stds and centres)."""
    model, _ = _fit_typed_mart(spark, data_dir)
    path = join(work_dir(spark, "saved_model"), "model")
    save_model(model, path)
    loaded = load_model(path)
    new_rows = loaded_feed(spark, data_dir).where(valid(NUTRITION))
    return cl.assign_clusters(loaded, new_rows).select("product_code", *FEATURES, cl.CLUSTER)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits with 2 to 10 clusters side by side: centres (standardised space),
    cost and silhouette. The best one's model is saved and its clusters join
    the results history."""
    root = work_dir(spark, "choose_cluster_count")
    rows = typed_mart(spark, data_dir)
    trials = try_cluster_counts(rows, range(2, 11), NUTRITION, SEED)
    best = best_trial(trials)
    run_cluster_job(rows, ParquetStore(spark, join(root, "tables")), new_run(), join(root, "model_from_mart"),
                    NUTRITION, best.k, SEED, 1.0, source_table=MART_TABLE, model=best.model)
    return spark.createDataFrame(
        [(t.k, [c.tolist() for c in cl.kmeans_stage(t.model).clusterCenters()], t.cost, t.silhouette, t is best)
         for t in trials], "k int, centres array<array<double>>, cost double, silhouette double, chosen boolean")


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed -> source table -> mart -> clustering in one session; returns
    this run's appended cluster rows."""
    root = work_dir(spark, "end_to_end")
    store = ParquetStore(spark, join(root, "tables"))
    return pipeline.run_pipeline(read_input(spark, data_dir, FEED), store, new_run(),
                                 join(root, "outputs"), NUTRITION, K, SEED, 1.0)


def end_to_end_restart(spark: SparkSession, data_dir: str, stop_after: str = "mart") -> DataFrame:
    """Stop a run after `stop_after`, rerun it under the same id, and report
    the rows each stored table holds afterwards."""
    root = work_dir(spark, "end_to_end_restart")
    store = ParquetStore(spark, join(root, "tables"))
    raw = read_input(spark, data_dir, FEED)
    run = new_run()
    try:
        pipeline.run_pipeline(raw, store, run, join(root, "outputs"), NUTRITION, K, SEED, 1.0,
                              stop_after=stop_after)
    except pipeline.StepInterrupted:
        pass
    pipeline.run_pipeline(raw, store, run, join(root, "outputs"), NUTRITION, K, SEED, 1.0,
                          resume=True)
    return pipeline.stored_row_counts(store)
