"""Segmenting the mart with standardised k-means.

The job reads the mart, keeps the model's columns, samples (fraction < 1),
refuses to train on fewer than k rows, fits assembler + scaler + k-means,
scores the silhouette, profiles the clusters in original units, saves the
model, writes the profile as one CSV file and a JSON run record, and appends
one results row per cluster to the history table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.contract import CLUSTER_RESULTS_RULES, MART_TABLE, NUTRITION, RESULTS_TABLE, Contract
from martkit.functions.runs import Run
from martkit.operators.clustering import (
    DEFAULT_MAX_ITER,
    DEFAULT_TOL,
    SCALED_VECTOR,
    assembler,
    assign_clusters,
    fit_centres,
    fit_clusters,
    profile_clusters,
    require_rows,
    silhouette,
    standardize,
)
from martkit.operators.columns import project_training
from martkit.operators.history import refuse_bad_append
from martkit.operators.lineage import attach_run
from martkit.plans.mart import RunAlreadyRecordedError, run_recorded
from martkit.session import join
from martkit.sources.models import save_model
from martkit.sources.reports import model_record, utc_text, write_csv_report, write_run_metrics
from martkit.sources.tables import ParquetStore


def sample_rows(df: DataFrame, fraction: float = 1.0, seed: int = 42,
                key: list[str] | None = None) -> DataFrame:
    """Seeded Bernoulli sample without replacement; a fraction of 1 or more
    returns every row. Each task samples its own rows: no shuffle.

    Spark's sampler depends on how rows fall into partitions. With `key`,
    a row is kept when the first 32 bits of md5(seed, key) fall below the
    fraction, so the sample is the same under any partitioning (rows with
    equal keys are kept or dropped together).
    """
    if fraction >= 1.0:
        return df
    if key:
        bits = F.conv(F.substring(F.md5(F.concat_ws("\u0001", F.lit(str(seed)),
                                                     *[F.col(k).cast("string") for k in key])),
                                  1, 8), 16, 10).cast("double")
        return df.where(bits / F.lit(4294967296.0) < F.lit(float(fraction)))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def profile_columns(contract: Contract) -> list[str]:
    return ["cluster_id", "cluster_count", *[f"avg_{f}" for f in contract.feature_names]]


@dataclass
class Segmentation:
    model: PipelineModel
    rows_from_mart: int
    rows_for_training: int
    silhouette: float
    profile: DataFrame
    assigned: DataFrame
    training: DataFrame

    def release(self) -> None:
        """Drop the persisted training rows."""
        self.training.unpersist()


def segment(mart: DataFrame, contract: Contract = NUTRITION, k: int = 5, seed: int = 42,
            fraction: float = 1.0, source_table: str = MART_TABLE,
            max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
            model: PipelineModel | None = None) -> Segmentation:
    """Fit, score and profile (no writes); a `model` fitted before is used as it is.

    The training rows are persisted once (memory, spilling to disk) because
    the scaler, k-means, the silhouette and the profile each pass over them.
    The profile has k rows and is materialised once for its three uses.
    """
    prepared = project_training(mart, contract, source_table).select(*contract.feature_names)
    if fraction >= 1.0:
        training = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        rows_from_mart = training.count()
        rows_for_training = rows_from_mart
    else:
        rows_from_mart = prepared.count()
        training = sample_rows(prepared, fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
        rows_for_training = training.count()
    try:
        require_rows(rows_for_training, k)
    except ValueError:
        training.unpersist()
        raise
    model = model or fit_clusters(training, contract, k, seed, max_iter, tol)
    assigned = assign_clusters(model, training)
    score = silhouette(assigned)
    spark = mart.sparkSession
    profile_rows = profile_clusters(assigned, contract).orderBy("cluster_id").collect()
    profile = spark.createDataFrame(
        profile_rows,
        "cluster_id int, cluster_count bigint, "
        + ", ".join(f"avg_{f} double" for f in contract.feature_names),
    )
    return Segmentation(model, rows_from_mart, rows_for_training, score, profile, assigned,
                        training)


@dataclass(frozen=True)
class Trial:
    """A fit with one number of clusters, and how well it separates them."""

    k: int
    model: PipelineModel
    cost: float
    silhouette: float


def try_cluster_counts(mart: DataFrame, counts: Iterable[int], contract: Contract = NUTRITION,
                       seed: int = 42) -> list[Trial]:
    """A fit for every number of clusters in `counts`. The rows are read,
    standardised and kept once for all of them."""
    packed = assembler(contract)
    scaling, scaled = standardize(packed.transform(project_training(mart, contract).select(*contract.feature_names)))
    vectors = scaled.select(SCALED_VECTOR).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trials = []
        for k in counts:
            centres = fit_centres(vectors, k, seed)
            trials.append(Trial(k, PipelineModel([packed, scaling, centres]), centres.summary.trainingCost,
                                silhouette(centres.transform(vectors))))
        return trials
    finally:
        vectors.unpersist()


def best_trial(trials: list[Trial]) -> Trial:
    """The highest silhouette; of equal ones the fewest clusters."""
    return max(trials, key=lambda t: (t.silhouette, -t.k))


def cluster_mart(
    mart: DataFrame,
    store: ParquetStore,
    run: Run,
    output_dir: str,
    contract: Contract = NUTRITION,
    k: int = 5,
    seed: int = 42,
    fraction: float = 1.0,
    source_table: str = MART_TABLE,
    results_table: str = RESULTS_TABLE,
    url: str | None = None,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    model: PipelineModel | None = None,
) -> DataFrame:
    """Run the whole clustering job and return the appended results rows. With
    a `model` fitted before on the same rows, nothing is fitted anew."""
    if run_recorded(store, results_table, run.run_id):
        raise RunAlreadyRecordedError(f"Run id '{run.run_id}' is already in {results_table}")
    seg = segment(mart, contract, k, seed, fraction, source_table, max_iter, tol, model)
    model_path = join(output_dir, "model")
    values = {
        "run_id": run.run_id,
        "created_at_utc": utc_text(run.at),
        "url": url,
        "source_table": source_table,
        "results_table": results_table,
        "k": k,
        "seed": seed,
        "sample_fraction": float(fraction),
        "features": contract.feature_names,
        "rows_from_mart": seg.rows_from_mart,
        "rows_for_training": seg.rows_for_training,
        "silhouette": float(seg.silhouette),
        "model_path": model_path,
    }
    spark = mart.sparkSession
    results = attach_run(seg.profile, values, run.at, profile_columns(contract))
    existing = store.read(results_table) if store.exists(results_table) else None
    refuse_bad_append(results, existing, results_table, **CLUSTER_RESULTS_RULES)
    # Model, profile CSV and run record are independent: submit the three
    # writes together. The results append, which marks the run as done,
    # comes last.
    with ThreadPoolExecutor(max_workers=3) as pool:
        writes = [
            pool.submit(save_model, seg.model, model_path),
            pool.submit(write_csv_report, seg.profile, join(output_dir, "cluster_stats"),
                        ["cluster_id"]),
            pool.submit(write_run_metrics, model_record(spark, values), join(output_dir, "metrics"),
                        "overwrite"),
        ]
        for w in writes:
            w.result()
    store.append(results, results_table)
    seg.release()
    return store.read(results_table).where(F.col("run_id") == run.run_id)
