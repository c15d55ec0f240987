"""Standardised k-means segmentation with MLlib.

Training rows are packed into a vector (contract order), standardised by the
training rows' mean and sample standard deviation, and clustered with
k-means under squared Euclidean distance. Everything runs as MLlib
estimators, so each Lloyd iteration is one distributed pass that broadcasts
k centres and sums k partial vectors per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.contract import Contract

RAW_VECTOR = "raw_features"
SCALED_VECTOR = "features"
CLUSTER = "cluster_id"

# Lloyd iterations run until no centre moves by more than rounding noise: then
# every centre is the mean of the rows nearest to it, which is what the profile
# reports. A fit that reaches the cap is refused.
DEFAULT_MAX_ITER = 300
DEFAULT_TOL = 1e-9


class NotEnoughRowsError(ValueError):
    """Fewer training rows than clusters."""


def assembler(contract: Contract, output: str = RAW_VECTOR) -> VectorAssembler:
    """Features to one vector in contract order; a NULL feature is an error."""
    return VectorAssembler(inputCols=contract.feature_names, outputCol=output,
                           handleInvalid="error")


def scaler(input_col: str = RAW_VECTOR, output: str = SCALED_VECTOR) -> StandardScaler:
    """(x - mean) / sample standard deviation; a constant feature becomes 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=True, withStd=True)


def assemble(df: DataFrame, contract: Contract, output: str = RAW_VECTOR) -> DataFrame:
    return assembler(contract, output).transform(df)


def standardize(df: DataFrame, input_col: str = RAW_VECTOR,
                output: str = SCALED_VECTOR) -> tuple[StandardScalerModel, DataFrame]:
    """Fit the scaler on `df` and scale it."""
    model = scaler(input_col, output).fit(df)
    return model, model.transform(df)


class NotConvergedError(RuntimeError):
    """A fit that reached its iteration cap, so its centres are not final."""


def kmeans(k: int = 5, seed: int = 42, max_iter: int = DEFAULT_MAX_ITER,
           tol: float = DEFAULT_TOL) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=SCALED_VECTOR,
                  predictionCol=CLUSTER, distanceMeasure="euclidean")


def fit_clusters(df: DataFrame, contract: Contract, k: int = 5, seed: int = 42,
                 max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL) -> PipelineModel:
    """Assembler, scaler and k-means fitted on `df`, as one pipeline."""
    packed = assembler(contract)
    scaling, scaled = standardize(packed.transform(df))
    return PipelineModel([packed, scaling, fit_centres(scaled, k, seed, max_iter, tol)])


def fit_centres(scaled: DataFrame, k: int = 5, seed: int = 42, max_iter: int = DEFAULT_MAX_ITER,
                tol: float = DEFAULT_TOL) -> KMeansModel:
    """k-means fitted on standardised vectors."""
    model = kmeans(k, seed, max_iter, tol).fit(scaled)
    if model.summary.numIter >= max_iter:
        raise NotConvergedError(f"k-means still moved its centres after {max_iter} iterations")
    return model


def kmeans_stage(model: PipelineModel) -> KMeansModel:
    return model.stages[-1]


def scaler_stage(model: PipelineModel) -> StandardScalerModel:
    return model.stages[1]


def assign_clusters(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Label rows with the nearest centre (lower id on ties) as int cluster_id."""
    out = model.transform(df)
    return out.withColumn(CLUSTER, F.col(CLUSTER).cast("int"))


def require_rows(count: int, k: int) -> int:
    """Refuse to train on fewer rows than clusters."""
    if count < k:
        raise NotEnoughRowsError(f"{k} clusters need {k} training rows or more; there are {count}")
    return count


def silhouette(assigned: DataFrame, features: str = SCALED_VECTOR,
               prediction: str = CLUSTER) -> float:
    """Mean silhouette with squared Euclidean distance.

    Spark's evaluator uses per-cluster sums (size, vector sum, sum of squared
    norms), so it needs one aggregate and one pass rather than all pairs. A
    singleton scores 0; fewer than two clusters is an error.
    """
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=prediction,
                                    metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    return evaluator.evaluate(assigned)


def profile_clusters(assigned: DataFrame, contract: Contract) -> DataFrame:
    """Per cluster: row count and the mean of each feature in original units."""
    return assigned.groupBy(F.col(CLUSTER).cast("int").alias(CLUSTER)).agg(
        F.count(F.lit(1)).alias("cluster_count"),
        *[F.avg(f).alias(f"avg_{f}") for f in contract.feature_names],
    )


def centres_frame(model: PipelineModel, assigned: DataFrame) -> DataFrame:
    """One row per centre: cluster_id, centre (standardised space) and size.

    The k centres are a driver-side array of k x d numbers; sizes come from a
    grouped count of the labelled rows.
    """
    spark = assigned.sparkSession
    centres = [(i, [float(v) for v in c]) for i, c in
               enumerate(kmeans_stage(model).clusterCenters())]
    frame = spark.createDataFrame(centres, "cluster_id int, centre array<double>")
    sizes = assigned.groupBy(CLUSTER).agg(F.count(F.lit(1)).alias("size"))
    return frame.join(sizes, CLUSTER, "left").select(
        CLUSTER, "centre", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature mean and sample standard deviation of a set of rows."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]


def feature_stats(df: DataFrame, contract: Contract) -> FeatureStats:
    """Means and sample standard deviations: one aggregate, 2 x d numbers."""
    names = contract.feature_names
    row = df.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(names)],
        *[F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(names)],
    ).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else math.nan
                  for i in range(len(names)))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0
                 for i in range(len(names)))
    return FeatureStats(tuple(names), means, stds)


def scaler_stats(model: PipelineModel, contract: Contract) -> FeatureStats:
    """The fitted scaler's means and standard deviations."""
    s = scaler_stage(model)
    return FeatureStats(tuple(contract.feature_names), tuple(float(v) for v in s.mean),
                        tuple(float(v) for v in s.std))


def scaled_values(stats: FeatureStats) -> list[Column]:
    """(x - mean) / std per feature, 0 where std is 0 or not finite."""
    out = []
    for name, m, s in zip(stats.names, stats.means, stats.stds):
        if s == 0.0 or not math.isfinite(s):
            out.append(F.lit(0.0))
        else:
            out.append((F.col(name) - F.lit(m)) / F.lit(s))
    return out


def scale_point(point: Sequence[float], stats: FeatureStats) -> list[float]:
    return [0.0 if (s == 0.0 or not math.isfinite(s)) else (v - m) / s
            for v, m, s in zip(point, stats.means, stats.stds)]


def nearest_centre(stats: FeatureStats, centres: Sequence[Sequence[float]],
                   scaled_centres: bool = False) -> Column:
    """Index of the centre nearest to the row's standardised features by
    squared Euclidean distance, ties to the lower index.

    `centres` are in original units unless `scaled_centres`. The k
    distances are plain column arithmetic; the smallest (distance, index)
    struct wins, which breaks ties by index.
    """
    xs = scaled_values(stats)
    pts = [list(c) if scaled_centres else scale_point(c, stats) for c in centres]
    cands = []
    for i, c in enumerate(pts):
        dist = None
        for x, cv in zip(xs, c):
            term = (x - F.lit(float(cv))) * (x - F.lit(float(cv)))
            dist = term if dist is None else dist + term
        cands.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands)).getField("i").cast("int")


def scaled_array(stats: FeatureStats) -> Column:
    """The standardised features as array<double>, contract order."""
    return F.array(*scaled_values(stats))