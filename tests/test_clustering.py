import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, Contract, Feature
from martkit.operators import clustering as cl
from martkit.functions.runs import new_run
from martkit.plans import pipeline, segments
from martkit.sources.models import load_model, save_model
from martkit.sources.tables import ParquetStore

FEATURES = NUTRITION.feature_names
PAIR = Contract(text=(), features=(Feature("a", -1e9, 1e9), Feature("b", -1e9, 1e9)))


def test_standardize_uses_sample_std_and_zero_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    _, scaled = cl.standardize(cl.assemble(df, PAIR))
    got = sorted(tuple(r[0]) for r in scaled.select(vector_to_array(cl.SCALED_VECTOR)).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_fewer_distinct_points_than_k(spark):
    rows = [(0.0, 0.0)] * 3 + [(10.0, 10.0)] * 3
    df = spark.createDataFrame(rows, "a double, b double")
    model = cl.fit_clusters(df, PAIR, k=5, seed=42)
    assert len(cl.kmeans_stage(model).clusterCenters()) == 2


def brute_silhouette(points, labels):
    pts = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    scores = []
    for i, x in enumerate(pts):
        d = ((pts - x) ** 2).sum(axis=1)
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_matches_brute_force(spark):
    points = [[0.0], [1.0], [4.0], [6.0], [20.0]]
    labels = [0, 0, 1, 1, 2]
    df = spark.createDataFrame([(p, l) for p, l in zip(points, labels)], "p array<double>, c int")
    df = df.select(array_to_vector("p").alias("features"), F.col("c").alias("cluster_id"))
    got = cl.silhouette(df)
    assert got == pytest.approx(0.690313478228618, abs=1e-12)
    assert got == pytest.approx(brute_silhouette(points, labels), abs=1e-12)


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([([0.0], 0), ([1.0], 0)], "p array<double>, c int")
    df = df.select(array_to_vector("p").alias("features"), F.col("c").alias("cluster_id"))
    with pytest.raises(Exception):
        cl.silhouette(df)


def test_require_rows():
    assert cl.require_rows(5, 5) == 5
    with pytest.raises(cl.NotEnoughRowsError, match="5 clusters need 5 training rows or more"):
        cl.require_rows(4, 5)


def test_kmeans_fit_is_a_local_optimum(spark, sf_small):
    centres = segments.kmeans_fit(spark, sf_small).collect()
    rows = segments.typed_mart(spark, sf_small).select(*FEATURES).collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    m, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    c = np.array([r.centre for r in sorted(centres, key=lambda r: r.cluster_id)])
    nearest = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    sizes = {r.cluster_id: r.size for r in centres}
    assert sum(sizes.values()) == len(rows)
    for k in range(len(c)):
        members = z[nearest == k]
        assert len(members) == sizes[k]
        if len(members):
            assert np.allclose(members.mean(axis=0), c[k], atol=1e-4)


def test_model_round_trip_labels_identically(spark, sf_small, scratch_dir):
    rows = segments.typed_mart(spark, sf_small).select("product_code", *FEATURES)
    model = cl.fit_clusters(rows, NUTRITION, k=5, seed=42)
    path = f"{scratch_dir}/model"
    save_model(cl.fit_clusters(rows, NUTRITION, k=2, seed=1), path)
    save_model(model, path)
    a = cl.assign_clusters(model, rows).select("product_code", *FEATURES, "cluster_id")
    b = cl.assign_clusters(load_model(path), rows).select("product_code", *FEATURES, "cluster_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profile_sums_to_rows(spark, sf_small):
    prof = segments.cluster_profile(spark, sf_small).collect()
    assert sum(r.cluster_count for r in prof) == segments.typed_mart(spark, sf_small).count()


def test_cluster_mart_laws(spark, sf_small):
    out = segments.cluster_mart(spark, sf_small).collect()
    assert out and len({r.run_id for r in out}) == 1
    assert sum(r.cluster_count for r in out) == out[0].rows_for_training
    assert -1.0 <= out[0].silhouette <= 1.0
    assert out[0].source_table == "dm_product_nutrition"
    mart = segments.typed_mart(spark, sf_small).select(*FEATURES).collect()
    x = np.array([[r[f] for f in FEATURES] for r in mart])
    m, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - m) / s
    cent = np.array([[getattr(r, f"avg_{f}") for f in FEATURES] for r in out])
    cz = (cent - m) / s
    nearest = ((z[:, None, :] - cz[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    counts = np.bincount(nearest, minlength=len(out))
    assert list(counts) == [r.cluster_count for r in out]


def test_training_sample_bounds(spark, sf_mid):
    n = segments.training_projection_rows(spark, sf_mid).count()
    m = segments.training_sample(spark, sf_mid).count()
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    full = segments.sample_rows(segments.training_projection_rows(spark, sf_mid), 1.0)
    assert full.count() == n


def test_end_to_end_restart_counts(spark, sf_small):
    for stop in ("load", "mart", "cluster"):
        got = {r.table_name: r.row_count
               for r in segments.end_to_end_restart(spark, sf_small, stop_after=stop).collect()}
        feed = spark.read.parquet(f"{sf_small}/product_feed.parquet").count()
        assert got["product_nutrition"] == feed
        assert got["dm_refresh_log"] == 1
        assert got["dm_product_nutrition"] == segments.loaded_feed(spark, sf_small).where(
            segments.valid(NUTRITION)).count()
        assert got["dm_kmeans_clusters"] == 5


def test_cluster_assign_counts_equal_fit_sizes(spark, sf_small):
    sizes = {r.cluster_id: r.size for r in segments.kmeans_fit(spark, sf_small).collect()}
    labels = segments.cluster_assign(spark, sf_small)
    counts = {r.cluster_id: r["count"] for r in labels.groupBy("cluster_id").count().collect()}
    assert counts == {c: n for c, n in sizes.items() if n}


def test_score_with_saved_model_uses_saved_scaling(spark, sf_small):
    out = segments.score_with_saved_model(spark, sf_small)
    rows = out.collect()
    feed_valid = segments.loaded_feed(spark, sf_small).where(
        segments.valid(NUTRITION)).count()
    assert len(rows) == feed_valid
    model, _ = segments._fit_typed_mart(spark, sf_small)
    stats = cl.scaler_stats(model, NUTRITION)
    centres = np.array(cl.kmeans_stage(model).clusterCenters())
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    z = (x - np.array(stats.means)) / np.array(stats.stds)
    nearest = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    # Same seed and data give the same fit; labels follow the saved centres.
    assert (nearest == np.array([r.cluster_id for r in rows])).all()


def test_sampled_profile_counts(spark, sf_mid):
    rows = segments.sampled_cluster_profile(spark, sf_mid).collect()
    assert sum(r.cluster_count for r in rows) == rows[0].rows_for_training
    assert rows[0].rows_for_training < rows[0].rows_from_mart


def test_end_to_end_counts(spark, sf_small):
    out = segments.end_to_end(spark, sf_small).collect()
    valid_feed = segments.loaded_feed(spark, sf_small).where(segments.valid(NUTRITION)).count()
    assert out[0].rows_from_mart == out[0].rows_for_training == valid_feed
    assert sum(r.cluster_count for r in out) == valid_feed
    assert {r.k for r in out} == {5} and {r.seed for r in out} == {42}


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = segments.sample_rows(df.repartition(1), 0.1, 42, key=["k"])
    b = segments.sample_rows(df.repartition(7), 0.1, 42, key=["k"])
    ka = sorted(r.k for r in a.collect())
    assert ka == sorted(r.k for r in b.collect())
    assert abs(len(ka) - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1


def test_resumed_run_keeps_its_own_mart(spark, sf_small, scratch_dir):
    feed = spark.read.parquet(f"{sf_small}/product_feed.parquet")
    store, run = ParquetStore(spark, f"{scratch_dir}/tables"), new_run()
    with pytest.raises(pipeline.StepInterrupted):
        pipeline.run_pipeline(feed, store, run, f"{scratch_dir}/a", stop_after="mart")
    pipeline.run_pipeline(feed.limit(200), store, new_run(), f"{scratch_dir}/b")
    out = pipeline.run_pipeline(feed, store, run, f"{scratch_dir}/a", resume=True).collect()
    log = store.read("dm_refresh_log").where(F.col("run_id") == run.run_id).first()
    assert {r.rows_from_mart for r in out} == {log.rows_in_mart}


def test_cluster_counts_side_by_side(spark, sf_small):
    mart = segments.typed_mart(spark, sf_small).select(*FEATURES).collect()
    x = np.array(mart, dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    rows = segments.choose_cluster_count(spark, sf_small).collect()
    assert [r.k for r in rows] == list(range(2, 11))
    assert [r.k for r in rows if r.chosen] == [max(rows, key=lambda r: (r.silhouette, -r.k)).k]
    for r in rows:
        far = ((z[:, None, :] - np.array(r.centres)[None, :, :]) ** 2).sum(axis=2)
        assert r.cost == pytest.approx(far.min(axis=1).sum(), rel=1e-9)
        for i, centre in enumerate(r.centres):
            assert np.allclose(z[far.argmin(axis=1) == i].mean(axis=0), centre, atol=1e-4)
