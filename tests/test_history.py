from datetime import datetime

from martkit.operators import history

LOG = ("run_id string, source_table string, mart_table string, rows_in_source bigint, "
       "rows_in_mart bigint, dropped_rows bigint, created_at timestamp")
T = datetime(2026, 5, 1, 12, 0, 0)
T2 = datetime(2026, 5, 1, 12, 0, 1)


def test_latest_refreshes_breaks_ties_by_run_id(spark):
    # Made-up log rows, three sharing one second.
    rows = [("a", "s", "m", 10, 8, 2, T), ("c", "s", "m", 10, 9, 1, T),
            ("b", "s", "m", 10, 7, 3, T), ("z", "s", "m", 1, 1, 0, datetime(2025, 1, 1)),
            ("d", "s", "m", 5, 5, 0, T2)]
    df = spark.createDataFrame(rows, LOG)
    got = [r.run_id for r in history.latest_refreshes(df, 3).collect()]
    assert got == ["d", "c", "b"]
    assert history.latest_refreshes(df.limit(2), 3).count() == 2


RESULTS = ("run_id string, source_table string, k int, seed int, sample_fraction double, "
           "rows_from_mart bigint, rows_for_training bigint, silhouette double, model_path string, "
           "cluster_id int, cluster_count bigint, created_at timestamp")


def result_rows(run, at, n, sil=0.5, path="m"):
    return [(run, "dm", 5, 42, 1.0, 10, 10, sil, path, i, 2, at) for i in range(n)]


def test_run_history_and_newest_run(spark):
    rows = result_rows("r1", T, 5) + result_rows("r1", T, 5) + result_rows("r2", T, 3) \
        + result_rows("r0", T2, 2)
    df = spark.createDataFrame(rows, RESULTS)
    hist = history.cluster_run_history(df).collect()
    assert [(r.run_id, r.clusters, r.total_count) for r in hist] == \
        [("r0", 2, 4), ("r2", 3, 6), ("r1", 5, 10)]
    newest = history.rows_of_newest_run(df).collect()
    assert {r.run_id for r in newest} == {"r0"} and len(newest) == 2
    top = history.latest_cluster_results(df.where("run_id = 'r1'"), 10).collect()
    assert [r.cluster_id for r in top] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_constraint_violations(spark):
    rows = result_rows("r1", T, 2) + result_rows("r1", T, 1) + result_rows("x" * 81, T, 1) \
        + [("r9", None, 5, 42, 1.0, 10, 10, 0.5, "p" * 501, 0, 2, T)]
    df = spark.createDataFrame(rows, RESULTS)
    got = {(r.rule, r.key_value): r.rows for r in history.constraint_violations(
        df, "dm_kmeans_clusters", ["run_id", "cluster_id"], ["source_table", "run_id"],
        {"run_id": 80, "model_path": 500}).collect()}
    assert got == {("key", "r1/0"): 2, ("length:run_id", "x" * 81 + "/0"): 1,
                   ("not_null:source_table", "r9/0"): 1, ("length:model_path", "r9/0"): 1}


def test_append_check_sees_stored_keys(spark):
    import pytest

    stored = spark.createDataFrame(result_rows("r1", T, 3), RESULTS)
    ok = spark.createDataFrame(result_rows("r2", T, 2), RESULTS)
    clash = spark.createDataFrame(result_rows("r1", T2, 1), RESULTS)
    rules = dict(key=["run_id", "cluster_id"], not_null=["run_id"], max_length={"run_id": 80})
    history.refuse_bad_append(ok, stored, "dm_kmeans_clusters", **rules)
    with pytest.raises(history.ConstraintViolation, match="key r1/0"):
        history.refuse_bad_append(clash, stored, "dm_kmeans_clusters", **rules)
