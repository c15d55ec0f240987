"""Reports over the refresh log and the cluster results history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.numbers import round_half_away

AVG_PREFIX = "avg_"


def latest_refreshes(log: DataFrame, n: int = 3) -> DataFrame:
    """The n newest log rows; ties on the one-second clock go to the greater
    run id, then the greater counts. Top-k: each task keeps n rows."""
    return log.orderBy(
        F.desc("created_at"), F.desc("run_id"), F.desc("rows_in_source"),
        F.desc("rows_in_mart"), F.desc("dropped_rows"),
    ).limit(n).select("run_id", "rows_in_source", "rows_in_mart", "dropped_rows")


def latest_cluster_results(results: DataFrame, n: int = 10) -> DataFrame:
    """The n newest result rows (rows, not runs), silhouette to 4 places."""
    return (
        results.orderBy(
            F.desc("created_at"), F.desc("run_id"), F.asc("cluster_id"),
            F.desc("cluster_count"), F.desc("silhouette"),
        )
        .limit(n)
        .select("run_id", "cluster_id", "cluster_count",
                round_half_away("silhouette", 4).alias("silhouette"))
    )


def newest_run(results: DataFrame) -> DataFrame:
    """(run_id, created_at) of the newest run: greatest created_at, ties to
    the greatest run_id. A global max over a struct: partial aggregation,
    one row shuffled per task."""
    return results.agg(F.max(F.struct("created_at", "run_id")).alias("n")).select(
        F.col("n.run_id").alias("run_id"), F.col("n.created_at").alias("created_at")
    )


def rows_of_newest_run(results: DataFrame) -> DataFrame:
    """Every row of the newest run, repeats kept. The newest run is one row,
    so the join is a broadcast of a single row."""
    return results.join(F.broadcast(newest_run(results)), ["run_id", "created_at"], "left_semi")


def latest_run_clusters(results: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """The newest run's distinct cluster rows in cluster order."""
    cols = ["run_id", "cluster_id", "cluster_count",
            *[AVG_PREFIX + f for f in feature_names], "silhouette", "created_at"]
    return rows_of_newest_run(results).select(*cols).distinct().orderBy("cluster_id")


RUN_KEY = ["run_id", "created_at", "source_table", "k", "seed", "sample_fraction",
           "rows_from_mart", "rows_for_training", "silhouette"]


def cluster_run_history(results: DataFrame) -> DataFrame:
    """One row per run (id, time and run values), newest first: number of
    distinct clusters and the summed count of its distinct rows."""
    distinct_rows = results.distinct()
    return (
        distinct_rows.groupBy(*RUN_KEY)
        .agg(
            F.count_distinct("cluster_id").alias("clusters"),
            F.sum("cluster_count").alias("total_count"),
        )
        .orderBy(F.desc("created_at"), F.desc("run_id"))
    )


def round_metric(results: DataFrame, places: int = 4) -> DataFrame:
    """run_id, cluster_id and the silhouette rounded for reports."""
    return results.select("run_id", "cluster_id",
                          round_half_away("silhouette", places).alias("silhouette"))


def constraint_violations(
    df: DataFrame,
    table: str,
    key: Sequence[str],
    not_null: Sequence[str],
    max_length: Mapping[str, int],
) -> DataFrame:
    """Rows breaking a primary key, NOT NULL or text-length rule.

    One output row per (rule, key value) with the number of rows involved.
    Everything is computed in one aggregation keyed by the key value, so a
    key held by a third of the table still combines map-side.
    """
    key_value = F.concat_ws("/", *[F.col(k).cast("string") for k in key])
    checks = [("key", F.lit(True))]
    checks += [(f"not_null:{c}", F.col(c).isNull()) for c in not_null]
    checks += [(f"length:{c}", F.char_length(F.col(c)) > F.lit(n)) for c, n in max_length.items()]
    agg = df.groupBy(key_value.alias("key_value")).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)]
    )
    stacked = agg.select(
        "key_value",
        F.explode(
            F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"c{i}").alias("rows"))
                      for i, (rule, _) in enumerate(checks)])
        ).alias("r"),
    ).select(F.lit(table).alias("table_name"), "r.rule", "key_value", "r.rows")
    is_key = F.col("rule") == "key"
    return stacked.where(F.when(is_key, F.col("rows") > 1).otherwise(F.col("rows") > 0))


class ConstraintViolation(ValueError):
    """Rows that would break a declared rule of a history table."""


def check_append(new: DataFrame, existing: DataFrame | None, table: str, key: Sequence[str],
                 not_null: Sequence[str], max_length: Mapping[str, int]) -> DataFrame:
    """Violations an append of `new` would cause: the new rows' own NOT NULL
    and length breaks, and keys held more than once by the new rows together
    with the stored rows that share their keys. Only stored rows whose key
    appears in `new` are read (a semi-join), so the check costs the size of
    the batch, not of the history."""
    own = constraint_violations(new, table, key, not_null, max_length)
    if existing is None:
        return own
    clashing = existing.select(*key).join(new.select(*key).distinct(), list(key), "left_semi")
    both = new.select(*key).unionByName(clashing)
    keys = constraint_violations(both, table, key, [], {}).where(F.col("rule") == "key")
    return own.where(F.col("rule") != "key").unionByName(keys)


def refuse_bad_append(new: DataFrame, existing: DataFrame | None, table: str,
                      key: Sequence[str], not_null: Sequence[str],
                      max_length: Mapping[str, int]) -> None:
    """Raise before writing when the append would break a declared rule."""
    bad = check_append(new, existing, table, key, not_null, max_length).limit(5).collect()
    if bad:
        shown = "; ".join(f"{r.rule} {r.key_value} ({r.rows} rows)" for r in bad)
        raise ConstraintViolation(f"Append to '{table}' refused: {shown}")
