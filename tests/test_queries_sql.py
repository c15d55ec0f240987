"""Each job with an exact answer against its SQL, run on DuckDB over the same
input tables: at the smallest scale and on the copy with nulls, repeated rows
and repeated keys."""

import os

import pytest

from helpers import compare_with_sql
from martkit.plans import (
    changes,
    drift,
    history_reports,
    nutrition,
    peaks,
    product_history,
    segments,
    usage_by_run,
    utilisation,
)

ORDERED = {"latest_refreshes", "latest_cluster_results", "latest_run_clusters",
           "cluster_run_history", "ordered_profile"}
# Jobs whose output also holds a run time, compared without it.
TIMED = {"build_mart": ("refreshed_at",), "mart_from_feed": ("refreshed_at",),
         "lineitem_contract_mart": ("refreshed_at",)}

JOBS = [
    (nutrition, ["map_columns", "trim_text", "parse_decimal_comma", "feed_parse_failures",
                 "row_counts", "brand_nutrition_summary", "require_columns", "mart_projection",
                 "drop_incomplete", "range_filter", "mart_drop_reasons", "training_projection",
                 "audit_consistency", "build_mart", "mart_from_feed", "rejected_rows",
                 "lineitem_contract_mart", "latest_product_versions"]),
    (segments, ["cluster_profile", "ordered_profile", "silhouette", "assemble_features",
                "standardize_features", "min_rows_guard"]),
    (history_reports, ["latest_refreshes", "latest_cluster_results", "latest_run_clusters",
                       "cluster_run_history", "round_metric", "constraint_check",
                       "run_metrics_json", "refresh_drop_trend"]),
    (utilisation, ["cpu_millicores", "memory_mib", "counter_rate", "rate_rejections",
                   "sample_utilisation", "tick_utilisation", "utilisation_summary",
                   "utilisation_report", "sample_csv_summary", "request_sizing"]),
    (changes, ["snapshot_changes"]), (product_history, ["product_history"]), (drift, ["segment_drift"]),
    (peaks, ["peak_requests"]), (usage_by_run, ["usage_by_clustering_run"]),
]
CASES = [(m, name) for m, names in JOBS for name in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, data_dir)
    sql = getattr(module, name.upper() + "_SQL")
    compare_with_sql(df, data_dir, sql, drop=TIMED.get(name, ()), ordered=name in ORDERED)


def test_load_rows_match_sql(spark, sf_small):
    compare_with_sql(nutrition.load_source_rows(spark, sf_small), sf_small, nutrition.LOADED_FEED_SQL)
